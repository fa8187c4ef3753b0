"""File sources and sinks: manifest folders and CSV catalogs.

Tasks reach files through Arrow's file systems (local or mounted folders, HDFS,
S3, GCS), so a folder has to be one that every executor can open.
"""

from __future__ import annotations

import csv
import io
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options shared by writer and reader: RFC 4180 quoting (a field holding
# the separator, a quote or a line break is quoted, quotes are doubled rather
# than backslash-escaped), spaces kept, UTF-8.  A NULL is written as an empty
# field and an empty string as "", so both survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}
# On read, only an unquoted empty field means NULL; this marker never occurs
# in text, so a quoted "" stays an empty string.
_READ_NULL = "\u0001"


#: Text that a task reads before it hands on a batch, and bytes that it copies at a time.
BATCH_BYTES = 8 << 20


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, which tasks need where it is the session's default one."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(target).toString()


def read_manifest_files(spark: SparkSession, root: str, name: str = "info.json") -> DataFrame:
    """Every ``name`` file anywhere under ``root`` as ``(path, body, modified_at)``.

    Read as binary files and decoded as UTF-8 on the executors.  A listing of
    files shows neither folders without the file nor zero-byte files;
    :func:`read_manifest_folders` does.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", name)
           .option("recursiveFileLookup", "true").load(root))
    return raw.select("path", F.decode("content", "UTF-8").alias("body"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_manifest_folders(spark: SparkSession, root: str, name: str = "info.json", tasks: int | None = None
                          ) -> DataFrame:
    """``folder, body`` for every folder directly under ``root``, whatever it holds.

    ``body`` is the text of the folder's ``name`` file, '' for a zero-byte one
    and NULL without one; bytes that are not UTF-8 read as U+FFFD.  Files beside
    the folders are ignored.  One task lists the folders' names, then ``tasks``
    tasks (four for each core by default) look into the folders.
    """
    base = qualified(spark, root)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            store, path = located(base)
            found = [i.base_name for i in store.get_file_info(fs.FileSelector(path)) if i.type == fs.FileType.Directory]
            for at in range(0, len(found), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(found[at : at + 10_000])], ["folder"])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = located(base)
        folders, texts, size = [], [], 0
        for folder in (f for batch in batches for f in batch.column("folder").to_pylist()):
            file = f"{path}/{folder}/{name}"
            text = None
            if store.get_file_info(file).type == fs.FileType.File:
                with store.open_input_stream(file) as stream:
                    text = stream.read().decode("utf-8", "replace")
            folders.append(folder)
            texts.append(text)
            size += len(text or "")
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(folders), pa.array(texts, pa.string())], ["folder", "body"])
                folders, texts, size = [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(folders, pa.string()), pa.array(texts, pa.string())], ["folder", "body"])

    listed = spark.range(1, numPartitions=1).mapInArrow(names, "folder string")
    return (listed.repartition(tasks or 4 * spark.sparkContext.defaultParallelism)
            .mapInArrow(bodies, "folder string, body string"))


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as CSV into the new folder ``path``, with a header and no index column.

    With ``single_file`` the folder gets one file: the rows are written as
    parts by as many tasks as ``df`` has, and one task then joins the parts'
    bytes in order under a single header.
    """
    out = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if not single_file:
        return out.csv(path)
    spark, parts = df.sparkSession, os.path.join(path, "_parts")
    if _exists(spark, path):
        raise FileExistsError(path)
    out.option("header", "false").csv(parts)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    base, first = qualified(spark, path), header.getvalue().encode()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            store, folder = located(base)
            draft = f"{folder}/_draft-{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as target:
                target.write(first)
                for part in sorted(i.path for i in store.get_file_info(fs.FileSelector(f"{folder}/_parts"))
                                   if i.base_name.startswith("part-")):
                    with store.open_input_stream(part) as source:
                        while piece := source.read(BATCH_BYTES):
                            target.write(piece)
            store.move(draft, f"{folder}/part-00000.csv")  # a task that runs again replaces the file by an equal one
            yield batch

    spark.range(1, numPartitions=1).mapInArrow(join, "id long").collect()
    store, folder = located(base)
    store.delete_dir(f"{folder}/_parts")


def _exists(spark: SparkSession, path: str) -> bool:
    store, at = located(qualified(spark, path))
    return store.get_file_info(at).type != fs.FileType.NotFound


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`."""
    return spark.read.options(**CSV_OPTIONS, nullValue=_READ_NULL).schema(schema).csv(path)
