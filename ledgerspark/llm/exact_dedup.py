"""Exact duplicates by an extendible-hash index kept as Parquet files in the shared folder.

Every text is keyed by its 64-bit hash.  A directory over the leading bits of
the keys starts small and doubles until no slot holds more keys than a bucket
may; slots whose neighbours fit one bucket together share it, so a bucket is a
range of keys.  Its owner task sorts the texts that share a key into a chain
and compares the bytes of neighbours: equal ones are one entry of the index,
different ones (a collision) follow each other.  Documents find their entry
through the directory, by key and digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.materialize import materialize

#: The directory has at most twice as many slots, so every task can hold it.
BUCKETS = 1 << 19
#: Copies of one text that reach its owner task, at most; the others are counted before.
DRAFTS = 16


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def directory(keys: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """``slot, bucket, bucket_depth`` for every slot in use, and the directory's own depth.

    ``keys`` are the different keys.  The directory doubles until its fullest
    slot holds at most ``bucket_rows`` of them, or more where there are over
    ``BUCKETS`` times as many.  A bucket is named by the leading ``bucket_depth``
    bits of its keys.
    """
    bucket_rows, depth = max(bucket_rows, keys.count() // BUCKETS), 1
    while depth < 63:
        fullest = keys.groupBy(_slot(depth).alias("slot")).count().agg(F.max("count")).first()[0] or 0
        if fullest <= bucket_rows:
            break
        depth = min(63, depth + max(1, (fullest // bucket_rows).bit_length() - 1))
    slots = keys.groupBy(_slot(depth).alias("slot")).count()
    prefixes = slots.select(
        "slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bucket_depth")
    ).withColumn("bucket", F.expr(f"shiftright(slot, {depth} - bucket_depth)"))
    fitting = (prefixes.groupBy("bucket_depth", "bucket").agg(F.sum("count").alias("held"))
               .where((F.col("held") <= bucket_rows) | (F.col("bucket_depth") == depth)))
    widest = (prefixes.join(fitting, ["bucket_depth", "bucket"])
              .groupBy("slot").agg(F.min(F.struct("bucket_depth", "bucket")).alias("b")))
    return materialize(widest.select("slot", "b.bucket", "b.bucket_depth")), depth


class Index:
    """The index of a corpus: its directory, and the ``entries`` of all buckets.

    An entry is a different text: ``bucket, bucket_depth, key, chain_position,
    text_sha256, keep_id`` (its largest document) and ``group_size``.
    """

    def __init__(self, docs: DataFrame, bucket_rows: int, hashed: Callable[[str], Column]):
        self.hashed = hashed
        rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", hashed("text"))
        self.slots, self.depth = directory(materialize(rows.select("key").distinct()), bucket_rows)
        # copies are counted where they are read; a few drafts of each text are left for its owner to compare
        drafts = (rows.withColumn("draft", F.spark_partition_id() % DRAFTS).groupBy("key", "text", "draft")
                  .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
        chain = Window.partitionBy("bucket", "bucket_depth", "key").orderBy("text")
        differs = F.coalesce(F.col("text") != F.lag("text").over(chain), F.lit(True)).cast("int")
        owned = (self.find_bucket(drafts).repartition("bucket", "bucket_depth")
                 .withColumn("differs", differs).withColumn("chain_position", F.sum("differs").over(chain)))
        self.entries = materialize(
            owned.select("*", F.sha2("text", 256).alias("text_sha256"))
            .groupBy("bucket", "bucket_depth", "key", "chain_position")
            .agg(F.first("text_sha256").alias("text_sha256"), F.max("keep_id").alias("keep_id"),
                 F.sum("group_size").alias("group_size")))

    def find_bucket(self, rows: DataFrame) -> DataFrame:
        """The rows with the bucket that the directory names for their ``key``."""
        return rows.withColumn("slot", _slot(self.depth)).join(F.broadcast(self.slots), "slot").drop("slot")

    def look_up(self, docs: DataFrame) -> DataFrame:
        """``doc_id, text_sha256, keep_id, group_size`` of every document of the corpus."""
        text = F.coalesce("text", F.lit(""))
        rows = docs.select("doc_id", self.hashed(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
        entries = self.entries.drop("chain_position")
        return self.find_bucket(rows).join(entries, ["bucket", "bucket_depth", "key", "text_sha256"]).select(
            "doc_id", "text_sha256", "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, bucket_rows: int = 1 << 10, hashed: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """The group of equal texts each document belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per
    input row; the largest ``doc_id`` of a group stays.  A null text equals an
    empty one.  Rows repeated with the same id and text carry the same answer.
    A row without ``doc_id`` counts in its group and is kept only if no row of
    the group has an id.  No rows give no rows; other columns are ignored.
    ``bucket_rows`` is the number of keys a bucket may hold before it is split,
    ``hashed`` gives a text's 64-bit key.
    """
    return Index(docs, bucket_rows, hashed).look_up(docs).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, bucket_rows: int = 1 << 10) -> DataFrame:
    """``docs`` with one row for each different text; rows without an id stay as they are."""
    kept = exact_duplicates(docs, bucket_rows).where("kept").select("doc_id", "text_sha256")
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("text_sha256"),
        F.struct(*docs.columns).alias("document"))
    named = (rows.join(kept, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id", "text_sha256"])
             .select(*[F.col("document").getField(c).alias(c) for c in docs.columns]))
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
