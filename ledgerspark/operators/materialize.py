"""Reliable materialisation of intermediate results.

Long lineages (the aging expands every entry over years of month ends) are
cut by writing the intermediate result as a Parquet table into the shared
folder named by ``spark.checkpoint.dir`` and reading it back: it survives
executor loss, unlike caching or local checkpoints, and Parquet is compact
and columnar, so the read-back scans only the columns used.  The folder
comes from the session; only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-checkpoint-"))
    return sc.getCheckpointDir()


#: Tables that this process has written and not removed yet.
_written: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new table under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.

    Results that read them cannot be computed afterwards, so store those first.
    """
    context = spark.sparkContext
    while _written:
        path = context._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
