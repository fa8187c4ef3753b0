"""Task sizes for steps whose rows take far more memory than they take in a shuffle.

Spark merges small shuffle partitions by their compressed size.  That is too
coarse where rows are expanded over months or grouped by long keys afterwards:
a few megabytes read become gigabytes in one task's hash tables.  These steps
get a number of partitions that follows the rows instead, which Spark keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

#: Rows of the counted table per task.
ROWS_PER_TASK = 1 << 15


def tasks_for(table: DataFrame) -> int:
    """Partitions for work on the rows of ``table``, which is counted; 0 while one a core is small enough."""
    spark = table.sparkSession
    needed = -(-table.count() // ROWS_PER_TASK)
    if needed <= spark.sparkContext.defaultParallelism:
        return 0
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, tasks: int, *keys: str | Column) -> DataFrame:
    """``df`` dealt out by ``keys`` to ``tasks`` partitions; unchanged for 0."""
    return df.repartition(tasks, *keys) if tasks else df
