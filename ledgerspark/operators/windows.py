"""Window-based operators that avoid single-partition windows over fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.materialize import materialize


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def sequence_key(
    df: DataFrame,
    order_by: list[str],
    groups: list[str],
    block_col: str | None = None,
    block_size: int = 1 << 20,
    out: str = "summary_key",
    materialized: bool = False,
) -> DataFrame:
    """Number rows 1..N consecutively in ``order_by`` order (NULLs last).

    Equivalent to ``row_number() over (order by ...)`` without moving every
    row into one partition.  Rows are numbered inside partitions of
    ``groups`` (a low-cardinality leading part of the order, such as period
    and company), optionally split further into blocks of ``block_size``
    consecutive values of the numeric ``block_col`` so that one huge group
    still spreads over many tasks.  Each partition's starting offset comes
    from the running sum over a small table of partition counts.

    ``order_by`` must start with ``groups`` (then ``block_col``) and should
    make the order total, or ties are numbered in arbitrary order.

    The input is read twice (counts, then rows), so it is materialised once
    to the checkpoint folder first unless ``materialized`` says it already is.
    """
    keys = list(groups)
    d = df if materialized else materialize(df)
    if block_col is not None:
        d = d.withColumn("__block", F.floor(F.col(block_col) / F.lit(block_size)))
        keys = keys + ["__block"]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # The counts table has one row per (group, block): a small global window.
    w_all = Window.orderBy(*[_asc(k) for k in keys]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    o = counts.select(*[F.col(k).alias(f"__o_{k}") for k in keys],
                      (F.sum("__n").over(w_all) - F.col("__n")).alias("__offset"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__o_{k}"))
        cond = c if cond is None else cond & c
    joined = d.join(o, cond, "inner").select(*d.columns, "__offset")
    w = Window.partitionBy(*keys).orderBy(*[_asc(c) for c in order_by])
    res = joined.withColumn(out, (F.row_number().over(w) + F.col("__offset")).cast("bigint"))
    return res.drop("__offset", "__block")


def window_sums(value: Column, day: Column, windows: dict[str, tuple]) -> list[Column]:
    """One conditional sum per named inclusive day window, for a single aggregate pass.

    An empty window sums to NULL, as a correlated sum over no rows would.
    """
    return [F.sum(F.when(day.between(F.lit(a), F.lit(b)), value)).alias(n) for n, (a, b) in windows.items()]


def append_subtotals(df: DataFrame, keys: list[str], label_col: str, measures: list[str], where: Column,
                     prefix: str = "Total ", blank: list[str] | None = None) -> DataFrame:
    """Add one subtotal row per (label, other keys) of the rows matching ``where``.

    The subtotal's label is ``prefix + label``; columns in ``blank`` are NULL
    on subtotal rows; measures are summed (NULL when all are NULL).
    """
    blank = blank or []
    group = [F.concat(F.lit(prefix), F.col(label_col)).alias(label_col)]
    group += [F.lit(None).cast(df.schema[k].dataType).alias(k) if k in blank else F.col(k)
              for k in keys if k != label_col]
    sub = df.where(where).groupBy(*group).agg(*[F.sum(m).alias(m) for m in measures])
    return df.unionByName(sub, allowMissingColumns=True)


def skew_safe_running_sums(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    values: dict[str, str],
    blocks: int | None = None,
) -> DataFrame:
    """Row-by-row running sums of ``values`` (source -> output) per ``partition_by`` group.

    Equivalent to ``sum(v) over (partition by .. order by .. rows between
    unbounded preceding and current row)`` (NULLs last), but no window ever
    holds a whole group: the rows are range-partitioned on the full order
    into ``blocks`` contiguous ranges (so even one huge key splits across
    blocks), written once as a table so block numbers stay fixed, summed per
    group and block, turned into per-block starting offsets by a window over
    the small per-block totals, and added to a running sum inside each block.
    """
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *order_by]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys])
    d = materialize(ranged.withColumn("__block", F.spark_partition_id()))
    totals = d.groupBy(*partition_by, "__block").agg(*[F.sum(src).alias(f"__t_{dst}") for src, dst in values.items()])
    before = (Window.partitionBy(*partition_by).orderBy("__block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(k).alias(f"__o_{k}") for k in partition_by], F.col("__block").alias("__o_block"),
        *[F.coalesce(F.sum(f"__t_{dst}").over(before), F.lit(0)).alias(f"__off_{dst}") for dst in values.values()])
    cond = d["__block"] == offsets["__o_block"]
    for k in partition_by:
        cond = cond & d[k].eqNullSafe(offsets[f"__o_{k}"])
    j = d.join(offsets, cond)
    w = (Window.partitionBy(*partition_by, "__block").orderBy(*[_asc(c) for c in order_by])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = j.withColumns({dst: F.sum(src).over(w) + F.col(f"__off_{dst}") for src, dst in values.items()})
    drop = ["__block", "__o_block", *[f"__o_{k}" for k in partition_by], *[f"__off_{d_}" for d_ in values.values()]]
    return out.drop(*drop)
