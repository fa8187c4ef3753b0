"""Record-level operators: reason tagging, header promotion, cut at the first blank key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_reason(df: DataFrame, checks: list[tuple[str, Column]], out: str = "reason") -> DataFrame:
    """Add ``out``: the name of the first check that holds, or NULL when none does."""
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))


def split_rejects(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``reason``): the first failing check names the reason."""
    tagged = tag_reason(df, checks)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def without_prefixes(df: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Rows in which no named column starts with its prefix (case matters); a NULL starts with none."""
    for column, prefix in prefixes.items():
        df = df.where(F.col(column).isNull() | ~F.col(column).startswith(prefix))
    return df


def promote_header(cells: DataFrame, header_row: int, keys: list[str]) -> DataFrame:
    """Header cells of each sheet: ``(*keys, col_no, header)`` from zero-based row ``header_row``."""
    return cells.where(F.col("row_no") == header_row).select(*keys, "col_no", F.col("value").alias("header"))


def drop_unnamed(headers: DataFrame) -> DataFrame:
    """Keep header cells that are set, not blank, and do not contain "unnamed" in any case."""
    h = F.col("header")
    return headers.where(h.isNotNull() & (h != "") & ~F.lower(h).contains("unnamed"))


def take_until_null(df: DataFrame, keys: list[str], order: str, column: str) -> DataFrame:
    """Rows of each ``keys`` group before the first row (in ``order``) where ``column`` is NULL."""
    w = Window.partitionBy(*keys)
    cut = F.min(F.when(F.col(column).isNull(), F.col(order))).over(w)
    return df.withColumn("__cut", cut).where(F.col("__cut").isNull() | (F.col(order) < F.col("__cut"))).drop("__cut")
