"""Align two versions of a table on keys and report what differs.

Both sides are aggregated to the comparison keys first (partial aggregation
runs map-side), then full-outer-joined null-safely, so the join only moves
one row per key and side.  A presence marker on each side tells a NULL key
from a missing side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_totals(df: DataFrame, keys: list[str], measures: dict[str, Column], prefix: str) -> DataFrame:
    """Aggregate one side to ``keys``; columns become ``<key>_<prefix>`` and ``<measure>_<prefix>``."""
    aggs = [m.alias(f"{name}_{prefix}") for name, m in measures.items()]
    out = df.groupBy(*keys).agg(*aggs)
    return (out.select(*[F.col(k).alias(f"{k}_{prefix}") for k in keys],
                       *[f"{name}_{prefix}" for name in measures],
                       F.lit(True).alias(f"present_{prefix}")))


def align(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two sides from :func:`side_totals`, keys compared null-safely.

    ``present_new`` and ``present_old`` are true on the sides that have the key.
    """
    cond = None
    for k in keys:
        c = F.col(f"{k}_new").eqNullSafe(F.col(f"{k}_old"))
        cond = c if cond is None else cond & c
    j = new.join(old, cond, "full")
    return j.withColumns({
        "present_new": F.coalesce(F.col("present_new"), F.lit(False)),
        "present_old": F.coalesce(F.col("present_old"), F.lit(False)),
    })


def one_sided(aligned: DataFrame) -> DataFrame:
    """Keys found on exactly one side."""
    return aligned.where(F.col("present_new") != F.col("present_old"))


def zero_if_missing(c: str, present: str, zero=0) -> Column:
    """A side's measure, or ``zero`` where that side lacks the key."""
    return F.when(F.col(present), F.col(c)).otherwise(F.lit(zero))
