"""Join helpers: band (range) joins and optional lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, table: DataFrame, on: dict[str, str], value: str, out: str | None = None) -> DataFrame:
    """Add ``value`` of ``table`` as ``out`` without losing or repeating a row of ``df``.

    ``on`` maps columns of ``df`` to those of ``table``.  Of several matches the
    lowest non-NULL value counts; without one, or with a NULL key, ``out`` is
    NULL.  A lookup over two tables is one of a lookup's result.
    """
    keys = {f"__key_{i}": pair for i, pair in enumerate(on.items())}
    one = table.groupBy(*[F.col(theirs).alias(k) for k, (_, theirs) in keys.items()]).agg(F.min(value).alias("__value"))
    found = df.join(one, [F.col(ours) == F.col(k) for k, (ours, _) in keys.items()], "left")
    return found.drop(*keys).withColumnRenamed("__value", out or value)


def band_join(
    df: DataFrame,
    bands: DataFrame,
    on: Column,
    value: Column,
    lo: Column,
    hi: Column,
    how: str = "left",
    upper_inclusive: bool = True,
) -> DataFrame:
    """Equi-join plus ``lo <= value <= hi`` (``< hi`` when not inclusive).

    The equality part keeps it a hash join; the band condition is evaluated on
    the matches only.  Spark broadcasts ``bands`` if its size in bytes allows.
    Several matching bands give several rows; with ``how='left'`` a value in no
    band keeps one row with NULL band columns.
    """
    upper = value <= hi if upper_inclusive else value < hi
    cond = on & (value >= lo) & upper
    return df.join(bands, cond, how)


def disjoint_bands(
    bands: DataFrame, keys: list[str], lo: str, hi: str, value: str, pick: str = "min"
) -> DataFrame:
    """Turn possibly overlapping bands into disjoint segments with one value each.

    Each key's bands are cut at every band edge; a segment carries the
    ``pick`` (``min`` or ``max``) of ``value`` over the bands covering it, so
    a later band join finds at most one segment and never adds rows.  This is
    the distributed form of a correlated "first matching band" lookup.  The
    work is on the (small) band table only.
    """
    from pyspark.sql import Window

    edges = bands.select(*keys, F.col(lo).alias("__edge")).unionByName(
        bands.select(*keys, (F.col(hi) + 1).alias("__edge"))
    ).where(F.col("__edge").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("__edge")
    segs = edges.select(
        *keys, F.col("__edge").alias("seg_lo"), (F.lead("__edge").over(w) - 1).alias("seg_hi")
    ).where(F.col("seg_hi").isNotNull())
    b = bands.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col(lo).alias("__lo"),
                     F.col(hi).alias("__hi"), F.col(value).alias("__v"))
    cond = None
    for k in keys:
        c = segs[k] == b[f"__b_{k}"]
        cond = c if cond is None else cond & c
    cond = cond & (b["__lo"] <= segs["seg_lo"]) & (b["__hi"] >= segs["seg_hi"])
    agg = F.min("__v") if pick == "min" else F.max("__v")
    return segs.join(b, cond, "inner").groupBy(*keys, "seg_lo", "seg_hi").agg(agg.alias(value))
