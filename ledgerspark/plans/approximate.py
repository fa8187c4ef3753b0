"""Approximate aggregates for sizing and plausibility checks.

Sketches keep these single-pass and bounded in memory per group:
HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for quantiles,
and a frequent-items sketch followed by an exact recount for heavy keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import company_key

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def customers_per_month(detail: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers with movements per company and posting month."""
    return (detail.groupBy(company_key("company").alias("company"),
                           F.last_day(F.to_date("posting_date")).alias("posting_month"))
            .agg(F.approx_count_distinct("customer_no", rsd).alias("customers")))


def due_age_quantiles(aging_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 90th percentile of days overdue per month end and company."""
    days = -F.col("due_aged_days")
    q = F.percentile_approx(days, [0.25, 0.5, 0.75, 0.9], accuracy)
    out = (aging_rows.where(F.col("due_aged_days").isNotNull())
           .groupBy("period_end", company_key("company").alias("company"))
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")))
    return out.select("period_end", "company", "rows",
                      *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def reading_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of reading values per site and group."""
    v = F.col("unit_value").cast("double")
    out = (readings.groupBy("site_name", F.trim("equipment_group").alias("equipment_group"))
           .agg(F.count("unit_value").alias("values"), F.percentile_approx(v, [0.05, 0.5, 0.95], accuracy).alias("__q")))
    return out.select("site_name", "equipment_group", "values",
                      *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.02, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with exact counts.

    A frequent-items sketch finds candidates in one pass (every key above
    ``support`` is among them, with possible false positives); at most
    ``1 / support`` candidates come back, so the list is bounded whatever the
    data size.  Candidates are then recounted exactly with a broadcast
    semi-join and filtered on their true share.  NULL keys count in the total
    but are never candidates.
    """
    spark = df.sparkSession
    items = df.select(key).stat.freqItems([key], support).first()[0] or []
    cands = spark.createDataFrame([(c,) for c in items if c is not None], f"{key} string")
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.join(cands, key, "left_semi")
              .groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    out = counts.withColumn("share", F.col("rows") / total)
    return out.where(F.col("share") >= min_share).select(key, "rows", "share")
