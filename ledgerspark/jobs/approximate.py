"""Approximate sizing and plausibility jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.common import AS_OF, aging_inputs, tables
from ledgerspark.plans import approximate as ap
from ledgerspark.plans import receivables as rc


def approx_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per company and posting month."""
    (detail,) = tables(spark, root, "ledger_detail")
    return ap.customers_per_month(detail)


def approx_due_age_quantiles(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Approximate days-overdue quantiles of the month-end aging."""
    return ap.due_age_quantiles(rc.aging_rows(*aging_inputs(spark, root), as_of=as_of))


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reading value percentiles per site and group."""
    (readings,) = tables(spark, root, "equipment_reading")
    return ap.reading_quantiles(readings)


def approx_heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding a large share of ledger movements."""
    (detail,) = tables(spark, root, "ledger_detail")
    return ap.heavy_keys(detail, "customer_no")
