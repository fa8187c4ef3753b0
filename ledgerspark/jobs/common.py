"""Defaults and input loading shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.tables import read_table

# As-of date ("today") of the standard month-end aging run.
AS_OF = _dt.date(2026, 10, 15)
# Date at which open entries are placed in aging bands.
BUCKET_DATE = _dt.date(2026, 9, 30)
# Last month end before the as-of date: the newest closed month.
CLOSED_MONTH = _dt.date(2026, 9, 30)
# Month end used by the single-period reconciliation checks.
CHECK_PERIOD = _dt.date(2026, 4, 30)
# Company whose aging bands are the template for companies without any.
TEMPLATE_COMPANY = "11.01-ALPN"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def aging_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    """ledger_detail, ledger_entry, company_setup, sales_invoice, aging_bucket."""
    return tables(spark, root, "ledger_detail", "ledger_entry", "company_setup",
                  "sales_invoice", "aging_bucket")
