"""Receivables aging jobs over the ledger tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.common import AS_OF, BUCKET_DATE, TEMPLATE_COMPANY, aging_inputs, tables
from ledgerspark.plans import receivables as rc


def ar_aging_snapshot(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Month-end receivables aging since 2017 with a dense surrogate key."""
    return rc.aging_snapshot(*aging_inputs(spark, root), as_of=as_of)


def ar_aging_legacy(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Legacy month-end aging per header document, today's period by open flag."""
    return rc.legacy_aging(*aging_inputs(spark, root), as_of=as_of)


def ar_aging_by_posting(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Aging per entry, document and posting date, zero balances kept."""
    detail, entries, buckets = tables(spark, root, "ledger_detail", "ledger_entry", "aging_bucket")
    return rc.aging_by_posting(detail, entries, buckets, as_of)


def ar_aging_unapplied(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Aging of documents without any payment movement."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return rc.unapplied_aging(detail, entries, as_of)


def ar_running_balance(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Running balance of each entry at each month end before it closed."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return rc.running_balance_by_period(detail, entries, as_of)


def _rows(spark: SparkSession, root: str, as_of: _dt.date, start: _dt.date = rc.DEFAULT_START) -> DataFrame:
    return rc.aging_rows(*aging_inputs(spark, root), as_of=as_of, start=start)


def open_entry_periods(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every ledger entry expanded to the month ends at which it was open."""
    (entries,) = tables(spark, root, "ledger_entry")
    return rc.open_entry_periods(entries, as_of)


def aging_bucket_assign(spark: SparkSession, root: str, at: _dt.date = BUCKET_DATE) -> DataFrame:
    """Due-date aging band of each entry open at one date."""
    entries, buckets = tables(spark, root, "ledger_entry", "aging_bucket")
    return rc.bucket_assignment(entries, buckets, at)


def customer_balances_as_of(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customer balances at every month end."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return rc.customer_balances(detail, entries, as_of)


def payment_matches(spark: SparkSession, root: str) -> DataFrame:
    """Invoice movements paired with their payments and settlement dates."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return rc.payment_matches(detail, entries)


def customer_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running balance of every customer's movements."""
    (detail,) = tables(spark, root, "ledger_detail")
    return rc.customer_running_total(detail)


def open_items_as_of(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Open items at the latest month end of a run (the day before ``as_of``).

    Only that month is expanded: aging rows of one period do not depend on
    the others.
    """
    last = as_of - _dt.timedelta(days=1)
    return rc.open_items(_rows(spark, root, as_of, start=last.replace(day=1)), last)


def customer_aging_pivot(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Overdue-range pivot per customer and month end."""
    return rc.aging_pivot(_rows(spark, root, as_of))


def ledger_entry_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current row of each ledger entry header."""
    (entries,) = tables(spark, root, "ledger_entry")
    return rc.latest_entries(entries)


def fill_default_buckets(spark: SparkSession, root: str, template: str = TEMPLATE_COMPANY) -> DataFrame:
    """Band configuration completed from a template company for every ledger company."""
    from pyspark.sql import functions as F

    from ledgerspark.functions.columns import company_key

    buckets, detail = tables(spark, root, "aging_bucket", "ledger_detail")
    companies = detail.select(company_key("company").alias("company"))
    return rc.fill_default_buckets(buckets, companies, template)


def aging_bucket_summary(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Balance and entry count per month end, company and due-band label."""
    (buckets,) = tables(spark, root, "aging_bucket")
    return rc.bucket_summary(_rows(spark, root, as_of), buckets)


def ar_aging_matched(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Invoices aged at each month end until their payments settle them."""
    detail, entries, buckets = tables(spark, root, "ledger_detail", "ledger_entry", "aging_bucket")
    return rc.matched_aging(detail, entries, buckets, as_of)


def late_payment_risk(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Open receivables scored by the chance of late payment."""
    from ledgerspark.plans import risk

    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return risk.late_payment_scores(detail, entries, as_of)


def dso_by_customer(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Days sales outstanding per customer and month end (90-day sales window)."""
    detail, entries, invoices = tables(spark, root, "ledger_detail", "ledger_entry", "sales_invoice")
    return rc.days_sales_outstanding(detail, entries, invoices, as_of)


def aging_trend(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Change of each customer's overdue balance between consecutive month ends."""
    return rc.overdue_trend(_rows(spark, root, as_of), as_of - _dt.timedelta(days=1))
