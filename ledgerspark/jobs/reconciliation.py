"""Reconciliation jobs: the month-end aging against the legacy aging.

``new`` is the snapshot aging and ``old`` the legacy aging, both computed
from the ledger tables for the same as-of date.  Checks that need no
surrogate key use the unkeyed rows, single-month checks expand only the
checked month, and drill-downs age only their company's ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.columns import company_spellings
from ledgerspark.jobs.common import AS_OF, CHECK_PERIOD, aging_inputs, tables
from ledgerspark.operators.materialize import materialize
from ledgerspark.plans import receivables as rc
from ledgerspark.plans import reconciliation as rec

# Company and customer whose first document the drill-down checks follow.
DRILL_COMPANY = "11.01-ALPN"
DRILL_CUSTOMER = "C000-000001"


def _sides(spark: SparkSession, root: str, as_of: _dt.date, keyed: bool = False,
           only: _dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The new and the legacy aging, keyed or not; with ``only``, at least that month end's rows."""
    inputs, start = aging_inputs(spark, root), rc.DEFAULT_START
    if only is not None:
        start, as_of = only.replace(day=1), min(as_of, only + _dt.timedelta(days=1))
    if keyed:
        return (rc.aging_snapshot(*inputs, as_of=as_of, start=start),
                rc.legacy_aging(*inputs, as_of=as_of, start=start))
    return (rc.aging_rows(*inputs, as_of=as_of, start=start),
            rc.legacy_rows(*inputs, as_of=as_of, start=start))


def _company_sides(spark: SparkSession, root: str, as_of: _dt.date, company: str) -> tuple[DataFrame, DataFrame]:
    """The new and the legacy aging of one company, whose ledger rows may use either spelling."""
    detail, entries, setup, invoices, buckets = aging_inputs(spark, root)
    inputs = [df.where(F.col("company").isin(company_spellings(company))) for df in (detail, entries)]
    inputs += [setup, invoices, buckets]
    # read twice: for the document that is followed, and for its rows
    return materialize(rc.aging_rows(*inputs, as_of=as_of)), rc.legacy_rows(*inputs, as_of=as_of)


def period_coverage(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Month ends of the new and the legacy aging side by side."""
    return rec.period_coverage(*_sides(spark, root, as_of))


def reconcile_by_company(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                         through: _dt.date = CHECK_PERIOD) -> DataFrame:
    """Company-months present on one side only, up to a cut-off."""
    return rec.reconcile_by_company(*_sides(spark, root, as_of), through)


def reconcile_by_document(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Document-months present on one side only."""
    return rec.reconcile_by_document(*_sides(spark, root, as_of))


def reconcile_by_customer(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                          period: _dt.date = CHECK_PERIOD) -> DataFrame:
    """Customers present on one side only at one month end."""
    new, old = _sides(spark, root, as_of, only=period)
    return rec.reconcile_by_customer(new, old, period)


def unmatched_rows(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows whose surrogate key exists on one side only."""
    return rec.unmatched_rows(*_sides(spark, root, as_of, keyed=True))


def unmatched_entries(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                      period: _dt.date = CHECK_PERIOD) -> DataFrame:
    """Entries in one result but not the other at one month end."""
    new, old = _sides(spark, root, as_of, only=period)
    return rec.unmatched_entries(new, old, period)


def balance_variance(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                     through: _dt.date = CHECK_PERIOD) -> DataFrame:
    """Customer-months where the posting-date aging exceeds the legacy balance."""
    detail, entries, setup, invoices, buckets = aging_inputs(spark, root)
    new = rc.aging_by_posting(detail, entries, buckets, as_of)
    old = rc.legacy_rows(detail, entries, setup, invoices, buckets, as_of)
    return rec.balance_variance(new, old, through)


def reconcile_with_tolerance(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Document-months whose balances or row counts differ between the two agings."""
    return rec.reconcile_with_tolerance(*_sides(spark, root, as_of))


def document_drilldown(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows of one document from both agings, tagged by side."""
    new, old = _company_sides(spark, root, as_of, DRILL_COMPANY)
    doc = rec.first_document(new, DRILL_COMPANY, DRILL_CUSTOMER)
    return rec.document_drilldown(new, old, DRILL_COMPANY, doc)


def bucket_probe(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One document's rows from both agings with half-open due bands."""
    new, old = _company_sides(spark, root, as_of, DRILL_COMPANY)
    (buckets,) = tables(spark, root, "aging_bucket")
    doc = rec.first_document(new, DRILL_COMPANY, DRILL_CUSTOMER)
    return rec.bucket_probe(new, old, buckets, DRILL_COMPANY, doc)


def documents_only_in(spark: SparkSession, root: str, as_of: _dt.date = AS_OF,
                      period: _dt.date = CHECK_PERIOD) -> DataFrame:
    """Full new aging rows of one month end whose document the legacy aging lacks."""
    inputs = aging_inputs(spark, root)
    new = rc.aging_snapshot(*inputs, as_of=as_of)
    old = rc.legacy_rows(*inputs, as_of=as_of, start=period.replace(day=1))
    return rec.documents_only_in(new, old, period)
