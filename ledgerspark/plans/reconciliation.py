"""Reconciliation of a new aging result against the legacy one.

Each check takes the two results as DataFrames (``new`` and ``old``) with the
aging columns.  Companies are compared in their '.' spelling on both sides.
Keys are aligned null-safely, so a NULL key is never mistaken for a missing
side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import company_key
from ledgerspark.operators.joins import band_join
from ledgerspark.operators.reconcile import align, one_sided, side_totals, zero_if_missing

MONEY = "decimal(18,2)"


def _norm(df: DataFrame) -> DataFrame:
    return df.withColumn("company", company_key("company"))


def _counts(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    return side_totals(_norm(df), keys, {"rows": F.count(F.lit(1)), "balance": F.sum("balance")}, prefix)


def _diffs(a: DataFrame, rounded: bool) -> DataFrame:
    rows_diff = zero_if_missing("rows_old", "present_old") - zero_if_missing("rows_new", "present_new")
    bal = (zero_if_missing("balance_old", "present_old").cast("decimal(38,2)")
           - zero_if_missing("balance_new", "present_new").cast("decimal(38,2)"))
    bal = F.round(bal, 0).cast("decimal(18,0)") if rounded else bal.cast(MONEY)
    return a.withColumns({
        "rows_diff": rows_diff.cast("bigint"), "balance_diff": bal,
        "balance_new": F.col("balance_new").cast(MONEY), "balance_old": F.col("balance_old").cast(MONEY),
    })


def period_coverage(new: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct month ends of both results side by side, matched or not."""
    n = new.select(F.col("period_end").alias("new_period")).distinct()
    o = old.select(F.col("period_end").alias("old_period")).distinct()
    return n.join(o, F.col("new_period").eqNullSafe(F.col("old_period")), "full")


def reconcile_by_company(new: DataFrame, old: DataFrame, through: _dt.date) -> DataFrame:
    """Company-months on one side only, up to ``through``; rounded balance gap."""
    keys = ["company", "period_end"]
    a = one_sided(align(_counts(new, keys, "new"), _counts(old, keys, "old"), keys))
    a = a.where(F.coalesce(F.col("period_end_new"), F.col("period_end_old")) <= F.lit(through))
    a = _diffs(a, rounded=True)
    return a.select("company_new", "company_old", F.col("period_end_new").alias("period_new"),
                    F.col("period_end_old").alias("period_old"), "rows_new", "rows_old", "rows_diff",
                    "balance_new", "balance_old", "balance_diff")


def reconcile_by_document(new: DataFrame, old: DataFrame) -> DataFrame:
    """Document-months on one side only, every period; exact balance gap."""
    keys = ["company", "period_end", "document_no"]
    a = _diffs(one_sided(align(_counts(new, keys, "new"), _counts(old, keys, "old"), keys)), rounded=False)
    return a.select("company_new", "document_no_new", "company_old", "document_no_old",
                    F.col("period_end_new").alias("period_new"), F.col("period_end_old").alias("period_old"),
                    "rows_new", "rows_old", "balance_new", "balance_old", "balance_diff", "rows_diff")


def reconcile_by_customer(new: DataFrame, old: DataFrame, period: _dt.date) -> DataFrame:
    """Customers on one side only at one month end; rounded balance gap."""
    keys = ["company", "period_end", "customer_no"]
    p = F.lit(period)
    a = one_sided(align(_counts(new.where(F.col("period_end") == p), keys, "new"),
                        _counts(old.where(F.col("period_end") == p), keys, "old"), keys))
    a = _diffs(a, rounded=True)
    return a.select("company_new", "customer_no_new", "company_old", "customer_no_old",
                    F.col("period_end_new").alias("period_new"), F.col("period_end_old").alias("period_old"),
                    "rows_new", "rows_old", "balance_new", "balance_old", "balance_diff", "rows_diff")


def unmatched_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows whose surrogate key exists in only one result."""
    cols = ["summary_key", "company", "document_no", "balance"]
    n = new.select(*[F.col(c).alias(f"{c}_new") for c in cols])
    o = old.select(*[F.col(c).alias(f"{c}_old") for c in cols])
    j = n.join(o, F.col("summary_key_new") == F.col("summary_key_old"), "full")
    return j.where(F.col("summary_key_new").isNull() | F.col("summary_key_old").isNull()).select(
        *[f"{c}_new" for c in cols], *[f"{c}_old" for c in cols])


def unmatched_entries(new: DataFrame, old: DataFrame, period: _dt.date) -> DataFrame:
    """Ledger entries in one result but not the other at one month end."""
    p = F.lit(period)
    n = _norm(new.where(F.col("period_end") == p)).select(
        F.col("company").alias("company_new"), F.col("entry_no").alias("entry_no_new")).distinct()
    o = _norm(old.where(F.col("period_end") == p)).select(
        F.col("company").alias("company_old"), F.col("entry_no").alias("entry_no_old")).distinct()
    cond = F.col("company_new").eqNullSafe(F.col("company_old")) & F.col("entry_no_new").eqNullSafe(F.col("entry_no_old"))
    j = (n.withColumn("__n", F.lit(True))
         .join(o.withColumn("__o", F.lit(True)), cond, "full"))
    j = j.where(F.col("__n").isNull() | F.col("__o").isNull())
    return j.select(F.coalesce("company_new", "company_old").alias("company"), "entry_no_new", "entry_no_old")


def balance_variance(new: DataFrame, old: DataFrame, through: _dt.date, tolerance: int = 1) -> DataFrame:
    """Customer-months where new exceeds old by more than ``tolerance`` after rounding.

    One-sided on purpose: an excess on the legacy side is not reported.
    """
    keys = ["period_end", "company", "customer_no"]
    m = {"amount": F.sum("balance")}
    a = align(side_totals(_norm(new), keys, m, "new"), side_totals(_norm(old), keys, m, "old"), keys)
    var = F.round(zero_if_missing("amount_new", "present_new").cast("decimal(38,2)")
                  - zero_if_missing("amount_old", "present_old").cast("decimal(38,2)"), 0).cast("decimal(18,0)")
    a = a.withColumn("variance", var).where(
        (F.col("variance") > tolerance)
        & (F.coalesce(F.col("period_end_new"), F.col("period_end_old")) <= F.lit(through)))
    return a.select(F.col("period_end_new").alias("period_new"), "company_new", "customer_no_new",
                    F.col("period_end_old").alias("period_old"), "company_old", "customer_no_old",
                    F.col("amount_new").cast(MONEY).alias("amount_new"),
                    F.col("amount_old").cast(MONEY).alias("amount_old"), "variance")


def reconcile_with_tolerance(new: DataFrame, old: DataFrame, tolerance: int = 1) -> DataFrame:
    """Document-months whose balances differ by more than ``tolerance`` or whose row counts differ."""
    keys = ["company", "period_end", "document_no"]
    a = align(_counts(new, keys, "new"), _counts(old, keys, "old"), keys)
    rows_new = zero_if_missing("rows_new", "present_new").cast("bigint")
    rows_old = zero_if_missing("rows_old", "present_old").cast("bigint")
    bal_new = zero_if_missing("balance_new", "present_new").cast(MONEY)
    bal_old = zero_if_missing("balance_old", "present_old").cast(MONEY)
    out = a.select(
        *[F.coalesce(f"{k}_new", f"{k}_old").alias(k) for k in keys],
        F.col("present_new").alias("new_present"), F.col("present_old").alias("old_present"),
        rows_new.alias("rows_new"), rows_old.alias("rows_old"),
        bal_new.alias("balance_new"), bal_old.alias("balance_old"),
        (bal_old - bal_new).cast(MONEY).alias("balance_diff"), (rows_old - rows_new).alias("rows_diff"))
    return out.where((F.abs(F.col("balance_diff")) > tolerance) | (F.col("rows_diff") != 0))


DRILL_COLUMNS = ["period_end", "company", "customer_no", "document_no", "document_date", "balance",
                 "posting_date", "due_aged_days", "invoice_aged_days"]


def first_document(new: DataFrame, company: str, customer: str) -> DataFrame:
    """One-row frame: the lowest document number of a company's customer in ``new``."""
    return (_norm(new).where((F.col("company") == company) & (F.col("customer_no") == customer))
            .agg(F.min("document_no").alias("__doc")))


def _one_document(df: DataFrame, company: str, doc: DataFrame, cols: list[str]) -> DataFrame:
    d = _norm(df).where(F.col("company") == company)
    return d.join(F.broadcast(doc), F.col("document_no") == F.col("__doc")).select(*cols)


def document_drilldown(new: DataFrame, old: DataFrame, company: str, doc: DataFrame) -> DataFrame:
    """All rows of one document from both results, tagged new, old or both.

    ``doc`` is a one-row frame with column ``__doc`` (see :func:`first_document`).
    """
    n = _one_document(new, company, doc, DRILL_COLUMNS).distinct().withColumn("__n", F.lit(True))
    o = _one_document(old, company, doc, DRILL_COLUMNS).distinct().select(
        *[F.col(c).alias(f"__o_{c}") for c in DRILL_COLUMNS], F.lit(True).alias("__o"))
    cond = None
    for c in DRILL_COLUMNS:
        e = F.col(c).eqNullSafe(F.col(f"__o_{c}"))
        cond = e if cond is None else cond & e
    j = n.join(o, cond, "full")
    source = (F.when(F.col("__n").isNotNull() & F.col("__o").isNotNull(), F.lit("both"))
              .when(F.col("__n").isNotNull(), F.lit("new")).otherwise(F.lit("old")))
    return j.select(source.alias("source"),
                    *[F.coalesce(F.col(c), F.col(f"__o_{c}")).alias(c) for c in DRILL_COLUMNS])


PROBE_COLUMNS = ["period_end", "company", "customer_no", "document_no", "balance", "due_aged_days",
                 "invoice_aged_days"]


def bucket_probe(new: DataFrame, old: DataFrame, buckets: DataFrame, company: str, doc: DataFrame) -> DataFrame:
    """One document's rows from both results labelled with half-open due bands.

    A band matches when ``from_days <= due_aged_days < to_days``; any bucket
    type counts.  The band's company is trimmed and written with '.'.
    """
    rows = (_one_document(new, company, doc, PROBE_COLUMNS)
            .unionByName(_one_document(old, company, doc, PROBE_COLUMNS)).distinct())
    b = buckets.select(F.trim(company_key("company")).alias("__b_co"), F.col("from_days").alias("__b_lo"),
                       F.col("to_days").alias("__b_hi"), "short_label")
    out = band_join(rows, b, F.col("company") == F.col("__b_co"), F.col("due_aged_days"),
                    F.col("__b_lo"), F.col("__b_hi"), "left", upper_inclusive=False)
    return out.select(*PROBE_COLUMNS, "short_label")


def documents_only_in(new: DataFrame, old: DataFrame, period: _dt.date) -> DataFrame:
    """Full new rows of one month end whose document is absent from the old result then."""
    p = F.lit(period)
    docs = old.where(F.col("period_end") == p).select(F.col("document_no").alias("__doc")).distinct()
    n = new.where((F.col("period_end") == p) & F.col("document_no").isNotNull())
    return n.join(docs, F.col("document_no") == F.col("__doc"), "left_anti")
