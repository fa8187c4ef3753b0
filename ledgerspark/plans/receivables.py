"""Accounts-receivable aging and the ledger views it is built from.

Inputs are the customer ledger's entry headers (``entries``), its detailed
movements (``detail``), the company setup, posted sales invoices and the
per-company aging bands.  Dates arrive as timestamps and are compared as
dates.  ``as_of`` is the run's "today"; the newest month-end period ends the
day before it.

Layout for scale: detail movements are summed map-side before anything is
shuffled (partial aggregation collapses even an entry with millions of
movements to one row per posting date), and only those sums are joined to
the headers on ``(company, entry_no)``.  The netting aggregate, the month
expansion and the regrouping after the join reuse the join's partitioning.
Month expansion is a generator, not a join; aging bands are broadcast only
after their size is checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import SENTINEL_DATE, as_date, company_key
from ledgerspark.operators.joins import band_join, disjoint_bands
from ledgerspark.operators.materialize import materialize
from ledgerspark.operators.partitions import spread, tasks_for
from ledgerspark.operators.periods import expand_month_ends
from ledgerspark.operators.windows import sequence_key, skew_safe_running_sums
from ledgerspark.sources.tables import SCHEMAS, require

# First month of aging history.
DEFAULT_START = _dt.date(2017, 1, 1)

def _sentinel() -> Column:
    """The "not set" date as a literal column."""
    return F.lit(SENTINEL_DATE)

SNAPSHOT_COLUMNS = [
    "summary_key", "period_end", "entry_no", "company", "customer_no", "document_no",
    "currency", "posting_date", "currency_lcy", "document_date", "due_date",
    "invoice_amount_lcy", "invoice_amount", "balance_lcy", "balance",
    "due_aged_days", "invoice_aged_days", "bucket_by_due", "bucket_by_invoice", "ingest_date",
]

# Grouping keys of a snapshot row; a load matches rows on them.
SNAPSHOT_KEYS = [
    "period_end", "entry_no", "company", "customer_no", "document_no", "currency",
    "posting_date", "document_date", "due_date", "bucket_by_due", "bucket_by_invoice",
]

MONEY = "decimal(18,2)"
_SUMS = {"debit_lcy": "invoice_amount_lcy", "debit": "invoice_amount",
         "amount_lcy": "balance_lcy", "amount": "balance"}


# Columns the aging jobs read from each input.
_USED = {
    "ledger_detail": ["company", "entry_no", "entry_type", "customer_no", "document_no", "posting_date",
                      "initial_due_date", "currency", "amount", "amount_lcy", "debit", "debit_lcy"],
    "ledger_entry": ["company", "entry_no", "customer_no", "document_no", "posting_date", "document_date",
                     "due_date", "currency", "is_open", "closed_at", "closed_by_amount", "positive"],
    "company_setup": ["company", "lcy_code"],
    "sales_invoice": ["company", "invoice_no", "currency", "due_date"],
    "aging_bucket": ["company", "bucket_id", "bucket_type", "from_days", "to_days"],
}


def _check(detail=None, entries=None, setup=None, invoices=None, buckets=None):
    """Fail fast when an input lacks a column the aging reads, or has the wrong type."""
    for df, name in ((detail, "ledger_detail"), (entries, "ledger_entry"),
                     (setup, "company_setup"), (invoices, "sales_invoice"),
                     (buckets, "aging_bucket")):
        if df is not None:
            require(df, {c: SCHEMAS[name][c] for c in _USED[name]}, name)


def _money_sums(cols: dict[str, str]) -> list[Column]:
    return [F.sum(src).cast(MONEY).alias(dst) for src, dst in cols.items()]


def _detail_dates(detail: DataFrame, *more: str) -> DataFrame:
    return detail.select(
        *more,
        "company", "entry_no", "entry_type", "customer_no", "document_no",
        as_date("posting_date").alias("posting_date"),
        as_date("initial_due_date").alias("initial_due_date"),
        "currency", "amount", "amount_lcy", "debit", "debit_lcy",
    )


def _entry_dates(entries: DataFrame, prefix: str = "h_") -> DataFrame:
    cols = {
        "company": F.col("company"), "entry_no": F.col("entry_no"),
        "customer_no": F.col("customer_no"), "document_no": F.col("document_no"),
        "posting_date": as_date("posting_date"), "document_date": as_date("document_date"),
        "due_date": as_date("due_date"), "currency": F.col("currency"),
        "is_open": F.col("is_open"), "closed_at": as_date("closed_at"),
        "closed_by_amount": F.col("closed_by_amount"), "positive": F.col("positive"),
    }
    return entries.select(*[c.alias(prefix + n) for n, c in cols.items()])


def _netted_detail(detail: DataFrame, keys: list[str]) -> DataFrame:
    """Sum detail movements sharing ``keys`` (which include company and entry_no).

    Joins multiply rows uniformly, so summing before the header join gives the
    same totals; the partial aggregate runs before the shuffle, so a hot entry
    or customer never moves its raw movements.
    """
    d = _detail_dates(detail)
    return d.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("amount", "amount_lcy", "debit", "debit_lcy")])


def _age(df: DataFrame, due: str = "due_date", doc: str = "document_date") -> DataFrame:
    return df.withColumns({
        "due_aged_days": F.datediff(F.col(due), F.col("period_end")).cast("int"),
        "invoice_aged_days": F.datediff(F.col(doc), F.col("period_end")).cast("int"),
    })


def _bands(buckets: DataFrame, prefix: str, bucket_type: int | None = None,
           normalise: bool = True) -> DataFrame:
    b = buckets if bucket_type is None else buckets.where(F.col("bucket_type") == bucket_type)
    co = company_key("company") if normalise else F.col("company")
    return b.select(co.alias(f"{prefix}_co"), F.col("from_days").alias(f"{prefix}_lo"),
                    F.col("to_days").alias(f"{prefix}_hi"), F.col("bucket_id").alias(f"{prefix}_id"))


def _attach_buckets(df: DataFrame, buckets: DataFrame, company: Column) -> DataFrame:
    """Left band joins for due age and invoice age; every matching band adds a row."""
    due = _bands(buckets, "__due")
    inv = _bands(buckets, "__inv")
    df = df.withColumn("__co", company)
    df = band_join(df, due, F.col("__co") == F.col("__due_co"), F.col("due_aged_days"),
                   F.col("__due_lo"), F.col("__due_hi"), "left")
    df = band_join(df, inv, F.col("__co") == F.col("__inv_co"), F.col("invoice_aged_days"),
                   F.col("__inv_lo"), F.col("__inv_hi"), "left")
    return (df.withColumnRenamed("__due_id", "bucket_by_due")
              .withColumnRenamed("__inv_id", "bucket_by_invoice")
              .drop("__co", "__due_co", "__due_lo", "__due_hi", "__inv_co", "__inv_lo", "__inv_hi"))


def _enriched_headers(entries: DataFrame, setup: DataFrame, invoices: DataFrame,
                      invoice_key: str = "entry_no") -> DataFrame:
    """Entry headers with their company's local currency and sales invoice.

    The invoice is found by entry number as text (or by document number with
    ``invoice_key='document_no'``); repeated invoice numbers multiply rows.
    """
    h = _entry_dates(entries)
    g = setup.select(F.col("company").alias("g_company"), F.col("lcy_code").alias("g_lcy"))
    si = invoices.select(
        F.col("company").alias("si_company"), F.col("invoice_no").alias("si_invoice_no"),
        F.col("currency").alias("si_currency"), as_date("due_date").alias("si_due_date"))
    key = F.col("h_entry_no").cast("string") if invoice_key == "entry_no" else F.col("h_document_no")
    h = h.join(g, F.col("h_company") == F.col("g_company"), "left")
    h = h.join(si, (F.col("h_company") == F.col("si_company")) & (key == F.col("si_invoice_no")), "left")
    return h.drop("g_company", "si_company", "si_invoice_no")


def _join_headers(d: DataFrame, h: DataFrame, how: str = "left") -> DataFrame:
    # company and entry_no are the join keys, so on any matched row the
    # detail's and the header's values are equal; the detail's are kept.
    cond = (d["company"] == h["h_company"]) & (d["entry_no"] == h["h_entry_no"])
    return d.join(h, cond, how)


def aging_rows(
    detail: DataFrame, entries: DataFrame, setup: DataFrame, invoices: DataFrame,
    buckets: DataFrame, as_of: _dt.date, start: _dt.date = DEFAULT_START,
    invoice_key: str = "entry_no", tasks: int | None = None,
) -> DataFrame:
    """Month-end aging rows without the surrogate key (see :func:`aging_snapshot`).

    ``tasks`` is the number of partitions that the months are expanded in; by
    default it follows the number of movements, which are counted for it.
    """
    _check(detail, entries, setup, invoices, buckets)
    last_period = as_of - _dt.timedelta(days=1)
    d = _netted_detail(detail, ["company", "entry_no", "customer_no", "document_no",
                                "posting_date", "currency", "initial_due_date"])
    h = _enriched_headers(entries, setup, invoices, invoice_key)
    tasks = tasks_for(detail) if tasks is None else tasks
    j = _join_headers(spread(d, tasks, "company", "entry_no"), h)
    due = F.when(F.col("initial_due_date").isNull() | (F.col("initial_due_date") == _sentinel()),
                 F.col("si_due_date")).otherwise(F.col("initial_due_date"))
    base = (
        j.groupBy(
            F.col("company"), F.col("entry_no"),
            F.coalesce("customer_no", "h_customer_no").alias("customer_no"),
            F.coalesce("document_no", "h_document_no").alias("document_no"),
            F.col("posting_date").alias("detail_posting_date"),
            F.col("h_posting_date").alias("posting_date"),
            F.col("h_document_date").alias("document_date"),
            F.col("h_is_open").alias("is_open"), F.col("h_closed_at").alias("closed_at"),
            F.col("h_closed_by_amount").alias("closed_by_amount"), F.col("h_positive").alias("positive"),
            F.coalesce("si_currency", "currency", "h_currency", "g_lcy").alias("currency"),
            due.alias("due_date"),
        )
        .agg(*[F.sum(c).alias(c) for c in ("amount", "amount_lcy", "debit", "debit_lcy")])
        .where(F.col("amount") != 0)
    )
    expanded = expand_month_ends(
        base, F.col("detail_posting_date"), F.col("closed_at"), start=start,
        last_period=last_period, open_ended=F.col("closed_at") == _sentinel())
    aged = _attach_buckets(_age(expanded), buckets, company_key("company"))
    out = (
        aged.groupBy(
            "period_end", "entry_no", "company", "customer_no", "document_no", "currency",
            "posting_date", F.col("currency").alias("currency_lcy"), "document_date", "due_date",
            "due_aged_days", "invoice_aged_days", "bucket_by_due", "bucket_by_invoice")
        .agg(*_money_sums(_SUMS))
        .where(F.col("balance") != 0)
        .withColumn("ingest_date", F.lit(as_of))
    )
    return out.select(*[c for c in SNAPSHOT_COLUMNS if c != "summary_key"])


def aging_snapshot(
    detail: DataFrame, entries: DataFrame, setup: DataFrame, invoices: DataFrame,
    buckets: DataFrame, as_of: _dt.date, start: _dt.date = DEFAULT_START,
    invoice_key: str = "entry_no",
) -> DataFrame:
    """What each customer owed per ledger entry and document at each month end.

    Movements are netted per entry, document, posting date and due date
    (zero nets dropped), expanded to every month end at which the entry was
    posted and not yet closed (a sentinel closing date means still open), aged
    in days against the due date and the document date (negative when
    overdue), placed in every matching aging band of the company, and regrouped
    with zero balances dropped.  ``summary_key`` numbers the rows 1..N in
    (period_end, company, entry_no) order.
    """
    rows = aging_rows(detail, entries, setup, invoices, buckets, as_of, start, invoice_key)
    keyed = sequence_key(
        rows,
        order_by=["period_end", "company", "entry_no", "customer_no", "document_no", "currency",
                  "posting_date", "document_date", "due_date", "due_aged_days",
                  "bucket_by_due", "bucket_by_invoice"],
        groups=["period_end", "company"], block_col="entry_no")
    return keyed.select(*SNAPSHOT_COLUMNS)


LEGACY_COLUMNS = [
    "summary_key", "period_end", "entry_no", "company", "customer_no", "document_no",
    "currency_lcy", "posting_date", "currency", "document_date", "due_date",
    "invoice_amount_lcy", "invoice_amount", "balance_lcy", "balance",
    "due_aged_days", "invoice_aged_days", "bucket_by_due", "bucket_by_invoice",
]


def legacy_rows(
    detail: DataFrame, entries: DataFrame, setup: DataFrame, invoices: DataFrame,
    buckets: DataFrame, as_of: _dt.date, start: _dt.date = DEFAULT_START,
) -> DataFrame:
    """Legacy aging rows without the surrogate key (see :func:`legacy_aging`)."""
    _check(detail, entries, setup, invoices, buckets)
    d = _netted_detail(detail, ["company", "entry_no", "customer_no", "currency",
                                "initial_due_date", "posting_date"])
    h = _entry_dates(entries).select("h_company", "h_entry_no", "h_document_no", "h_posting_date",
                                     "h_document_date", "h_is_open", "h_closed_at")
    tasks = tasks_for(detail)
    j = _join_headers(spread(d, tasks, "company", "entry_no"), h, "inner").withColumn("company", company_key("company"))
    # Lowest due date per invoice number: the dimension is reduced first, so
    # the lookup can never add rows.
    si = (invoices.groupBy(company_key("company").alias("si_company"),
                           F.col("invoice_no").alias("si_invoice_no"))
          .agg(F.min(as_date("due_date")).alias("si_due_date")))
    j = j.join(si, (F.col("company") == F.col("si_company")) & (F.col("h_document_no") == F.col("si_invoice_no")),
               "left")
    j = j.withColumn("due_date", F.when(F.col("initial_due_date") == _sentinel(), F.col("si_due_date"))
                     .otherwise(F.col("initial_due_date")))
    # Month ends before today: posted by the month end and not closed before
    # it.  Today (as_of) is one more period that uses the open flag alone;
    # both come from one explode.
    both = expand_month_ends(spread(j, tasks, "company", "entry_no"), F.col("posting_date"), F.col("h_closed_at"),
                             start=start, last_period=as_of, open_ended=F.col("h_closed_at") == _sentinel(),
                             extra=(F.col("h_is_open") == 1, as_of))
    g = setup.select(company_key("company").alias("g_company"),
                                       F.col("lcy_code").alias("g_lcy"))
    grouped = (
        both.groupBy("period_end", "entry_no", "company", "customer_no",
                     F.col("h_document_no").alias("document_no"),
                     F.col("h_posting_date").alias("posting_date"),
                     F.col("h_document_date").alias("document_date"),
                     F.col("currency").alias("raw_currency"), "initial_due_date", "due_date")
        .agg(*_money_sums(_SUMS))
        .where(F.col("balance") != 0)
        .join(g, F.col("company") == F.col("g_company"), "left")
    )
    aged = _age(grouped)
    type1 = buckets.where(F.col("bucket_type") == 1)
    first_band = disjoint_bands(type1, ["company"], "from_days", "to_days", "bucket_id", "min")
    for age, out in (("due_aged_days", "bucket_by_due"), ("invoice_aged_days", "bucket_by_invoice")):
        seg = first_band.select(F.col("company").alias("__b_co"), F.col("seg_lo").alias("__b_lo"),
                                F.col("seg_hi").alias("__b_hi"), F.col("bucket_id").alias(out))
        aged = band_join(aged, seg, F.col("company") == F.col("__b_co"), F.col(age),
                         F.col("__b_lo"), F.col("__b_hi"), "left").drop("__b_co", "__b_lo", "__b_hi")
    return aged.select(
        "period_end", "entry_no", "company", "customer_no", "document_no",
        F.col("g_lcy").alias("currency_lcy"), "posting_date",
        F.when(F.col("raw_currency") == "", F.col("g_lcy")).otherwise(F.col("raw_currency")).alias("currency"),
        "document_date", "due_date", "invoice_amount_lcy", "invoice_amount", "balance_lcy", "balance",
        "due_aged_days", "invoice_aged_days", "bucket_by_due", "bucket_by_invoice",
    )


def legacy_aging(
    detail: DataFrame, entries: DataFrame, setup: DataFrame, invoices: DataFrame,
    buckets: DataFrame, as_of: _dt.date, start: _dt.date = DEFAULT_START,
) -> DataFrame:
    """The legacy month-end aging that newer versions are reconciled against.

    Movements join their header (inner), the company is written with '.',
    and each month end before ``as_of``'s month is aged as in the snapshot.
    ``as_of`` itself is one more period in which an entry counts when its
    open flag is set.  Rows are per header document; a sentinel due date is
    replaced by the lowest due date of the sales invoice with that document
    number.  Bucket ids are the lowest matching type-1 band.
    """
    rows = legacy_rows(detail, entries, setup, invoices, buckets, as_of, start)
    keyed = sequence_key(
        rows,
        order_by=["period_end", "company", "entry_no", "customer_no", "document_no", "posting_date",
                  "document_date", "currency", "due_date", "balance"],
        groups=["period_end", "company"], block_col="entry_no")
    return keyed.select(*LEGACY_COLUMNS)


BY_POSTING_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("currency_lcy", "ingest_date")]


def _resolved_detail(detail: DataFrame, entries: DataFrame, extra_header: list[str], tasks: int) -> DataFrame:
    """Detail movement sums with header fallbacks (detail value, else header value).

    Movements are summed per their own descriptive fields before the join;
    the fallbacks are applied after it, group by group.
    """
    d = _netted_detail(detail, ["company", "entry_no", "entry_type", "customer_no", "document_no",
                                "posting_date", "initial_due_date", "currency"])
    h = _entry_dates(entries).select("h_company", "h_entry_no", "h_customer_no", "h_document_no",
                                     "h_currency", "h_posting_date", "h_due_date", *extra_header)
    j = _join_headers(spread(d, tasks, "company", "entry_no"), h)
    return j.select(
        "company", "entry_no", "entry_type",
        F.coalesce("customer_no", "h_customer_no").alias("customer_no"),
        F.coalesce("document_no", "h_document_no").alias("document_no"),
        F.coalesce("currency", "h_currency").alias("currency"),
        F.coalesce("posting_date", "h_posting_date").alias("posting_date"),
        F.coalesce("initial_due_date", "h_due_date").alias("due_date"),
        "amount", "amount_lcy", "debit", "debit_lcy", *extra_header,
    )


def aging_by_posting(detail: DataFrame, entries: DataFrame, buckets: DataFrame,
                     as_of: _dt.date, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Aging with one row per entry, document and posting date; zero nets kept.

    Rows are keyed first and bucketed afterwards, so an age in two bands
    gives two rows with one ``summary_key``.
    """
    _check(detail, entries, None, None, buckets)
    j = _resolved_detail(detail, entries, ["h_document_date", "h_is_open", "h_closed_at"], tasks_for(detail))
    base = (j.groupBy("company", "customer_no", "document_no", "entry_no", "currency", "posting_date",
                      F.col("h_document_date").alias("document_date"), F.col("h_is_open").alias("is_open"),
                      F.col("h_closed_at").alias("closed_at"), "due_date")
            .agg(*[F.sum(c).alias(c) for c in ("amount", "amount_lcy", "debit", "debit_lcy")]))
    expanded = expand_month_ends(base, F.col("posting_date"), F.col("closed_at"), start=start,
                                 last_period=as_of - _dt.timedelta(days=1),
                                 open_ended=F.col("closed_at") == _sentinel())
    aged = _age(expanded).select(
        "period_end", "entry_no", "company", "customer_no", "document_no", "currency", "posting_date",
        "document_date", "due_date",
        *[F.col(s).cast(MONEY).alias(t) for s, t in _SUMS.items()],
        "due_aged_days", "invoice_aged_days", "is_open", "closed_at")
    keyed = sequence_key(
        aged,
        order_by=["period_end", "company", "entry_no", "customer_no", "document_no", "currency",
                  "posting_date", "document_date", "due_date", "is_open", "closed_at", "balance"],
        groups=["period_end", "company"], block_col="entry_no")
    out = _attach_buckets(keyed, buckets, company_key("company"))
    return out.select(*BY_POSTING_COLUMNS)


UNAPPLIED_COLUMNS = [
    "period_end", "entry_no", "company", "customer_no", "document_no", "currency", "posting_date",
    "document_date", "due_date", "invoice_amount_lcy", "invoice_amount", "balance_lcy", "balance",
    "due_aged_days", "invoice_aged_days",
]


def unapplied_aging(detail: DataFrame, entries: DataFrame, as_of: _dt.date,
                    start: _dt.date = DEFAULT_START) -> DataFrame:
    """Aging of documents that carry no payment movement at all.

    Every movement sharing (company, document, entry) with a payment
    (entry type 2) is dropped, whatever the payment's date.  An entry counts
    at a month end while posted and open by flag, by sentinel, or by a later
    closing date.
    """
    _check(detail, entries)
    payments = (detail.where(F.col("entry_type") == 2)
                .select(F.col("company").alias("p_company"), F.col("document_no").alias("p_document_no"),
                        F.col("entry_no").alias("p_entry_no")).distinct())
    kept = detail.join(payments, (F.col("company") == F.col("p_company"))
                       & (F.col("document_no") == F.col("p_document_no"))
                       & (F.col("entry_no") == F.col("p_entry_no")), "left_anti")
    j = _resolved_detail(kept, entries, ["h_document_date", "h_is_open", "h_closed_at"], tasks_for(detail))
    base = (j.groupBy("company", "customer_no", "document_no", "entry_no", "currency", "posting_date",
                      F.col("h_document_date").alias("document_date"), "due_date",
                      F.col("h_is_open").alias("is_open"), F.col("h_closed_at").alias("closed_at"))
            .agg(*[F.sum(c).alias(c) for c in ("amount", "amount_lcy", "debit", "debit_lcy")]))
    open_ended = (F.col("is_open") == 1) | (F.col("closed_at") == _sentinel())
    expanded = expand_month_ends(base, F.col("posting_date"), F.col("closed_at"), start=start,
                                 last_period=as_of - _dt.timedelta(days=1), open_ended=open_ended)
    aged = _age(expanded).withColumn("company", company_key("company"))
    return aged.select(
        "period_end", "entry_no", "company", "customer_no", "document_no", "currency", "posting_date",
        "document_date", "due_date", *[F.col(s).cast(MONEY).alias(t) for s, t in _SUMS.items()],
        "due_aged_days", "invoice_aged_days")


def running_balance_by_period(detail: DataFrame, entries: DataFrame, as_of: _dt.date,
                              start: _dt.date = DEFAULT_START) -> DataFrame:
    """Running balance of each ledger entry at each month end before it closed.

    Movements are netted per posting date; an entry is in a period when
    posted by its end and closed after it (entries still open, with a sentinel
    or no closing date, never appear).  Within (period, company, entry) the
    balance runs over posting dates, equal dates sharing a value.
    """
    _check(detail, entries)
    d = _netted_detail(detail, ["company", "entry_no", "customer_no", "document_no", "posting_date"])
    h = _entry_dates(entries).select("h_company", "h_entry_no", "h_customer_no", "h_document_no", "h_closed_at")
    j = _join_headers(spread(d, tasks_for(detail), "company", "entry_no"), h)
    base = (j.groupBy("company",
                      F.coalesce("customer_no", "h_customer_no").alias("customer_no"),
                      F.coalesce("document_no", "h_document_no").alias("document_no"),
                      "entry_no", "posting_date", F.col("h_closed_at").alias("closed_at"))
            .agg(F.sum("amount").alias("amount"), F.sum("amount_lcy").alias("amount_lcy")))
    expanded = expand_month_ends(base, F.col("posting_date"), F.col("closed_at"), start=start,
                                 last_period=as_of - _dt.timedelta(days=1), end_inclusive=False)
    w = (Window.partitionBy("period_end", "company", "entry_no").orderBy("posting_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return expanded.select(
        "period_end", "company", "customer_no", "document_no", "entry_no", "posting_date",
        F.col("amount").cast(MONEY).alias("amount"), F.col("amount_lcy").cast(MONEY).alias("amount_lcy"),
        F.sum("amount").over(w).cast(MONEY).alias("running_balance"),
        F.sum("amount_lcy").over(w).cast(MONEY).alias("running_balance_lcy"))


def open_entry_periods(entries: DataFrame, as_of: _dt.date, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Each distinct ledger entry paired with every month end at which it was open.

    Open means posted by the month end and closed on or after it, or never
    closed (sentinel).  NULL dates, and entries closed before they were
    posted, match no month end.
    """
    require(entries, ["company", "entry_no", "posting_date", "closed_at"], "ledger_entry")
    e = entries.select("company", "entry_no", as_date("posting_date").alias("posting_date"),
                       as_date("closed_at").alias("closed_at")).distinct()
    out = expand_month_ends(e, F.col("posting_date"), F.col("closed_at"), start=start,
                            last_period=as_of - _dt.timedelta(days=1),
                            open_ended=F.col("closed_at") == _sentinel())
    return out.select("company", "entry_no", "period_end", "posting_date", "closed_at")


def bucket_assignment(entries: DataFrame, buckets: DataFrame, at: _dt.date, bucket_type: int = 1) -> DataFrame:
    """Aging band of every entry open at ``at``, by days past due.

    Bands of ``bucket_type`` are matched on the entry's company written with
    '.'; every matching band gives a row, none gives one row with NULL band.
    """
    require(entries, ["company", "entry_no", "posting_date", "closed_at", "due_date"], "ledger_entry")
    e = (entries.select("company", "entry_no", as_date("posting_date").alias("posting_date"),
                        as_date("closed_at").alias("closed_at"), as_date("due_date").alias("due_date"))
         .distinct()
         .where((F.col("posting_date") <= F.lit(at))
                & ((F.col("closed_at") >= F.lit(at)) | (F.col("closed_at") == _sentinel())))
         .withColumn("due_aged_days", F.datediff(F.col("due_date"), F.lit(at)).cast("int")))
    b = buckets.where(F.col("bucket_type") == bucket_type).select(
        F.col("company").alias("__b_co"), F.col("from_days").alias("__b_lo"),
        F.col("to_days").alias("__b_hi"), "bucket_id", "short_label")
    out = band_join(e, b, company_key("company") == F.col("__b_co"), F.col("due_aged_days"),
                    F.col("__b_lo"), F.col("__b_hi"), "left")
    return out.select("company", "entry_no", "due_date", "due_aged_days", "bucket_id", "short_label")


def customer_balances(detail: DataFrame, entries: DataFrame, as_of: _dt.date,
                      start: _dt.date = DEFAULT_START) -> DataFrame:
    """What each customer owed at each month end.

    A movement counts at a month end when posted by then and its entry was not
    yet closed (or never closed).  Sums are per month end, company ('.'
    spelling) and the header's customer; ``entries`` counts distinct entries.
    Movements are summed per entry first, so the hot customer's rows are
    pre-aggregated before the final grouping and each entry counts once.
    """
    _check(detail, entries)
    d = _netted_detail(detail, ["company", "entry_no", "posting_date"])
    h = _entry_dates(entries).select("h_company", "h_entry_no", "h_customer_no", "h_closed_at")
    tasks = tasks_for(detail)
    j = _join_headers(spread(d, tasks, "company", "entry_no"), h, "inner").withColumn("company", company_key("company"))
    x = expand_month_ends(spread(j, tasks, "company", "entry_no"), F.col("posting_date"), F.col("h_closed_at"), start=start,
                          last_period=as_of - _dt.timedelta(days=1),
                          open_ended=F.col("h_closed_at") == _sentinel())
    per_entry = (x.groupBy("period_end", "company", "entry_no", "h_customer_no")
                 .agg(F.sum("amount").alias("amount"), F.sum("amount_lcy").alias("amount_lcy")))
    return (per_entry.groupBy("period_end", "company", F.col("h_customer_no").alias("customer_no"))
            .agg(F.sum("amount").cast(MONEY).alias("balance"),
                 F.sum("amount_lcy").cast(MONEY).alias("balance_lcy"),
                 F.count("entry_no").alias("entries")))


def payment_matches(detail: DataFrame, entries: DataFrame) -> DataFrame:
    """Each invoice movement paired with every payment applied to the same entry.

    ``settled`` is the entry's closing date, or the payment's posting date
    when the entry has no header or a sentinel closing date.  Invoices with no
    payment are absent.  Headers are deduplicated first so copies of a header
    cannot multiply pairs.
    """
    _check(detail, entries)
    d = _detail_dates(detail)
    inv = d.where(F.col("entry_type") == 1).select(
        "company", "entry_no", "customer_no", F.col("document_no").alias("invoice_document_no"),
        F.col("posting_date").alias("invoice_posting_date"), F.col("amount").alias("invoice_amount"))
    pay = d.where(F.col("entry_type") == 2).select(
        F.col("company").alias("p_company"), F.col("entry_no").alias("p_entry_no"),
        F.col("document_no").alias("payment_document_no"),
        F.col("posting_date").alias("payment_posting_date"), F.col("amount").alias("payment_amount"))
    pairs = inv.join(pay, (F.col("company") == F.col("p_company")) & (F.col("entry_no") == F.col("p_entry_no")))
    h = entries.select(F.col("company").alias("h_company"), F.col("entry_no").alias("h_entry_no"),
                       as_date("closed_at").alias("h_closed_at"), F.lit(True).alias("h_present")).distinct()
    pairs = pairs.join(h, (F.col("company") == F.col("h_company")) & (F.col("entry_no") == F.col("h_entry_no")),
                       "left")
    settled = F.when(F.col("h_present").isNull() | (F.col("h_closed_at") == _sentinel()),
                     F.col("payment_posting_date")).otherwise(F.col("h_closed_at"))
    return pairs.select("company", "entry_no", "customer_no", "invoice_document_no", "invoice_posting_date",
                        "invoice_amount", "payment_document_no", "payment_posting_date", "payment_amount",
                        settled.alias("settled"))


def customer_running_total(detail: DataFrame, blocks: int | None = None, normalise: bool = True) -> DataFrame:
    """Cumulative balance of each customer's movements in entry order.

    Order within (company, '.'-spelled unless ``normalise`` is false, and
    customer) is entry number, entry type, posting date and detail number,
    row by row.  One customer, or even one entry, may hold a large share of
    the ledger, so the running sum is computed over contiguous blocks of the
    order with per-block offsets (see ``skew_safe_running_sums``).
    """
    require(detail, ["company", "customer_no", "detail_no", "entry_no", "entry_type", "posting_date", "amount",
                     "amount_lcy"], "ledger_detail")
    co = company_key("company") if normalise else F.col("company")
    d = detail.select(co.alias("company"), "customer_no", "detail_no", "entry_no",
                      "entry_type", as_date("posting_date").alias("posting_date"), "amount", "amount_lcy")
    out = skew_safe_running_sums(d, ["company", "customer_no"], ["entry_no", "entry_type", "posting_date", "detail_no"],
                                 {"amount": "running_balance", "amount_lcy": "running_balance_lcy"}, blocks)
    return out.select("company", "customer_no", "detail_no", "entry_no", "entry_type", "posting_date", "amount",
                      F.col("running_balance").cast(MONEY).alias("running_balance"),
                      F.col("running_balance_lcy").cast(MONEY).alias("running_balance_lcy"))


def open_items(snapshot_rows: DataFrame, period_end: _dt.date) -> DataFrame:
    """Open-item list at one month end from aging rows: remaining amount and days overdue."""
    return (snapshot_rows.where(F.col("period_end") == F.lit(period_end))
            .groupBy("company", "customer_no", "entry_no", "document_no", "due_date")
            .agg(F.sum("balance").cast(MONEY).alias("balance"),
                 F.sum("balance_lcy").cast(MONEY).alias("balance_lcy"),
                 F.max(-F.col("due_aged_days")).cast("int").alias("days_overdue")))


# Overdue ranges of the standard aging pivot, in days past due (inclusive).
PIVOT_RANGES = [("d1_30", 1, 30), ("d31_60", 31, 60), ("d61_90", 61, 90)]


def aging_pivot(snapshot_rows: DataFrame) -> DataFrame:
    """Open balance per customer and month end split into fixed overdue ranges."""
    age = F.col("due_aged_days")
    bal = F.col("balance")
    zero = F.lit(0).cast(MONEY)

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, bal)), zero).cast(MONEY)

    aggs = [part(age >= 0).alias("current")]
    for name, lo, hi in PIVOT_RANGES:
        aggs.append(part((age <= -lo) & (age >= -hi)).alias(name))
    aggs += [part(age < -90).alias("over_90"), part(age.isNull()).alias("no_due"),
             F.coalesce(F.sum(bal), zero).cast(MONEY).alias("total")]
    return (snapshot_rows.groupBy("period_end", company_key("company").alias("company"), "customer_no")
            .agg(*aggs))


def latest_entries(entries: DataFrame) -> DataFrame:
    """One current row per (company, entry_no): the latest load wins.

    Ties on ``loaded_at`` go to the latest closing date (NULL lowest), then to
    an open flag of 0.  Written as a max over a struct, so it aggregates
    map-side and a key with many loads never needs one sorted window.
    """
    require(entries, SCHEMAS["ledger_entry"], "ledger_entry")
    rest = [c for c in entries.columns if c not in ("company", "entry_no")]
    rank = F.struct(F.col("loaded_at").alias("__k1"), F.col("closed_at").alias("__k2"),
                    (-F.col("is_open")).alias("__k3"), *[F.col(c) for c in rest])
    best = entries.groupBy("company", "entry_no").agg(F.max(rank).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) if c in rest else F.col(c) for c in entries.columns])


BUCKET_COLUMNS = ["bucket_id", "bucket_type", "company", "short_label", "due_label", "invoice_label",
                  "from_days", "to_days", "due_direction", "invoice_direction"]


def fill_default_buckets(buckets: DataFrame, companies: DataFrame, template: str) -> DataFrame:
    """Complete band configuration: template bands copied to every company without bands.

    ``companies`` has one column, ``company``.  A company with any band row
    (same spelling) gets nothing new.  The template company's band rows are
    gathered into one array by a scalar subquery and each missing company
    explodes its copy, so no join pairs the two sides.  Exact repeats are removed.
    """
    require(buckets, BUCKET_COLUMNS, "aging_bucket")
    configured = buckets.select(F.col("company").alias("__c")).distinct()
    missing = (companies.select("company").distinct()
               .join(configured, F.col("company").eqNullSafe(F.col("__c")), "left_anti"))
    tmpl = buckets.where(F.col("company") == template).drop("company")
    band_cols = [c for c in BUCKET_COLUMNS if c != "company"]
    rows = tmpl.select(F.collect_list(F.struct(*band_cols))).scalar()
    copies = missing.select("company", F.inline(rows))
    return buckets.select(*BUCKET_COLUMNS).unionByName(copies.select(*BUCKET_COLUMNS)).distinct()


def bucket_summary(snapshot_rows: DataFrame, buckets: DataFrame, bucket_type: int = 1) -> DataFrame:
    """Open balance and entry count per month end, company and due-band label."""
    labels = (buckets.where(F.col("bucket_type") == bucket_type)
              .select(company_key("company").alias("__l_co"), F.col("bucket_id").alias("__l_id"),
                      "short_label").distinct())
    r = snapshot_rows.withColumn("__co", company_key("company"))
    j = r.join(labels, (F.col("__co") == F.col("__l_co"))
               & (F.col("bucket_by_due") == F.col("__l_id")), "left")
    return (j.groupBy("period_end", F.col("__co").alias("company"), "short_label")
            .agg(F.countDistinct("entry_no").alias("entries"),
                 F.sum("balance").cast(MONEY).alias("balance"),
                 F.sum("balance_lcy").cast(MONEY).alias("balance_lcy")))


MATCHED_COLUMNS = [
    "summary_key", "period_end", "entry_no", "company", "customer_no", "document_no", "currency",
    "posting_date", "currency_lcy", "document_date", "due_date", "balance_lcy", "balance",
    "invoice_amount_lcy", "invoice_amount", "due_aged_days", "invoice_aged_days", "bucket_by_due",
    "bucket_by_invoice", "ingest_date",
]


def month_diff(a: Column, b: Column) -> Column:
    """Month boundaries crossed from ``a`` to ``b`` (calendar months, not 30-day spans)."""
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def matched_aging(detail: DataFrame, entries: DataFrame, buckets: DataFrame, as_of: _dt.date,
                  start: _dt.date = DEFAULT_START) -> DataFrame:
    """Invoices paired with their payments and aged at every month end until settled.

    Each invoice movement (entry type 1) is paired with the payments
    (entry type 2) of the same company, customer and entry.  A payment
    settles on the entry's closing date, or on its own posting date when the
    entry is still open (sentinel); the latest one counts, as it covers the
    months of all others.  Pairs settled in the month they were posted, and entries on which the customer's running balance (in entry
    and entry-type order, computed in contiguous blocks so one customer never
    sorts in one task) is zero on every movement, are left out.  Each month end
    from posting to settlement keeps the pair with the lowest due age, and is
    joined (inner) to every due band and invoice band of the company.
    """
    _check(detail, entries, None, None, buckets)
    last_period = as_of - _dt.timedelta(days=1)
    h = _entry_dates(entries).select("h_company", "h_entry_no", "h_customer_no", "h_document_no", "h_currency",
                                     "h_posting_date", "h_due_date", "h_document_date", "h_closed_at")
    d = _detail_dates(detail, "detail_no")
    # read three times: for running balances, invoices and payments
    j = materialize(_join_headers(d, h).select(
        "company", "entry_no", "entry_type", "detail_no",
        F.coalesce("customer_no", "h_customer_no").alias("customer_no"),
        F.coalesce("document_no", "h_document_no").alias("document_no"),
        F.coalesce("currency", "h_currency").alias("currency"),
        F.coalesce("posting_date", "h_posting_date").alias("posting_date"),
        F.col("h_document_date").alias("document_date"),
        F.coalesce("initial_due_date", "h_due_date").alias("due_date"),
        F.col("h_closed_at").alias("closed_at"), "amount", "amount_lcy", "debit", "debit_lcy"))
    # Entries whose customer running balance is non-zero on at least one movement.
    running = customer_running_total(j, normalise=False)
    live = (running.where(F.col("running_balance") != 0)
            .select(F.col("company").alias("__lc"), F.col("customer_no").alias("__lu"),
                    F.col("entry_no").alias("__le")).distinct())
    inv = j.where(F.col("entry_type") == 1)
    settled = F.when(F.col("closed_at") == _sentinel(), F.col("posting_date")).otherwise(F.col("closed_at"))
    pay = (j.where(F.col("entry_type") == 2)
           .groupBy(F.col("company").alias("__pc"), F.col("customer_no").alias("__pu"), F.col("entry_no").alias("__pe"))
           .agg(F.max(settled).alias("settled")))
    pairs = inv.join(pay, (F.col("company") == F.col("__pc")) & (F.col("customer_no") == F.col("__pu"))
                     & (F.col("entry_no") == F.col("__pe")))
    pairs = pairs.join(live, (F.col("company") == F.col("__lc")) & (F.col("customer_no") == F.col("__lu"))
                       & (F.col("entry_no") == F.col("__le")), "left_semi")
    pairs = pairs.where(month_diff(F.col("posting_date"), F.col("settled")) != 0)
    x = expand_month_ends(pairs, F.col("posting_date"), F.col("settled"), start=start, last_period=last_period)
    x = _age(x).withColumn("company", company_key("company"))
    w = Window.partitionBy("company", "customer_no", "entry_no", "document_no", "period_end").orderBy(
        F.col("due_aged_days").asc_nulls_last(), F.col("amount"), F.col("detail_no"))
    first = x.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    due = _bands(buckets, "__due")
    inv_b = _bands(buckets, "__inv")
    b = band_join(first, due, F.col("company") == F.col("__due_co"), F.col("due_aged_days"),
                  F.col("__due_lo"), F.col("__due_hi"), "inner")
    b = band_join(b, inv_b, F.col("company") == F.col("__inv_co"), F.col("invoice_aged_days"),
                  F.col("__inv_lo"), F.col("__inv_hi"), "inner")
    rows = b.select(
        "period_end", "entry_no", "company", "customer_no", "document_no", "currency", "posting_date",
        F.col("currency").alias("currency_lcy"), "document_date", "due_date",
        F.col("amount_lcy").cast(MONEY).alias("balance_lcy"), F.col("amount").cast(MONEY).alias("balance"),
        F.col("debit_lcy").cast(MONEY).alias("invoice_amount_lcy"), F.col("debit").cast(MONEY).alias("invoice_amount"),
        "due_aged_days", "invoice_aged_days", F.col("__due_id").alias("bucket_by_due"),
        F.col("__inv_id").alias("bucket_by_invoice"), F.lit(as_of).alias("ingest_date"))
    keyed = sequence_key(rows, ["period_end", "company", "entry_no", "customer_no", "document_no", "due_aged_days",
                                "bucket_by_due", "bucket_by_invoice", "balance"],
                         groups=["period_end", "company"], block_col="entry_no")
    return keyed.select(*MATCHED_COLUMNS)


def days_sales_outstanding(detail: DataFrame, entries: DataFrame, invoices: DataFrame, as_of: _dt.date,
                           window_days: int = 90, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Days sales outstanding per customer and month end.

    ``dso = balance / sales * window_days`` (NULL without sales), where ``balance`` is what the
    customer owed at the month end (:func:`customer_balances`) and ``sales``
    the customer's posted sales invoice amounts in the ``window_days`` days
    up to it.  The trailing window is an interval expansion too: an invoice
    counts at every month end from its posting date to ``window_days - 1``
    days later.
    """
    bal = customer_balances(detail, entries, as_of, start)
    si = invoices.select(company_key("company").alias("company"), "customer_no",
                         as_date("posting_date").alias("posting_date"), "amount")
    x = expand_month_ends(si, F.col("posting_date"), F.date_add(F.col("posting_date"), window_days - 1),
                          start=start, last_period=as_of - _dt.timedelta(days=1))
    sales = x.groupBy("period_end", "company", "customer_no").agg(F.sum("amount").cast(MONEY).alias("sales"))
    j = bal.join(sales, ["period_end", "company", "customer_no"], "full")
    return j.select("period_end", "company", "customer_no", "balance",
                    F.coalesce(F.col("sales"), F.lit(0).cast(MONEY)).alias("sales"),
                    F.when(F.col("sales") != 0, F.col("balance").cast("double") / F.col("sales").cast("double")
                           * F.lit(float(window_days))).alias("dso"))


def overdue_trend(snapshot_rows: DataFrame, last_period: _dt.date) -> DataFrame:
    """Each customer's overdue balance per month end and its change from the previous month end.

    Overdue means a negative due age.  A customer without open entries at a
    month end owes nothing then, so the month after a customer's last open
    entry is listed too, with zero balances.  Every month's balance is also
    carried to the next one (``last_period`` at the latest), where one sum
    brings both together.
    """
    zero = F.lit(0).cast(MONEY)
    o = (snapshot_rows.groupBy("period_end", company_key("company").alias("company"), "customer_no")
         .agg(F.coalesce(F.sum(F.when(F.col("due_aged_days") < 0, F.col("balance"))), zero).cast(MONEY)
              .alias("overdue"),
              F.sum("balance").cast(MONEY).alias("balance")))
    following = F.when(F.col("period_end") < F.lit(last_period),
                       F.least(F.last_day(F.add_months("period_end", 1)), F.lit(last_period)))
    months = o.select("company", "customer_no", F.inline(F.array(
        F.struct("period_end", "balance", "overdue", zero.alias("previous_overdue")),
        F.struct(following.alias("period_end"), zero.alias("balance"), zero.alias("overdue"),
                 F.col("overdue").alias("previous_overdue")))))
    t = (months.where(F.col("period_end").isNotNull()).groupBy("period_end", "company", "customer_no")
         .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("balance", "overdue", "previous_overdue")]))
    return t.withColumn("change", (F.col("overdue") - F.col("previous_overdue")).cast(MONEY))
