"""Aging jobs on hand-built ledgers with hand-computed answers, and plan shape checks."""

import datetime as dt

from ledgerspark.jobs import receivables as jr
from ledgerspark.jobs.common import aging_inputs
from ledgerspark.plans import receivables as rc
from ledgerspark.sources.tables import SCHEMAS

D = dt.date
S = dt.datetime(1753, 1, 1)


def ts(y, m, d):
    return dt.datetime(y, m, d)


def _frame(spark, name, rows):
    cols = SCHEMAS[name]
    schema = ", ".join(f"{c} {t}" for c, t in cols.items())
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schema)


def _detail(**kw):
    base = dict(detail_no=1, company="11_01-X", entry_no=1, entry_type=1, customer_no="C1", document_no="INV1",
                posting_date=ts(2001, 1, 10), initial_due_date=ts(2001, 2, 9), currency="EUR",
                source_code="SALES", loaded_at=ts(2001, 1, 10))
    base.update(kw)
    for k in ("amount", "amount_lcy", "debit", "debit_lcy", "credit"):
        base.setdefault(k, dt_money(0))
    return base


def dt_money(x):
    from decimal import Decimal
    return Decimal(str(x)).quantize(Decimal("0.01"))


def _entry(**kw):
    base = dict(entry_no=1, company="11_01-X", customer_no="C1", document_no="INV1", posting_date=ts(2001, 1, 10),
                document_date=ts(2001, 1, 10), due_date=ts(2001, 2, 9), currency="EUR", is_open=0,
                closed_at=ts(2001, 3, 3), closed_by_amount=dt_money(-60), closed_by_amount_lcy=dt_money(-60),
                positive=1, loaded_at=ts(2001, 3, 3))
    base.update(kw)
    return base


def _inputs(spark, details, entries, buckets=None):
    setup = spark.createDataFrame([("11_01-X", "X Co", "USD")], "company string, name string, lcy_code string")
    invoices = _frame(spark, "sales_invoice", [])
    bucket_rows = buckets if buckets is not None else [
        dict(bucket_id=1, bucket_type=1, company="11.01-X", short_label="Current", from_days=0, to_days=99999),
        dict(bucket_id=2, bucket_type=1, company="11.01-X", short_label="1-30", from_days=-30, to_days=-1),
    ]
    for b in bucket_rows:
        b.setdefault("due_label", "d")
        b.setdefault("invoice_label", "i")
        b.setdefault("due_direction", "x")
        b.setdefault("invoice_direction", "y")
    return (_frame(spark, "ledger_detail", details), _frame(spark, "ledger_entry", entries), setup, invoices,
            _frame(spark, "aging_bucket", bucket_rows))


def test_invoice_paid_in_two_parts(spark):
    m = dt_money
    details = [
        _detail(detail_no=1, amount=m(100), amount_lcy=m(100), debit=m(100), debit_lcy=m(100)),
        _detail(detail_no=2, entry_type=2, posting_date=ts(2001, 2, 5), amount=m(-40), amount_lcy=m(-40),
                credit=m(40)),
        _detail(detail_no=3, entry_type=2, posting_date=ts(2001, 3, 3), amount=m(-60), amount_lcy=m(-60),
                credit=m(60)),
    ]
    snap = rc.aging_snapshot(*_inputs(spark, details, [_entry()]), as_of=D(2001, 4, 15), start=D(2001, 1, 1))
    rows = sorted((r.period_end, r.balance, r.due_aged_days, r.summary_key) for r in snap.collect())
    assert rows == [(D(2001, 1, 31), m(100), 9, 1), (D(2001, 2, 28), m(60), -19, 2)]


def test_sentinel_open_null_closed_and_orphan(spark):
    m = dt_money
    details = [
        _detail(entry_no=1, amount=m(10), amount_lcy=m(10)),
        _detail(entry_no=2, document_no="INV2", amount=m(20), amount_lcy=m(20)),
        _detail(entry_no=3, document_no="INV3", amount=m(30), amount_lcy=m(30)),
    ]
    entries = [_entry(entry_no=1, is_open=1, closed_at=S), _entry(entry_no=2, closed_at=None)]
    snap = rc.aging_snapshot(*_inputs(spark, details, entries), as_of=D(2001, 3, 2), start=D(2001, 1, 1))
    got = sorted((r.entry_no, r.period_end) for r in snap.collect())
    # Entry 1 never closes; entry 2's NULL closing date and entry 3's missing header match no period.
    assert got == [(1, D(2001, 1, 31)), (1, D(2001, 2, 28)), (1, D(2001, 3, 1))]


def test_zero_net_dropped_and_lcy_only_adjustment(spark):
    m = dt_money
    details = [
        _detail(detail_no=1, amount=m(50), amount_lcy=m(50)),
        _detail(detail_no=2, amount=m(-50), amount_lcy=m(-50)),
        _detail(detail_no=3, entry_type=3, posting_date=ts(2001, 1, 20), amount=m(0), amount_lcy=m(5)),
    ]
    snap = rc.aging_snapshot(*_inputs(spark, details, [_entry(is_open=1, closed_at=S)]), as_of=D(2001, 2, 10),
                             start=D(2001, 1, 1))
    assert snap.count() == 0


def test_overlapping_bands_add_rows(spark):
    m = dt_money
    buckets = [dict(bucket_id=1, bucket_type=1, company="11.01-X", short_label="a", from_days=0, to_days=99),
               dict(bucket_id=7, bucket_type=2, company="11_01-X", short_label="b", from_days=5, to_days=50)]
    details = [_detail(amount=m(10), amount_lcy=m(10))]
    snap = rc.aging_snapshot(*_inputs(spark, details, [_entry(is_open=1, closed_at=S)], buckets),
                             as_of=D(2001, 2, 1), start=D(2001, 1, 1))
    got = sorted((r.bucket_by_due, r.bucket_by_invoice) for r in snap.collect())
    # Due age 9 falls in both bands (both spellings match); invoice age -21 in none.
    assert got == [(1, None), (7, None)]


def test_legacy_today_uses_open_flag(spark):
    m = dt_money
    details = [_detail(amount=m(10), amount_lcy=m(10), posting_date=ts(2001, 2, 20))]
    entries = [_entry(is_open=1, closed_at=ts(2001, 1, 1), posting_date=ts(2001, 2, 20))]
    legacy = rc.legacy_aging(*_inputs(spark, details, entries), as_of=D(2001, 3, 10), start=D(2001, 1, 1))
    got = sorted((r.period_end, r.currency_lcy) for r in legacy.collect())
    assert got == [(D(2001, 3, 10), "USD")]


def test_snapshot_plan_has_no_nested_loop_or_cartesian(spark, sf0001):
    plan = rc.aging_rows(*aging_inputs(spark, sf0001), as_of=D(2026, 10, 15))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_keys_dense_and_ordered(spark, sf0001):
    snap = jr.ar_aging_snapshot(spark, sf0001).select("summary_key", "period_end", "company", "entry_no").collect()
    keys = sorted(r.summary_key for r in snap)
    assert keys == list(range(1, len(snap) + 1))
    ordered = sorted(snap, key=lambda r: r.summary_key)
    assert [(r.period_end, r.company, r.entry_no) for r in ordered] == sorted(
        (r.period_end, r.company, r.entry_no) for r in snap)


def test_running_total_blocks_match_single_window(spark, sf001):
    from collections import Counter

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    detail = spark.read.parquet(f"{sf001}/ledger_detail.parquet")
    w = (Window.partitionBy(F.replace("company", F.lit("_"), F.lit(".")), "customer_no")
         .orderBy(*[F.col(c).asc_nulls_last() for c in ("entry_no", "entry_type", "posting_date", "detail_no")])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    plain = Counter((r.detail_no, r.rb) for r in detail.select(
        "detail_no", F.sum("amount").over(w).cast("decimal(18,2)").alias("rb")).collect())
    for blocks in (1, 7, 64):
        got = Counter((r.detail_no, r.running_balance)
                      for r in rc.customer_running_total(detail, blocks=blocks).collect())
        assert got == plain
