"""Matched aging, overdue trend, days sales outstanding and late-payment risk on ledgers with answers worked out by hand."""

import datetime as dt

import pytest
from test_receivables import S, _detail, _entry, _frame, _inputs, dt_money, ts

from ledgerspark.plans import receivables as rc
from ledgerspark.plans import risk

D = dt.date
ANY_AGE = [dict(bucket_id=1, bucket_type=1, company="11.01-X", short_label="all", from_days=-99999, to_days=99999)]


def _moves(*rows):
    """Ledger movements of ``(detail_no, entry_no, entry_type, posting_date, amount)``."""
    return [_detail(detail_no=n, entry_no=e, entry_type=t, posting_date=p, amount=dt_money(a), amount_lcy=dt_money(a))
            for n, e, t, p, a in rows]


def _matched(spark, moves, entry_nos):
    entries = [_entry(entry_no=e, is_open=1, closed_at=S) for e in entry_nos]
    detail, headers, _, _, buckets = _inputs(spark, moves, entries, ANY_AGE)
    found = rc.matched_aging(detail, headers, buckets, as_of=D(2001, 6, 15), start=D(2001, 1, 1)).collect()
    return sorted((r.entry_no, r.period_end, float(r.balance)) for r in found)


def test_matched_invoice_ages_until_its_last_payment_and_an_unpaid_one_is_left_out(spark):
    moves = _moves((1, 1, 1, ts(2001, 1, 10), 100), (2, 1, 2, ts(2001, 2, 5), -40), (3, 1, 2, ts(2001, 3, 3), -30),
                   (4, 2, 1, ts(2001, 1, 10), 70))
    assert _matched(spark, moves, [1, 2]) == [(1, D(2001, 1, 31), 100.0), (1, D(2001, 2, 28), 100.0)]


@pytest.mark.parametrize(("zero", "credit", "kept"), [(2, 3, True), (3, 2, False)])
def test_matched_balance_runs_in_movement_order(spark, zero, credit, kept):
    # the customer owes 10 from entry 1; entry 2 counts only if its zero movement comes before its credit
    moves = _moves((1, 1, 1, ts(2001, 1, 10), 10), (zero, 2, 1, ts(2001, 1, 10), 0), (credit, 2, 1, ts(2001, 1, 10), -10),
                   (4, 2, 2, ts(2001, 2, 5), 0))
    assert _matched(spark, moves, [1, 2]) == ([(2, D(2001, 1, 31), -10.0)] if kept else [])


def test_trend_lists_months_without_debt(spark):
    rows = [(D(2001, 1, 31), "X", "C1", -5, 50), (D(2001, 1, 31), "X", "C1", 5, 7), (D(2001, 3, 31), "X", "C1", -1, 30)]
    snapshot = spark.createDataFrame(rows, "period_end date, company string, customer_no string, due_aged_days int, balance int")
    found = sorted((r.period_end, r.balance, r.overdue, r.previous_overdue, r.change)
                   for r in rc.overdue_trend(snapshot, D(2001, 4, 10)).collect())
    assert found == [(D(2001, 1, 31), 57, 50, 0, 50), (D(2001, 2, 28), 0, 0, 50, -50),
                     (D(2001, 3, 31), 30, 30, 0, 30), (D(2001, 4, 10), 0, 0, 30, -30)]


def test_debtor_without_sales_has_no_days_outstanding(spark):
    detail, entries, *_ = _inputs(spark, _moves((1, 1, 1, ts(2001, 1, 10), 90)), [_entry(is_open=1, closed_at=S)])
    sales = _frame(spark, "sales_invoice", [dict(invoice_no="1", company="11_01-X", customer_no="C1", amount=dt_money(30),
                                                 posting_date=ts(2001, 2, 20), due_date=None, currency="EUR")])
    found = rc.days_sales_outstanding(detail, entries, sales, D(2001, 3, 15), start=D(2001, 1, 1)).collect()
    assert {r.period_end: r.dso for r in found} == {D(2001, 1, 31): None, D(2001, 2, 28): 270.0, D(2001, 3, 14): 270.0}


def test_overdue_items_are_certain_to_be_late_and_credits_are_not_scored(spark):
    open_ = dict(is_open=1, closed_at=S)
    moves = _moves(*[(n, n, 1, ts(2001, 1, 10), a) for n, a in ((1, 10), (2, 10), (3, -10), (4, 10), (5, -10))])
    entries = [_entry(entry_no=1, due_date=ts(2001, 2, 1), **open_), _entry(entry_no=2, due_date=ts(2001, 9, 1), **open_),
               _entry(entry_no=3, due_date=ts(2001, 9, 1), positive=0, **open_),
               _entry(entry_no=4, due_date=ts(2001, 2, 1), closed_at=ts(2001, 1, 20)),
               _entry(entry_no=5, due_date=ts(2001, 1, 15), closed_at=ts(2001, 1, 20), positive=0)]
    found = risk.late_payment_scores(_frame(spark, "ledger_detail", moves), _frame(spark, "ledger_entry", entries), D(2001, 6, 1))
    scores = {r.entry_no: (r.history_entries, r.history_late, r.score) for r in found.collect()}
    # one entry was paid, in time: the company's rate is (0 + 1) / (1 + 2)
    assert scores == {1: (1, 0, 1.0), 2: (1, 0, pytest.approx((10 / 3) / 11))}
