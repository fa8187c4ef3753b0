"""Approximate jobs within their stated error of the exact answers; risk scores against a brute force."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ledgerspark.functions.columns import company_key
from ledgerspark.jobs import accounts, approximate, receivables
from ledgerspark.plans import risk


def test_customers_per_month_within_five_percent(spark, sf001):
    got = {(r.company, r.posting_month): r.customers
           for r in approximate.approx_customers_per_month(spark, sf001).collect()}
    d = spark.read.parquet(f"{sf001}/ledger_detail.parquet")
    exact = {(r.company, r.m): r.n for r in d.groupBy(company_key("company").alias("company"),
                                                      F.last_day(F.to_date("posting_date")).alias("m"))
             .agg(F.countDistinct("customer_no").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_heavy_customers(spark, sf001):
    d = spark.read.parquet(f"{sf001}/ledger_detail.parquet")
    total = d.count()
    counts = {r.customer_no: r["count"] for r in d.groupBy("customer_no").count().collect() if r.customer_no}
    got = {r.customer_no: r.rows for r in approximate.approx_heavy_customers(spark, sf001).collect()}
    for c, n in counts.items():
        if n / total >= 0.02:
            assert got.get(c) == n
    for c in got:
        assert counts[c] / total >= 0.01 and got[c] == counts[c]


def test_reading_quantiles_rank_error(spark, sf001):
    got = approximate.approx_reading_quantiles(spark, sf001).collect()
    r = spark.read.parquet(f"{sf001}/equipment_reading.parquet").toPandas()
    r["g"] = r["equipment_group"].str.strip()
    for row in got:
        vals = sorted(float(v) for v in r[(r.site_name == row.site_name) & (r.g == row.equipment_group)]
                      ["unit_value"].dropna())
        assert row["values"] == len(vals)
        if not vals:
            assert row.p50 is None
            continue
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_income_statement_sample_is_ten_distinct_matches(spark, sf001):
    rows = accounts.income_statement_accounts(spark, sf001).collect()
    assert len(rows) == 10 and len({r.archive_id for r in rows}) == 10
    assert all(r.statement == "Income Statement" and r.account_type == "Posting" for r in rows)
    again = [r.archive_id for r in accounts.income_statement_accounts(spark, sf001).collect()]
    assert sorted(again) == sorted(r.archive_id for r in rows)


def test_late_payment_scores_match_pandas(spark, sf001):
    as_of = dt.date(2024, 6, 30)
    got = {(r.company, r.entry_no): (r.history_entries, r.history_late, round(r.score, 9))
           for r in risk.late_payment_scores(spark.read.parquet(f"{sf001}/ledger_detail.parquet"),
                                             spark.read.parquet(f"{sf001}/ledger_entry.parquet"), as_of).collect()}
    e = spark.read.parquet(f"{sf001}/ledger_entry.parquet").toPandas().drop_duplicates()
    d = spark.read.parquet(f"{sf001}/ledger_detail.parquet").toPandas()
    for c in ("posting_date", "due_date", "closed_at"):
        e[c] = pd.to_datetime(e[c]).dt.date
    e["co"] = e["company"].str.replace("_", ".")
    s = dt.date(1753, 1, 1)
    closed = e[(e.positive == 1) & (e.is_open == 0) & e.closed_at.notna() & (e.closed_at != s) & (e.closed_at < as_of) & e.due_date.notna()]
    hist = closed.assign(late=closed.closed_at > closed.due_date).groupby(["co", "customer_no"]).agg(
        n=("late", "size"), late=("late", "sum"))
    comp = hist.groupby(level=0).sum()
    comp_rate = (comp["late"] + 1) / (comp["n"] + 2)
    d["pd"] = pd.to_datetime(d["posting_date"]).dt.date
    bal = d[d.pd <= as_of].groupby(["company", "entry_no"])["amount"].sum()
    want = {}
    for _, r in e[(e.posting_date <= as_of) & ((e.closed_at == s) | (e.closed_at >= as_of))].iterrows():
        b = bal.get((r.company, r.entry_no))
        if b is None or b <= 0:
            continue
        n, late = (hist.loc[(r.co, r.customer_no)] if (r.co, r.customer_no) in hist.index else (0, 0))
        prior = comp_rate.get(r.co, 0.5)
        want[(r.co, r.entry_no)] = (int(n), int(late), 1.0 if pd.notna(r.due_date) and r.due_date < as_of else round((late + 10 * prior) / (n + 10), 9))
    assert got == want
