"""Steps that expand ledger rows get tasks by their number of rows, with the same results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgers import entry, movement, table
from ledgerspark.operators import partitions
from ledgerspark.plans import receivables as rc

AS_OF = dt.date(2026, 3, 15)
ENTRIES = 400


@pytest.fixture()
def ledger(spark):
    """Made-up entries, all still open."""
    posted = [f"2025-{n % 12 + 1:02d}-05" for n in range(ENTRIES)]
    return [table(spark, "ledger_detail", [movement(n, n, p, "5") | {"amount": Decimal(5)} for n, p in enumerate(posted)]),
            table(spark, "ledger_entry", [entry(n, p, "2026-01-31") for n, p in enumerate(posted)]),
            *[table(spark, name, []) for name in ("company_setup", "sales_invoice", "aging_bucket")]]


def month_end_aging(ledger):
    return rc.aging_rows(*ledger, as_of=AS_OF)


def legacy_aging(ledger):
    return rc.legacy_rows(*ledger, as_of=AS_OF)


def balances_by_customer(ledger):
    return rc.customer_balances(*ledger[:2], as_of=AS_OF)


@pytest.mark.parametrize("expand", [month_end_aging, legacy_aging])
def test_expanded_rows_spread_over_more_tasks_as_the_ledger_grows(spark, ledger, monkeypatch, expand):
    few = expand(ledger)
    expected = sorted(few.collect(), key=str)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    many = expand(ledger)
    assert sorted(many.collect(), key=str) == expected and expected
    used = many.groupBy(F.spark_partition_id()).count()
    assert used.count() > spark.sparkContext.defaultParallelism >= few.groupBy(F.spark_partition_id()).count().count()


def test_customer_balances_count_an_entry_once_however_its_company_is_written(spark, ledger, monkeypatch):
    detail, entries = ledger[:2]
    # the same made-up entries again, in the company's other spelling
    both = [df.unionByName(df.withColumn("company", F.lit("1.A"))) for df in (detail, entries)]
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    once, twice = ({r["period_end"]: r for r in balances_by_customer(pair).collect()} for pair in ((detail, entries), both))
    assert once.keys() == twice.keys() and len(once) > 12
    assert all(twice[p]["entries"] == once[p]["entries"] and twice[p]["balance"] == 2 * once[p]["balance"] for p in once)
