"""Late-payment risk of open receivables, learned from closed entries.

The model is an empirical-Bayes rate: each customer's share of entries paid
after their due date, shrunk toward the company's share in proportion to how
little history the customer has.  It is two grouped aggregates and two joins,
so it trains and scores over the whole ledger in one pass each, and only
entries closed before the scoring date are used to learn (no look-ahead).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import SENTINEL_DATE, as_date, company_key

MONEY = "decimal(18,2)"
# Pseudo-entries of company history mixed into every customer's rate.
PRIOR_WEIGHT = 10.0


def _entries(entries: DataFrame) -> DataFrame:
    return entries.select(
        company_key("company").alias("company"), F.col("company").alias("raw_company"), "entry_no", "customer_no",
        "document_no", as_date("posting_date").alias("posting_date"), as_date("due_date").alias("due_date"),
        as_date("closed_at").alias("closed_at"), "is_open").distinct()


def payment_history(entries: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per company and customer: receivables settled before ``as_of`` and how many of them late."""
    e = _entries(entries.where(F.col("positive") == 1))
    closed = e.where((F.col("is_open") == 0) & F.col("closed_at").isNotNull()
                     & (F.col("closed_at") != F.lit(SENTINEL_DATE)) & (F.col("closed_at") < F.lit(as_of))
                     & F.col("due_date").isNotNull())
    return (closed.groupBy("company", "customer_no")
            .agg(F.count(F.lit(1)).alias("history_entries"),
                 F.count_if(F.col("closed_at") > F.col("due_date")).alias("history_late")))


def late_payment_scores(detail: DataFrame, entries: DataFrame, as_of: _dt.date,
                        prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Open receivables at ``as_of`` with the chance of being paid after their due date.

    Open means posted by ``as_of`` and not closed before it.  The balance is
    the sum of the entry's movements posted by ``as_of``; settled entries and
    credits (zero or negative balance) are left out.  An entry past its due
    date is late for certain and scores 1.
    """
    hist = payment_history(entries, as_of)
    company = (hist.groupBy("company")
               .agg(((F.sum("history_late") + 1) / (F.sum("history_entries") + 2)).alias("company_rate")))
    e = _entries(entries).where(
        (F.col("posting_date") <= F.lit(as_of))
        & ((F.col("closed_at") == F.lit(SENTINEL_DATE)) | (F.col("closed_at") >= F.lit(as_of))))
    moves = (detail.where(as_date("posting_date") <= F.lit(as_of))
             .groupBy(F.col("company").alias("__c"), F.col("entry_no").alias("__e"))
             .agg(F.sum("amount").alias("balance")))
    open_items = (e.join(moves, (F.col("raw_company") == F.col("__c")) & (F.col("entry_no") == F.col("__e")))
                  .where(F.col("balance") > 0))
    scored = (open_items.join(hist, ["company", "customer_no"], "left")
              .join(company, "company", "left"))
    n = F.coalesce(F.col("history_entries"), F.lit(0))
    late = F.coalesce(F.col("history_late"), F.lit(0))
    prior = F.coalesce(F.col("company_rate"), F.lit(0.5))
    return scored.select(
        "company", "customer_no", "entry_no", "document_no", "due_date",
        F.col("balance").cast(MONEY).alias("balance"),
        F.datediff(F.lit(as_of), F.col("due_date")).alias("days_overdue"),
        n.cast("bigint").alias("history_entries"), late.cast("bigint").alias("history_late"),
        F.when(n > 0, late / n).alias("late_rate"),
        F.when(F.col("due_date") < F.lit(as_of), F.lit(1.0))
        .otherwise((late + F.lit(prior_weight) * prior) / (n + F.lit(prior_weight))).alias("score"))
