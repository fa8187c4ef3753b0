"""General-ledger account and planning-hierarchy jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.common import CLOSED_MONTH, tables
from ledgerspark.plans import accounts as ac


def hierarchy_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parent/child pairs of the planning hierarchy."""
    (tree,) = tables(spark, root, "account_tree")
    return ac.hierarchy_edges(tree)


def unmapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with activity missing from the hierarchy."""
    archive, tree = tables(spark, root, "gl_account_archive", "account_tree")
    return ac.unmapped_accounts(archive, ac.hierarchy_edges(tree))


def balance_sheet_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of balance-sheet posting accounts."""
    (archive,) = tables(spark, root, "gl_account_archive")
    return ac.statement_accounts(archive, "Balance Sheet")


def income_statement_accounts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A repeatable sample of income-statement posting-account rows."""
    (archive,) = tables(spark, root, "gl_account_archive")
    return ac.sample_rows(ac.statement_accounts(archive, "Income Statement"), n, "archive_id")


def account_balance_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest archived balance per company, account and month end."""
    (archive,) = tables(spark, root, "gl_account_archive")
    return ac.latest_balances(archive)


def account_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """When and by how much each account's month-end balances were restated."""
    (archive,) = tables(spark, root, "gl_account_archive")
    return ac.balance_history(archive)


def unmapped_accounts_alert(spark: SparkSession, root: str, period_end: _dt.date = CLOSED_MONTH) -> DataFrame:
    """Accounts active in the closed month that the hierarchy lacks, since when, and with what amounts."""
    archive, tree = tables(spark, root, "gl_account_archive", "account_tree")
    return ac.unmapped_alert(archive, ac.hierarchy_edges(tree), period_end)


def hierarchy_issues(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchy rows with level gaps or missing separators."""
    (tree,) = tables(spark, root, "account_tree")
    return ac.hierarchy_issues(tree)


def account_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every hierarchy code with its distance."""
    (tree,) = tables(spark, root, "account_tree")
    return ac.ancestors(ac.hierarchy_edges(tree))


def account_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Latest balances rolled up the hierarchy per company and month end."""
    archive, tree = tables(spark, root, "gl_account_archive", "account_tree")
    edges = ac.hierarchy_edges(tree)
    return ac.rollup(ac.latest_balances(archive), edges, ac.ancestors(edges))


def income_statement(spark: SparkSession, root: str, last_month: _dt.date = CLOSED_MONTH) -> DataFrame:
    """Monthly income statement per company along the hierarchy, with the year before."""
    archive, tree = tables(spark, root, "gl_account_archive", "account_tree")
    edges = ac.hierarchy_edges(tree)
    return ac.income_statement(ac.latest_balances(archive), edges, ac.ancestors(edges), last_month)
