"""General-ledger accounts and the planning hierarchy.

The hierarchy arrives as one row per leaf path with seven level columns,
each ``"<code> - <name>"``.  It is turned into parent/child edges once and
then walked with joins, never with a graph library or a driver loop over rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import as_date, code_before
from ledgerspark.operators.materialize import materialize
from ledgerspark.sources.tables import SCHEMAS, require

LEVELS = [f"level_{i}" for i in range(7)]
MONEY = "decimal(18,2)"


def hierarchy_edges(tree: DataFrame, levels: list[str] = LEVELS, sep: str = " - ") -> DataFrame:
    """Distinct parent/child pairs of adjacent levels, with their codes.

    A pair is kept whenever the child is set, even if the parent is NULL.
    All level pairs come from one scan (an inline of an array of structs).
    """
    require(tree, levels, "account_tree")
    pairs = F.array(*[F.struct(F.col(a).alias("parent_name"), F.col(b).alias("child_name"))
                      for a, b in zip(levels, levels[1:])])
    edges = tree.select(F.inline(pairs)).where(F.col("child_name").isNotNull()).distinct()
    return edges.select("parent_name", "child_name",
                        code_before("parent_name", sep).alias("parent_code"),
                        code_before("child_name", sep).alias("child_code"))


def unmapped_accounts(archive: DataFrame, edges: DataFrame) -> DataFrame:
    """Accounts with activity that are no child code in the hierarchy, per company and month end."""
    require(archive, ["company", "account", "period_end"], "gl_account_archive")
    mapped = edges.select(F.col("child_code").alias("__code")).where(F.col("__code").isNotNull()).distinct()
    activity = archive.select("company", "account", "period_end").distinct()
    out = activity.join(mapped, F.col("account") == F.col("__code"), "left_anti")
    return out.select("company", "account", F.last_day("period_end").alias("period_end")).distinct()


def statement_accounts(archive: DataFrame, statement: str, account_type: str = "Posting") -> DataFrame:
    """Archive rows of one financial statement's posting accounts (exact text match)."""
    require(archive, SCHEMAS["gl_account_archive"], "gl_account_archive")
    return archive.where((F.col("statement") == statement) & (F.col("account_type") == account_type))


def sample_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a repeatable sample (per-partition top-n, then merged)."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def latest_balances(archive: DataFrame, account_type: str = "Posting") -> DataFrame:
    """Balance per company, account and month end from the archive's latest row.

    Latest means the highest archive date, then the highest archive id.  A max
    over a struct aggregates map-side, so a key archived every day never
    needs a sorted window.
    """
    require(archive, SCHEMAS["gl_account_archive"], "gl_account_archive")
    rank = F.struct("archive_date", "archive_id", "statement", "net_change", "balance")
    best = (archive.where(F.col("account_type") == account_type)
            .groupBy("company", "account", "period_end").agg(F.max(rank).alias("__b")))
    return best.select("company", "account", "period_end", F.col("__b.statement").alias("statement"),
                       F.col("__b.archive_date").alias("archive_date"),
                       F.col("__b.net_change").alias("net_change"), F.col("__b.balance").alias("balance"))


def balance_history(archive: DataFrame, account_type: str = "Posting") -> DataFrame:
    """The versions that each account's month-end balance went through in the daily archive.

    Of a day's rows only the last one counts (latest archive date, then highest
    id).  A version begins with the first day and wherever ``net_change`` or
    ``balance`` differs from the day before, NULLs being equal, so a value that
    returns later is a new version.  ``valid_to`` is the first day of the next
    version, NULL for the last; ``balance_change`` is the difference from the
    version before.  Days are reduced map-side, and a window holds one row for
    each archive day of an account's month end.
    """
    require(archive, SCHEMAS["gl_account_archive"], "gl_account_archive")
    key = ["company", "account", "period_end"]
    last = F.max_by(F.struct("net_change", "balance"), F.struct("archive_date", "archive_id"))
    days = (archive.where(F.col("account_type") == account_type)
            .groupBy(*key, as_date("archive_date").alias("valid_from")).agg(last.alias("values")))
    in_order = Window.partitionBy(*key).orderBy("valid_from")
    # a first day has no values before it, which equal no struct
    begins = ~F.col("values").eqNullSafe(F.lag("values").over(in_order))
    versions = days.withColumn("begins", begins).where("begins")
    return versions.select(
        *key, F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        F.col("values.net_change").alias("net_change"), F.col("values.balance").alias("balance"),
        (F.col("values.balance") - F.lag("values.balance").over(in_order)).cast(MONEY).alias("balance_change"))


def unmapped_alert(archive: DataFrame, edges: DataFrame, period_end: _dt.date) -> DataFrame:
    """Accounts with activity at ``period_end`` that are no child code in the hierarchy.

    ``first_active`` is the account's earliest month end in the whole archive,
    ``is_new`` whether that is ``period_end``; the amounts are the latest
    archived ones of a posting account, else NULL.
    """
    mapped = edges.select(F.col("child_code").alias("account")).where(F.col("account").isNotNull()).distinct()
    at_end = F.col("period_end") == F.lit(period_end)
    posted = at_end & (F.col("account_type") == "Posting")
    latest = F.max(F.when(posted, F.struct("archive_date", "archive_id", "net_change", "balance")))
    return (archive.groupBy("company", "account")
            .agg(F.min("period_end").alias("first_active"), F.count_if(at_end).alias("active"), latest.alias("latest"))
            .where("active > 0").join(mapped, "account", "left_anti")
            .select("company", "account", "first_active", (F.col("first_active") == F.lit(period_end)).alias("is_new"),
                    "latest.net_change", "latest.balance"))


def hierarchy_issues(tree: DataFrame, levels: list[str] = LEVELS, sep: str = " - ") -> DataFrame:
    """Rows with a gap in the levels or a level without the code separator."""
    require(tree, levels, "account_tree")
    gap = F.lit(False)
    for i, lv in enumerate(levels):
        deeper = [F.col(d).isNotNull() for d in levels[i + 1:]]
        if deeper:
            any_deeper = deeper[0]
            for c in deeper[1:]:
                any_deeper = any_deeper | c
            gap = gap | (F.col(lv).isNull() & any_deeper)
    no_sep = F.lit(False)
    for lv in levels:
        no_sep = no_sep | (F.col(lv).isNotNull() & ~F.col(lv).contains(sep))
    issue = F.concat_ws(",", F.when(gap, F.lit("gap")), F.when(no_sep, F.lit("no_separator")))
    return tree.select(*levels, issue.alias("issue")).where(F.col("issue") != "")


def ancestors(edges: DataFrame) -> DataFrame:
    """Transitive closure of child -> parent code edges with shortest distances.

    Semi-naive iteration: each round extends only the pairs found in the
    previous round by one edge and keeps those not seen before, so it ends
    after as many rounds as the longest shortest path (a cycle ends too,
    reporting a code as its own ancestor once).  Each round's new pairs are
    written once, as a table of their own.
    """
    e = (edges.where(F.col("child_code").isNotNull() & F.col("parent_code").isNotNull())
         .select(F.col("child_code").alias("__c"), F.col("parent_code").alias("__p")).distinct())
    e = materialize(e)
    found = [materialize(e.select(F.col("__c").alias("code"), F.col("__p").alias("ancestor_code"),
                                  F.lit(1).alias("distance")))]
    while not found[-1].isEmpty():
        step = (found[-1].join(e, F.col("ancestor_code") == F.col("__c"))
                .select("code", F.col("__p").alias("ancestor_code"), (F.col("distance") + 1).alias("distance"))
                .distinct())
        seen = reduce(DataFrame.unionByName, found).select("code", "ancestor_code")
        found.append(materialize(step.join(seen, ["code", "ancestor_code"], "left_anti")))
    return reduce(DataFrame.unionByName, found).select("code", "ancestor_code", F.col("distance").cast("int"))


def node_accounts(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """``code, node_code``: the codes that each hierarchy node covers, itself included."""
    nodes = (edges.select(F.col("child_code").alias("code"))
             .unionByName(edges.select(F.col("parent_code").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    return (closure.select("code", F.col("ancestor_code").alias("node_code"))
            .unionByName(nodes.select("code", F.col("code").alias("node_code"))).distinct())


def rollup(balances: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Each hierarchy node's totals over the accounts beneath it (itself included)."""
    j = balances.join(node_accounts(edges, closure), F.col("account") == F.col("code"))
    return (j.groupBy("company", "period_end", "node_code")
            .agg(F.countDistinct("account").alias("accounts"),
                 F.sum("balance").cast(MONEY).alias("balance"),
                 F.sum("net_change").cast(MONEY).alias("net_change")))


def income_statement(balances: DataFrame, edges: DataFrame, closure: DataFrame, last_month: _dt.date) -> DataFrame:
    """Monthly activity of income-statement accounts per company and hierarchy node, with the year to date and the year before.

    ``balances`` are the rows of :func:`latest_balances`.  Accounts that no node
    covers share one line without a node.  A line has a row for every month up
    to ``last_month`` with activity in the year so far or in the same months of
    the year before; sums without activity are 0.  Each month's activity is
    dealt out to the months that it counts in, so nothing is joined to a calendar.
    """
    names = edges.select(F.inline(F.array(*[
        F.struct(F.col(f"{end}_code").alias("node_code"), F.col(f"{end}_name").alias("node_name")) for end in ("parent", "child")])))
    names = names.where("node_code is not null").groupBy("node_code").agg(F.min("node_name").alias("node_name"))
    months = (balances.where((F.col("statement") == "Income Statement") & F.col("period_end").isNotNull())
              .join(node_accounts(edges, closure), F.col("account") == F.col("code"), "left")
              .groupBy("company", "node_code", F.last_day("period_end").alias("active")).agg(F.sum("net_change").alias("amount")))
    # month 0 is the activity's own, 12 the same one a year later; each counts up to December
    left = 12 - F.month("active")
    later = F.explode(F.concat(F.sequence(F.lit(0), left), F.sequence(F.lit(12), left + 12)))
    rows = months.select("*", later.alias("later")).withColumn("period_end", F.last_day(F.add_months("active", F.col("later"))))
    zero = F.lit(0).cast(MONEY)

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), zero).cast(MONEY)

    lines = rows.where(F.col("period_end") <= F.lit(last_month)).groupBy("company", "period_end", "node_code").agg(
        total(F.col("later") == 0).alias("month_amount"), total(F.col("later") < 12).alias("ytd_amount"),
        total(F.col("later") == 12).alias("prior_month"), total(F.col("later") >= 12).alias("prior_ytd"))
    return lines.join(names, "node_code", "left").select(
        "company", "period_end", "node_code", "node_name", "month_amount", "ytd_amount", "prior_month", "prior_ytd")
