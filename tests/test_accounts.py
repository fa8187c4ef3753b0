"""Hierarchy edges and ancestors on a small tree, cycle included, and the versions of an archived balance."""

import datetime as dt
from decimal import Decimal

from ledgers import table

from ledgerspark.plans import accounts as ac


def _tree(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"level_{i} string" for i in range(7)))


def test_edges_and_ancestors(spark):
    rows = [
        ("R - Root", "A - Assets", "A1 - Cash", None, None, None, None),
        ("R - Root", "A - Assets", "A1 - Cash", None, None, None, None),
        ("R - Root", None, "B1 - Gap", None, None, None, None),
        ("R - Root", "A - Assets", "A2 -  Bank", "A21", None, None, None),
    ]
    edges = ac.hierarchy_edges(_tree(spark, rows))
    got = sorted((tuple(r) for r in edges.collect()), key=str)
    assert ("A - Assets", "A1 - Cash", "A", "A1") in got
    assert (None, "B1 - Gap", None, "B1") in got
    assert ("A2 -  Bank", "A21", "A2", "A21") in got
    assert len(got) == len(set(got)) == 5
    anc = {(r.code, r.ancestor_code): r.distance for r in ac.ancestors(edges).collect()}
    assert anc == {("A", "R"): 1, ("A1", "A"): 1, ("A1", "R"): 2, ("A2", "A"): 1, ("A2", "R"): 2,
                   ("A21", "A2"): 1, ("A21", "A"): 2, ("A21", "R"): 3}


def test_ancestors_with_cycle_end(spark):
    edges = spark.createDataFrame([("X", "Y"), ("Y", "Z"), ("Z", "X")], "child_code string, parent_code string")
    anc = {(r.code, r.ancestor_code): r.distance for r in ac.ancestors(edges).collect()}
    assert anc[("X", "X")] == 3 and anc[("X", "Z")] == 2 and anc[("X", "Y")] == 1
    assert len(anc) == 9


def test_hierarchy_issues(spark):
    rows = [("R - Root", None, "B - b", None, None, None, None), ("R - Root", "Plain", None, None, None, None, None),
            ("R - Root", None, "C", None, None, None, None), ("R - Root", "A - a", None, None, None, None, None)]
    got = sorted((r.level_2 or "", r.issue) for r in ac.hierarchy_issues(_tree(spark, rows)).collect())
    assert got == [("", "no_separator"), ("B - b", "gap"), ("C", "gap,no_separator")]


def _archived(no, at, change, balance, end=dt.date(2026, 1, 31), kind="Posting"):
    return {"archive_id": no, "archive_date": dt.datetime.fromisoformat(at), "company": "A", "account": "100", "account_type": kind,
            "period_end": end, "net_change": Decimal(change), "balance": None if balance is None else Decimal(balance)}


def test_a_balance_that_returns_is_a_new_version(spark):
    rows = [_archived(1, "2026-02-01", 5, 10), _archived(2, "2026-02-02", 5, 10), _archived(3, "2026-02-03T08:00", 5, 99),
            _archived(5, "2026-02-03T09:00", 5, 12), _archived(4, "2026-02-03T09:00", 5, 98), _archived(6, "2026-02-05", 5, 10),
            _archived(7, "2026-02-06", 5, None), _archived(8, "2026-02-07", 5, None), _archived(9, "2026-02-08", 6, 1),
            _archived(10, "2026-02-01", 0, 3, end=None), _archived(11, "2026-02-09", 0, 0, kind="Total")]
    found = ac.balance_history(table(spark, "gl_account_archive", [*rows, rows[0]])).collect()
    day = {None: None} | {n: dt.date(2026, 2, n) for n in range(1, 10)}
    assert sorted(tuple(r)[3:] for r in found if r.period_end) == [
        (1, day[1], day[3], 5, 10, None), (2, day[3], day[5], 5, 12, 2), (3, day[5], day[7 - 1], 5, 10, -2),
        (4, day[6], day[8], 5, None, None), (5, day[8], None, 6, 1, None)]
    assert [tuple(r)[3:] for r in found if not r.period_end] == [(1, day[1], None, 0, 3, None)]


def test_alert_lists_active_accounts_that_the_hierarchy_lacks(spark):
    rows = [_archived(1, "2026-02-01", 5, 10), _archived(2, "2026-02-02", 6, 11), _archived(3, "2026-02-03", 7, 12, kind="Total"),
            _archived(4, "2026-01-02", 1, 1, end=dt.date(2025, 12, 15)), _archived(5, "2026-02-02", 0, 0) | {"account": "A1"},
            _archived(6, "2026-02-02", 0, 0, end=dt.date(2026, 1, 30)) | {"account": "200"},
            _archived(7, "2026-02-02", 3, None, kind="Heading") | {"account": "300"}]
    edges = ac.hierarchy_edges(_tree(spark, [("R - Root", "A1 - Cash", None, None, None, None, None)]))
    found = ac.unmapped_alert(table(spark, "gl_account_archive", rows), edges, dt.date(2026, 1, 31)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("100", dt.date(2025, 12, 15), False, 6, 11), ("300", dt.date(2026, 1, 31), True, None, None)]


def test_income_statement_counts_each_month_in_its_year_and_the_next(spark):
    def row(account, end, change, statement="Income Statement"):
        return "A", account, end, statement, None, Decimal(change), None

    balances = spark.createDataFrame(
        [row("A1", dt.date(2025, 11, 30), 5), row("A1", dt.date(2025, 12, 15), 7), row("X", dt.date(2025, 12, 31), 1),
         row("A1", dt.date(2026, 2, 28), 9), row("A1", None, 9), row("A1", dt.date(2025, 12, 31), 9, "Balance Sheet")],
        "company string, account string, period_end date, statement string, archive_date timestamp_ntz, net_change decimal(18,2), balance decimal(18,2)")
    edges = ac.hierarchy_edges(_tree(spark, [("R - Root", "A1 - Sales", None, None, None, None, None)]))
    found = ac.income_statement(balances, edges, ac.ancestors(edges), dt.date(2026, 12, 31)).collect()
    lines = {(r.node_code, r.node_name, r.period_end.year % 100, r.period_end.month): tuple(map(int, r[4:])) for r in found}
    for node in (("A1", "A1 - Sales"), ("R", "R - Root")):
        want = {(25, 11): (5, 5, 0, 0), (25, 12): (7, 12, 0, 0), (26, 11): (0, 9, 5, 5), (26, 12): (0, 9, 7, 12), (26, 2): (9, 9, 0, 0)}
        want |= {(26, m): (0, 9, 0, 0) for m in range(3, 11)}
        assert {k[2:]: v for k, v in lines.items() if k[:2] == node} == want
    assert {k[2:]: v for k, v in lines.items() if k[0] is None} == {(25, 12): (1, 1, 0, 0), (26, 12): (0, 0, 1, 1)}
