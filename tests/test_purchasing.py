"""The purchase invoice register on small made-up tables: optional lookups and exclusions."""

import datetime as dt
from decimal import Decimal

from ledgers import table

from ledgerspark.operators.joins import lookup
from ledgerspark.plans import purchasing as pu


def _header(no, vendor="V1", po="PO1", **more):
    return {"invoice_no": no, "company": "A", "applies_to_doc_type": 2, "posting_date": dt.datetime(2026, 1, 5),
            "vendor_no": vendor, "vendor_name": "old name", "vendor_invoice_no": "x", "po_no": po, "description": "d", **more}


def _line(no, account="100", project="P1", n=1):
    return {"invoice_no": no, "company": "A", "line_no": n, "quantity": Decimal(1), "amount": Decimal("2.50"),
            "account": account, "project_code": project, "description": "l", "entity_code": "e"}


def test_register_names_every_line_once_and_leaves_out_claims_and_credit_memos(spark):
    headers = table(spark, "purchase_header", [
        _header("I1"), _header("I2", vendor="V9", po=None), _header("I3", vendor="EMP7"), _header("PCM1"),
        _header("I4", po="PCM-5"), _header("I5", vendor="emp1", po=" \t")])
    lines = table(spark, "purchase_line", [
        _line("I1"), _line("I1"), _line("I1", "999", None, 2), _line("I2", project="P2"), _line("I3"), _line("PCM1"),
        _line("I4"), _line("I5", project="P3")])
    companies = table(spark, "company_setup", [{"company": "A", "name": "Company A"}])

    def names(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    found = pu.invoice_register(
        pu.invoice_detail(headers, lines, companies),
        names("company string, vendor_no string, vendor_name string", ("A", "V1", "Beta"), ("A", "V1", "Alpha"), ("A", "V1", None),
              ("B", "V9", "of another company")),
        names("company string, account string, account_name string", ("A", "100", "Energy")),
        names("project_code string, site_name string", ("P1", "North"), ("P2", "South"), (None, "nowhere")),
        names("project_code string, entity_id long", ("P1", 1), ("P2", 2), ("P3", 9)),
        names("entity_id long, legal_entity_name string", (1, "One Ltd"), (2, None), (1, "One Ltd")))
    assert found.columns == pu.REGISTER_COLUMNS
    got = sorted((tuple(r) for r in found.select("invoice_no", "vendor_name", "account_name", "site_name", "legal_entity_name",
                                                 "has_po").collect()), key=str)
    assert got == [("I1", "Alpha", "Energy", "North", "One Ltd", True), ("I1", "Alpha", "Energy", "North", "One Ltd", True),
                   ("I1", "Alpha", None, None, None, True), ("I2", None, "Energy", "South", None, False),
                   ("I5", None, "Energy", None, None, False)]


def test_lookup_into_an_empty_table_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, code string")
    none = spark.createDataFrame([], "code string, name string")
    assert sorted(map(tuple, lookup(rows, none, {"code": "code"}, "name", "label").collect())) == [(1, "a", None), (2, None, None)]


def test_three_invoices_alike_give_three_pairs(spark):
    def row(no, vendor, number, posted, total, company="A"):
        return company, no, vendor, number, posted, None if total is None else Decimal(total)

    jan = dt.date(2026, 1, 1)
    rows = [row("1", "V", "X1", jan, None), row("2", "V", "X1", jan, "5", "B"), row("3", "V", "X1", dt.date(2020, 1, 1), "5"),
            row("4", "W", None, jan, "100"), row("5", "W", None, dt.date(2026, 3, 2), "99"), row("6", "W", None, jan, "-100"),
            row("7", "W", "Y", dt.date(2026, 3, 3), "100"), row("8", "W", None, jan, "98.99"), row("9", "U", None, jan, "0"),
            row("10", "U", None, jan, "0"), row("11", "Z", None, jan, "100")]
    invoices = spark.createDataFrame(rows, "company string, invoice_no string, vendor_no string, number string, posted date, total decimal(18,2)")
    found = sorted(tuple(r)[1:7] for r in pu.possible_duplicates(invoices).collect())
    assert found == [
        ("A", "1", "B", "2", True, 0), ("A", "3", "A", "1", True, 2192), ("A", "3", "B", "2", True, 2192),
        ("A", "4", "A", "5", False, 60), ("A", "5", "A", "7", False, 1), ("A", "8", "A", "5", False, 60)]


def test_unbooked_cents_go_to_the_projects_that_lost_most(spark):
    lines = [("I1", "P1", "1.00"), ("I1", "P2", "1.00"), ("I1", "P3", "1.00"), ("I1", "P4", "-5.00"), ("I1", None, "-0.50"),
             ("I2", None, "3.00"), ("I2", "P1", "-1.00"), ("I3", "", "7.00"), ("I3", None, None), ("none", "P1", "9.00")]
    lines = [_line(i, project=p, n=n) | {"amount": None if a is None else Decimal(a)} for n, (i, p, a) in enumerate(lines)]
    headers = [_header("I1"), _header("I2", posting_date=dt.datetime(2026, 2, 28, 9)), _header("I3", posting_date=dt.datetime(2026, 3, 1))]
    found = pu.project_costs(table(spark, "purchase_header", headers), table(spark, "purchase_line", [*lines, lines[0]])).collect()
    assert sorted((r.month_end.month, str(r.project_code), *map(str, r[3:])) for r in found) == [
        (1, "P1", "1.00", "-0.17", "0.83"), (1, "P2", "1.00", "-0.17", "0.83"), (1, "P3", "1.00", "-0.16", "0.84"),
        (1, "P4", "-5.00", "0.00", "-5.00"), (2, "None", "0.00", "3.00", "3.00"), (2, "P1", "-1.00", "0.00", "-1.00"),
        (3, "", "7.00", "0.00", "7.00")]
