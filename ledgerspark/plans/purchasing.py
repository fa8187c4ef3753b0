"""Purchase invoice detail and purchase-order coverage."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import as_date, safe_ratio
from ledgerspark.operators.joins import lookup
from ledgerspark.operators.records import without_prefixes
from ledgerspark.sources.tables import SCHEMAS, require

# Ledger document types by code, as labelled on posted purchase invoices.
DOCUMENT_TYPES = {
    0: "",
    1: "Payment",
    2: "Invoice",
    3: "Credit Memo",
    4: "Finance Charge Memo",
    5: "Reminder",
    6: "Refund",
}

MONEY = "decimal(18,2)"


def _document_type(code):
    expr = None
    for k, label in DOCUMENT_TYPES.items():
        expr = (F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label)))
    return expr


def invoice_detail(headers: DataFrame, lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Purchase invoice lines with their header, company name and document type.

    Inner joins throughout: headers without lines, lines without headers,
    companies without setup and unknown document types drop out.  Text is
    passed through untrimmed.
    """
    require(headers, SCHEMAS["purchase_header"], "purchase_header")
    require(lines, SCHEMAS["purchase_line"], "purchase_line")
    require(companies, ["company", "name"], "company_setup")
    h = headers.select(
        "company", "invoice_no", _document_type(F.col("applies_to_doc_type")).alias("document_type"),
        as_date("posting_date").alias("posting_date"), "vendor_no", "vendor_name", "vendor_invoice_no",
        as_date("due_date").alias("due_date"), "po_no", F.col("description").alias("header_description"),
    ).where(F.col("document_type").isNotNull())
    ln = lines.select(
        F.col("company").alias("l_company"), F.col("invoice_no").alias("l_invoice_no"), "line_no", "quantity",
        "amount", "account", "entity_code", "project_code", F.col("description").alias("line_description"),
        F.col("po_no").alias("line_po_no"), F.col("po_line_no").alias("line_po_line_no"))
    c = companies.select(F.col("company").alias("c_company"), F.col("name").alias("company_name"))
    j = (h.join(c, F.col("company") == F.col("c_company"))
         .join(ln, (F.col("company") == F.col("l_company")) & (F.col("invoice_no") == F.col("l_invoice_no"))))
    return j.select(
        "company", "company_name", "invoice_no", "document_type", "posting_date", "vendor_no", "vendor_name",
        "vendor_invoice_no", "due_date", "po_no", "header_description", "line_no", "quantity", "amount",
        "account", "entity_code", "project_code", "line_description", "line_po_no", "line_po_line_no")


# Employee claims and purchase credit memos, by the first letters of their numbers.
EXCLUDED_PREFIXES = {"vendor_no": "EMP", "invoice_no": "PCM", "po_no": "PCM"}

REGISTER_COLUMNS = [
    "company", "company_name", "invoice_no", "document_type", "posting_date", "vendor_no", "vendor_name",
    "vendor_invoice_no", "due_date", "po_no", "has_po", "header_description", "line_no", "quantity", "amount",
    "account", "account_name", "entity_code", "legal_entity_name", "project_code", "site_name", "line_description",
    "line_po_no", "line_po_line_no",
]


def invoice_register(detail: DataFrame, vendors: DataFrame, accounts: DataFrame, project_sites: DataFrame,
                     project_entities: DataFrame, entities: DataFrame, excluded: dict[str, str] = EXCLUDED_PREFIXES
                     ) -> DataFrame:
    """Purchase invoice lines of :func:`invoice_detail` with the names behind their codes.

    ``vendors`` (company, vendor_no, vendor_name) and ``accounts`` (company,
    account, account_name) belong to a company; ``project_sites`` (project_code,
    site_name) gives a project's site, and ``project_entities`` (project_code,
    entity_id) with ``entities`` (entity_id, legal_entity_name) the legal entity
    that owns it.  Every lookup is optional: no match leaves the name NULL, and
    no line is lost or repeated.  Lines whose column in ``excluded`` starts with
    the text given there are left out.  ``has_po`` tells whether the header's
    purchase-order number holds more than white space.
    """
    owners = lookup(project_entities, entities, {"entity_id": "entity_id"}, "legal_entity_name")
    lines = without_prefixes(detail, excluded).drop("vendor_name")
    lines = lookup(lines, vendors, {"company": "company", "vendor_no": "vendor_no"}, "vendor_name")
    lines = lookup(lines, accounts, {"company": "company", "account": "account"}, "account_name")
    lines = lookup(lines, project_sites, {"project_code": "project_code"}, "site_name")
    lines = lookup(lines, owners, {"project_code": "project_code"}, "legal_entity_name")
    has_po = F.coalesce(F.col("po_no").rlike(r"\S"), F.lit(False))
    return lines.withColumn("has_po", has_po).select(*REGISTER_COLUMNS)


def po_coverage(detail: DataFrame) -> DataFrame:
    """Share of invoices and of spend carrying a purchase-order number, per company and month.

    Lines are summed per invoice and header PO number first; a blank PO
    number counts as a PO.  Ratios are fractions (0 for a zero divisor).
    """
    per_invoice = (detail.groupBy("company", F.last_day("posting_date").alias("posting_month"),
                                  "invoice_no", "po_no")
                   .agg(F.sum("amount").alias("amount")))
    has_po = F.col("po_no").isNotNull()
    totals = per_invoice.groupBy("company", "posting_month").agg(
        F.count("invoice_no").alias("invoices"),
        F.sum(F.when(has_po, 1).otherwise(0)).cast("bigint").alias("invoices_with_po"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.sum(F.when(has_po, F.col("amount")).otherwise(F.lit(0))).cast(MONEY).alias("amount_with_po"))
    return totals.withColumns({
        "invoice_ratio": safe_ratio("invoices_with_po", "invoices"),
        "amount_ratio": safe_ratio("amount_with_po", "total_amount"),
    })


def invoice_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """``company, invoice_no, vendor_no, number, posted, total`` of every purchase invoice.

    ``number`` keeps the letters and digits of the vendor's invoice number, in
    upper case, and is NULL without any; ``total`` adds up the lines, one that
    was loaded twice once.
    """
    number = F.upper(F.regexp_replace("vendor_invoice_no", "[^0-9A-Za-z]", ""))
    totals = lines.distinct().groupBy("company", "invoice_no").agg(F.sum("amount").cast(MONEY).alias("total"))
    return (headers.select("company", "invoice_no", "vendor_no", F.when(number != "", number).alias("number"),
                           as_date("posting_date").alias("posted"))
            .join(totals, ["company", "invoice_no"], "left"))


def possible_duplicates(invoices: DataFrame, tolerance: float = 0.01, most_days: int = 60) -> DataFrame:
    """Pairs of a vendor's invoices with the same number, or with nearly the same total at nearly the same time.

    ``invoices`` has the columns of :func:`invoice_totals`.  Totals are near
    when both are positive or both negative and differ by at most ``tolerance``
    of the larger one, dates when ``most_days`` or fewer lie between them.  The
    earlier invoice is the first of its pair.

    For near pairs, totals and dates are laid on a grid whose cells are as wide
    as the tolerance, and an invoice meets only those in its own and the
    neighbouring cells, not all of its vendor's.
    """
    # a little wider than needed, so that rounding cannot part a pair by two cells
    size = F.floor(F.log(F.abs("total").cast("double")) / (-1.001 * math.log(1 - tolerance)))
    cells = invoices.withColumns({"size": size, "time": F.floor(F.unix_date("posted") / (most_days + 1))})
    one = [F.struct(*[F.col(c) for c in ("posted", "company", "invoice_no", "number", "total")]).alias(side)
           for side in ("first", "second")]
    first, second = F.col("first"), F.col("second")
    ordered = F.struct(*[first[c] for c in ("posted", "company", "invoice_no")]) < F.struct(
        *[second[c] for c in ("posted", "company", "invoice_no")])
    numbered = invoices.where("number is not null")
    same = numbered.select("vendor_no", "number", one[0]).join(numbered.select("vendor_no", "number", one[1]),
                                                               ["vendor_no", "number"]).where(ordered).drop("number")
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    placed = cells.where("total != 0").select("vendor_no", F.signum("total").alias("sign"), "size", "time", *one)
    spread = (placed.withColumn("by", F.explode(around)).withColumn("days", F.explode(around))
              .select("vendor_no", "sign", (F.col("size") + F.col("by")).alias("size"), (F.col("time") + F.col("days")).alias("time"),
                      "second"))
    larger = F.greatest(F.abs(first["total"]), F.abs(second["total"]))
    near = (placed.drop("second").join(spread, ["vendor_no", "sign", "size", "time"])
            .where(ordered & (F.datediff(second["posted"], first["posted"]) <= most_days)
                   & (F.abs(first["total"] - second["total"]) <= larger * F.lit(Decimal(str(tolerance)))))
            .select("vendor_no", "first", "second"))
    return same.unionByName(near).distinct().select(
        "vendor_no", *[side[c].alias(f"{name}_{c}") for name, side in (("first", first), ("second", second))
                       for c in ("company", "invoice_no")],
        F.coalesce(first["number"] == second["number"], F.lit(False)).alias("same_number"),
        F.datediff(second["posted"], first["posted"]).alias("days_apart"),
        first["total"].alias("first_total"), second["total"].alias("second_total"))


def project_costs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly cost of every project, with its share of what its company booked without a project.

    That sum is shared among the projects with a positive cost of the company's
    month, in proportion to it.  Shares are cut to whole cents, and the cents
    that are then missing go one each to the shares that lost most, the lowest
    project code first.  Where no project has a positive cost the sum stays in a
    row without a project.  Lines without an amount or a header are left out,
    repeated ones count once.
    """
    month, project = ["company", "month_end"], F.col("project_code")
    posted = headers.groupBy("company", "invoice_no").agg(F.last_day(F.min(as_date("posting_date"))).alias("month_end"))
    costs = (lines.where("amount is not null").distinct().join(posted, ["company", "invoice_no"])
             .groupBy(*month, "project_code").agg((F.sum("amount") * 100).cast("decimal(18,0)").alias("cents")))
    whole, takes = Window.partitionBy(*month), project.isNotNull() & (F.col("cents") > 0)
    costs = costs.withColumns({
        "takes": takes, "unbooked": F.coalesce(F.sum(F.when(project.isNull(), F.col("cents"))).over(whole), F.lit(0)),
        "base": F.sum(F.when(takes, F.col("cents"))).over(whole)})
    # in exact whole cents, without the sign
    part = F.abs("unbooked").cast("decimal(18,0)") * F.col("cents")
    costs = costs.withColumn("lost", F.when(F.col("takes"), part % F.col("base"))).withColumn(
        "share", F.when(F.col("takes"), ((part - F.col("lost")) / F.col("base")).cast("decimal(18,0)")).otherwise(0))
    by_loss = Window.partitionBy(*month).orderBy(F.col("lost").desc_nulls_last(), "project_code")
    missing = F.abs("unbooked") - F.sum("share").over(whole)
    costs = costs.withColumns({"missing": missing, "turn": F.row_number().over(by_loss)})
    share = F.signum("unbooked") * (F.col("share") + F.when(F.col("takes") & (F.col("turn") <= F.col("missing")), 1).otherwise(0))
    # the row without a project is shared out, or stays as it is
    rows = costs.where(project.isNotNull() | F.col("base").isNull()).select(
        *month, "project_code", F.when(project.isNull(), 0).otherwise(F.col("cents")).alias("direct"),
        F.when(project.isNull(), F.col("cents")).otherwise(share.cast("decimal(18,0)")).alias("shared"))
    return rows.select(*month, "project_code", *[(c / 100).cast(MONEY).alias(name) for name, c in (
        ("direct", F.col("direct")), ("shared", F.col("shared")), ("total", F.col("direct") + F.col("shared")))])


def vendor_concentration(detail: DataFrame) -> DataFrame:
    """Spend per vendor, company and posting month, its share of the company-month and its PO share."""
    v = (detail.groupBy("company", F.last_day("posting_date").alias("posting_month"), "vendor_no")
         .agg(F.sum("amount").cast(MONEY).alias("spend"),
              F.sum(F.when(F.col("po_no").isNotNull(), F.col("amount")).otherwise(F.lit(0))).cast(MONEY)
              .alias("spend_with_po"),
              F.countDistinct("invoice_no").alias("invoices")))
    w = Window.partitionBy("company", "posting_month")
    return v.select("company", "posting_month", "vendor_no", "invoices", "spend", "spend_with_po",
                    safe_ratio(F.col("spend"), F.sum("spend").over(w)).alias("spend_share"),
                    safe_ratio(F.col("spend_with_po"), F.col("spend")).alias("po_share"))
