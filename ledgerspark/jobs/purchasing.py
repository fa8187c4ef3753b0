"""Purchasing jobs over the purchase invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.common import tables
from ledgerspark.operators.materialize import materialize
from ledgerspark.plans import purchasing as pu


def purchase_invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    """Purchase invoice lines with header, company and document type."""
    return pu.invoice_detail(*tables(spark, root, "purchase_header", "purchase_line", "company_setup"))


def po_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order coverage of invoices and spend per company and month."""
    return pu.po_coverage(purchase_invoice_detail(spark, root))


def vendor_spend_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Spend share and PO share per vendor, company and month."""
    return pu.vendor_concentration(purchase_invoice_detail(spark, root))


def duplicate_purchase_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of purchase invoices that may have been entered and paid twice."""
    return pu.possible_duplicates(materialize(pu.invoice_totals(*tables(spark, root, "purchase_header", "purchase_line"))))


def project_costs(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost per project with its share of unbooked spend."""
    return pu.project_costs(*tables(spark, root, "purchase_header", "purchase_line"))
