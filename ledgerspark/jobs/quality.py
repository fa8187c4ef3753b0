"""Data-quality jobs over the raw extracts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs.common import tables
from ledgerspark.operators.materialize import checkpoint_dir
from ledgerspark.plans import quality as q


def orphan_details(spark: SparkSession, root: str) -> DataFrame:
    """Ledger movements whose entry header is missing."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return q.orphan_details(detail, entries)


def open_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose open flag, closing date and balance disagree."""
    entries, detail = tables(spark, root, "ledger_entry", "ledger_detail")
    return q.open_flag_conflicts(entries, detail)


def company_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Company spellings per receivables table."""
    names = ["ledger_detail", "ledger_entry", "sales_invoice", "aging_bucket"]
    return q.company_spelling_variants(dict(zip(names, tables(spark, root, *names))))


def duplicate_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows loaded more than once."""
    detail, entries = tables(spark, root, "ledger_detail", "ledger_entry")
    return (q.duplicate_rows(detail, "ledger_detail", "detail_no")
            .unionByName(q.duplicate_rows(entries, "ledger_entry", "entry_no")))


def bucket_config_issues(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps, gaps, repeats and shared ids in the aging band configuration."""
    (buckets,) = tables(spark, root, "aging_bucket")
    return q.bucket_config_issues(buckets)


def sales_invoice_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sales invoice numbers stored more than once."""
    (invoices,) = tables(spark, root, "sales_invoice")
    return q.sales_invoice_conflicts(invoices)


def purchase_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines without headers and headers without lines."""
    headers, lines = tables(spark, root, "purchase_header", "purchase_line")
    return q.purchase_orphans(headers, lines)


def purchase_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines loaded more than once."""
    (lines,) = tables(spark, root, "purchase_line")
    return q.purchase_line_repeats(lines)


def reading_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split readings into clean and quarantined ones; return both, tagged.

    ``out`` is a new folder that receives them in one pass, as ``clean=true/``
    and ``clean=false/``; by default one under the session's checkpoint folder.
    """
    (readings,) = tables(spark, root, "equipment_reading")
    tagged = q.tag_readings(readings).withColumn("clean", F.col("reason").isNull())
    out = out or os.path.join(checkpoint_dir(spark), f"reading-quarantine-{uuid.uuid4().hex}")
    tagged.write.mode("errorifexists").partitionBy("clean").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).select("reading_id", "site_name", "equipment_group", "reason")


def entry_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Closed entries whose closing amount disagrees with their applications."""
    entries, detail = tables(spark, root, "ledger_entry", "ledger_detail")
    return q.entry_header_check(entries, detail)
