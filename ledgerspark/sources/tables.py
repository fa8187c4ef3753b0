"""Parquet table access with an up-front schema check.

Every job names the columns it needs; ``require`` fails fast with a readable
message instead of a deep analysis error, and casts nothing silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column types each input table is expected to carry (Spark simple type names).
SCHEMAS: dict[str, dict[str, str]] = {
    "ledger_entry": {
        "entry_no": "bigint", "company": "string", "customer_no": "string",
        "document_no": "string", "posting_date": "timestamp_ntz",
        "document_date": "timestamp_ntz", "due_date": "timestamp_ntz",
        "currency": "string", "is_open": "int", "closed_at": "timestamp_ntz",
        "closed_by_amount": "decimal(18,2)", "closed_by_amount_lcy": "decimal(18,2)",
        "positive": "int", "loaded_at": "timestamp_ntz",
    },
    "ledger_detail": {
        "detail_no": "bigint", "company": "string", "entry_no": "bigint",
        "entry_type": "int", "customer_no": "string", "document_no": "string",
        "posting_date": "timestamp_ntz", "initial_due_date": "timestamp_ntz",
        "currency": "string", "amount": "decimal(18,2)", "amount_lcy": "decimal(18,2)",
        "debit": "decimal(18,2)", "debit_lcy": "decimal(18,2)", "credit": "decimal(18,2)",
        "source_code": "string", "loaded_at": "timestamp_ntz",
    },
    "sales_invoice": {
        "invoice_no": "string", "company": "string", "customer_no": "string",
        "posting_date": "timestamp_ntz", "due_date": "timestamp_ntz",
        "currency": "string", "amount": "decimal(18,2)",
    },
    "company_setup": {"company": "string", "name": "string", "lcy_code": "string"},
    "aging_bucket": {
        "bucket_id": "int", "bucket_type": "int", "company": "string",
        "short_label": "string", "due_label": "string", "invoice_label": "string",
        "from_days": "int", "to_days": "int", "due_direction": "string",
        "invoice_direction": "string",
    },
    "purchase_header": {
        "invoice_no": "string", "company": "string", "applies_to_doc_type": "int",
        "posting_date": "timestamp_ntz", "vendor_no": "string", "vendor_name": "string",
        "vendor_invoice_no": "string", "due_date": "timestamp_ntz", "po_no": "string",
        "description": "string",
    },
    "purchase_line": {
        "invoice_no": "string", "company": "string", "line_no": "int",
        "quantity": "decimal(18,2)", "amount": "decimal(18,2)", "account": "string",
        "entity_code": "string", "project_code": "string", "description": "string",
        "po_no": "string", "po_line_no": "int",
    },
    "gl_account_archive": {
        "archive_id": "bigint", "archive_date": "timestamp_ntz", "company": "string",
        "account": "string", "account_name": "string", "statement": "string",
        "account_type": "string", "period_end": "date", "net_change": "decimal(18,2)",
        "balance": "decimal(18,2)",
    },
    "account_tree": {f"level_{i}": "string" for i in range(7)},
    "equipment_reading": {
        "reading_id": "bigint", "site_name": "string", "equipment_group": "string",
        "equipment_code": "string", "metric_type": "string", "conversion_column": "string",
        "record_time": "timestamp_ntz", "unit_value": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
    "manifest_file": {
        "file_id": "bigint", "path": "string", "body": "string",
        "modified_at": "timestamp_ntz",
    },
    "sheet_cell": {
        "file": "string", "sheet": "string", "row_no": "int", "col_no": "int",
        "value": "string",
    },
}

# Types that may stand in for one another on input: a job that only needs a
# date accepts a timestamp, and any integral width serves as a key.
_COMPATIBLE = {
    "timestamp_ntz": {"timestamp_ntz", "timestamp", "date"},
    "date": {"date", "timestamp_ntz", "timestamp"},
    "bigint": {"bigint", "int", "smallint", "tinyint"},
    "int": {"int", "smallint", "tinyint", "bigint"},
}


def require(df: DataFrame, columns: dict[str, str] | list[str], name: str = "input") -> DataFrame:
    """Check that ``df`` has the named columns with compatible types; return it unchanged."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = columns if isinstance(columns, dict) else {c: None for c in columns}
    problems = []
    for col, typ in wanted.items():
        if col not in have:
            problems.append(f"missing column {col!r}")
        elif typ is not None and have[col] != typ and have[col] not in _COMPATIBLE.get(typ, {typ}):
            problems.append(f"column {col!r} is {have[col]}, expected {typ}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against ``SCHEMAS``.

    With ``columns`` only those are checked and selected, so the scan's
    ReadSchema is pruned even before Catalyst sees the consumer.
    """
    df = spark.read.parquet(table_path(root, name))
    spec = SCHEMAS.get(name, {})
    if columns is not None:
        require(df, {c: spec.get(c) for c in columns}, name)
        return df.select(*columns)
    return require(df, spec, name)


def conform(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Select and rename awkwardly named source columns with explicit casts.

    ``mapping`` is ``{new_name: (source_name, spark_type)}``; source names may
    hold dots, spaces or keywords (they are quoted with backticks).
    """
    from pyspark.sql import functions as F

    missing = [src for src, _ in mapping.values() if src not in df.columns]
    if missing:
        raise ValueError(f"missing source columns: {missing}")
    return df.select(*[F.col(f"`{src}`").cast(typ).alias(new) for new, (src, typ) in mapping.items()])
