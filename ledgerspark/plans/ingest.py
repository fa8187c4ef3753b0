"""Bulk ingest of job manifests and uploaded planning sheets.

Both work on many files at once: a manifest table holds one JSON text per
file, and a cell table holds every cell of every uploaded workbook.  Parsing,
validation and clean-up are column expressions and joins, so the work spreads
over files and rows alike.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.records import drop_unnamed, promote_header
from ledgerspark.sources.tables import require

# Reasons a manifest is skipped, in the order they are checked.
MANIFEST_REASONS = ["missing_file", "empty_file", "bad_json", "missing_key", "null_labels", "bad_labels"]


def _check_manifest(body: str | None) -> tuple[str | None, str | None, str | None, str | None]:
    """``reason, title, pipelineID, tags`` of one manifest's text."""
    if not body:
        return "missing_file" if body is None else "empty_file", None, None, None
    try:
        manifest = json.loads(body)
    except (ValueError, RecursionError):
        manifest = None
    if not isinstance(manifest, dict):
        return "bad_json", None, None, None
    about = manifest.get("metadata")
    if not {"title", "pipelineId"} <= manifest.keys() or not isinstance(about, dict) or "labels" not in about:
        return "missing_key", None, None, None
    labels = about["labels"]
    if labels is None:
        return "null_labels", None, None, None
    if not isinstance(labels, list) or not all(isinstance(label, str) for label in labels):
        return "bad_labels", None, None, None
    return None, _text(manifest["title"]), _text(manifest["pipelineId"]), _text("|".join(labels))


def _text(value) -> str | None:
    """A JSON value as text; half a surrogate pair, which no text can hold, becomes '?'."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()


def validate_manifests(files: DataFrame, body: str = "body") -> DataFrame:
    """Parse each manifest's raw text and add ``reason`` (NULL when accepted).

    The text is validated as written, not through a typed read that would
    hide missing keys or turn numbers into strings.  A manifest is accepted
    when it is a JSON object with keys ``title``, ``pipelineId`` and
    ``metadata``, ``metadata`` is an object holding ``labels``, and
    ``labels`` is an array of strings.  Text after the object makes it
    ``bad_json``; of a key that an object holds twice the last value counts.
    Accepted rows also get ``title``, ``pipelineID`` and ``tags`` (labels joined with '|').

    The texts are parsed in Arrow batches in Python, as Spark's JSON functions
    refuse a repeated key or take its first value.
    """

    @F.pandas_udf("reason string, title string, pipelineID string, tags string")
    def check(bodies: pd.Series) -> pd.DataFrame:
        found = [_check_manifest(None if pd.isna(b) else b) for b in bodies]
        return pd.DataFrame(found, columns=["reason", "title", "pipelineID", "tags"], dtype=object)

    # not repeated for each filter on its result
    return files.withColumn("__found", check.asNondeterministic()(body)).select(*files.columns, "__found.*")


def folder_catalog(folders: DataFrame) -> DataFrame:
    """``folder, title, pipeline_id, tags, reason`` for every folder of ``folder, body``.

    ``reason`` says why a folder's manifest cannot be used; the other columns are NULL then.
    """
    return validate_manifests(folders).select("folder", "title", F.col("pipelineID").alias("pipeline_id"), "tags", "reason")


def manifest_catalog(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalog, rejects): accepted manifests as title, id and tags; skipped ones with a reason."""
    require(files, ["path", "body"], "manifest_file")
    checked = validate_manifests(files)
    catalog = checked.where(F.col("reason").isNull()).select("title", "pipelineID", "tags")
    rejects = checked.where(F.col("reason").isNotNull()).select("path", "reason")
    return catalog, rejects


def duplicate_ids(files: DataFrame) -> DataFrame:
    """Job ids found in more than one accepted manifest, with the sorted paths."""
    checked = validate_manifests(files).where(F.col("reason").isNull() & F.col("pipelineID").isNotNull())
    return (checked.groupBy(F.col("pipelineID").alias("pipeline_id"))
            .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
            .where(F.col("files") > 1))


HEADER_ROW = 4
ACCOUNT_HEADER = "Account"
UPLOAD_SHEET = "RU"


def _sheet_layout(cells: DataFrame, sheet: str, header_row: int, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept columns, data-row grid, per-file cut) of one sheet in every file."""
    require(cells, ["file", "sheet", "row_no", "col_no", "value"], "sheet_cell")
    c = cells.where(F.col("sheet") == sheet)
    header = promote_header(c, header_row, ["file"])
    kept = drop_unnamed(header)
    account_col = (header.where(F.col("header") == key).groupBy("file")
                   .agg(F.min("col_no").alias("account_col")))
    files = c.groupBy("file").agg(F.max("row_no").alias("last_row"))
    grid = (files.select("file", "last_row", F.explode(F.when(
        F.col("last_row") > header_row, F.sequence(F.lit(header_row + 1), F.col("last_row")))).alias("row_no")))
    acct = c.select(F.col("file").alias("__af"), F.col("row_no").alias("__ar"), F.col("col_no").alias("__ac"),
                    F.col("value").alias("__av"))
    rows = (grid.join(account_col, "file", "left")
            .join(acct, (F.col("file") == F.col("__af")) & (F.col("row_no") == F.col("__ar"))
                  & (F.col("account_col") == F.col("__ac")), "left"))
    cut = (rows.groupBy("file", "last_row", "account_col")
           .agg(F.min(F.when(F.col("__av").isNull(), F.col("row_no"))).alias("cut_row")))
    return kept, grid, cut


def clean_sheets(cells: DataFrame, sheet: str = UPLOAD_SHEET, header_row: int = HEADER_ROW,
                 key: str = ACCOUNT_HEADER) -> DataFrame:
    """Long-format clean cells ``(file, sheet, row_no, header, value)`` of many uploaded sheets.

    The header comes from zero-based row ``header_row``; rows above it are
    preamble.  Columns with a blank header or "unnamed" in it are dropped.
    Data rows run to the file's last row, a missing cell reading as NULL, and
    stop before the first row whose ``key`` column is NULL; a file without a
    ``key`` column keeps no rows.
    """
    kept, grid, cut = _sheet_layout(cells, sheet, header_row, key)
    rows = (grid.join(cut.select("file", "account_col", "cut_row"), "file")
            .where(F.col("account_col").isNotNull()
                   & (F.col("cut_row").isNull() | (F.col("row_no") < F.col("cut_row")))))
    body = cells.where(F.col("sheet") == sheet).select(
        F.col("file").alias("__f"), F.col("row_no").alias("__r"), F.col("col_no").alias("__c"),
        F.col("value").alias("value"))
    out = (rows.join(kept, "file")
           .join(body, (F.col("file") == F.col("__f")) & (F.col("row_no") == F.col("__r"))
                 & (F.col("col_no") == F.col("__c")), "left"))
    return out.select("file", F.lit(sheet).alias("sheet"), F.col("row_no").cast("int"), "header", "value")


def sheet_upload_summary(cells: DataFrame, sheet: str = UPLOAD_SHEET, header_row: int = HEADER_ROW,
                         key: str = ACCOUNT_HEADER) -> DataFrame:
    """Per file: kept columns, kept rows, the cut row and how many rows the cut dropped."""
    kept, grid, cut = _sheet_layout(cells, sheet, header_row, key)
    ncols = kept.groupBy("file").agg(F.count(F.lit(1)).alias("columns_kept"))
    files = cells.where(F.col("sheet") == sheet).select("file").distinct()
    s = files.join(cut, "file", "left").join(ncols, "file", "left")
    data_rows = F.greatest(F.coalesce(F.col("last_row"), F.lit(header_row)) - F.lit(header_row), F.lit(0))
    cut_row = F.when(F.col("account_col").isNull() & (data_rows > 0), F.lit(header_row + 1)).otherwise(F.col("cut_row"))
    rows_kept = F.when(cut_row.isNull(), data_rows).otherwise(cut_row - F.lit(header_row + 1))
    dropped = F.when(cut_row.isNull(), F.lit(0)).otherwise(F.col("last_row") - cut_row + 1)
    return s.select("file", F.coalesce(F.col("columns_kept"), F.lit(0)).cast("bigint").alias("columns_kept"),
                    rows_kept.cast("bigint").alias("rows_kept"), cut_row.cast("int").alias("cut_row"),
                    dropped.cast("bigint").alias("rows_dropped"))
