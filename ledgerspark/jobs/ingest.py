"""File ingest jobs: job manifests and uploaded planning sheets."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.jobs.common import tables
from ledgerspark.operators.materialize import checkpoint_dir, materialize
from ledgerspark.plans import ingest as ig
from ledgerspark.sources.files import read_csv, read_manifest_folders, write_csv


def manifest_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Catalog of accepted manifests, written as one CSV and read back from it.

    ``out`` is the CSV folder to create; by default a new folder under the
    session's checkpoint folder.
    """
    (files,) = tables(spark, root, "manifest_file")
    catalog, _ = ig.manifest_catalog(files)
    out = out or os.path.join(checkpoint_dir(spark), f"manifest-catalog-{uuid.uuid4().hex}")
    write_csv(catalog, out)
    return read_csv(spark, out, "title string, pipelineID string, tags string")


def manifest_folder_catalog(spark: SparkSession, folders: str, out: str | None = None) -> DataFrame:
    """What every job folder under ``folders`` holds, or why its manifest cannot be used.

    Accepted manifests are also written as one CSV into the new folder ``out``,
    by default one under the session's checkpoint folder.
    """
    catalog = materialize(ig.folder_catalog(read_manifest_folders(spark, folders)))
    accepted = catalog.where("reason is null").select("title", F.col("pipeline_id").alias("pipelineID"), "tags")
    write_csv(accepted, out or os.path.join(checkpoint_dir(spark), f"manifest-catalog-{uuid.uuid4().hex}"))
    return catalog


def manifest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files the catalog skips, with the reason."""
    (files,) = tables(spark, root, "manifest_file")
    return ig.manifest_catalog(files)[1]


def manifest_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Job ids present in more than one accepted manifest."""
    (files,) = tables(spark, root, "manifest_file")
    return ig.duplicate_ids(files)


def clean_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cells of every uploaded planning sheet."""
    (cells,) = tables(spark, root, "sheet_cell")
    return ig.clean_sheets(cells)


def sheet_upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: columns and rows kept and where the clean-up cut."""
    (cells,) = tables(spark, root, "sheet_cell")
    return ig.sheet_upload_summary(cells)
