"""Planning jobs over uploaded sheets and the account archive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.accounts import account_balance_latest, hierarchy_edges
from ledgerspark.jobs.ingest import clean_sheets
from ledgerspark.operators.materialize import checkpoint_dir, materialize
from ledgerspark.plans import planning as pl


def plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Amounts planned in all uploaded sheets against ledger activity, per account and month."""
    return pl.plan_against_actual(clean_sheets(spark, root), account_balance_latest(spark, root))


def planning_upload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records of all planning sheets, checked for the planning system.

    Those ready to load are written to the table ``ready`` and the others, with
    the reason, to ``refused`` in the new folder ``out``, by default one under the
    session's checkpoint folder.  Returns all of them.
    """
    records = materialize(pl.check_records(clean_sheets(spark, root), hierarchy_edges(spark, root)))
    out = out or os.path.join(checkpoint_dir(spark), f"planning-upload-{uuid.uuid4().hex}")
    records.where("reason is null").drop("reason").write.parquet(os.path.join(out, "ready"))
    records.where("reason is not null").write.parquet(os.path.join(out, "refused"))
    return records
