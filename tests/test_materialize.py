"""Intermediate tables do not pile up in the checkpoint folder."""

import os

from ledgerspark.operators.materialize import checkpoint_dir, materialize, remove_tables


def test_remove_tables_deletes_only_what_was_written(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    remove_tables(spark)
    other = os.path.join(folder, "kept")
    spark.range(3).write.parquet(other)
    before = set(os.listdir(folder))
    assert materialize(spark.range(5)).count() == 5
    assert len(os.listdir(folder)) == len(before) + 1
    remove_tables(spark)
    assert set(os.listdir(folder)) == before
    assert spark.read.parquet(other).count() == 3
