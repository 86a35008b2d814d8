"""Lineage cuts land under the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.session import checkpoint_root, materialize, run_concurrently, scratch_path


def test_scratch_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_reads_back_the_written_rows(spark):
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    back = materialize(df, "check")
    assert back.inputFiles() and all(checkpoint_root(spark).split(":", 1)[-1] in f for f in back.inputFiles())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_concurrent_actions_return_by_name(spark):
    got = run_concurrently({str(i): (lambda i=i: spark.range(i).count()) for i in range(1, 6)})
    assert got == {str(i): i for i in range(1, 6)}
