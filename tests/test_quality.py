"""The batch quarantine writes every extract row once, with its reasons, and counts as it writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.plans import quality


def test_quarantine_splits_every_row_once(spark, sf_small, tmp_path):
    counts = {r["reason"]: r["rows"] for r in
              quality.quarantine_source_rows(spark, sf_small, out_dir=str(tmp_path)).collect()}
    loadable = spark.read.parquet(str(tmp_path / "loadable"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    total = spark.read.parquet(f"{sf_small}/maestra_delta.parquet").count()
    assert loadable.count() == counts["none"]
    assert loadable.count() + quarantined.count() == total
    per_reason = {r["reason"]: r["n"] for r in quarantined.select(F.explode("reasons").alias("reason"))
                  .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(counts[r] == per_reason.get(r, 0) for r in quality.REASONS)
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_the_report_names_each_reason_as_often_as_it_counts(spark, sf_small):
    counted = {r["reason"]: r["rows"] for r in quality.quarantine_source_rows(spark, sf_small).collect()}
    report = quality.quarantine_report(spark, sf_small).collect()
    assert report
    for reason in quality.REASONS:
        assert sum(reason in r["reasons"].split(", ") for r in report) == counted[reason]
