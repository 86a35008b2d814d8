"""Streaming jobs: the final result matches the batch result whatever the split, with a stop and restart."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from relata.streaming import jobs
from tests.compare import duckdb_rows, same_rows
from relata.reference import reference_sql


def split_table(spark, base_dir: str, name: str, out: Path, parts: int) -> list[Path]:
    """Writes the table as ``parts`` folders of files, in a scrambled order with repeated rows spread out."""
    df = spark.read.parquet(f"{base_dir}/{name}.parquet")
    folders = []
    for i in range(parts):
        folder = out / f"part{i}"
        df.where(F.abs(F.hash(*df.columns)) % parts == i).write.parquet(str(folder))
        folders.append(folder)
    return folders


def run_in_two_sittings(spark, base_dir, name, job, tmp_path):
    """Streams the first half of the files, stops, adds the rest, and resumes from the checkpoint."""
    source = tmp_path / "source"
    source.mkdir()
    folders = split_table(spark, base_dir, name, tmp_path / "split", 4)
    out = str(tmp_path / "out")
    for i, folder in enumerate(folders):
        for f in folder.glob("*.parquet"):
            f.rename(source / f"{i}-{f.name}")
        if i == 1:
            job(spark, base_dir, out_dir=out, source_dir=str(source), max_files_per_trigger=1).collect()
    return job(spark, base_dir, out_dir=out, source_dir=str(source), max_files_per_trigger=1)


def check(spark, sf_small, tmp_path, name, table, job):
    result = run_in_two_sittings(spark, sf_small, table, job, tmp_path)
    columns, expected = duckdb_rows(sf_small, reference_sql(name))
    assert result.columns == columns
    ok, why = same_rows([tuple(r) for r in result.collect()], expected)
    assert ok, why


def test_purchases_per_day_survive_split_and_restart(spark, sf_small, tmp_path):
    check(spark, sf_small, tmp_path, "stream_purchases_per_day", "compras", jobs.stream_purchases_per_day)


def test_bid_leaders_survive_split_and_restart(spark, sf_small, tmp_path):
    check(spark, sf_small, tmp_path, "stream_bid_leaders", "ofertas", jobs.stream_bid_leaders)


def test_usernames_survive_split_and_restart(spark, sf_small, tmp_path):
    check(spark, sf_small, tmp_path, "stream_new_usernames", "maestra", jobs.stream_new_usernames)


def test_usernames_are_emitted_once_unless_a_smaller_spelling_comes(spark, sf_small, tmp_path):
    run_in_two_sittings(spark, sf_small, "maestra", jobs.stream_new_usernames, tmp_path).collect()
    emitted = spark.read.parquet(str(tmp_path / "out" / "updates"))
    assert emitted.select("batch").distinct().count() > 1
    assert emitted.count() == emitted.select("usua_idRol", "folded", "usua_username").distinct().count()


def test_streamed_quarantine_writes_every_row_once(spark, sf_small, tmp_path):
    result = {r["reason"]: r["rows"] for r in
              run_in_two_sittings(spark, sf_small, "maestra_delta", jobs.stream_quarantine_source_rows,
                                  tmp_path).collect()}
    out = tmp_path / "out"
    loadable = spark.read.parquet(str(out / "loadable")).count()
    quarantined = spark.read.parquet(str(out / "quarantine")).count()
    total = spark.read.parquet(f"{sf_small}/maestra_delta.parquet").count()
    assert loadable == result["none"]
    assert loadable + quarantined == total


def test_a_table_in_a_folder_streams_like_one_in_a_file(spark, sf_small, tmp_path):
    for name, job in (("compras", jobs.stream_purchases_per_day), ("ofertas", jobs.stream_bid_leaders)):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / "folders" / f"{name}.parquet"))
        from_file, from_folder = job(spark, sf_small).collect(), job(spark, str(tmp_path / "folders")).collect()
        assert from_file and sorted(map(str, from_file)) == sorted(map(str, from_folder))
