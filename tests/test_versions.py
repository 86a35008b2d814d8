"""Published versions and series of extracts: whole loads only, counted changes, and stops at awkward moments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.plans import increment, series
from relata.plans.stored import StoredTables
from relata.sources.versions import TableVersions


def contents(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_changes_are_counted_by_key(spark):
    schema = "id int, name string, n int"
    before = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, 4)], schema)
    after = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "C", 3), (4, None, None), (5, "e", 5), (6, "f", 6)], schema)
    assert tuple(series.count_changes(before, after, ("id",)).first()) == (6, 2, 2, 0)
    assert tuple(series.count_changes(after, before, ("id",)).first()) == (4, 0, 2, 2)
    assert tuple(series.count_changes(None, after, ("id",)).first()) == (6, 6, 0, 0)


def test_readers_keep_the_last_complete_version(spark, scratch):
    versions = TableVersions(spark, scratch)
    one, two = spark.range(3), spark.range(5)
    assert versions.publish({"a": one, "b": one}) == 1
    broken = two.withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        versions.publish({"a": two, "b": broken})
    assert versions.numbers() == [1] and {n: df.count() for n, df in versions.read().items()} == {"a": 3, "b": 3}
    assert versions.publish({"b": two}, load="later") == 2
    assert {n: df.count() for n, df in versions.read().items()} == {"a": 3, "b": 5}
    assert versions.read(1)["b"].count() == 3 and versions.describe(2)["load"] == "later"


def test_a_stopped_load_goes_on_after_the_last_version(spark, sf_small, scratch, monkeypatch):
    whole = series.publish_table_versions(spark, sf_small).collect()
    assert len(whole) == 32 and sum(r.added for r in whole if r.version == 2) > 0
    rows = {(r.version, r.table): r.rows for r in whole}
    assert all(r.rows == rows.get((r.version - 1, r.table), 0) + r.added - r.removed for r in whole)

    with monkeypatch.context() as patched:
        patched.setattr(series, "publish_increment", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            series.publish_table_versions(spark, sf_small, out_dir=scratch)
    before = contents(TableVersions(spark, scratch).read())
    for _ in range(2):
        assert sorted(series.publish_table_versions(spark, sf_small, out_dir=scratch).collect()) == sorted(whole)
    assert contents(TableVersions(spark, scratch).read(1)) == before


def test_each_extract_of_a_series_builds_on_the_last(spark, sf_small, scratch):
    found = series.migrate_extract_series(spark, sf_small, out_dir=scratch).collect()
    after = {}
    for row in sorted(found):
        assert row.rows_before == after.get(row.table, row.rows_before)
        after |= {row.table: row.rows_after} if row.written else {}
    versions = TableVersions(spark, scratch)
    stored, numbers = contents(versions.read()), versions.numbers()
    assert {name: len(rows) for name, rows in stored.items()} == after and len(numbers) > 1
    assert sorted(series.migrate_extract_series(spark, sf_small, out_dir=scratch).collect()) == sorted(found)
    assert versions.numbers() == numbers and contents(versions.read()) == stored


def test_a_stop_while_a_table_is_replaced_loses_no_earlier_load(spark, sf_small, scratch):
    increment.append_new_users(spark, sf_small, out_dir=scratch)
    tables = StoredTables(spark, sf_small, scratch)
    users = tables["Usuario"].collect()
    broken = tables["Usuario"].withColumn("usua_username", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace("Usuario", broken)
    assert sorted(StoredTables(spark, sf_small, scratch)["Usuario"].collect()) == sorted(users)

    tables["Usuario"].limit(5).write.parquet(f"{scratch}/_replacing/Usuario-copy")
    tables._folders.move(f"{scratch}/Usuario", f"{scratch}/_replaced/Usuario-old")
    tables._folders.move(f"{scratch}/_replacing/Usuario", f"{scratch}/_replaced/unfinished")
    tables._folders.move(f"{scratch}/_replacing/Usuario-copy", f"{scratch}/_replacing/Usuario")
    assert StoredTables(spark, sf_small, scratch)["Usuario"].count() == 5
