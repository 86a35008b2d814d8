"""Incremental loads: idempotent appends, merged listings, and a resumed load equal to an uninterrupted one."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.plans import increment
from relata.plans.migration import MigrationBuilder, conform
from relata.plans.quality import loadable_rows
from relata.plans.stored import StoredTables
from relata.sources.tables import read_source

AS_OF = "2017-01-01 00:00:00"


def test_appending_the_same_delta_twice_adds_nothing(spark, sf_small):
    m = MigrationBuilder(read_source(spark, sf_small), AS_OF, stage=True)
    delta = loadable_rows(read_source(spark, sf_small, "maestra_delta"))
    users = m["Usuario"].unionByName(increment.new_users(m["Usuario"], delta, m["Rol"], AS_OF))
    assert increment.new_users(users, delta, m["Rol"], AS_OF).count() == 0
    addresses = m["Domicilio"].unionByName(increment.new_addresses(m["Domicilio"], delta))
    assert increment.new_addresses(addresses, delta).count() == 0
    categories = m["Rubro"].unionByName(increment.new_categories(m["Rubro"], delta))
    assert increment.new_categories(categories, delta).count() == 0


def test_new_ids_continue_after_the_existing_ones(spark, sf_small):
    m = MigrationBuilder(read_source(spark, sf_small), AS_OF, stage=True)
    delta = loadable_rows(read_source(spark, sf_small, "maestra_delta"))
    top = m["Usuario"].agg(F.max("usua_id")).first()[0]
    ids = sorted(r["usua_id"] for r in increment.new_users(m["Usuario"], delta, m["Rol"], AS_OF).collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_upsert_keeps_one_row_per_code_and_is_idempotent(spark, sf_small):
    first = increment.upsert_listings(spark, sf_small)
    assert first.count() == first.select("publ_id").distinct().count()
    delta = loadable_rows(read_source(spark, sf_small, "maestra_delta"))
    m = MigrationBuilder(read_source(spark, sf_small), AS_OF, stage=True)
    again = increment.merged_listings(first, increment.build_listings(
        delta, m["Usuario"].unionByName(increment.new_users(m["Usuario"], delta, m["Rol"], AS_OF)),
        m["Rubro"].unionByName(increment.new_categories(m["Rubro"], delta))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, conform(first, "Publicacion").collect()))


def stored(spark, target, tables=increment.APPEND_ORDER):
    return {t: sorted(map(str, spark.read.parquet(f"{target}/{t}").collect())) for t in tables}


def test_resumed_appends_equal_an_uninterrupted_run(spark, sf_small, tmp_path):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    added = {r["table"]: r["added"] for r in increment.resume_increment(spark, sf_small, out_dir=whole).collect()}
    tables = StoredTables(spark, sf_small, stopped, AS_OF)
    tables.ensure(["Rol", *increment.APPEND_ORDER])
    before = stored(spark, stopped)
    delta = loadable_rows(read_source(spark, sf_small, "maestra_delta"))
    increment.apply_appends(tables, delta, "maestra_delta", AS_OF, stop_after=2)
    # Half of the third table's new rows, as a stop in the middle of the append would leave it.
    staged = increment.new_categories(tables["Rubro"], delta)
    conform(staged, "Rubro").write.parquet(f"{stopped}/_appends/maestra_delta/Rubro")
    tables.append("Rubro", staged.limit(1))
    for _ in range(2):
        resumed = increment.resume_increment(spark, sf_small, out_dir=stopped)
        assert {r["table"]: r["added"] for r in resumed.collect()} == added
        assert stored(spark, stopped) == stored(spark, whole)
    assert all(len(rows) == len(before[t]) + added[t] for t, rows in stored(spark, whole).items())


def test_appends_and_changes_are_found_in_the_stored_tables(spark, sf_small, tmp_path):
    target = str(tmp_path)
    new = increment.append_new_users(spark, sf_small, out_dir=target).collect()
    assert new and set(map(str, new)) <= set(stored(spark, target, ["Usuario"])["Usuario"])
    assert increment.append_new_users(spark, sf_small, out_dir=target).count() == 0
    merged = increment.upsert_listings(spark, sf_small, out_dir=target)
    assert stored(spark, target, ["Publicacion"])["Publicacion"] == sorted(map(str, merged.collect()))
    changed = {str(r["dni"]): r["new_mail"] for r in
               increment.update_client_emails(spark, sf_small, out_dir=target).collect()}
    mails = {r["clie_documento"]: r["clie_mail"] for r in spark.read.parquet(f"{target}/Cliente").collect()}
    assert changed and changed == {dni: mails[dni] for dni in changed}


def test_every_delta_row_and_party_is_loaded_or_recorded(spark, sf_medium, tmp_path):
    target = str(tmp_path)
    first = {r["table"]: r for r in increment.migrate_increment(spark, sf_medium, out_dir=target).collect()}
    assert all(r["written"] for r in first.values())
    delta = read_source(spark, sf_medium, "maestra_delta")
    loadable = loadable_rows(delta)
    assert spark.read.parquet(f"{target}/quarantine").count() + loadable.count() == delta.count()
    left_out = {(r["kind"], r["document"]) for r in spark.read.parquet(f"{target}/parties_left_out").collect()}
    known = {("person", r[0]) for r in spark.read.parquet(f"{target}/Cliente").select("clie_documento").collect()} \
        | {("company", r[0]) for r in spark.read.parquet(f"{target}/Empresa").select("empr_documento").collect()}
    wanted = {("company" if c == "Publ_Empresa_Cuit" else "person", str(r[0]))
              for c in ("Cli_Dni", "Publ_Cli_Dni", "Publ_Empresa_Cuit")
              for r in loadable.select(c).distinct().collect() if r[0] is not None}
    assert left_out and wanted <= known | left_out and not known & left_out
    again = {r["table"]: r for r in increment.migrate_increment(spark, sf_medium, out_dir=target).collect()}
    assert all(r["rows_before"] == r["rows_after"] == first[t]["rows_after"] for t, r in again.items())


def test_increment_adds_what_the_append_jobs_add(spark, sf_small):
    summary = {r["table"]: r for r in increment.migrate_increment(spark, sf_small).collect()}
    assert all(r["written"] and r["violations"] == 0 for r in summary.values())
    appended = {
        "Usuario": increment.append_new_users(spark, sf_small).count(),
        "Domicilio": increment.append_new_addresses(spark, sf_small).count(),
        "Rubro": increment.append_new_categories(spark, sf_small).count(),
        "Visibilidad": increment.append_new_tiers(spark, sf_small).count(),
    }
    for table, added in appended.items():
        assert summary[table]["rows_after"] == summary[table]["rows_before"] + added, table
    assert summary["Publicacion"]["rows_after"] == increment.upsert_listings(spark, sf_small).count()
