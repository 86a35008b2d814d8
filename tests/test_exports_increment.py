"""A later batch of exports gives the tables that one load of all loadable records would give, and only once."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.plans import exports
from relata.plans.exports_increment import (
    EXPORTS,
    load_exports_increment,
    open_operational,
    retry_quarantined,
    retry_quarantined_exports,
)
from relata.plans.increment import migrate_increment
from relata.plans.stored import StoredTables
from relata.sources.tables import read_table

AS_OF = "2017-01-01 00:00:00"


def rows_of(spark, target):
    methods = {r.medi_id: r.medi_descripcion.lower() for r in spark.read.parquet(f"{target}/MedioPago").collect()}
    tables = {name: [r.asDict() for r in spark.read.parquet(f"{target}/{name}").collect()] for name in EXPORTS}
    for row in tables["Factura"]:
        row["fact_idMedioPago"] = methods[row["fact_idMedioPago"]]
    return {name: sorted(map(str, rows)) for name, rows in tables.items()}


def test_a_later_batch_equals_one_load_of_all_records(spark, sf_small, tmp_path):
    target, merged = str(tmp_path / "target"), str(tmp_path / "merged")
    tables = open_operational(spark, sf_small, AS_OF, target)
    first = rows_of(spark, target)
    # One input with the records loaded so far and the later ones whose ids are not loaded.
    read_table(spark, sf_small, "maestra").write.parquet(f"{merged}/maestra.parquet")
    for name, (export, key) in EXPORTS.items():
        loaded = tables[name].select(key)
        old, new = read_table(spark, sf_small, export), read_table(spark, sf_small, f"{export}_delta")
        old.join(loaded, key, "left_semi").unionByName(new.join(loaded, key, "left_anti")) \
            .write.parquet(f"{merged}/{export}.parquet")

    found = {r.table: r for r in load_exports_increment(spark, sf_small, AS_OF, target).collect()}
    exports.load_application_exports(spark, merged, AS_OF, str(tmp_path / "whole"))
    after = rows_of(spark, target)
    assert after == rows_of(spark, str(tmp_path / "whole"))
    for name, (export, _) in EXPORTS.items():
        row, records = found[name], read_table(spark, sf_small, f"{export}_delta").distinct().count()
        assert set(first[name]) <= set(after[name])
        assert (row.rows_before, row.rows_before + row.added) == (len(first[name]), len(after[name]))
        assert row.added + row.repeated + row.rejected == records and row.added and row.repeated
        aside = spark.read.parquet(f"{target}/quarantine/source={export}_delta")
        assert aside.where("reason = 'already_loaded'").count() == row.repeated and aside.count() == row.repeated + row.rejected

    again = load_exports_increment(spark, sf_small, AS_OF, target).collect()
    assert all(r.added == 0 for r in again) and rows_of(spark, target) == after


def with_early_records(spark, base_dir, out_dir):
    """The tables of ``base_dir`` and, made up for the test, purchases of listings that only the later extract knows, with ratings."""
    tables = {name: read_table(spark, base_dir, name) for name in ("maestra", "maestra_delta", *(e for e, _ in EXPORTS.values()))}
    companies = {name: tables[name].where("Publ_Empresa_Cuit is not null").select(F.col("Publicacion_Cod").alias("comp_idPublicacion"))
                 for name in ("maestra", "maestra_delta")}
    buyer = tables["maestra"].where("Cli_Dni is not null").agg(F.min("Cli_Dni")).first()[0]
    early = companies["maestra_delta"].distinct().join(companies["maestra"], "comp_idPublicacion", "left_anti").select(
        (F.col("comp_idPublicacion") + 10**9).alias("comp_id"), F.lit("2017-05-01").cast("timestamp_ntz").alias("comp_fecha"),
        F.lit(1).alias("comp_cantidad"), "comp_idPublicacion", F.lit(buyer).alias("comp_dniComprador"))
    ratings = early.select(F.col("comp_id").alias("cali_id"), F.lit(4).alias("cali_cantEstrellas"), F.lit("Bien").alias("cali_descripcion"),
                           F.col("comp_id").alias("cali_idCompra"), F.col("comp_dniComprador").alias("cali_dniCalificador"))
    tables["compras"] = tables["compras"].unionByName(early)
    tables["calificaciones"] = tables["calificaciones"].unionByName(ratings)
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def test_waiting_records_load_after_a_later_extract(spark, sf_small, tmp_path):
    base, target = with_early_records(spark, sf_small, str(tmp_path / "base")), str(tmp_path / "target")
    tables = open_operational(spark, base, AS_OF, target)
    first = rows_of(spark, target)
    waiting = {name: tables.quarantined(export).count() for name, (export, _) in EXPORTS.items()}
    found = {r.table: r for r in retry_quarantined_exports(spark, base, AS_OF, target).collect()}
    after = rows_of(spark, target)
    # The same exports, loaded at once into tables that have seen the later extract.
    whole = str(tmp_path / "whole")
    migrate_increment(spark, base, AS_OF, out_dir=whole)
    exports.load_application_exports(spark, base, AS_OF, whole)
    assert after == rows_of(spark, whole)
    for name, (export, _) in EXPORTS.items():
        row = found[name]
        assert set(first[name]) <= set(after[name])
        assert (row.waiting, row.loaded) == (waiting[name], len(after[name]) - len(first[name]))
        left = [sorted(map(tuple, StoredTables(spark, base, t).quarantined(export).collect())) for t in (target, whole)]
        assert left[0] == left[1] and len(left[0]) == row.left == row.waiting - row.loaded
    assert found["Compra"].loaded and found["Calificacion"].loaded
    again = retry_quarantined(StoredTables(spark, base, target), base).collect()
    assert all(r.loaded == 0 for r in again) and rows_of(spark, target) == after
