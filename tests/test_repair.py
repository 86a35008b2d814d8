"""A repaired extract has one record for each key, keeps its rows, and stays as it is when repaired again."""

from __future__ import annotations

from relata.plans.repair import repair, repair_extract
from relata.sources.tables import read_source
from tests.sources import COMPANY, buyer, row, seller, source


def test_most_frequent_record_wins_and_ties_go_to_the_first(spark):
    ana, anna = buyer(1, "Ana", "Paz"), buyer(1, "Anna", "Paz")
    rows = [row(COMPANY, ana), row(COMPANY, anna), row(COMPANY, anna), row(seller(1, "Ana", "Paz"), Publicacion_Cod=2),
            row(COMPANY, Publicacion_Cod=3, Publicacion_Stock=None), row(COMPANY, Publicacion_Cod=3, Publicacion_Stock=9)]
    repaired, discarded = repair(source(spark, rows))
    found = repaired.collect()
    assert {r.Cli_Nombre for r in found if r.Cli_Dni == 1} == {"Ana"}
    assert {r.Publicacion_Stock for r in found if r.Publicacion_Cod == 3} == {9}
    assert [(r.Dni, r.Nombre, r.rows) for r in discarded["person"].collect()] == [(1, "Anna", 2)]
    assert [(r.Publicacion_Cod, r.Publicacion_Stock, r.rows) for r in discarded["listing"].collect()] == [(3, None, 1)]


def test_row_takes_the_records_of_the_ids_its_listing_names(spark):
    other = COMPANY | {"Publ_Empresa_Cuit": "30-2", "Publ_Empresa_Razon_Social": "Otra"}
    found = repair(source(spark, [row(COMPANY), row(COMPANY), row(other), row(other, Publicacion_Cod=2)]))[0].collect()
    assert sorted((r.Publicacion_Cod, r.Publ_Empresa_Razon_Social) for r in found) == [(1, "Acme Nº:7")] * 3 + [(2, "Otra")]


def test_repairing_again_changes_nothing(spark, odd_dir, tmp_path):
    once = repair_extract(spark, odd_dir, str(tmp_path / "once"))
    twice = repair_extract(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert once.count() == read_source(spark, odd_dir).count()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert all(spark.read.parquet(f"{tmp_path}/twice/discarded/{kind}").isEmpty() for kind in ("person", "company", "tier", "listing"))


def test_columns_beside_an_id_that_the_listing_loses_stay(spark):
    person = {c: None for c in COMPANY} | seller(5, "Eva", "Sol")
    nobody = {c: None for c in COMPANY}
    found = repair(source(spark, [row(nobody), row(nobody), row(person), row(nobody, Publ_Cli_Nombre="Ida")]))[0].collect()
    assert [r.Publ_Cli_Dni for r in found] == [None] * 4
    assert sorted(r.Publ_Cli_Nombre or "" for r in found) == ["", "", "Eva", "Ida"]


def test_rows_bring_only_ids_to_the_joins(spark, tmp_path):
    source(spark, [row(COMPANY, buyer(1, "Ana", "Paz"))]).write.parquet(f"{tmp_path}/maestra.parquet")
    leaves = repair(read_source(spark, str(tmp_path)))[0]._jdf.queryExecution().sparkPlan().collectLeaves()
    read = [set(leaves.apply(i).schema().fieldNames()) for i in range(leaves.size())]
    rows = [columns for columns in read if {"Cli_Dni", "Publicacion_Cod"} <= columns]
    assert len(rows) == 1 and "Publicacion_Descripcion" not in rows[0]
