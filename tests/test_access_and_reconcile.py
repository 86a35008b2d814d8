"""The declared access model and the comparison of migrated listings with their extract, on rows made up for the tests."""

from __future__ import annotations

from relata.plans.grants import migrate_grants
from relata.plans.migration import build_all
from relata.plans.reconcile import compare_listings
from tests.sources import COMPANY, buyer, row, source

ACCESSES = "acce_id long, acce_rol string, acce_funcionalidad string"


def test_declared_accesses_become_roles_features_and_grants(spark, tmp_path):
    spark.createDataFrame([
        (9, "Auditor", "Facturas"), (5, "auditor ", "facturas"), (7, "Soporte", None), (6, None, "Rubros"),
        (8, " ", ""), (3, "cliente", "Rubros"), (2, "x" * 51, "Nunca"), (4, "Auditor", "Facturas"),
    ], ACCESSES).write.parquet(f"{tmp_path}/accesos.parquet")
    got = migrate_grants(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "Administrador", True, 1, "Rubros"), (1, "Administrador", True, 2, "Facturas"),
        (2, "Cliente", True, 1, "Rubros"), (3, "Empresa", True, None, None),
        (4, "Auditor", True, 2, "Facturas"), (5, "Soporte", True, None, None)], key=str)
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine/source=accesos").collect()
    assert [(r["acce_id"], r["reason"]) for r in aside] == [(2, "name_too_long")]


def test_without_declarations_only_the_own_roles_exist(spark, tmp_path):
    spark.createDataFrame([], ACCESSES).write.parquet(f"{tmp_path}/accesos.parquet")
    assert [r["rol_id"] for r in migrate_grants(spark, str(tmp_path)).orderBy("rol_id").collect()] == [1, 2, 3]


def test_reconciliation_tells_kept_respelled_and_lost_values(spark):
    rows = [row(COMPANY), row(COMPANY, buyer(5, "Ana", "Paz")),
            row(COMPANY, Publicacion_Cod=2, Publicacion_Tipo="subasta", Publicacion_Estado="Pausada",
                Publicacion_Rubro_Descripcion="hogar ")]
    src = source(spark, rows)
    got = {r["column"]: tuple(r)[1:] for r in compare_listings(src, build_all(src, "2017-01-01 00:00:00").tables).collect()}
    assert len(got) == 21 and all(compared == 2 == same + spelling + lost for compared, same, spelling, lost in got.values())
    assert got.pop("Publicacion_Tipo") == (2, 1, 1, 0)
    assert got.pop("Publicacion_Estado") == (2, 1, 0, 1)
    assert got.pop("Publicacion_Rubro_Descripcion") == (2, 1, 1, 0)
    assert set(got.values()) == {(2, 2, 0, 0)}
