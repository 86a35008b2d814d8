"""Listing versions and refreshed categories on hand-written extracts and in the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.plans import history
from relata.plans.history import listing_history, refresh_main_categories
from relata.sources.tables import SOURCE_SCHEMA


def test_a_returning_state_opens_a_new_version(spark, scratch):
    def rows(states):
        table = spark.createDataFrame(states, "lote int, Publicacion_Cod bigint, Publicacion_Stock bigint")
        missing = [f.split()[:2] for f in SOURCE_SCHEMA.split(", ") if f.split()[0] not in table.columns]
        return table.withColumns({name: F.lit(None).cast(kind) for name, kind in missing})

    rows([(0, 1, 5), (0, 2, None)]).drop("lote").write.parquet(f"{scratch}/maestra.parquet")
    later = [(1, 1, 5), (1, 1, 5), (2, 1, 4), (3, 1, 4), (3, 1, 3), (4, 1, 5), (3, 2, None), (2, 3, 1)]
    rows(later).write.parquet(f"{scratch}/maestra_lotes.parquet")
    found = listing_history(spark, scratch, out_dir=f"{scratch}/out")
    assert sorted(map(tuple, found.select("code", "from_lote", "until_lote", "stock").collect())) == \
        [(1, 0, 2, 5), (1, 2, 4, 4), (1, 4, None, 5), (2, 0, None, None), (3, 2, None, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/set_aside").collect()] == [(1, 3, 2)]


def test_stored_companies_get_their_new_category_and_keep_the_rest(spark, sf_medium, scratch):
    history.StoredTables(spark, sf_medium, scratch).ensure(["Empresa"])
    before = {r.empr_documento: r.asDict() for r in spark.read.parquet(f"{scratch}/Empresa").collect()}
    changed = refresh_main_categories(spark, sf_medium, out_dir=scratch).collect()
    for row in changed:
        assert before[row.cuit]["empr_rubroPrincipal"] == row.old_category
        before[row.cuit]["empr_rubroPrincipal"] = row.new_category
    assert {r.empr_documento: r.asDict() for r in spark.read.parquet(f"{scratch}/Empresa").collect()} == before
    assert refresh_main_categories(spark, sf_medium, out_dir=scratch).count() == 0
