"""The remaining generic operators on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.operators import (
    append_missing,
    apply_defaults,
    conform_types,
    distinct_folded,
    distinct_rows,
    filter_rows,
    group_count,
    join_parent,
    list_values,
    lookup_composite_key,
    project_role,
    recode,
    top_k,
    union_roles,
)
from relata.plans import specs
from relata.sources import append_rows, insert_select, write_clustered


def test_seed_rows_and_typed_insert_fill_defaults(spark, tmp_path):
    roles = spark.createDataFrame([], "id bigint, name string")
    seeded = append_rows(roles, [(1, "Administrador"), (2, "Cliente")])
    loaded = insert_select(seeded, specs.ROL, ["rol_id", "rol_descripcion"], path=str(tmp_path / "Rol"))
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in specs.ROL.schema]
    assert all(r["rol_habilitado"] is True for r in spark.read.parquet(str(tmp_path / "Rol")).collect())


def test_explicit_null_is_kept_by_defaults(spark):
    df = spark.createDataFrame([(1, "x", None)], "rol_id int, rol_descripcion string, rol_habilitado boolean")
    assert apply_defaults(df, specs.ROL).first()["rol_habilitado"] is None


def test_conform_types_fails_on_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(2 ** 40, "x")], "rol_id bigint, rol_descripcion string")
    with pytest.raises(Exception):
        conform_types(df, specs.ROL).collect()


def test_filter_rows_treats_unknown_as_false(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, v string")
    assert [r["id"] for r in filter_rows(df, F.col("v") != "a", F.col("id").isin(1, 2, 3)).collect()] == [3]


def test_recode_sends_unknown_and_null_to_default(spark):
    df = spark.createDataFrame([("Compra Inmediata",), ("COMPRA INMEDIATA ",), ("Subasta",), (None,)], "t string")
    got = [r[0] for r in df.select(recode("t", {"Compra Inmediata": 1}, 2)).collect()]
    assert got == [1, 1, 2, 2]


def test_role_projection_and_union(spark):
    df = spark.createDataFrame([(1, "a", 2, "b"), (None, "x", 3, "c"), (1, "a", None, "z")],
                               "d1 bigint, n1 string, d2 bigint, n2 string")
    assert project_role(df, "d1", {"dni": "d1", "name": "n1", "kind": None}).count() == 2
    stacked = union_roles(df, [("d1", {"dni": F.col("d1"), "name": F.col("n1")}),
                               ("d2", {"dni": F.col("d2"), "name": F.col("n2")})])
    assert sorted(tuple(r) for r in stacked.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_distinct_and_folded_distinct(spark):
    df = spark.createDataFrame([("Libros", 1), ("LIBROS ", 1), ("Libros", 1), ("Arte", 2)], "c string, n int")
    assert distinct_rows(df).count() == 3
    assert sorted(tuple(r) for r in distinct_folded(df, ["c"], ["n"]).collect()) == [("Arte", 2), ("LIBROS ", 1)]


def test_group_count_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert {r["k"]: r["count"] for r in group_count(df, ["k"]).collect()} == {"a": 1, None: 2}


def test_list_values_orders_and_prefixes(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string")
    got = {r["k"]: (r["values"], r["n_values"]) for r in list_values(df, ["k"], "v", sep=", ", prefix="x.").collect()}
    assert got == {1: ("x.a, x.b", 2), 2: ("x.c", 1)}


def test_top_k_takes_the_first_rows_by_order(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    assert [r["id"] for r in top_k(df, [F.desc("g"), F.asc("id")], 3).collect()] == [2, 5, 8]


def test_join_parent_and_append_missing(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id int, parent int")
    parent = spark.createDataFrame([(10, "keep"), (20, "drop")], "parent int, state string")
    assert [r["id"] for r in join_parent(child, parent, ["parent"], F.col("state") == "keep").collect()] == [1]
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    incoming = spark.createDataFrame([(1, "changed"), (2, "b")], "k int, v string")
    merged = append_missing(target, incoming, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in append_missing(merged, incoming, ["k"]).collect()) == [(1, "a"), (2, "b")]


def test_composite_lookup(spark):
    df = spark.createDataFrame([("Calle A", 1), ("calle a ", 1), ("Calle B", 2)], "s string, n int")
    dim = spark.createDataFrame([(7, "CALLE A", 1)], "id int, s string, n int")
    got = lookup_composite_key(df, dim, [(F.lower(F.rtrim("s")), F.lower(F.rtrim("s"))), ("n", "n")], "id", "out")
    assert sorted((r["s"], r["out"]) for r in got.collect()) == [("Calle A", 7), ("Calle B", None), ("calle a ", 7)]


def test_clustered_write_keeps_contents(spark, tmp_path):
    df = spark.createDataFrame([(i, f"User{i % 7}") for i in range(50)], "usua_id int, usua_username string")
    write_clustered(df, str(tmp_path / "u"), ["usua_username"])
    back = spark.read.parquet(str(tmp_path / "u"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_clustered_files_hold_disjoint_sorted_key_ranges(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    # Small data would otherwise be coalesced into one file by adaptive execution.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.createDataFrame([(i, f"User{(i * 7919) % 997:04d}") for i in range(2000)],
                               "usua_id int, usua_username string")
    write_clustered(df.repartition(5), str(tmp_path / "u"), ["usua_username"])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = sorted(
        (r["lo"], r["hi"]) for r in spark.read.parquet(str(tmp_path / "u"))
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min(F.lower("usua_username")).alias("lo"), F.max(F.lower("usua_username")).alias("hi")).collect())
    assert len(ranges) > 1
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
