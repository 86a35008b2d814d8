"""Operators: dense keys, guarded lookups, per-key mode and connected components against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from relata.operators import assign_keys, connected_components, continue_keys, lookup_key, mode_per_key


def test_keys_are_dense_ordered_and_independent_of_layout(spark):
    values = list(range(500))
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([(v, f"n{v:04d}") for v in values], "v int, name string")
    results = []
    for parts in (1, 3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        keyed = assign_keys(df.repartition(parts), [F.col("name").asc()], "id")
        results.append(sorted((r["id"], r["name"]) for r in keyed.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
    assert [i for i, _ in results[0]] == list(range(1, 501))
    assert [n for _, n in results[0]] == sorted(n for _, n in results[0])


def test_keys_of_an_empty_table(spark):
    df = spark.createDataFrame([], "name string")
    assert assign_keys(df, [F.col("name").asc()], "id").count() == 0


def test_continue_keys_numbers_after_the_highest_kept_id(spark):
    existing = spark.createDataFrame([(101, "a"), (105, "b")], "id bigint, name string")
    new = spark.createDataFrame([("c",)], "name string")
    assert [r["id"] for r in continue_keys(existing, new, "id", [F.col("name").asc()]).collect()] == [106]


def test_lookup_gives_null_on_no_match_and_null_key(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    dim = spark.createDataFrame([("a", 1), (None, 2)], "k string, id int")
    got = {r["k"]: r["out"] for r in lookup_key(df, dim, [("k", "k")], "id", "out").collect()}
    assert got == {"a": 1, "z": None, None: None}


def test_lookup_fails_on_several_matches_and_never_multiplies_rows(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, id int")
    with pytest.raises(Exception, match="ambiguous"):
        lookup_key(df, dim, [("k", "k")], "id", "out").collect()
    unique = spark.createDataFrame([("b", 3)], "k string, id int")
    assert lookup_key(df, unique, [("k", "k")], "id", "out").count() == 2


def test_mode_per_key_counts_null_as_a_value_and_breaks_ties(spark):
    rows = [("c1", "X")] * 2 + [("c1", None)] * 2 + [("c1", "y")] * 2 + [("c2", None)] * 3 + [("c2", "Z")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: (r["mode_value"], r["mode_count"], r["mode_tied"])
           for r in mode_per_key(df, ["k"], "v").collect()}
    assert got == {"c1": ("X", 2, True), "c2": (None, 3, False)}


def brute_force_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]
    edges += [(i, i) for i in range(500, 505)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df, "src", "dst").collect()}
    assert got == brute_force_components(edges)
