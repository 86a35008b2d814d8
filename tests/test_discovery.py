"""Keys, references and typing errors against brute force on small tables."""

from __future__ import annotations

import random
from itertools import combinations

from relata.plans import discovery
from relata.reference import reference_sql
from relata.sources.tables import SOURCE_COLUMNS, read_table
from tests.compare import duckdb_rows, same_rows


def keys_by_hand(rows, columns, most):
    rows = set(rows)
    for size in range(1, most + 1):
        found = [s for s in combinations(range(len(columns)), size) if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
        if found:
            return [tuple(columns[i] for i in s) for s in found]
    return []


def test_smallest_keys_match_trying_every_set(spark):
    rng = random.Random(4)
    for width, values in ((4, 3), (5, 2), (3, 30)):
        columns = [f"c{i}" for i in range(width)]
        rows = [tuple(rng.choice([None, *range(values)]) for _ in columns) for _ in range(25)]
        table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns)).distinct()
        assert discovery.smallest_keys(table) == keys_by_hand(rows, columns, 3)
    assert discovery.smallest_keys(spark.createDataFrame([(1, None)], "a int, b int")) == [("a",), ("b",)]


def test_found_keys_identify_the_rows_of_each_table(spark, sf_small):
    found = discovery.find_table_keys(spark, sf_small).collect()
    assert {("compras", "comp_id", 0), ("facturas", "fact_id", 0)} <= set(map(tuple, found))
    for row in found:
        table = read_table(spark, sf_small, row.table).distinct()
        assert table.select(*row.key_columns.split(",")).distinct().count() == table.count()


def test_references_match_comparing_all_columns(spark, sf_small):
    values = {}
    for table in discovery.RAW_TABLES:
        rows = read_table(spark, sf_small, table, SOURCE_COLUMNS if table == "maestra" else None)
        collected = rows.collect()
        for name, kind in rows.dtypes:
            values[table, name] = "integer" if kind in ("int", "bigint") else kind, {r[name] for r in collected} - {None}
    expected = [(*a, *b, len(x), len(x & y)) for a, (kind, x) in values.items() for b, (other, y) in values.items()
                if a != b and kind == other and x and 10 * len(x & y) >= 9 * len(x)]
    assert sorted(map(tuple, discovery.find_references(spark, sf_small).collect())) == sorted(expected)


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = [b[:i] + b[i + 1:] for i in range(len(b))]
    return a in cuts if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_near_names_match_comparing_every_pair(spark):
    names = sorted({"", "a", "ab", "ba", "aab", "abb", "ñandú", "nandú", "ñandu", "ñand", "xñandú", "calle 1", "calle 12", "calle  1"})
    rows = [(kind, name) for kind in ("street", "category") for name in names]
    found = discovery.near_names(spark.createDataFrame(rows, "kind string, name string")).collect()
    assert sorted((r.name, r.near) for r in found if r.kind == "street") == \
        [(a, b) for a in names for b in names if a < b and len(b) - len(a) < 2 and one_error(a, b)]


def test_typing_errors_match_their_sql_on_more_names(spark, sf_medium):
    columns, expected = duckdb_rows(sf_medium, reference_sql("find_typing_errors"))
    result = discovery.find_typing_errors(spark, sf_medium)
    assert result.columns == columns and expected
    assert same_rows([tuple(r) for r in result.collect()], expected) == (True, "")
