"""Linked person records and trading communities against a union-find over the raw rows."""

from __future__ import annotations

import duckdb

from relata.plans import entities


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def rows(base_dir, sql):
    con = duckdb.connect()
    for t in ("maestra", "maestra_delta"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_link_person_records_matches_union_find(spark, sf_small):
    records = rows(sf_small, """
        SELECT Cli_Dni, lower(trim(Cli_Mail)) FROM maestra WHERE Cli_Dni IS NOT NULL
        UNION ALL SELECT Publ_Cli_Dni, lower(trim(Publ_Cli_Mail)) FROM maestra WHERE Publ_Cli_Dni IS NOT NULL
        UNION ALL SELECT Cli_Dni, lower(trim(Cli_Mail)) FROM maestra_delta WHERE Cli_Dni IS NOT NULL
        UNION ALL SELECT Publ_Cli_Dni, lower(trim(Publ_Cli_Mail)) FROM maestra_delta WHERE Publ_Cli_Dni IS NOT NULL""")
    nodes = {d for d, _ in records}
    by_mail = {}
    for d, m in records:
        if m:
            by_mail.setdefault(m, set()).add(d)
    edges = [(min(ds), d) for ds in by_mail.values() for d in ds]
    root = union_find(nodes, edges)
    size = {}
    for n in nodes:
        size[root[n]] = size.get(root[n], 0) + 1
    mails = {}
    for m, ds in by_mail.items():
        mails.setdefault(root[next(iter(ds))], set()).add(m)
    got = {r["dni"]: (r["group_id"], r["group_size"], r["emails"])
           for r in entities.link_person_records(spark, sf_small).collect()}
    assert got == {n: (root[n], size[root[n]], len(mails.get(root[n], ()))) for n in nodes}


def test_trade_components_matches_union_find(spark, sf_small):
    pairs = rows(sf_small, """
        SELECT CASE WHEN Cli_Dni IS NOT NULL THEN 'P' || Cli_Dni END,
               CASE WHEN Publ_Empresa_Cuit IS NOT NULL THEN 'C' || Publ_Empresa_Cuit
                    WHEN Publ_Cli_Dni IS NOT NULL THEN 'P' || Publ_Cli_Dni END
        FROM maestra""")
    nodes = {p for pair in pairs for p in pair if p is not None}
    edges = [(a, b) for a, b in pairs if a is not None and b is not None]
    root = union_find(nodes, edges)
    size = {}
    for n in nodes:
        size[root[n]] = size.get(root[n], 0) + 1
    got = {r["party"]: (r["component"], r["size"]) for r in entities.trade_components(spark, sf_small).collect()}
    assert got == {n: (root[n], size[root[n]]) for n in nodes}
