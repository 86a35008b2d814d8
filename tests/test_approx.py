"""Approximate jobs stay within their stated error against exact counts."""

from __future__ import annotations

import duckdb

from relata.plans import extract_reports


def exact(base_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW maestra AS SELECT * FROM read_parquet('{base_dir}/maestra.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_buyers_within_three_percent(spark, sf_medium):
    truth = dict(exact(sf_medium, "SELECT Publ_Empresa_Cuit, count(DISTINCT Cli_Dni) FROM maestra "
                                  "WHERE Publ_Empresa_Cuit IS NOT NULL GROUP BY 1"))
    got = {r["cuit"]: r["buyers"] for r in extract_reports.approx_distinct_buyers_per_company(spark, sf_medium).collect()}
    assert got.keys() == truth.keys()
    for cuit, n in truth.items():
        assert abs(got[cuit] - n) <= 0.03 * n


def test_heavy_sellers_found_with_shares_within_five_percent(spark, sf_medium):
    rows = exact(sf_medium, """
        WITH s AS (SELECT CASE WHEN Publ_Empresa_Cuit IS NOT NULL THEN 'C' || Publ_Empresa_Cuit
                               WHEN Publ_Cli_Dni IS NOT NULL THEN 'P' || Publ_Cli_Dni END AS seller FROM maestra)
        SELECT seller, count(*) / (SELECT count(seller) FROM s) FROM s WHERE seller IS NOT NULL GROUP BY 1""")
    truth = dict(rows)
    got = {r["seller"]: r["share"] for r in extract_reports.approx_heavy_sellers(spark, sf_medium).collect()}
    assert {s for s, v in truth.items() if v >= 0.011} <= got.keys()
    assert all(truth[s] >= 0.009 for s in got)
    assert all(abs(got[s] - truth[s]) <= 0.05 * truth[s] for s in got)


def test_price_quantiles_within_two_percent(spark, sf_medium):
    rows = exact(sf_medium, """
        WITH p AS (SELECT DISTINCT lower(rtrim(Publicacion_Rubro_Descripcion)) AS f, Publicacion_Cod,
                          Publicacion_Precio AS price FROM maestra WHERE Publicacion_Precio IS NOT NULL),
             r AS (SELECT f, price, row_number() OVER (PARTITION BY f ORDER BY price) AS k, count(*) OVER (PARTITION BY f) AS n
                   FROM p)
        SELECT (SELECT min(Publicacion_Rubro_Descripcion) FROM maestra
                WHERE lower(rtrim(Publicacion_Rubro_Descripcion)) IS NOT DISTINCT FROM r.f) AS category,
               max(n), min(price) FILTER (WHERE k >= 0.5 * n), min(price) FILTER (WHERE k >= 0.9 * n)
        FROM r GROUP BY f""")
    truth = {c: (n, float(p50), float(p90)) for c, n, p50, p90 in rows}
    got = {r["category"]: (r["listings"], r["p50"], r["p90"])
           for r in extract_reports.approx_price_quantiles_per_category(spark, sf_medium).collect()}
    assert got.keys() == truth.keys()
    for c, (n, p50, p90) in truth.items():
        assert got[c][0] == n
        assert abs(got[c][1] - p50) <= 0.02 * p50 and abs(got[c][2] - p90) <= 0.02 * p90
