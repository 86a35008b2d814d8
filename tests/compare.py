"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["maestra", "maestra_delta", "maestra_lotes", "compras", "ofertas", "calificaciones", "facturas", "factura_items"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, repr(_norm(x)) if x is not None else "") for x in row)


def same_rows(left: list[tuple], right: list[tuple], tolerance: float = 1e-9) -> tuple[bool, str]:
    """True when both hold the same rows, in any order; floats compare within ``tolerance``."""
    if len(left) != len(right):
        return False, f"{len(left)} rows against {len(right)}"
    a = sorted((tuple(r) for r in left), key=_key)
    b = sorted((tuple(r) for r in right), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=tolerance, abs_tol=tolerance):
                    return False, f"{x} != {y}"
            elif _norm(u) != _norm(v) if (u is not None and v is not None) else (u is not v):
                return False, f"{x} != {y}"
    return True, ""
