"""Reports of the declared rules over the migrated tables, before anything is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.checks import check_foreign_key, check_lengths, check_not_null, check_primary_key, row_flags
from relata.plans import specs
from relata.plans.migration import Migration
from relata.session import run_concurrently


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_violations(m: Migration) -> dict[str, tuple[int, int]]:
    """(rows, violations) per table, counted by one small job per table, run side by side."""
    def count(spec):
        row = row_flags(m[spec.name], spec, m.tables).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("violations")).first()
        return int(row["rows"]), int(row["violations"])

    return run_concurrently({spec.name: (lambda spec=spec: count(spec)) for spec in specs.TABLES})


def write_tables(tables: dict[str, DataFrame], target: str) -> None:
    """Writes every table to ``<target>/<name>`` (replacing it), the writes running side by side."""
    run_concurrently({name: (lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{target}/{name}"))
                      for name, df in tables.items()})


def primary_key_report(m: Migration) -> DataFrame:
    """Per table: key columns, rows with a NULL key part, repeated key values and their rows."""
    frames = []
    for spec in specs.TABLES:
        frames.append(check_primary_key(m[spec.name], spec.key).select(
            F.lit(spec.name).alias("table"), F.lit(",".join(spec.key)).alias("key_columns"),
            "null_keys", "repeated_keys", "repeated_rows"))
    return _union(frames)


def foreign_key_report(m: Migration) -> DataFrame:
    """Per declared reference: child rows whose non-NULL reference finds no parent."""
    frames = []
    for spec in specs.TABLES:
        for ref in spec.references:
            orphans = check_foreign_key(m[spec.name], m[ref.parent], ref.column, ref.parent_column)
            frames.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(spec.name).alias("child_table"), F.lit(ref.column).alias("child_column"),
                F.lit(ref.parent).alias("parent_table"), "orphans"))
    return _union(frames)


def not_null_report(m: Migration) -> DataFrame:
    """Per required column of the ten loaded tables: rows where it is NULL."""
    frames = []
    for spec in specs.TABLES:
        if spec.loaded:
            frames.append(check_not_null(m[spec.name], spec.not_null).select(
                F.lit(spec.name).alias("table"), "column", F.col("nulls").cast("bigint")))
    return _union(frames)


def length_report(m: Migration) -> DataFrame:
    """Per limited text column of the ten loaded tables: values over the limit and the longest."""
    frames = []
    for spec in specs.TABLES:
        if spec.loaded and spec.lengths:
            frames.append(check_lengths(m[spec.name], spec.lengths).select(
                F.lit(spec.name).alias("table"), "column", "max_length", "over", "longest"))
    return _union(frames)
