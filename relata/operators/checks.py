"""Integrity checks as jobs that return violations.

Parquet tables do not enforce keys, references or NOT NULL, so each declared
rule becomes an aggregate over the table. Every check is one pass with a
map-side partial aggregate; reference checks are anti-joins against the
parent's distinct ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.text import fold, trimmed_length
from relata.operators.joins import flag_known

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Key parts as compared: text folded, other types exact."""
    types = dict(df.dtypes)
    return [fold(k) if types[k] == "string" else F.col(k) for k in keys]


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows with a NULL key part, repeated key values, and the rows holding them.

    Text key parts compare folded. One aggregate per key value, then one global
    aggregate over those: no join and no per-row state on the driver.
    """
    null_any = F.lit(False)
    for k in keys:
        null_any = null_any | F.col(k).isNull()
    names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select(*[c.alias(n) for n, c in zip(names, key_columns(df, keys))], null_any.alias("_null"))
    per_key = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null"))
    repeated = (~F.col("_null")) & (F.col("_n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(repeated).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent id."""
    ids = parent.select(F.col(parent_column).alias("_pid"))
    return child.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_pid"), "left_anti")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column, in one pass: (column, nulls)."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, nulls bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {stack}) as (column, nulls)"))


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per limited column: (column, max_length, over, longest); trailing blanks not counted."""
    if not limits:
        return df.sparkSession.createDataFrame([], "column string, max_length int, over bigint, longest int")
    aggs = []
    for c, n in limits.items():
        too_long = trimmed_length(c) > F.lit(n)
        aggs.append(F.count_if(too_long).alias(f"o_{c}"))
        aggs.append(F.max(F.when(too_long, trimmed_length(c))).alias(f"l_{c}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {n}, `o_{c}`, `l_{c}`" for c, n in limits.items())
    return counts.select(F.expr(f"stack({len(limits)}, {stack}) as (column, max_length, over, longest)")) \
        .select("column", F.col("max_length").cast("int"), F.col("over").cast("bigint"), F.col("longest").cast("int"))


def row_flags(df: DataFrame, spec, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Adds ``_bad``: true when the row breaks at least one rule of ``spec``.

    Rules: a NULL or repeated primary key (every row sharing a repeated key is
    flagged), a NULL required column, text over its length, an integer column
    outside the 32-bit range, and a non-NULL reference with no parent id.
    """
    parents = parents or {}
    bad = F.lit(False)
    for c in spec.not_null:
        bad = bad | F.col(c).isNull()
    for c, n in spec.lengths.items():
        bad = bad | F.coalesce(trimmed_length(c) > F.lit(n), F.lit(False))
    for c in spec.int_columns:
        bad = bad | F.coalesce((F.col(c) < F.lit(INT_MIN)) | (F.col(c) > F.lit(INT_MAX)), F.lit(False))
    keyed = df.withColumns({f"_pk{i}": c for i, c in enumerate(key_columns(df, spec.key))})
    names = [f"_pk{i}" for i in range(len(spec.key))]
    repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_pk_n")).where(F.col("_pk_n") > 1).withColumn("_pk_rep", F.lit(True))
    flagged = keyed.join(repeated.select(*names, "_pk_rep"), names, "left")
    bad = bad | F.coalesce(F.col("_pk_rep"), F.lit(False))
    known = []
    for ref in spec.references:
        parent = parents.get(ref.parent)
        if parent is None:
            continue
        known.append(f"_known_{ref.column}")
        flagged = flag_known(flagged, ref.column, parent, ref.parent_column, known[-1])
        bad = bad | (F.col(ref.column).isNotNull() & ~F.col(known[-1]))
    return flagged.withColumn("_bad", bad).drop(*[d for d in [*names, *known, "_pk_rep"] if d in flagged.columns])
