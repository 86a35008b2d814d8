"""Joins: scalar attachment, guarded lookups, parent joins, anti-join appends.

A lookup behaves like the legacy scalar subquery: no match gives NULL, a NULL
key matches nothing, and more than one match fails the job. It is written as
an aggregate on the dimension (one row per key, with the match count) and a
left equi-join, so it never drops or multiplies rows of the looked-up side.
The aggregate is written to the checkpoint area before the join. One of more
than ``BROADCAST_ROWS`` rows is shuffled, so that a job with many lookups does
not gather each of them on the driver; for a smaller one the strategy is left
to adaptive execution. Joins of whole tables use :func:`shuffled`: a load has
dozens, and even tables under the broadcast limit add up on the driver. A hot
key on the fact side is split by the skew-join rule, which does not apply to an
aggregate on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.text import col_
from relata.session import materialize


BROADCAST_ROWS = 10_000


def shuffled(df: DataFrame) -> DataFrame:
    """The side of a join that grows with the data: it is never gathered on the driver to be broadcast."""
    return df.hint("merge")


def looked_up(df: DataFrame, name: str) -> DataFrame:
    """Writes the looked-up side of a join and reads it back; a large one is never broadcast."""
    written = materialize(df, name)
    return shuffled(written) if written.count() > BROADCAST_ROWS else written


def attach_scalar(df: DataFrame, lookup: DataFrame, out: str) -> DataFrame:
    """Attaches the single value of a one-column, at most one-row query to every row.

    Spark evaluates the scalar subquery once and fails if it returns more than
    one row, as the legacy database does.
    """
    return df.withColumn(out, lookup.scalar())


def lookup_key(df: DataFrame, dim: DataFrame, keys: Sequence[tuple[Column | str, Column | str]],
               value: str, out: str, what: str = "lookup") -> DataFrame:
    """Resolves a key to a single value of ``dim``.

    ``keys`` pairs an expression on ``df`` with one on ``dim``; the pairs are
    compared with ``=``. The result column ``out`` holds the matching value,
    NULL on no match, and raises on more than one match.
    """
    names = [f"_lk{i}" for i in range(len(keys))]
    left = df.withColumns({n: col_(k) for n, (k, _) in zip(names, keys)})
    right = (
        dim.select(*[col_(d).alias(n) for n, (_, d) in zip(names, keys)], F.col(value).alias("_lk_value"))
        .groupBy(*names)
        .agg(F.min("_lk_value").alias("_lk_value"), F.count(F.lit(1)).alias("_lk_matches"))
    )
    joined = left.join(looked_up(right, "lookup"), on=names, how="left")
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(n).cast("string"), F.lit("NULL")) for n in names])
    guarded = F.when(
        F.col("_lk_matches") > 1,
        F.raise_error(F.concat(F.lit(f"ambiguous {what}: several matches for key ("), key_text, F.lit(")"))),
    ).otherwise(F.col("_lk_value"))
    return joined.withColumn(out, guarded).drop(*names, "_lk_value", "_lk_matches")


def lookup_derived_key(df: DataFrame, dim: DataFrame, expr: Column, dim_key: Column | str, value: str,
                       out: str, what: str = "lookup") -> DataFrame:
    """Resolves an id through a key computed from the row (a derived username)."""
    return lookup_key(df, dim, [(expr, dim_key)], value, out, what)


def lookup_composite_key(df: DataFrame, dim: DataFrame, on: Sequence[tuple[Column | str, Column | str]],
                         value: str, out: str, what: str = "lookup") -> DataFrame:
    """Resolves an id through several columns (an address by street and number)."""
    return lookup_key(df, dim, on, value, out, what)


def join_parent(child: DataFrame, parent: DataFrame, on: Sequence[str] | Column, where: Column | None = None
                ) -> DataFrame:
    """Inner equi-join of children to the parents that pass ``where``."""
    if where is not None:
        parent = parent.where(where)
    return child.join(parent, on, "inner")


def append_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target plus the incoming rows whose key it does not hold yet (create-if-missing)."""
    new = incoming.join(shuffled(target.select(*keys).distinct()), list(keys), "left_anti")
    return target.unionByName(new)


def resolve_unique(df: DataFrame, dim: DataFrame, left_key: Column | str, dim_key: Column | str, value: str,
                   out: str) -> DataFrame:
    """Resolves a key to a value only when every matching ``dim`` row carries the same value.

    NULL keys, no match, or several distinct values give NULL: used where an
    unresolvable reference is set aside instead of failing the job.
    """
    right = (
        dim.select(col_(dim_key).alias("_rk"), F.col(value).alias("_rv"))
        .where(F.col("_rk").isNotNull())
        .groupBy("_rk")
        .agg(F.min("_rv").alias("_rv_min"), F.count_distinct("_rv").alias("_rv_n"),
             F.count_if(F.col("_rv").isNull()).alias("_rv_nulls"))
    )
    joined = df.withColumn("_rk", col_(left_key)).join(looked_up(right, "lookup"), "_rk", "left")
    resolved = F.when((F.col("_rv_n") == 1) & (F.col("_rv_nulls") == 0), F.col("_rv_min"))
    return joined.withColumn(out, resolved).drop("_rk", "_rv_min", "_rv_n", "_rv_nulls")


def flag_known(df: DataFrame, column: str, ids: DataFrame, id_column: str, flag: str) -> DataFrame:
    """Adds ``flag``: true when ``column`` equals one of ``ids``' distinct ``id_column`` values."""
    keys = ids.select(F.col(id_column).alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    joined = df.join(looked_up(keys, "known").withColumn(flag, F.lit(True)), F.col(column) == F.col("_known_id"), "left")
    return joined.drop("_known_id").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
