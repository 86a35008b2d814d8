"""Aggregations: deduplication, folded deduplication, counts, per-key mode, lists, top-k.

All of them are hash aggregations with a map-side partial step, so a hot key
(one seller with a third of the rows) is pre-aggregated in every task before
the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.functions.text import col_, fold


def distinct_rows(df: DataFrame, columns: Sequence[Column | str] | None = None) -> DataFrame:
    """Removes duplicates over the projected columns; NULLs are equal here."""
    return (df.select(*columns) if columns else df).distinct()


def distinct_folded(df: DataFrame, text_columns: Sequence[str], other_columns: Sequence[str] = ()) -> DataFrame:
    """Removes rows that differ only in case or trailing blanks of ``text_columns``.

    Rows group by the folded text and the exact other columns; each group keeps
    its smallest spelling (code-point order) of the text columns, taken as one
    tuple so that the kept spellings come from one source row. Exact repeats
    go first, in a hash aggregate, since the smallest text is found by sorting.
    """
    df = df.select(*text_columns, *other_columns).distinct()
    keys = [fold(c).alias(f"_fold_{i}") for i, c in enumerate(text_columns)] + [F.col(c) for c in other_columns]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in text_columns])).alias("_spelling"))
    return agg.select(*[F.col(f"_spelling.{c}").alias(c) for c in text_columns], *other_columns)


def group_count(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Counts rows per group; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mode_per_key(df: DataFrame, keys: Sequence[str], value: Column | str, count_expr: Column | None = None,
                 prefix: str = "mode") -> DataFrame:
    """The most frequent folded value per key.

    Counts rows (or ``count_expr``, e.g. a distinct count) per key and folded
    value, NULL being a value. The largest count wins; ties go to the smallest
    folded value with NULL last. Returns the keys plus ``<prefix>_value`` (the
    smallest spelling of the winner), ``<prefix>_folded``, ``<prefix>_count``,
    ``<prefix>_total`` (sum of counts) and ``<prefix>_tied``.

    The per-key window runs over pre-aggregated rows, at most one per distinct
    value of the key, never over raw rows. Rows are counted per exact value
    before the values are folded, which keeps the first pass a hash aggregate.
    """
    v, measure = col_(value), count_expr
    if count_expr is None:
        df = df.groupBy(*keys, v.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        v, measure = F.col("_value"), F.sum("_rows")
    counts = df.groupBy(*keys, fold(v).alias("_f")).agg(measure.alias("_n"), F.min(v).alias("_s"))
    top = counts.withColumn("_max", F.max("_n").over(Window.partitionBy(*keys)))
    winner = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_f").isNull().alias("null_last"),
                            F.col("_f").alias("f"), F.col("_s").alias("s")))
    return top.groupBy(*keys).agg(
        winner.alias("_w"),
        F.sum("_n").alias(f"{prefix}_total"),
        F.count_if(F.col("_n") == F.col("_max")).alias("_at_max"),
    ).select(
        *keys,
        F.col("_w.s").alias(f"{prefix}_value"),
        F.col("_w.f").alias(f"{prefix}_folded"),
        (-F.col("_w.neg")).alias(f"{prefix}_count"),
        F.col(f"{prefix}_total"),
        (F.col("_at_max") > 1).alias(f"{prefix}_tied"),
    )


def list_values(df: DataFrame, keys: Sequence[str], value: str, sep: str = ", ", prefix: str = "",
                order_by: str | None = None) -> DataFrame:
    """Joins the prefixed values of each group into one delimited text, ordered; NULL when none."""
    order = order_by or value
    shown = f"concat('{prefix}', `{value}`)" if prefix else f"`{value}`"
    sep_sql = sep.replace("'", "''")
    return df.groupBy(*keys).agg(
        F.expr(f"listagg({shown}, '{sep_sql}') WITHIN GROUP (ORDER BY `{order}`)").alias("values"),
        F.count(F.col(value)).alias("n_values"),
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (plans as a bounded take-ordered)."""
    return df.orderBy(*order_by).limit(k)
