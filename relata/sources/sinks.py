"""Writing migrated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.text import fold


def append_rows(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Adds literal seed rows, typed by ``df``'s schema."""
    seed = df.sparkSession.createDataFrame(list(rows), df.schema)
    return df.unionByName(seed)


def insert_select(df: DataFrame, spec, columns: Sequence[str], path: str | None = None) -> DataFrame:
    """A query result loaded through a column list, matched by position.

    Unlisted columns of the spec get their default or NULL, and every column is
    cast to its declared type. With ``path`` the rows are appended there.
    """
    from relata.operators.rows import conform_types

    loaded = conform_types(df.toDF(*columns), spec)
    if path is not None:
        loaded.write.mode("append").parquet(path)
    return loaded


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes one table as Parquet, replacing what was there by default."""
    df.write.mode(mode).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], fold_text: bool = True) -> None:
    """Writes a table range-partitioned and sorted by its lookup columns.

    Row groups then hold narrow key ranges, so Parquet min/max statistics let a
    read by key skip unrelated data. Text keys sort by their folded value,
    which is how lookups compare them. Contents are unchanged.
    """
    types = dict(df.dtypes)
    order = [(fold(k) if fold_text and types[k] == "string" else F.col(k)).asc_nulls_last() for k in keys]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
