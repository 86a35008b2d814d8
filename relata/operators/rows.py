"""Row-level operators: role projection, filters, recoding, typing and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.text import col_, fold


def project_role(df: DataFrame, present: Column | str, mapping: Mapping[str, Column | str | None]) -> DataFrame:
    """Keeps the rows where a party is present and projects its columns.

    ``mapping`` maps each output column to a source column, an expression, or
    ``None`` for a NULL column.
    """
    return df.where(col_(present).isNotNull()).select(*_mapped(mapping))


def _mapped(mapping: Mapping[str, Column | str | None]) -> list[Column]:
    out = []
    for name, src in mapping.items():
        out.append((F.lit(None) if src is None else col_(src)).alias(name))
    return out


def union_roles(df: DataFrame, roles: Sequence[tuple[Column | str, Mapping[str, Column | str | None]]],
                distinct: bool = True) -> DataFrame:
    """Stacks the column groups of several parties of one row into one set (SQL ``UNION``).

    Each role is ``(presence column, mapping)``; all mappings produce the same
    output columns. The source is scanned once: every row becomes one struct per
    role, the array is exploded with ``inline``, and absent parties are dropped
    before the single deduplication.
    """
    names = list(roles[0][1].keys())
    structs = []
    for present, mapping in roles:
        if list(mapping.keys()) != names:
            raise ValueError("every role must produce the same columns in the same order")
        fields = [col_(present).isNotNull().alias("_present"), *_mapped(mapping)]
        structs.append(F.struct(*fields))
    stacked = df.select(F.inline(F.array(*structs))).where(F.col("_present")).drop("_present")
    return stacked.distinct() if distinct else stacked


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keeps rows where every predicate is true; an unknown (NULL) result counts as false."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(p, F.lit(False))
    return df.where(cond)


def recode(column: Column | str, mapping: Mapping[str, int], default: int, folded: bool = True) -> Column:
    """Recodes labels as codes; anything else, NULL included, gets ``default``.

    With ``folded`` the labels compare case-insensitively without trailing blanks.
    """
    key = fold(column) if folded else col_(column)
    expr = None
    for label, code in mapping.items():
        probe = label.lower().rstrip(" ") if folded else label
        expr = F.when(key == F.lit(probe), F.lit(code)) if expr is None else expr.when(key == F.lit(probe), F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def apply_defaults(df: DataFrame, spec) -> DataFrame:
    """Adds the spec's columns that the load omitted, with their default or NULL.

    A column that is present keeps its values, NULL included, as an explicit
    NULL in an insert does.
    """
    missing = {}
    for name, dtype in spec.columns:
        if name not in df.columns:
            default = spec.defaults.get(name)
            missing[name] = F.lit(default).cast(dtype)
    return df.withColumns(missing) if missing else df


def conform_types(df: DataFrame, spec, fill_defaults: bool = True) -> DataFrame:
    """Casts to the spec's types, in its column order.

    Casts are ANSI casts: a value that does not fit fails the job, as an insert
    into a typed column does. Use the check jobs first to list such values.
    """
    if fill_defaults:
        df = apply_defaults(df, spec)
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in spec.columns])


def insert_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Renames a query's columns by position to the target's listed columns."""
    return df.toDF(*columns)
