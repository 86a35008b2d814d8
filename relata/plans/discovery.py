"""What the raw tables do not declare: their keys, the references between them, and names that differ by a typing error."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.session import materialize, run_concurrently
from relata.sources.tables import EXPORT_SCHEMAS, SOURCE_COLUMNS, read_source, read_table

RAW_TABLES = ("maestra", *EXPORT_SCHEMAS)
MAX_COLUMNS = 3
MIN_SHARE = 0.9
SETS_AT_ONCE = 8
NAME_COLUMNS = {
    "street": ("Cli_Dom_Calle", "Publ_Cli_Dom_Calle", "Publ_Empresa_Dom_Calle"),
    "category": ("Publicacion_Rubro_Descripcion",),
    "company": ("Publ_Empresa_Razon_Social",),
}


# ---------------------------------------------------------------- keys


def _agreement(rows: DataFrame, columns: tuple[str, ...]) -> frozenset[str] | None:
    """All columns in which two rows agree that are equal in ``columns``; None if no two rows are."""
    twice = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).count().where("count > 1").limit(1)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    pair = rows.join(F.broadcast(twice), same).select(*rows.columns).take(2)
    return frozenset(c for c in rows.columns if pair[0][c] == pair[1][c]) if pair else None


def smallest_keys(rows: DataFrame, max_columns: int = MAX_COLUMNS) -> list[tuple[str, ...]]:
    """All smallest sets of up to ``max_columns`` columns in which no two of the distinct ``rows`` are equal.

    The search goes by size and ends with the first size that has a key. A set that fails shows two rows that are equal in
    it, and every set within the columns where these two agree fails too. Wide agreements rule out most sets, so few of
    them are ever counted. One pair of rows for each count reaches the driver.
    """
    agreements: list[frozenset[str]] = []
    for size in range(1, max_columns + 1):
        found, left = [], list(combinations(rows.columns, size))
        while left := [s for s in left if s not in found and not any(agreed.issuperset(s) for agreed in agreements)]:
            some = left[:: -(-len(left) // SETS_AT_ONCE)]
            for columns, agreed in run_concurrently({s: (lambda s=s: _agreement(rows, s)) for s in some}).items():
                found, agreements = (found + [columns], agreements) if agreed is None else (found, agreements + [agreed])
        if found:
            return sorted(found, key=lambda s: [rows.columns.index(c) for c in s])
    return []


def find_table_keys(spark: SparkSession, base_dir: str, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """The smallest keys of the extract and of each export, with the rows in which part of the key is NULL.

    Repeated rows count once and NULLs are equal. A table without a key of ``max_columns`` columns gives no row.
    """
    found = []
    for table in RAW_TABLES:
        columns = SOURCE_COLUMNS if table == "maestra" else None
        rows = materialize(read_table(spark, base_dir, table, columns).distinct(), f"distinct-{table}")
        keys = smallest_keys(rows, max_columns)
        nulls = [F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])) for key in keys]
        counts = rows.agg(*nulls).first() if keys else ()
        found += [(table, ",".join(key), n) for key, n in zip(keys, counts)]
    return spark.createDataFrame(found, "table string, key_columns string, null_rows bigint")


# ---------------------------------------------------------------- references


def _family(kind: str) -> str:
    """Columns of one family can refer to each other: integers of any width, else equal types."""
    return "integer" if kind in ("tinyint", "smallint", "int", "bigint") else kind


def find_references(spark: SparkSession, base_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of columns where at least ``min_share`` of the child's distinct values occur in the parent.

    Each column first sends its distinct values. One shuffle brings equal values of all columns together, as the set of
    columns that hold them; equal sets are counted before they are turned into pairs, so the pairs do not grow with the rows.
    """
    values = []
    for table in RAW_TABLES:
        rows = read_table(spark, base_dir, table, SOURCE_COLUMNS if table == "maestra" else None)
        cells = [F.struct(F.lit(table).alias("table"), F.lit(name).alias("column"), F.lit(_family(kind)).alias("family"),
                          F.col(name).cast("string").alias("value")) for name, kind in rows.dtypes]
        values.append(rows.select(F.inline(F.array(*cells))).where("value is not null").distinct())
    holders = reduce(DataFrame.unionByName, values).groupBy("family", "value") \
        .agg(F.sort_array(F.collect_set(F.struct("table", "column"))).alias("holders"))
    sets = materialize(holders.groupBy("holders").agg(F.count("*").alias("n")), "holders")
    child = sets.select(F.explode("holders").alias("child"), "holders", "n")
    totals = child.groupBy("child").agg(F.sum("n").alias("values"))
    pairs = child.select("child", F.explode("holders").alias("parent"), "n").where("child <> parent") \
        .groupBy("child", "parent").agg(F.sum("n").alias("found"))
    share = F.lit(str(min_share)).cast("decimal(10,6)")
    return pairs.join(totals, "child").where(F.col("found") >= F.col("values") * share).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"), "values", "found")


# ---------------------------------------------------------------- typing errors


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (kind, name, near) of different names of one kind that a single insertion, deletion or replacement joins.

    Every name is filed under itself and under each text that deleting one of its characters leaves. Two near names always
    share an entry. With the place of the deletion in the entry, names that share one differ in one character at most, so
    no candidate has to be compared again, and only names that belong together meet.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(places, lambda i: F.struct(
        i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")))
    cut = names.where(F.length("name") > 0).select("kind", "name", F.inline(without))
    cut = materialize(cut, "deletions")
    replaced = cut.alias("a").join(cut.alias("b"), ["kind", "place", "rest"]).where("a.name < b.name") \
        .select("kind", F.col("a.name").alias("name"), F.col("b.name").alias("near"))
    shorter = names.select("kind", F.col("name").alias("rest"))
    inserted = cut.join(shorter, ["kind", "rest"]) \
        .select("kind", F.least("name", "rest").alias("name"), F.greatest("name", "rest").alias("near"))
    return replaced.unionByName(inserted).distinct()


def find_typing_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streets, categories and company names of both extracts that differ by one typing error, with their uses.

    Names compare folded; blank ones are left out.
    """
    both = read_source(spark, base_dir).unionByName(read_source(spark, base_dir, "maestra_delta"))
    cells = [F.struct(F.lit(kind).alias("kind"), fold(c).alias("name")) for kind, columns in NAME_COLUMNS.items() for c in columns]
    uses = both.select(F.inline(F.array(*cells))).where("trim(name) <> ''").groupBy("kind", "name").agg(F.count("*").alias("uses"))
    uses = materialize(uses, "name-uses")
    pairs = near_names(uses.select("kind", "name"))
    return pairs.join(uses.withColumnRenamed("uses", "name_uses"), ["kind", "name"]) \
        .join(uses.select("kind", F.col("name").alias("near"), F.col("uses").alias("near_uses")), ["kind", "near"]) \
        .select("kind", "name", "near", "name_uses", "near_uses")
