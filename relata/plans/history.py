"""What a series of extracts says about one listing or company over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.operators.aggregates import distinct_rows
from relata.plans.increment import LISTING_TUPLE
from relata.plans.migration import DEFAULT_AS_OF, main_categories
from relata.plans.quality import loadable_rows
from relata.plans.stored import StoredTables
from relata.session import materialize, scratch_path
from relata.sources.tables import read_source, read_table

#: Names of the values that make up a listing's state, in the order of the extract's columns.
STATE = ("title", "stock", "start", "expiry", "price", "type", "status", "category", "tier", "cuit", "seller_dni")


def listing_states(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The state of each code in each extract (``lote``), and the codes and extracts whose rows disagree."""
    values = F.struct(*[F.col(c).alias(name) for c, name in zip(LISTING_TUPLE, STATE)])
    states = distinct_rows(extracts, ["lote", F.col("Publicacion_Cod").alias("code"), values.alias("state")])
    counted = materialize(states.groupBy("code", "lote").agg(F.count("*").alias("states"), F.min("state").alias("state")), "states")
    return counted.where("states = 1").drop("states"), counted.where("states > 1").select("code", "lote", "states")


def listing_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every listing over the first extract (0) and the later ones: its values, from and until when.

    A version lasts until the next extract that shows the listing with other values; extracts without it say nothing. Where
    the rows of an extract disagree about a listing, that extract is left out for it and recorded under
    ``<out_dir>/set_aside``. The windows hold one row for each extract of a code, however often its rows repeat.
    """
    first = read_source(spark, base_dir).withColumn("lote", F.lit(0))
    states, disagreeing = listing_states(first.unionByName(read_table(spark, base_dir, "maestra_lotes")))
    disagreeing.write.mode("overwrite").parquet(f"{out_dir or scratch_path(spark, 'listing-history')}/set_aside")
    by_code = Window.partitionBy("code").orderBy("lote")
    changed = F.lag("lote").over(by_code).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(by_code))
    versions = states.withColumn("_changed", changed).where("_changed")
    return versions.select("code", "state.*", F.col("lote").alias("from_lote"), F.lead("lote").over(by_code).alias("until_lote"))


def refresh_main_categories(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Sets each stored company's main category to that of both extracts' rows; returns the companies that changed.

    Of the later extract only loadable rows count. Another spelling of the same category is no change.
    """
    tables = StoredTables(spark, base_dir, out_dir or scratch_path(spark, "main-categories"), as_of)
    tables.ensure(["Empresa"])
    rows = read_source(spark, base_dir).unionByName(loadable_rows(read_source(spark, base_dir, "maestra_delta")))
    main = materialize(main_categories(rows).select(F.col("Publ_Empresa_Cuit").alias("cuit"), "main_value", "main_folded",
                                                    F.col("main_count").alias("new_rows")), "main-categories")
    companies = tables["Empresa"]
    joined = companies.join(main, companies.empr_documento == main.cuit, "left") \
        .withColumn("_new", F.col("cuit").isNotNull() & ~fold("empr_rubroPrincipal").eqNullSafe(F.col("main_folded")))
    joined = materialize(joined, "companies")
    category = F.when(F.col("_new"), F.col("main_value")).otherwise(F.col("empr_rubroPrincipal"))
    tables.replace("Empresa", joined.withColumn("empr_rubroPrincipal", category).select(*companies.columns))
    return joined.where("_new").select("cuit", F.col("empr_rubroPrincipal").alias("old_category"),
                                       F.col("main_value").alias("new_category"), "new_rows").distinct()
