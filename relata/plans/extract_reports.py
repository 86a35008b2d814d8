"""Reports over the wide extract: categories, companies, persons and listings.

Grouping is always on hash aggregates with a partial map-side step, so the
dominant seller (about a tenth of the rows) is pre-aggregated in every task.
Windows only ever run over pre-aggregated rows whose number per window key is
bounded by the category domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.operators.aggregates import mode_per_key
from relata.plans.parties import person_records
from relata.sources.tables import read_source, read_table

CATEGORY = "Publicacion_Rubro_Descripcion"
CUIT = "Publ_Empresa_Cuit"
CODE = "Publicacion_Cod"


def _company_rows(spark: SparkSession, base_dir: str, columns: list[str], source: str = "maestra") -> DataFrame:
    return read_table(spark, base_dir, source, [CUIT, *columns]).where(F.col(CUIT).isNotNull())


def company_main_category(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Each company seller's category with most rows (ties: smallest folded, NULL last), with counts."""
    rows = _company_rows(spark, base_dir, [CATEGORY], source)
    mode = mode_per_key(rows, [CUIT], CATEGORY, prefix="main")
    return mode.select(F.col(CUIT).alias("cuit"), F.col("main_value").alias("main_category"),
                       F.col("main_count").alias("main_rows"), F.col("main_total").cast("bigint").alias("total_rows"),
                       F.col("main_tied").alias("tied"))


def main_category_by_listings(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Main category by rows (as the migration picks it) against main category by distinct listings."""
    rows = _company_rows(spark, base_dir, [CATEGORY, CODE], source)
    by_rows = mode_per_key(rows, [CUIT], CATEGORY, prefix="r")
    by_listings = mode_per_key(rows, [CUIT], CATEGORY, count_expr=F.count_distinct(CODE), prefix="l")
    both = by_rows.join(by_listings, CUIT)
    return both.select(F.col(CUIT).alias("cuit"), F.col("r_value").alias("by_rows"),
                       F.col("l_value").alias("by_listings"),
                       (~F.col("r_folded").eqNullSafe(F.col("l_folded"))).alias("differs"))


def rows_per_category(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Rows, distinct listings and sales per folded category (NULL is one)."""
    src = read_table(spark, base_dir, source, [CATEGORY, CODE, "Cli_Dni"])
    return src.groupBy(fold(CATEGORY).alias("_f")).agg(
        F.min(CATEGORY).alias("category"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct(CODE).alias("listings"), F.count_if(F.col("Cli_Dni").isNotNull()).alias("sales"),
    ).drop("_f")


def category_spellings(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """How exact category spellings fold into categories, with row counts of both."""
    src = read_table(spark, base_dir, source, [CATEGORY]).where(F.col(CATEGORY).isNotNull())
    per_spelling = src.groupBy(F.col(CATEGORY).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    folded = Window.partitionBy(fold("spelling"))
    return per_spelling.select(
        "spelling", F.min("spelling").over(folded).alias("category"), "rows",
        F.sum("rows").over(folded).cast("bigint").alias("category_rows"))


def category_spellings_table(src: DataFrame) -> DataFrame:
    """Smallest spelling of every non-NULL folded category: ``_f, spelling``."""
    return src.where(F.col(CATEGORY).isNotNull()).groupBy(fold(CATEGORY).alias("_f")).agg(
        F.min(CATEGORY).alias("spelling"))


def company_category_list(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """All categories each company sells in, as one ', '-joined text ordered by folded value."""
    src = read_table(spark, base_dir, source, [CUIT, CATEGORY])
    companies = src.where(F.col(CUIT).isNotNull()).select(F.col(CUIT).alias("cuit")).distinct()
    pairs = src.where(F.col(CUIT).isNotNull() & F.col(CATEGORY).isNotNull()) \
        .select(F.col(CUIT).alias("cuit"), fold(CATEGORY).alias("_f")).distinct()
    shown = pairs.join(category_spellings_table(src), "_f")
    lists = shown.groupBy("cuit").agg(
        F.expr("listagg(spelling, ', ') WITHIN GROUP (ORDER BY _f)").alias("categories"),
        F.count(F.lit(1)).alias("n"))
    return companies.join(lists, "cuit", "left").select(
        "cuit", "categories", F.coalesce("n", F.lit(0)).cast("int").alias("n_categories"))


def top_companies_by_sales(spark: SparkSession, base_dir: str, k: int = 10, source: str = "maestra") -> DataFrame:
    """The ``k`` company sellers with most sales (rows with a buyer), ties by tax id."""
    rows = _company_rows(spark, base_dir, ["Cli_Dni", CODE], source)
    per_company = rows.groupBy(F.col(CUIT).alias("cuit")).agg(
        F.count_if(F.col("Cli_Dni").isNotNull()).alias("sales"), F.count_distinct(CODE).alias("listings"))
    top = per_company.orderBy(F.desc("sales"), F.asc("cuit")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sales"), F.asc("cuit"))))
    return ranked.select(F.col("rank").cast("int"), "cuit", "sales", "listings")


def person_roles(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Per person: rows as buyer, distinct listings sold, and whether they only sell."""
    src = read_source(spark, base_dir, source).withColumns({"Cli_Code": F.col(CODE), "Publ_Cli_Code": F.col(CODE)})
    records = person_records(src, {"dni": "Dni", "code": "Code"}, distinct=False, tag=True)
    per_person = records.groupBy("dni").agg(
        F.count_if(F.col("role") == "Cli").alias("buyer_rows"),
        F.count_distinct(F.when(F.col("role") == "Publ_Cli", F.col("code"))).alias("sold_listings"))
    return per_person.withColumn("only_sells", F.col("buyer_rows") == 0)


def listings_left_out(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Listings the migration leaves out because a person, not a company, sells them."""
    src = read_table(spark, base_dir, source, [CODE, CUIT, "Publ_Cli_Dni", "Cli_Dni"])
    per_code = src.groupBy(F.col(CODE).alias("code")).agg(
        F.count_if(F.col(CUIT).isNotNull()).alias("_company_rows"),
        F.count_if(F.col("Publ_Cli_Dni").isNotNull()).alias("_person_rows"),
        F.count_distinct("Publ_Cli_Dni").alias("seller_dnis"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Cli_Dni").isNotNull()).alias("sales"))
    return per_code.where((F.col("_person_rows") > 0) & (F.col("_company_rows") == 0)).select(
        "code", "seller_dnis", "rows", "sales")


# ---------------------------------------------------------------- approximate


def approx_distinct_buyers_per_company(spark: SparkSession, base_dir: str, lg_entries: int = 16,
                                       source: str = "maestra") -> DataFrame:
    """Estimated distinct buyers per company seller from a mergeable theta sketch.

    The sketch counts exactly up to 2**lg_entries distinct buyers and keeps a
    relative standard error of about 2**(-lg_entries / 2) beyond, so every
    company stays well inside a few percent; sketches merge map-side.
    """
    rows = _company_rows(spark, base_dir, ["Cli_Dni"], source)
    return rows.groupBy(F.col(CUIT).alias("cuit")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("Cli_Dni", lg_entries)).cast("double").alias("buyers"))


def approx_price_quantiles_per_category(spark: SparkSession, base_dir: str, accuracy: int = 10000,
                                        source: str = "maestra") -> DataFrame:
    """Estimated median and 90th-percentile price per folded category over distinct (listing, price) pairs."""
    src = read_table(spark, base_dir, source, [CODE, "Publicacion_Precio", CATEGORY])
    spellings = src.groupBy(fold(CATEGORY).alias("_f")).agg(F.min(CATEGORY).alias("category"))
    pairs = src.where(F.col("Publicacion_Precio").isNotNull()) \
        .select(fold(CATEGORY).alias("_f"), CODE, "Publicacion_Precio").distinct()
    stats = pairs.groupBy("_f").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(F.col("Publicacion_Precio").cast("double"), [0.5, 0.9], accuracy).alias("_q"))
    return stats.join(spellings, stats["_f"].eqNullSafe(spellings["_f"])).select(
        "category", "listings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_sellers(spark: SparkSession, base_dir: str, share: float = 0.01, tracked: int = 32768,
                         source: str = "maestra") -> DataFrame:
    """Sellers holding at least about ``share`` of the rows, from a mergeable frequent-items sketch.

    Every task keeps a bounded frequent-items summary (``tracked`` counters)
    that is merged across tasks; no exact per-seller count is built. The
    summary's count error is a small fraction of all rows (about 3.5 /
    ``tracked``, 0.01% here), well inside the 10% band around ``share``.
    """
    src = read_table(spark, base_dir, source, [CUIT, "Publ_Cli_Dni"])
    seller = F.when(F.col(CUIT).isNotNull(), F.concat(F.lit("C"), F.col(CUIT))) \
        .when(F.col("Publ_Cli_Dni").isNotNull(), F.concat(F.lit("P"), F.col("Publ_Cli_Dni").cast("string")))
    sellers = src.select(seller.alias("seller")).where(F.col("seller").isNotNull())
    k = int(2 / share)
    top = sellers.agg(F.count(F.lit(1)).alias("total"),
                      F.expr(f"approx_top_k(seller, {k}, {tracked})").alias("top"))
    items = top.select("total", F.explode("top").alias("t"))
    shares = items.select(F.col("t.item").alias("seller"), (F.col("t.count") / F.col("total")).alias("share"))
    return shares.where(F.col("share") >= share)
