"""Reports over the application's activity exports joined to the extract.

Copies of one record (equal ids) are merged first. Listing facts taken from
the extract are reduced to one row per listing code before any join, so the
joins are many-to-one and never multiply activity rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.operators.joins import attach_scalar
from relata.operators.keys import assign_keys
from relata.sources.tables import read_table

CODE = "Publicacion_Cod"


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "compras").distinct()


def purchase_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per first reason they cannot be linked (listing_unknown, listing_by_person, buyer_null,
    buyer_unknown) or ok; five rows, zeros included."""
    src = read_table(spark, base_dir, "maestra", [CODE, "Publ_Empresa_Cuit", "Cli_Dni", "Publ_Cli_Dni"])
    listings = src.groupBy(F.col(CODE).alias("_code")).agg(
        F.count_if(F.col("Publ_Empresa_Cuit").isNotNull()).alias("_company_rows"))
    people = src.select(F.col("Cli_Dni").alias("_dni")).unionByName(src.select(F.col("Publ_Cli_Dni").alias("_dni"))) \
        .where(F.col("_dni").isNotNull()).distinct().withColumn("_known", F.lit(True))
    p = _purchases(spark, base_dir).select("comp_id", "comp_idPublicacion", "comp_dniComprador")
    p = p.join(listings, F.col("comp_idPublicacion") == F.col("_code"), "left")
    p = p.join(people, F.col("comp_dniComprador") == F.col("_dni"), "left")
    reason = (
        F.when(F.col("_code").isNull(), "listing_unknown")
        .when(F.col("_company_rows") == 0, "listing_by_person")
        .when(F.col("comp_dniComprador").isNull(), "buyer_null")
        .when(F.col("_known").isNull(), "buyer_unknown")
        .otherwise("ok")
    )
    counts = p.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("purchases"))
    every = spark.createDataFrame([(r,) for r in ["listing_unknown", "listing_by_person", "buyer_null",
                                                  "buyer_unknown", "ok"]], "reason string")
    return every.join(counts, "reason", "left").select(
        "reason", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"))


def known_prices(src: DataFrame) -> DataFrame:
    """Listing codes with exactly one distinct non-NULL price: ``_code, _price``."""
    return src.where(F.col(CODE).isNotNull()).groupBy(F.col(CODE).alias("_code")).agg(
        F.count_distinct("Publicacion_Precio").alias("_n"), F.min("Publicacion_Precio").alias("_price"),
    ).where(F.col("_n") == 1).select("_code", "_price")


def client_purchase_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: purchases, units, listings, first and last purchase, money spent and unpriced purchases."""
    src = read_table(spark, base_dir, "maestra", [CODE, "Publicacion_Precio"])
    p = _purchases(spark, base_dir).where(F.col("comp_dniComprador").isNotNull() & (F.col("comp_cantidad") > 0))
    p = p.join(known_prices(src), F.col("comp_idPublicacion") == F.col("_code"), "left")
    amount = (F.col("comp_cantidad").cast("decimal(10,0)") * F.col("_price")).cast("decimal(38,2)")
    return p.groupBy(F.col("comp_dniComprador").alias("dni")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("comp_cantidad").cast("bigint").alias("units"),
        F.count_distinct("comp_idPublicacion").alias("listings"),
        F.min("comp_fecha").alias("first_purchase"),
        F.max("comp_fecha").alias("last_purchase"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("spent"),
        F.count_if(F.col("_price").isNull()).alias("unpriced"),
    )


def single_sellers(src: DataFrame) -> DataFrame:
    """Listing codes with exactly one seller: ``_code, seller_kind, seller``."""
    per_code = src.groupBy(F.col(CODE).alias("_code")).agg(
        F.count_distinct("Publ_Empresa_Cuit").alias("_companies"), F.min("Publ_Empresa_Cuit").alias("_cuit"),
        F.count_distinct("Publ_Cli_Dni").alias("_persons"), F.min("Publ_Cli_Dni").alias("_dni"))
    company = (F.col("_companies") == 1) & (F.col("_persons") == 0)
    person = (F.col("_persons") == 1) & (F.col("_companies") == 0)
    return per_code.where(company | person).select(
        "_code",
        F.when(company, F.lit("company")).otherwise(F.lit("person")).alias("seller_kind"),
        F.when(company, F.col("_cuit")).otherwise(F.col("_dni").cast("string")).alias("seller"))


def seller_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings with their purchase and the single seller of its listing."""
    src = read_table(spark, base_dir, "maestra", [CODE, "Publ_Empresa_Cuit", "Publ_Cli_Dni"])
    purchases = read_table(spark, base_dir, "compras", ["comp_id", "comp_idPublicacion", "comp_fecha"]).distinct()
    ratings = read_table(spark, base_dir, "calificaciones", ["cali_id", "cali_cantEstrellas", "cali_idCompra"]) \
        .where(F.col("cali_cantEstrellas").between(1, 5))
    return ratings.join(purchases, F.col("cali_idCompra") == F.col("comp_id")) \
        .join(single_sellers(src), F.col("comp_idPublicacion") == F.col("_code"))


def rank_sellers_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rated seller's rank within each quarter: by mean stars, then by number of ratings, then by seller.

    All quarters are numbered in one distributed sort; a rank is the distance from its quarter's first number, so no
    quarter has to fit into one task.
    """
    per_seller = seller_ratings(spark, base_dir).groupBy(
        F.trunc("comp_fecha", "quarter").alias("quarter"), "seller_kind", "seller").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.col("cali_cantEstrellas").cast("double")).alias("avg_stars"))
    order = [F.asc("quarter"), F.desc("avg_stars"), F.desc("ratings"), F.asc("seller_kind"), F.asc("seller")]
    numbered = assign_keys(per_seller, order, "_position", name="seller-ranks")
    first = numbered.groupBy("quarter").agg(F.min("_position").alias("_first"))
    return numbered.join(first, "quarter").select(
        "quarter", "seller_kind", "seller", "ratings", "avg_stars",
        (F.col("_position") - F.col("_first") + 1).cast("int").alias("rank"))


def seller_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: ratings received through purchases of its listings, mean stars and five-star share."""
    return seller_ratings(spark, base_dir).groupBy("seller_kind", "seller").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("cali_cantEstrellas").cast("double")).alias("avg_stars"),
        (F.count_if(F.col("cali_cantEstrellas") == 5) / F.count(F.lit(1))).alias("five_star_share"))


def invoice_line_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invoice: its distinct lines, their amount (sum of amount times quantity), and whether it matches."""
    invoices = read_table(spark, base_dir, "facturas", ["fact_id", "fact_total"]).distinct()
    lines = read_table(spark, base_dir, "factura_items").distinct()
    amount = (F.col("item_monto") * F.col("item_cantidad").cast("decimal(10,0)")).cast("decimal(38,2)")
    per_invoice = lines.groupBy(F.col("item_idFactura").alias("fact_id")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(amount).alias("_amount"))
    joined = invoices.join(per_invoice, "fact_id", "left")
    lines_amount = F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "fact_id", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"), lines_amount.alias("lines_amount"),
        "fact_total", (F.col("fact_total") == lines_amount).alias("matches"))


def valid_bids(ofertas: DataFrame) -> DataFrame:
    """Distinct bids with a positive amount and a known bidder."""
    return ofertas.distinct().where((F.col("ofer_monto") > 0) & F.col("ofer_dniOferente").isNotNull())


def best_bid(bids: DataFrame, key: str) -> DataFrame:
    """Per key: number of bids and the best one (highest amount, then earliest time, then smallest id).

    A single hash aggregate: the best bid is the minimum of a struct ordered
    by (-amount, time, id), merged map-side like any other minimum.
    """
    best = F.min(F.struct((-F.col("ofer_monto")).alias("neg"), F.col("ofer_fecha").alias("at"),
                          F.col("ofer_id").alias("id"), F.col("ofer_dniOferente").alias("dni")))
    return bids.groupBy(key).agg(F.count(F.lit(1)).alias("bids"), best.alias("_best")).select(
        key, "bids", (-F.col("_best.neg")).cast("decimal(18,2)").alias("amount"),
        F.col("_best.dni").alias("dni"), F.col("_best.at").alias("at"))


def auction_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per auction listing with bids: number of bids, the winning bid, its bidder and its time."""
    src = read_table(spark, base_dir, "maestra", [CODE, "Publicacion_Tipo"])
    auctions = src.groupBy(F.col(CODE).alias("code")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.coalesce(fold("Publicacion_Tipo") == "subasta", F.lit(False))).alias("_auction_rows"),
    ).where(F.col("_rows") == F.col("_auction_rows")).select("code")
    bids = valid_bids(read_table(spark, base_dir, "ofertas")).withColumnRenamed("ofer_idPublicacion", "code")
    winners = best_bid(bids.join(auctions, "code", "left_semi"), "code")
    return winners.select("code", "bids", F.col("amount").alias("winning_bid"), F.col("dni").alias("winner_dni"),
                          F.col("at").alias("won_at"))


def listing_sales_vs_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing with one known stock: purchases, units sold, and whether it is oversold."""
    src = read_table(spark, base_dir, "maestra", [CODE, "Publicacion_Stock"])
    stock = src.where(F.col("Publicacion_Stock").isNotNull()).groupBy(F.col(CODE).alias("code")).agg(
        F.count_distinct("Publicacion_Stock").alias("_n"), F.min("Publicacion_Stock").alias("stock")) \
        .where(F.col("_n") == 1).drop("_n")
    sold = _purchases(spark, base_dir).where(F.col("comp_cantidad") > 0).groupBy(
        F.col("comp_idPublicacion").alias("code")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("comp_cantidad").cast("bigint").alias("sold"))
    joined = stock.join(sold, "code", "left")
    return joined.select(
        "code", "stock", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
        (F.coalesce("sold", F.lit(0)) > F.col("stock")).alias("oversold"))


def quarter(c: str):
    """Calendar quarter of a timestamp as text, e.g. 2017-Q1."""
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def unsold_units(stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units each seller still has at the end of every quarter with purchases: ``period, entity, value``.

    ``stock`` has one row per listing (``_code, entity, _stock``). All listings count, sold or not, and everything
    sold up to the quarter's end is taken off, down to zero for an oversold listing. Only quarters in which a listing
    sold carry a row for it; sellers add these up over time.
    """
    sold = purchases.groupBy(F.col("comp_idPublicacion").alias("_code"), quarter("comp_fecha").alias("period")).agg(
        F.sum("comp_cantidad").alias("_sold"))
    so_far = F.sum("_sold").over(Window.partitionBy("_code").orderBy("period"))
    left = F.greatest(F.col("_stock") - F.col("_so_far"), F.lit(0))
    left_before = F.greatest(F.col("_stock") - F.col("_so_far") + F.col("_sold"), F.lit(0))
    taken = sold.withColumn("_so_far", so_far).join(stock, "_code").groupBy("entity", "period").agg(
        F.sum(left_before - left).alias("_taken"))
    quarters = sold.agg(F.collect_set("period"))
    totals = stock.groupBy("entity").agg(F.sum(F.greatest(F.col("_stock"), F.lit(0))).alias("_total"))
    every = attach_scalar(totals, quarters, "_periods").select("entity", "_total", F.explode("_periods").alias("period"))
    taken_so_far = F.sum(F.coalesce("_taken", F.lit(0))).over(Window.partitionBy("entity").orderBy("period"))
    return every.join(taken, ["entity", "period"], "left").select(
        "period", "entity", (F.col("_total") - taken_so_far).cast("double").alias("value"))


def seller_statistics(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The marketplace's statistical listing per calendar quarter, top ``k`` in each of six rankings.

    Rankings: sellers by units sold, by invoiced amount, by mean stars and by
    units still unsold at the quarter's end, buyers by purchases, and listings
    by bids. Each measure is first aggregated per (quarter, entity)
    with map-side partial aggregation; the per-quarter top-k then runs as a
    rank filter that Spark plans with a partial per-task limit before the
    shuffle, so no quarter is gathered whole.
    Columns: period (e.g. 2017-Q1), ranking, rank, entity, value.
    """
    src = read_table(spark, base_dir, "maestra", [CODE, "Publ_Empresa_Cuit", "Publ_Cli_Dni", "Publicacion_Stock"])
    sellers = single_sellers(src).select("_code", F.concat(
        F.when(F.col("seller_kind") == "company", F.lit("C")).otherwise(F.lit("P")), F.col("seller")).alias("entity"))
    purchases = _purchases(spark, base_dir).where(F.col("comp_cantidad") > 0)
    units = purchases.join(sellers, F.col("comp_idPublicacion") == F.col("_code")).groupBy(
        quarter("comp_fecha").alias("period"), "entity").agg(F.sum("comp_cantidad").cast("double").alias("value")) \
        .withColumn("ranking", F.lit("seller_units"))
    invoices = read_table(spark, base_dir, "facturas").distinct().where(F.col("fact_total").isNotNull())
    billed_entity = F.when(F.col("fact_cuitVendedor").isNotNull(), F.concat(F.lit("C"), F.col("fact_cuitVendedor"))) \
        .when(F.col("fact_dniVendedor").isNotNull(), F.concat(F.lit("P"), F.col("fact_dniVendedor").cast("string")))
    billed = invoices.select(quarter("fact_fecha").alias("period"), billed_entity.alias("entity"), "fact_total") \
        .where(F.col("entity").isNotNull()).groupBy("period", "entity") \
        .agg(F.sum("fact_total").cast("double").alias("value")).withColumn("ranking", F.lit("seller_billed"))
    buyers = purchases.where(F.col("comp_dniComprador").isNotNull()).groupBy(
        quarter("comp_fecha").alias("period"), F.col("comp_dniComprador").cast("string").alias("entity")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).withColumn("ranking", F.lit("buyer_purchases"))
    bids = valid_bids(read_table(spark, base_dir, "ofertas")).groupBy(
        quarter("ofer_fecha").alias("period"), F.col("ofer_idPublicacion").cast("string").alias("entity")).agg(
        F.count(F.lit(1)).cast("double").alias("value")).withColumn("ranking", F.lit("listing_bids"))
    stock = src.where(F.col("Publicacion_Stock").isNotNull()).groupBy(F.col(CODE).alias("_code")).agg(
        F.max("Publicacion_Stock").alias("_stock"))
    unsold = unsold_units(stock.join(sellers, "_code"), purchases).withColumn("ranking", F.lit("seller_unsold_units"))
    stars = seller_ratings(spark, base_dir).groupBy(
        quarter("comp_fecha").alias("period"),
        F.concat(F.when(F.col("seller_kind") == "company", F.lit("C")).otherwise(F.lit("P")), F.col("seller")).alias("entity")
    ).agg(F.avg(F.col("cali_cantEstrellas").cast("double")).alias("value")).withColumn("ranking", F.lit("seller_stars"))
    allm = units.unionByName(billed).unionByName(buyers).unionByName(bids).unionByName(unsold).unionByName(stars)
    w = Window.partitionBy("period", "ranking").orderBy(F.desc("value"), F.asc("entity"))
    ranked = allm.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("period", "ranking", F.col("rank").cast("int"), "entity", "value")
