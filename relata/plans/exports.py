"""Loading the application's raw exports into the six operational tables.

Each loader merges copies of one record (equal ids), resolves references
through the migrated tables, and splits the records into loaded rows and
quarantined rows with the first failing reason. References resolve through
aggregated lookups (one row per key), joined back without multiplying rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import digits, fold, trimmed_length
from relata.operators.joins import flag_known, resolve_unique
from relata.operators.keys import assign_keys
from relata.plans.integrity import write_tables
from relata.plans.migration import DEFAULT_AS_OF
from relata.plans.stored import StoredTables
from relata.session import materialize, run_concurrently, scratch_path
from relata.sources.tables import read_table

QUARANTINE_SCHEMA = "source string, id bigint, reason string"
DESCRIPTION_LIMIT = 50
RATING_TEXT_LIMIT = 250


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, NULL when all pass (a NULL check result counts as failing)."""
    expr = None
    for name, ok in checks:
        failing = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failing, F.lit(name)) if expr is None else expr.when(failing, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def resolve_person(df: DataFrame, national_id: str, clients: DataFrame, out: str) -> DataFrame:
    """The user of a national id: the one clie_idUsuario of all clients with that document, else NULL."""
    return resolve_unique(df, clients, digits(national_id), "clie_documento", "clie_idUsuario", out)


def split(df: DataFrame, source: str, id_column: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Stages records with their ``_reason`` once, then returns (loaded, quarantined)."""
    staged = materialize(df, name)
    loaded = staged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = staged.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), F.col(id_column).cast("bigint").alias("id"), F.col("_reason").alias("reason"))
    return loaded, quarantined


# ---------------------------------------------------------------- loaders


def payment_method_names(facturas: DataFrame) -> DataFrame:
    """Distinct payment method names (trimmed, compared lower-cased) with their lower-cased form."""
    names = facturas.select(F.trim("fact_medioPago").alias("name")) \
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
    return names.groupBy(F.lower("name").alias("_lower")).agg(F.min("name").alias("medi_descripcion"))


def build_payment_methods(facturas: DataFrame) -> DataFrame:
    """Distinct payment method names, ids in lower-cased order."""
    keyed = assign_keys(payment_method_names(facturas), [F.col("_lower").asc()], "medi_id", name="MedioPago")
    return keyed.select(F.col("medi_id").cast("int"), "medi_descripcion")


def split_purchases(compras: DataFrame, clients: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    purchases = compras.distinct()
    purchases = flag_known(purchases, "comp_idPublicacion", listings, "publ_id", "_listing_ok")
    purchases = resolve_person(purchases, "comp_dniComprador", clients, "comp_idUsuario")
    reason = first_reason([
        ("quantity_not_positive", F.col("comp_cantidad") > 0),
        ("listing_unknown", F.col("_listing_ok")),
        ("buyer_unknown", F.col("comp_idUsuario").isNotNull()),
    ])
    rows = purchases.select(
        "comp_id", "comp_fecha", "comp_cantidad", F.col("comp_idPublicacion").cast("int").alias("comp_idPublicacion"),
        F.col("comp_idUsuario").cast("int").alias("comp_idUsuario"), reason.alias("_reason"))
    return split(rows, "compras", "comp_id", "Compra")


def split_bids(ofertas: DataFrame, clients: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    bids = ofertas.distinct()
    bids = flag_known(bids, "ofer_idPublicacion", listings, "publ_id", "_listing_ok")
    bids = resolve_person(bids, "ofer_dniOferente", clients, "ofer_idUsuario")
    reason = first_reason([
        ("amount_not_positive", F.col("ofer_monto") > 0),
        ("listing_unknown", F.col("_listing_ok")),
        ("bidder_unknown", F.col("ofer_idUsuario").isNotNull()),
    ])
    rows = bids.select(
        "ofer_id", "ofer_fecha", "ofer_monto", F.col("ofer_idPublicacion").cast("int").alias("ofer_idPublicacion"),
        F.col("ofer_idUsuario").cast("int").alias("ofer_idUsuario"), reason.alias("_reason"))
    return split(rows, "ofertas", "ofer_id", "Oferta")


def split_ratings(calificaciones: DataFrame, purchases: DataFrame, clients: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    ratings = calificaciones.distinct()
    ratings = flag_known(ratings, "cali_idCompra", purchases, "comp_id", "_purchase_ok")
    ratings = resolve_person(ratings, "cali_dniCalificador", clients, "cali_idUsuario")
    reason = first_reason([
        ("stars_invalid", F.col("cali_cantEstrellas").between(1, 5)),
        ("purchase_unknown", F.col("_purchase_ok")),
        ("description_too_long", F.col("cali_descripcion").isNull()
         | (trimmed_length("cali_descripcion") <= RATING_TEXT_LIMIT)),
        ("rater_unknown", F.col("cali_idUsuario").isNotNull()),
    ])
    rows = ratings.select("cali_id", "cali_cantEstrellas", "cali_descripcion", "cali_idCompra",
                          F.col("cali_idUsuario").cast("int").alias("cali_idUsuario"), reason.alias("_reason"))
    return split(rows, "calificaciones", "cali_id", "Calificacion")


def split_invoices(facturas: DataFrame, methods: DataFrame, companies: DataFrame, clients: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    invoices = facturas.distinct()
    method_ids = methods.select(F.lower("medi_descripcion").alias("_method"), F.col("medi_id").alias("fact_idMedioPago"))
    invoices = invoices.withColumn("_method", F.lower(F.trim("fact_medioPago"))).join(method_ids, "_method", "left")
    invoices = resolve_unique(invoices, companies, fold("fact_cuitVendedor"), fold("empr_documento"),
                              "empr_idUsuario", "_company_user")
    invoices = resolve_person(invoices, "fact_dniVendedor", clients, "_person_user")
    seller = F.when(F.col("fact_cuitVendedor").isNotNull(), F.col("_company_user")).otherwise(F.col("_person_user"))
    invoices = invoices.withColumn("fact_idUsuario", seller)
    reason = first_reason([
        ("method_missing", F.col("fact_idMedioPago").isNotNull()),
        ("seller_unknown", F.col("fact_idUsuario").isNotNull()),
    ])
    rows = invoices.select("fact_id", "fact_fecha", "fact_total",
                           F.col("fact_idMedioPago").cast("int").alias("fact_idMedioPago"),
                           F.col("fact_idUsuario").cast("int").alias("fact_idUsuario"), reason.alias("_reason"))
    return split(rows, "facturas", "fact_id", "Factura")


def split_invoice_lines(items: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = items.distinct()
    lines = flag_known(lines, "item_idFactura", invoices, "fact_id", "_invoice_ok")
    reason = first_reason([
        ("invoice_unknown", F.col("_invoice_ok")),
        ("description_too_long", trimmed_length("item_descripcion") <= DESCRIPTION_LIMIT),
    ])
    rows = lines.select("item_id", "item_monto", "item_cantidad", "item_descripcion", "item_idFactura",
                        reason.alias("_reason"))
    return split(rows, "factura_items", "item_id", "ItemFactura")


# ---------------------------------------------------------------- jobs


def load_payment_methods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payment method table from distinct invoice payment method names."""
    methods = build_payment_methods(read_table(spark, base_dir, "facturas"))
    return _write(methods, out_dir or scratch_path(spark, "exports"), "MedioPago")


def _write(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{out_dir}/{table}")
    return df.sparkSession.read.parquet(f"{out_dir}/{table}")


def _store(parts: tuple[DataFrame, DataFrame], out_dir: str, source: str, table: str) -> DataFrame:
    """Writes the loaded records to their table and the others, with their reason, to the quarantine of ``source``."""
    loaded, quarantined = parts
    quarantined.drop("source").write.mode("overwrite").parquet(f"{out_dir}/quarantine/source={source}")
    return _write(loaded, out_dir, table)


def _open(spark: SparkSession, base_dir: str, as_of, out_dir: str | None) -> StoredTables:
    """The migrated tables under ``out_dir``, or built from the extract where it has none."""
    return StoredTables(spark, base_dir, out_dir or scratch_path(spark, "exports"), as_of)


def load_purchases(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Writes purchases linked to buyer and listing; unlinkable ones go to quarantine with their reason."""
    m = _open(spark, base_dir, as_of, out_dir)
    parts = split_purchases(read_table(spark, base_dir, "compras"), m["Cliente"], m["Publicacion"])
    return _store(parts, m.target, "compras", "Compra")


def load_bids(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Writes bids linked to bidder and listing; unlinkable ones go to quarantine with their reason."""
    m = _open(spark, base_dir, as_of, out_dir)
    parts = split_bids(read_table(spark, base_dir, "ofertas"), m["Cliente"], m["Publicacion"])
    return _store(parts, m.target, "ofertas", "Oferta")


def load_ratings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Writes ratings of loadable purchases by resolvable raters; invalid ones go to quarantine with their reason."""
    m = _open(spark, base_dir, as_of, out_dir)
    clients = m["Cliente"]
    purchases, _ = split_purchases(read_table(spark, base_dir, "compras"), clients, m["Publicacion"])
    parts = split_ratings(read_table(spark, base_dir, "calificaciones"), purchases, clients)
    return _store(parts, m.target, "calificaciones", "Calificacion")


def load_invoices(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Writes invoices with payment method and billed user resolved, and the payment methods they name.

    Other invoices go to quarantine with their reason.
    """
    m = _open(spark, base_dir, as_of, out_dir)
    facturas = read_table(spark, base_dir, "facturas")
    methods = _write(build_payment_methods(facturas), m.target, "MedioPago")
    return _store(split_invoices(facturas, methods, m["Empresa"], m["Cliente"]), m.target, "facturas", "Factura")


def load_invoice_lines(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                       ) -> DataFrame:
    """Writes invoices and their lines whose description fits; other lines go to quarantine with their reason."""
    target = out_dir or scratch_path(spark, "exports")
    invoices = load_invoices(spark, base_dir, as_of, target)
    parts = split_invoice_lines(read_table(spark, base_dir, "factura_items"), invoices)
    return _store(parts, target, "factura_items", "ItemFactura")


def load_application_exports(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                             ) -> DataFrame:
    """Loads all five exports into the six operational tables after the migration.

    Writes MedioPago, Compra, Oferta, Calificacion, Factura and ItemFactura
    (replacing earlier output) and one quarantine table of id and reason,
    partitioned by source. Returns loaded and quarantined counts per table.
    """
    m = _open(spark, base_dir, as_of, out_dir)
    target = m.target
    m.build(["Usuario", "Domicilio", "Rubro"])
    m.build(["Cliente", "Publicacion", "Empresa"])
    clients, listings, companies = m["Cliente"], m["Publicacion"], m["Empresa"]
    facturas = read_table(spark, base_dir, "facturas")
    # Loads that do not depend on each other run as concurrent jobs, in two waves.
    first = run_concurrently({
        "methods": lambda: materialize(build_payment_methods(facturas), "MedioPago"),
        "purchases": lambda: split_purchases(read_table(spark, base_dir, "compras"), clients, listings),
        "bids": lambda: split_bids(read_table(spark, base_dir, "ofertas"), clients, listings),
    })
    methods = first["methods"]
    (purchases, q_purchases), (bids, q_bids) = first["purchases"], first["bids"]
    second = run_concurrently({
        "ratings": lambda: split_ratings(read_table(spark, base_dir, "calificaciones"), purchases, clients),
        "invoices": lambda: split_invoices(facturas, methods, companies, clients),
    })
    (ratings, q_ratings), (invoices, q_invoices) = second["ratings"], second["invoices"]
    lines, q_lines = split_invoice_lines(read_table(spark, base_dir, "factura_items"), invoices)
    loaded = {"MedioPago": methods, "Compra": purchases, "Oferta": bids, "Calificacion": ratings,
              "Factura": invoices, "ItemFactura": lines}
    quarantined = {"MedioPago": None, "Compra": q_purchases, "Oferta": q_bids, "Calificacion": q_ratings,
                   "Factura": q_invoices, "ItemFactura": q_lines}
    write_tables(loaded, target)
    quarantine = reduce(DataFrame.unionByName, [q for q in quarantined.values() if q is not None])
    quarantine.write.mode("overwrite").partitionBy("source").parquet(f"{target}/quarantine")
    frames = []
    for table, q in quarantined.items():
        n_loaded = spark.read.parquet(f"{target}/{table}").agg(F.count(F.lit(1)).alias("loaded"))
        n_quarantined = (q.agg(F.count(F.lit(1)).alias("quarantined")) if q is not None
                         else spark.range(1).select(F.lit(0).cast("bigint").alias("quarantined")))
        frames.append(n_loaded.withColumn("_one", F.lit(1)).join(n_quarantined.withColumn("_one", F.lit(1)), "_one")
                      .select(F.lit(table).alias("table"), "loaded", "quarantined"))
    return reduce(DataFrame.unionByName, frames)
