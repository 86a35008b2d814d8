"""Later batches of the application's exports, loaded into the operational tables as they stand."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.aggregates import distinct_rows
from relata.operators.joins import flag_known
from relata.operators.keys import continue_keys
from relata.plans import specs
from relata.plans.exports import (
    load_application_exports,
    payment_method_names,
    split_bids,
    split_invoice_lines,
    split_invoices,
    split_purchases,
    split_ratings,
)
from relata.plans.increment import migrate_increment
from relata.plans.migration import DEFAULT_AS_OF
from relata.plans.stored import StoredTables
from relata.session import materialize, run_concurrently, scratch_path
from relata.sources.tables import read_table

#: Operational tables by the order in which they load, with their export and its id.
EXPORTS = {"Compra": ("compras", "comp_id"), "Oferta": ("ofertas", "ofer_id"), "Calificacion": ("calificaciones", "cali_id"),
           "Factura": ("facturas", "fact_id"), "ItemFactura": ("factura_items", "item_id")}
SUMMARY_SCHEMA = "table string, rows_before bigint, added bigint, repeated bigint, rejected bigint"

RETRY_SCHEMA = "table string, waiting bigint, loaded bigint, left bigint"


def new_payment_methods(existing: DataFrame, facturas: DataFrame) -> DataFrame:
    """Payment methods that only the later invoices name; ids go on after the highest one."""
    known = existing.select(F.lower("medi_descripcion").alias("_lower"))
    fresh = payment_method_names(facturas).join(known, "_lower", "left_anti")
    keyed = continue_keys(existing, fresh, "medi_id", [F.col("_lower").asc()])
    return keyed.select(F.col("medi_id").cast("int"), "medi_descripcion")


def open_operational(spark: SparkSession, base_dir: str, as_of, target: str) -> StoredTables:
    """The migrated and operational tables under ``target``; those it lacks are first loaded from the first exports."""
    tables = StoredTables(spark, base_dir, target, as_of)
    tables.ensure([s.name for s in specs.TABLES if s.loaded])
    if tables.missing(["MedioPago", *EXPORTS]) or tables["MedioPago"].isEmpty():
        load_application_exports(spark, base_dir, as_of, target)
    return tables


def load_exports_increment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                           suffix: str = "_delta") -> DataFrame:
    """Adds a later batch of the five exports (``compras_delta`` and so on) to the operational tables in ``out_dir``.

    A record whose id is loaded is set aside as ``already_loaded``, also where its values differ: loaded rows never change.
    All others load, or are set aside, by the rules of the first load, with earlier and new purchases and invoices as
    their parents. Set aside records go to ``quarantine/source=<export><suffix>``. Each table is appended to before the
    next is judged, so a job that stopped can run again; a batch that runs twice adds nothing the second time.
    """
    tables = open_operational(spark, base_dir, as_of, out_dir or scratch_path(spark, "exports"))
    before = run_concurrently({name: tables[name].count for name in ("MedioPago", *EXPORTS)})
    later = {name: read_table(spark, base_dir, export + suffix) for name, (export, _) in EXPORTS.items()}
    methods = materialize(new_payment_methods(tables["MedioPago"], later["Factura"]), "new-MedioPago")
    tables.append("MedioPago", methods)

    def load(name: str, judge: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> tuple[int, int, int]:
        export, key = EXPORTS[name]
        marked = materialize(flag_known(distinct_rows(later[name]), key, tables[name], key, "_loaded"), f"later-{export}")
        added, rejected = judge(marked.where("not _loaded").drop("_loaded"))
        repeated = marked.where("_loaded").select(F.col(key).cast("bigint").alias("id"), F.lit("already_loaded").alias("reason"))
        aside = f"{tables.target}/quarantine/source={export}{suffix}"
        repeated.unionByName(rejected.select("id", "reason")).write.mode("overwrite").parquet(aside)
        tables.append(name, added)
        return added.count(), repeated.count(), rejected.count()

    clients, listings, companies = tables["Cliente"], tables["Publicacion"], tables["Empresa"]
    counts = {"MedioPago": (methods.count(), 0, 0)}
    counts |= run_concurrently({
        "Compra": lambda: load("Compra", lambda rows: split_purchases(rows, clients, listings)),
        "Oferta": lambda: load("Oferta", lambda rows: split_bids(rows, clients, listings)),
        "Factura": lambda: load("Factura", lambda rows: split_invoices(rows, tables["MedioPago"], companies, clients)),
    })
    counts |= run_concurrently({
        "Calificacion": lambda: load("Calificacion", lambda rows: split_ratings(rows, tables["Compra"], clients)),
        "ItemFactura": lambda: load("ItemFactura", lambda rows: split_invoice_lines(rows, tables["Factura"])),
    })
    rows = [(name, before[name], *counts[name]) for name in before]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def retry_quarantined(tables: StoredTables, base_dir: str) -> DataFrame:
    """Judges every record of the first exports that is set aside again, by the tables as they are now.

    Records that pass are appended to their table and leave the quarantine; the others stay with the reason that holds now.
    A record is appended before it leaves the quarantine. After a stop between the two, the next run finds its id in the
    table and only takes it out of the quarantine.
    """
    def retry(name: str, judge: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> tuple[int, int, int]:
        export, key = EXPORTS[name]
        waiting = tables.quarantined(export)
        n_waiting = waiting.count()
        if not n_waiting:
            return 0, 0, 0
        records = distinct_rows(read_table(tables.spark, base_dir, export)) \
            .join(waiting.select(F.col("id").alias(key)), key, "left_semi")
        fresh = flag_known(records, key, tables[name], key, "_loaded").where("not _loaded").drop("_loaded")
        passed, rejected = judge(fresh)
        tables.append(name, passed)
        n_left = rejected.count()
        tables.replace_quarantined(export, rejected)
        return n_waiting, n_waiting - n_left, n_left

    clients, listings, companies = tables["Cliente"], tables["Publicacion"], tables["Empresa"]
    counts = run_concurrently({
        "Compra": lambda: retry("Compra", lambda rows: split_purchases(rows, clients, listings)),
        "Oferta": lambda: retry("Oferta", lambda rows: split_bids(rows, clients, listings)),
        "Factura": lambda: retry("Factura", lambda rows: split_invoices(rows, tables["MedioPago"], companies, clients)),
    })
    counts |= run_concurrently({
        "Calificacion": lambda: retry("Calificacion", lambda rows: split_ratings(rows, tables["Compra"], clients)),
        "ItemFactura": lambda: retry("ItemFactura", lambda rows: split_invoice_lines(rows, tables["Factura"])),
    })
    return tables.spark.createDataFrame([(name, *counts[name]) for name in EXPORTS], RETRY_SCHEMA)


def retry_quarantined_exports(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Loads the later extract, then the application records that were waiting for its listings, people and companies.

    Returns for each table the records that were set aside, those loaded now and those still set aside.
    """
    target = out_dir or scratch_path(spark, "exports")
    open_operational(spark, base_dir, as_of, target)
    migrate_increment(spark, base_dir, as_of, out_dir=target)
    return retry_quarantined(StoredTables(spark, base_dir, target, as_of), base_dir)
