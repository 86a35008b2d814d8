"""Migration jobs over a folder of input tables.

Each job reads ``<base_dir>/maestra.parquet`` (the wide extract), builds its
table, writes it under ``out_dir`` (a fresh folder in the checkpoint area when
not given) and returns what was written. They pin the load time to
:data:`DEFAULT_AS_OF` unless told otherwise, so that reruns are identical.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.joins import lookup_key
from relata.plans import specs
from relata.plans.integrity import (
    table_violations,
    write_tables,
    foreign_key_report,
    length_report,
    not_null_report,
    primary_key_report,
)
from relata.plans.migration import (
    DEFAULT_AS_OF,
    Migration,
    build_access,
    build_addresses,
    build_all,
    build_categories,
    build_clients,
    build_companies,
    build_listings,
    build_tiers,
    build_users,
    conform,
)
from relata.session import scratch_path
from relata.sources.sinks import write_clustered
from relata.sources.tables import read_source

SUMMARY_SCHEMA = "table string, rows bigint, violations bigint, written boolean"


def output_dir(spark: SparkSession, out_dir: str | None, name: str = "marketplace") -> str:
    return out_dir or scratch_path(spark, name)


def write_read(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Writes one table (replacing it) and returns the written rows."""
    path = f"{out_dir}/{table}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- one table each


def migrate_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                  ) -> DataFrame:
    """Login users: the administrator, one per company legal name, one per person name."""
    src = read_source(spark, base_dir)
    _, roles, _ = build_access(spark)
    users = build_users(src, roles, as_of)
    return write_read(conform(users, "Usuario"), output_dir(spark, out_dir), "Usuario")


def migrate_addresses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct address of buyers, person sellers and companies (floor and postal code swapped)."""
    src = read_source(spark, base_dir)
    return write_read(conform(build_addresses(src), "Domicilio"), output_dir(spark, out_dir), "Domicilio")


def migrate_tiers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visibility tiers keyed by their source codes."""
    src = read_source(spark, base_dir)
    return write_read(conform(build_tiers(src), "Visibilidad"), output_dir(spark, out_dir), "Visibilidad")


def migrate_categories(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Categories from distinct folded names, smallest spelling shown."""
    src = read_source(spark, base_dir)
    return write_read(conform(build_categories(src), "Rubro"), output_dir(spark, out_dir), "Rubro")


def migrate_clients(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                    ) -> DataFrame:
    """Clients from buyers and person sellers, linked to their user and address."""
    src = read_source(spark, base_dir)
    _, roles, _ = build_access(spark)
    users = build_users(src, roles, as_of)
    addresses = build_addresses(src)
    clients = build_clients(src, users, addresses, as_of)
    return write_read(conform(clients, "Cliente"), output_dir(spark, out_dir), "Cliente")


def migrate_companies(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                      ) -> DataFrame:
    """Companies from company sellers, linked to user and address, with their main category."""
    src = read_source(spark, base_dir)
    _, roles, _ = build_access(spark)
    users = build_users(src, roles, as_of)
    addresses = build_addresses(src)
    companies = build_companies(src, users, addresses)
    return write_read(conform(companies, "Empresa"), output_dir(spark, out_dir), "Empresa")


def migrate_listings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                     ) -> DataFrame:
    """Listings sold by companies, with tier, seller user and category resolved."""
    src = read_source(spark, base_dir)
    _, roles, _ = build_access(spark)
    users = build_users(src, roles, as_of)
    categories = build_categories(src)
    listings = build_listings(src, users, categories)
    return write_read(conform(listings, "Publicacion"), output_dir(spark, out_dir), "Publicacion")


# ---------------------------------------------------------------- whole migration


def run_migration(src: DataFrame, target: str, as_of=None, passwords: Mapping[str, str] | None = None
                  ) -> DataFrame:
    """Builds all sixteen tables, checks every rule, and writes them only when nothing is violated.

    Tables are staged in the checkpoint area first; the checks read the staged
    copies, so nothing under ``target`` changes unless every table is clean.
    Each table then replaces its folder under ``target``. A stopped run is
    repaired by running again: the output depends only on the input and
    ``as_of``. Returns one row per table: rows, violations, written.
    """
    spark = src.sparkSession
    migration = build_all(src, as_of, passwords, stage=True)
    report = table_violations(migration)
    clean = all(v == 0 for _, v in report.values())
    if clean:
        write_tables({name: conform(df, name) for name, df in migration.tables.items()}, target)
    rows = [(spec.name, int(report[spec.name][0]), int(report[spec.name][1]), clean) for spec in specs.TABLES]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def migrate_all(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The whole migration of ``<base_dir>/maestra.parquet`` into ``out_dir``."""
    return run_migration(read_source(spark, base_dir), output_dir(spark, out_dir), as_of)


def rerun_migration(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                    ) -> DataFrame:
    """Runs the migration again into a location that may hold a complete, partial or broken earlier output.

    Every table folder is replaced, so the result equals one clean run; when a
    violation is found nothing is touched and a complete earlier output stays.
    """
    return run_migration(read_source(spark, base_dir), output_dir(spark, out_dir), as_of)


def read_migration(spark: SparkSession, target: str) -> Migration:
    """The sixteen tables a clean run wrote under ``target``."""
    return Migration({s.name: spark.read.parquet(f"{target}/{s.name}") for s in specs.TABLES})


def staged_migration(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> Migration:
    return build_all(read_source(spark, base_dir), as_of, stage=True)


# ---------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NULL and repeated primary keys of every table, before writing."""
    return primary_key_report(staged_migration(spark, base_dir, as_of))


def check_foreign_keys(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orphans of each of the nineteen declared references, before writing."""
    return foreign_key_report(staged_migration(spark, base_dir, as_of))


def check_not_null(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NULLs in every required column of the ten loaded tables."""
    return not_null_report(staged_migration(spark, base_dir, as_of))


def check_lengths(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Text values over their column's length in the ten loaded tables."""
    return length_report(staged_migration(spark, base_dir, as_of))


# ---------------------------------------------------------------- uses of the migrated tables


def cluster_lookup_tables(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                          ) -> DataFrame:
    """Rewrites Usuario, Domicilio and Rol sorted by their lookup columns; returns their row counts."""
    migration = staged_migration(spark, base_dir, as_of)
    target = output_dir(spark, out_dir, "clustered")
    rows = []
    for table, keys in specs.LOOKUP_COLUMNS.items():
        path = f"{target}/{table}"
        write_clustered(conform(migration[table], table), path, keys)
        rows.append(spark.read.parquet(path).select(F.lit(table).alias("table"), F.lit(1).alias("_one")))
    frames = rows[0]
    for r in rows[1:]:
        frames = frames.unionByName(r)
    return frames.groupBy("table").agg(F.count("_one").alias("rows"))


def listings_with_company(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each migrated listing with the company that sells it, through its user, and its category."""
    m = staged_migration(spark, base_dir, as_of)
    companies = m["Empresa"].select("empr_idUsuario", F.struct("empr_documento", "empr_razonSocial").alias("company"))
    listings = lookup_key(m["Publicacion"], companies, [("publ_idUsuario", "empr_idUsuario")], "company",
                          "_company", "company of a listing's user")
    company_users = m["Usuario"].where(F.col("usua_idRol") == 3).select(F.col("usua_id").alias("_uid"))
    listings = listings.where(F.col("_company").isNotNull()) \
        .join(company_users, F.col("publ_idUsuario") == F.col("_uid"), "left_semi")
    categories = m["Rubro"].select(F.col("rubr_id").alias("publ_idRubro"), "rubr_descripcionCorta")
    return listings.join(categories, "publ_idRubro", "left").select(
        F.col("publ_id").cast("int").alias("publ_id"), "publ_descripcion",
        F.col("_company.empr_documento").alias("empr_documento"),
        F.col("_company.empr_razonSocial").alias("empr_razonSocial"),
        "rubr_descripcionCorta",
    )

