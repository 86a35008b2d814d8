"""Quality jobs on a wide extract: what would break the migration, and where.

Every job is one or two scans with map-side partial aggregation; reasons and
counts are computed per row in native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import company_username, fold, is_blank, person_username, trimmed_length
from relata.plans.migration import address_candidates
from relata.plans.parties import BUYER, COMPANY, PERSON_ROLES, PERSON_SELLER, address_tuples, person_records, presence
from relata.session import scratch_path
from relata.sources.tables import SOURCE_COLUMNS, read_source, read_table

USERNAME_LIMIT = 30
CATEGORY_LIMIT = 30
TITLE_LIMIT = 50
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Reasons a source row cannot be loaded, in report order; 'none' marks loadable rows.
REASONS = [
    "person_name_missing",
    "username_too_long",
    "postal_code_not_integer",
    "company_name_missing",
    "category_invalid",
    "tier_missing",
    "title_invalid",
]
LOADABLE = "none"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def postal_code_bad(c: Column) -> Column:
    """A postal code that is neither NULL, blank, nor an optionally signed integer."""
    return c.isNotNull() & ~is_blank(c) & ~c.rlike(r"^\s*[+-]?[0-9]+\s*$")


def postal_code_too_large(c: Column) -> Column:
    """An integer postal code that does not fit 32 bits."""
    return c.rlike(r"^\s*[+-]?[0-9]+\s*$") & ~F.coalesce(
        F.trim(c).try_cast("decimal(38,0)").between(INT_MIN, INT_MAX), F.lit(False))


def reason_flags(src: DataFrame) -> dict[str, Column]:
    """One boolean column per reason, true when the row has it."""
    person_present = {r: F.col(presence(r)).isNotNull() for r in PERSON_ROLES}
    name_missing = [person_present[r] & (F.col(f"{r}_Nombre").isNull() | F.col(f"{r}_Apeliido").isNull())
                    for r in PERSON_ROLES]
    long_username = [person_present[r] & (trimmed_length(person_username(f"{r}_Nombre", f"{r}_Apeliido"))
                                          > USERNAME_LIMIT) for r in PERSON_ROLES]
    long_username.append(F.col("Publ_Empresa_Razon_Social").isNotNull()
                         & (trimmed_length(company_username("Publ_Empresa_Razon_Social")) > USERNAME_LIMIT))
    postal = [F.col(presence(r)).isNotNull() & postal_code_bad(F.col(f"{r}_Cod_Postal"))
              for r in (BUYER, PERSON_SELLER, COMPANY)]
    company = F.col("Publ_Empresa_Cuit").isNotNull()
    category = F.col("Publicacion_Rubro_Descripcion")
    title = F.col("Publicacion_Descripcion")
    return {
        "person_name_missing": _any(name_missing),
        "username_too_long": _any(long_username),
        "postal_code_not_integer": _any(postal),
        "company_name_missing": _any([company & F.col("Publ_Empresa_Razon_Social").isNull()]),
        "category_invalid": _any([category.isNull(), trimmed_length(category) > CATEGORY_LIMIT]),
        "tier_missing": _any([F.col("Publicacion_Visibilidad_Cod").isNull(),
                              F.col("Publicacion_Visibilidad_Desc").isNull()]),
        "title_invalid": _any([company & (title.isNull() | (trimmed_length(title) > TITLE_LIMIT))]),
    }


def with_reasons(src: DataFrame) -> DataFrame:
    """Adds ``reasons``, the array of reasons the row has (empty for a loadable row)."""
    flags = reason_flags(src)
    reasons = F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]),
                       lambda r: r.isNotNull())
    return src.withColumn("reasons", reasons)


def loadable_rows(src: DataFrame) -> DataFrame:
    """The rows of an extract that have no reason, with the extract's columns."""
    return with_reasons(src).where(F.size("reasons") == 0).drop("reasons")


def split_extract(src: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the loadable rows and the quarantined rows (with their reasons) under ``out_dir``."""
    tagged = with_reasons(src)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/loadable")
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = src.sparkSession
    return spark.read.parquet(f"{out_dir}/loadable"), spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_source_rows(spark: SparkSession, base_dir: str, source: str = "maestra_delta",
                           out_dir: str | None = None) -> DataFrame:
    """Splits an extract into loadable rows and quarantined rows, and counts rows per reason."""
    src = read_source(spark, base_dir, source)
    loadable, quarantined = split_extract(src, out_dir or scratch_path(spark, "quarantine"))
    counted = quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))
    every = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    per_reason = every.join(counted, "reason", "left").select("reason", F.coalesce("rows", F.lit(0)).alias("rows"))
    none = loadable.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(LOADABLE).alias("reason"), "rows")
    return per_reason.unionByName(none).select("reason", F.col("rows").cast("bigint"))


def quarantine_report(spark: SparkSession, base_dir: str, source: str = "maestra_delta") -> DataFrame:
    """Every row of an extract that cannot load, as given, with its reasons in one text, for correcting the source."""
    tagged = with_reasons(read_source(spark, base_dir, source)).where(F.size("reasons") > 0)
    return tagged.select(*SOURCE_COLUMNS, F.concat_ws(", ", "reasons").alias("reasons"))


# ---------------------------------------------------------------- conversions


def conform_source_types(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Source values that cannot take their target column's type, with the rows holding them."""
    src = read_source(spark, base_dir, source)
    checks = []
    for role in (BUYER, PERSON_SELLER, COMPANY):
        present = F.col(presence(role)).isNotNull()
        postal = F.col(f"{role}_Cod_Postal")
        checks.append((f"{role}_Cod_Postal", postal,
                       present & (postal_code_bad(postal) | postal_code_too_large(postal))))
        number = F.col(f"{role}_Nro_Calle")
        checks.append((f"{role}_Nro_Calle", number.cast("string"),
                       present & ~number.between(INT_MIN, INT_MAX)))
    for name in ("Publicacion_Stock", "Publicacion_Cod", "Publicacion_Visibilidad_Cod"):
        checks.append((name, F.col(name).cast("string"), ~F.col(name).between(INT_MIN, INT_MAX)))
    structs = [F.struct(F.lit(n).alias("column"), v.alias("value"), F.coalesce(bad, F.lit(False)).alias("bad"))
               for n, v, bad in checks]
    failing = src.select(F.inline(F.array(*structs))).where("bad")
    return failing.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- profiles


def source_null_profile(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Per source column: rows, NULLs and blank strings, in one pass."""
    src = read_source(spark, base_dir, source)
    types = dict(src.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in SOURCE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        blank = F.count_if(is_blank(c)) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b_{c}"))
    stack = ", ".join(f"'{c}', `n_{c}`, `b_{c}`" for c in SOURCE_COLUMNS)
    return src.agg(*aggs).select(F.col("_rows").alias("rows"),
                                 F.expr(f"stack({len(SOURCE_COLUMNS)}, {stack}) as (column, nulls, blanks)")) \
        .select("column", "rows", F.col("nulls").cast("bigint"), F.col("blanks").cast("bigint"))


REPEAT_TABLES = ["maestra", "maestra_delta", "compras", "ofertas", "calificaciones", "facturas", "factura_items"]


def source_repeat_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input table: rows, rows after removing exact repeats, and repeats (NULLs equal).

    One aggregate per table: count per distinct row, then sum and count those.
    """
    frames = []
    for name in REPEAT_TABLES:
        df = read_table(spark, base_dir, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- key conflicts


def ambiguous_address_keys(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Street-and-number keys shared by several distinct addresses, with the parties using them."""
    src = read_source(spark, base_dir, source)
    addresses = address_candidates(src).where(F.col("calle").isNotNull() & F.col("nro").isNotNull())
    per_key = addresses.groupBy(fold("calle").alias("_street"), F.col("nro").alias("number")).agg(
        F.min("calle").alias("street"), F.count(F.lit(1)).alias("addresses")).where(F.col("addresses") > 1)
    parties = address_tuples(src, distinct=False, with_party=True) \
        .where(F.col("calle").isNotNull() & F.col("nro").isNotNull()) \
        .select(fold("calle").alias("_street"), F.col("nro").alias("number"), "party").distinct() \
        .groupBy("_street", "number").agg(F.count(F.lit(1)).alias("parties"))
    return per_key.join(parties, ["_street", "number"], "left").select(
        "street", "number", "addresses", F.coalesce("parties", F.lit(0)).cast("bigint").alias("parties"))


def derived_usernames(src: DataFrame) -> DataFrame:
    """Every derived username with its owner: ``username, dni`` (persons) or ``username, razon`` (companies)."""
    companies = src.where(F.col("Publ_Empresa_Razon_Social").isNotNull()).select(
        company_username("Publ_Empresa_Razon_Social").alias("username"), F.lit(None).cast("bigint").alias("dni"),
        F.col("Publ_Empresa_Razon_Social").alias("razon")).distinct()
    people = person_records(src, {"dni": "Dni", "nombre": "Nombre", "apellido": "Apeliido"}).select(
        person_username("nombre", "apellido").alias("username"), "dni", F.lit(None).cast("string").alias("razon"))
    return companies.unionByName(people.distinct())


def username_collisions(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Folded usernames shared by several people, several legal names, or a person and a company."""
    names = derived_usernames(read_source(spark, base_dir, source)).where(F.col("username").isNotNull())
    per_name = names.groupBy(fold("username").alias("_f")).agg(
        F.min("username").alias("username"), F.count_distinct("dni").alias("people"),
        F.count_distinct("razon").alias("companies"))
    in_both = (F.col("people") > 0) & (F.col("companies") > 0)
    return per_name.where((F.col("people") > 1) | (F.col("companies") > 1) | in_both).select(
        "username", "people", "companies", in_both.alias("in_both"))


PERSON_TUPLE = {"dni": "Dni", "nombre": "Nombre", "apellido": "Apeliido", "mail": "Mail", "calle": "Dom_Calle",
                "nro": "Nro_Calle", "piso": "Piso", "depto": "Depto", "cod_postal": "Cod_Postal"}


def variants(df: DataFrame, key: str, tuple_columns: list[str]) -> DataFrame:
    """Per key: distinct tuples (NULLs equal) and rows, for keys with more than one tuple.

    Two aggregates with partial steps: per (key, tuple), then per key.
    """
    per_tuple = df.groupBy(key, *tuple_columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_tuple.groupBy(key).agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("rows")) \
        .where(F.col("variants") > 1)


def conflicting_person_records(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """National ids that carry different names, e-mails or addresses across rows."""
    people = person_records(read_source(spark, base_dir, source), PERSON_TUPLE, distinct=False)
    return variants(people, "dni", [c for c in PERSON_TUPLE if c != "dni"])


LISTING_TUPLE = ["Publicacion_Descripcion", "Publicacion_Stock", "Publicacion_Fecha", "Publicacion_Fecha_Venc",
                 "Publicacion_Precio", "Publicacion_Tipo", "Publicacion_Estado", "Publicacion_Rubro_Descripcion",
                 "Publicacion_Visibilidad_Cod", "Publ_Empresa_Cuit", "Publ_Cli_Dni"]


def conflicting_listing_records(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """Listing codes whose listing columns or seller differ across rows."""
    src = read_source(spark, base_dir, source)
    return variants(src, "Publicacion_Cod", LISTING_TUPLE).withColumnRenamed("Publicacion_Cod", "code")


# ---------------------------------------------------------------- usernames


def company_usernames(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """The login username of every distinct company legal name."""
    src = read_table(spark, base_dir, source, ["Publ_Empresa_Razon_Social"])
    names = src.where(F.col("Publ_Empresa_Razon_Social").isNotNull()).distinct()
    return names.select(F.col("Publ_Empresa_Razon_Social").alias("razon_social"),
                        company_username("Publ_Empresa_Razon_Social").alias("username"))


def person_usernames(spark: SparkSession, base_dir: str, source: str = "maestra") -> DataFrame:
    """The login username of every distinct (first name, last name) of present persons."""
    src = read_source(spark, base_dir, source)
    names = person_records(src, {"nombre": "Nombre", "apellido": "Apeliido"})
    return names.select("nombre", "apellido", person_username("nombre", "apellido").alias("username"))


__all__ = [
    "REASONS",
    "ambiguous_address_keys",
    "company_usernames",
    "conflicting_listing_records",
    "conflicting_person_records",
    "conform_source_types",
    "loadable_rows",
    "person_usernames",
    "quarantine_report",
    "quarantine_source_rows",
    "source_null_profile",
    "source_repeat_profile",
    "split_extract",
    "username_collisions",
    "with_reasons",
]

