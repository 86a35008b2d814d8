"""The access model (roles, features and grants) from a table of declared accesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import fold, is_blank, trimmed_length
from relata.operators.keys import assign_keys
from relata.plans.migration import ADMIN_ROLE, ROLES, conform
from relata.session import materialize, scratch_path
from relata.sources.tables import read_table

NAME_LIMIT = 50


def _declared(rows: DataFrame, name: str) -> DataFrame:
    """Distinct folded names with their smallest spelling and the smallest id that declares them."""
    exact = rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("acce_id").alias("first_id"))
    return exact.groupBy(fold(name).alias("folded")).agg(F.min(name).alias("name"), F.min("first_id").alias("first_id"))


def build_declared_access(accesses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features, roles and grants that the rows declare.

    A NULL or blank name declares nothing. The application's own roles always exist and keep their ids; other roles and
    all features are numbered by the smallest ``acce_id`` that names them. The administrator gets every feature.
    """
    named = lambda column, name: F.when(~is_blank(column), F.col(column)).alias(name)
    rows = accesses.select("acce_id", named("acce_rol", "role"), named("acce_funcionalidad", "feature"))
    by_declaration: list[Column] = [F.col("first_id").asc(), F.col("folded").asc()]
    features = assign_keys(_declared(rows, "feature"), by_declaration, "func_id", name="features")
    own = accesses.sparkSession.createDataFrame([(i, role, role.lower()) for i, role in enumerate(ROLES, 1)],
                                                "rol_id bigint, name string, folded string")
    others = _declared(rows, "role").where(~F.col("folded").isin([role.lower() for role in ROLES]))
    others = assign_keys(others, by_declaration, "rol_id", start=len(ROLES) + 1, name="roles")
    roles = own.unionByName(others.select(*own.columns))

    declared = rows.where(F.col("role").isNotNull() & F.col("feature").isNotNull()) \
        .select(fold("role").alias("role"), fold("feature").alias("feature")).distinct()
    grants = materialize(declared, "grants") \
        .join(roles.select(F.col("folded").alias("role"), F.col("rol_id").alias("furo_idRol")), "role") \
        .join(features.select(F.col("folded").alias("feature"), F.col("func_id").alias("furo_idFuncionalidad")), "feature")
    admin = features.select(F.col("func_id").alias("furo_idFuncionalidad"),
                            F.lit(ROLES.index(ADMIN_ROLE) + 1).cast("bigint").alias("furo_idRol"))
    return (features.select("func_id", F.col("name").alias("func_descripcion")),
            roles.select("rol_id", F.col("name").alias("rol_descripcion"), F.lit(True).alias("rol_habilitado")),
            grants.select(*admin.columns).unionByName(admin).distinct())


def migrate_grants(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes Funcionalidad, Rol and FuncionalidadRol from ``accesos`` and returns every role with its features.

    A role without a grant has one row with NULL features. Rows with a name too long for its column are set aside whole,
    under ``quarantine/source=accesos``.
    """
    target = out_dir or scratch_path(spark, "grants")
    accesses = read_table(spark, base_dir, "accesos", ["acce_id", "acce_rol", "acce_funcionalidad"])
    too_long = F.coalesce(F.greatest(trimmed_length("acce_rol"), trimmed_length("acce_funcionalidad")) > NAME_LIMIT,
                          F.lit(False))
    accesses.where(too_long).withColumn("reason", F.lit("name_too_long")) \
        .write.mode("overwrite").parquet(f"{target}/quarantine/source=accesos")
    names = ("Funcionalidad", "Rol", "FuncionalidadRol")
    for name, table in zip(names, build_declared_access(accesses.where(~too_long))):
        conform(table, name).write.mode("overwrite").parquet(f"{target}/{name}")
    features, roles, grants = (spark.read.parquet(f"{target}/{name}") for name in names)
    return roles.join(grants, roles.rol_id == grants.furo_idRol, "left") \
        .join(features, F.col("furo_idFuncionalidad") == F.col("func_id"), "left") \
        .select("rol_id", "rol_descripcion", "rol_habilitado", "func_id", "func_descripcion")
