"""What the migration kept: company listings rebuilt from the migrated tables and compared with the extract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.plans.marketplace import staged_migration
from relata.plans.migration import DEFAULT_AS_OF
from relata.session import materialize
from relata.sources.tables import read_source

# Each source column with the migrated value that carries it. Floor and postal code are stored in each other's
# column, and the tier's percentage and price in its two price columns.
REBUILT = {
    "Publicacion_Cod": "publ_id",
    "Publicacion_Descripcion": "publ_descripcion",
    "Publicacion_Stock": "publ_stock",
    "Publicacion_Fecha": "publ_fechaInicio",
    "Publicacion_Fecha_Venc": "publ_fechaVencimiento",
    "Publicacion_Precio": "publ_precio",
    "Publicacion_Tipo": "CASE publ_tipo WHEN 1 THEN 'Compra Inmediata' WHEN 2 THEN 'Subasta' END",
    "Publicacion_Estado": "CASE publ_estado WHEN 1 THEN 'Publicada' END",
    "Publicacion_Rubro_Descripcion": "rubr_descripcionCorta",
    "Publicacion_Visibilidad_Cod": "visi_id",
    "Publicacion_Visibilidad_Desc": "visi_descripcion",
    "Publicacion_Visibilidad_Porcentaje": "visi_precioPublicar",
    "Publicacion_Visibilidad_Precio": "visi_precioVenta",
    "Publ_Empresa_Cuit": "empr_documento",
    "Publ_Empresa_Razon_Social": "empr_razonSocial",
    "Publ_Empresa_Mail": "empr_mail",
    "Publ_Empresa_Dom_Calle": "domi_calle",
    "Publ_Empresa_Nro_Calle": "domi_nro",
    "Publ_Empresa_Piso": "try_cast(domi_codPostal AS bigint)",
    "Publ_Empresa_Depto": "domi_depto",
    "Publ_Empresa_Cod_Postal": "string(domi_piso)",
}


def _single(table: DataFrame, key: str) -> DataFrame:
    """The rows whose key no other row has, written so that a join to them can be split at a hot key."""
    repeated = table.groupBy(key).count().where("count > 1").select(key)
    return materialize(table.join(repeated, key, "left_anti"), key)


def rebuild_listings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every migrated company listing under the extract's column names.

    Values are NULL where no tier, category, company or address belongs to the listing, or several do.
    """
    listings = _single(tables["Publicacion"], "publ_id")
    companies = _single(tables["Empresa"], "empr_idUsuario") \
        .join(_single(tables["Domicilio"], "domi_id"), F.col("empr_idDomicilio") == F.col("domi_id"), "left")
    rebuilt = listings \
        .join(_single(tables["Visibilidad"], "visi_id"), F.col("publ_idVisibilidad") == F.col("visi_id"), "left") \
        .join(_single(tables["Rubro"], "rubr_id"), F.col("publ_idRubro") == F.col("rubr_id"), "left") \
        .join(materialize(companies, "companies"), F.col("publ_idUsuario") == F.col("empr_idUsuario"), "left")
    return rebuilt.select(*[F.expr(value).alias(name) for name, value in REBUILT.items()])


def compare_listings(src: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per source column: rows compared, and how many values came back the same, in another spelling, or not at all."""
    rows = src.where(F.col("Publ_Empresa_Cuit").isNotNull()).select(*REBUILT).distinct()
    rebuilt = rebuild_listings(tables)
    rebuilt = materialize(rebuilt.select(*[F.col(c).alias(f"_{c}") for c in REBUILT]), "rebuilt")
    both = materialize(rows, "listing-rows").join(rebuilt, F.col("Publicacion_Cod") == F.col("_Publicacion_Cod"), "left")
    types, counts = dict(rows.dtypes), [F.count(F.lit(1)).alias("compared")]
    for c in REBUILT:
        same = F.col(c).eqNullSafe(F.col(f"_{c}"))
        folded = fold(c).eqNullSafe(fold(f"_{c}")) if types[c] == "string" else F.lit(False)
        counts += [F.count_if(same).alias(f"same_{c}"), F.count_if(~same & folded).alias(f"spelling_{c}")]
    per_column = ", ".join(f"'{c}', same_{c}, spelling_{c}" for c in REBUILT)
    return both.agg(*counts).select("compared", F.expr(f"stack({len(REBUILT)}, {per_column}) AS (column, same, spelling)")) \
        .select("column", "compared", "same", "spelling", (F.col("compared") - F.col("same") - F.col("spelling")).alias("lost"))


def reconcile_migration(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Proves column by column what the migration of ``maestra`` kept of the listings that companies sell."""
    return compare_listings(read_source(spark, base_dir), staged_migration(spark, base_dir, as_of).tables)
