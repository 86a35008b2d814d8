"""Reading the marketplace's input tables.

Every reader selects only the columns a job needs, so Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The 39 columns of the wide legacy extract that the migration reads, in table
# order. Names are exact, including the 'Apeliido' spelling.
SOURCE_COLUMNS = [
    "Cli_Dni", "Cli_Nombre", "Cli_Apeliido", "Cli_Mail", "Cli_Dom_Calle", "Cli_Nro_Calle", "Cli_Piso",
    "Cli_Depto", "Cli_Cod_Postal",
    "Publ_Cli_Dni", "Publ_Cli_Nombre", "Publ_Cli_Apeliido", "Publ_Cli_Mail", "Publ_Cli_Dom_Calle",
    "Publ_Cli_Nro_Calle", "Publ_Cli_Piso", "Publ_Cli_Depto", "Publ_Cli_Cod_Postal",
    "Publ_Empresa_Cuit", "Publ_Empresa_Razon_Social", "Publ_Empresa_Mail", "Publ_Empresa_Dom_Calle",
    "Publ_Empresa_Nro_Calle", "Publ_Empresa_Piso", "Publ_Empresa_Depto", "Publ_Empresa_Cod_Postal",
    "Publicacion_Cod", "Publicacion_Descripcion", "Publicacion_Stock", "Publicacion_Fecha",
    "Publicacion_Fecha_Venc", "Publicacion_Precio", "Publicacion_Tipo", "Publicacion_Estado",
    "Publicacion_Rubro_Descripcion", "Publicacion_Visibilidad_Cod", "Publicacion_Visibilidad_Desc",
    "Publicacion_Visibilidad_Porcentaje", "Publicacion_Visibilidad_Precio",
]

SOURCE_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in [
        ("Cli_Dni", "bigint"), ("Cli_Nombre", "string"), ("Cli_Apeliido", "string"), ("Cli_Mail", "string"),
        ("Cli_Dom_Calle", "string"), ("Cli_Nro_Calle", "bigint"), ("Cli_Piso", "bigint"),
        ("Cli_Depto", "string"), ("Cli_Cod_Postal", "string"),
        ("Publ_Cli_Dni", "bigint"), ("Publ_Cli_Nombre", "string"), ("Publ_Cli_Apeliido", "string"),
        ("Publ_Cli_Mail", "string"), ("Publ_Cli_Dom_Calle", "string"), ("Publ_Cli_Nro_Calle", "bigint"),
        ("Publ_Cli_Piso", "bigint"), ("Publ_Cli_Depto", "string"), ("Publ_Cli_Cod_Postal", "string"),
        ("Publ_Empresa_Cuit", "string"), ("Publ_Empresa_Razon_Social", "string"),
        ("Publ_Empresa_Mail", "string"), ("Publ_Empresa_Dom_Calle", "string"),
        ("Publ_Empresa_Nro_Calle", "bigint"), ("Publ_Empresa_Piso", "bigint"),
        ("Publ_Empresa_Depto", "string"), ("Publ_Empresa_Cod_Postal", "string"),
        ("Publicacion_Cod", "bigint"), ("Publicacion_Descripcion", "string"), ("Publicacion_Stock", "bigint"),
        ("Publicacion_Fecha", "timestamp_ntz"), ("Publicacion_Fecha_Venc", "timestamp_ntz"),
        ("Publicacion_Precio", "decimal(18,2)"), ("Publicacion_Tipo", "string"),
        ("Publicacion_Estado", "string"), ("Publicacion_Rubro_Descripcion", "string"),
        ("Publicacion_Visibilidad_Cod", "bigint"), ("Publicacion_Visibilidad_Desc", "string"),
        ("Publicacion_Visibilidad_Porcentaje", "decimal(18,2)"),
        ("Publicacion_Visibilidad_Precio", "decimal(18,2)"),
    ]
)

# Schemas of the application's raw exports, as the files carry them.
EXPORT_SCHEMAS = {
    "compras": "comp_id bigint, comp_fecha timestamp_ntz, comp_cantidad int, comp_idPublicacion bigint, "
               "comp_dniComprador bigint",
    "ofertas": "ofer_id bigint, ofer_fecha timestamp_ntz, ofer_monto decimal(18,2), ofer_idPublicacion bigint, "
               "ofer_dniOferente bigint",
    "calificaciones": "cali_id bigint, cali_cantEstrellas int, cali_descripcion string, cali_idCompra bigint, "
                      "cali_dniCalificador bigint",
    "facturas": "fact_id bigint, fact_fecha timestamp_ntz, fact_total decimal(18,2), fact_medioPago string, "
                "fact_cuitVendedor string, fact_dniVendedor bigint, fact_idPublicacion bigint",
    "factura_items": "item_id bigint, item_monto decimal(18,2), item_cantidad int, item_descripcion string, "
                     "item_idFactura bigint",
}

TABLE_SCHEMAS = {"maestra": SOURCE_SCHEMA, "maestra_delta": SOURCE_SCHEMA,
                 "maestra_lotes": f"lote int, {SOURCE_SCHEMA}", **EXPORT_SCHEMAS}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Reads one input table from ``base_dir`` (``<base_dir>/<name>.parquet``), pruned to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_source(spark: SparkSession, source: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Reads the wide extract from a Parquet path or a catalog table name, keeping ``columns``."""
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*(columns or SOURCE_COLUMNS))


def read_source(spark: SparkSession, base_dir: str, name: str = "maestra") -> DataFrame:
    """The wide extract with its 39 migration columns."""
    return read_table(spark, base_dir, name, SOURCE_COLUMNS)
