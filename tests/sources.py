"""Building small wide-extract tables by hand for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from relata.sources.tables import SOURCE_COLUMNS, SOURCE_SCHEMA

# A complete company listing row; tests override what they exercise. All values are made up for the tests.
LISTING = {
    "Publicacion_Cod": 1,
    "Publicacion_Descripcion": "Lámpara de pie",
    "Publicacion_Stock": 5,
    "Publicacion_Fecha": dt.datetime(2015, 3, 1, 10, 0),
    "Publicacion_Fecha_Venc": dt.datetime(2015, 4, 1, 10, 0),
    "Publicacion_Precio": Decimal("100.00"),
    "Publicacion_Tipo": "Compra Inmediata",
    "Publicacion_Estado": "Publicada",
    "Publicacion_Rubro_Descripcion": "Hogar",
    "Publicacion_Visibilidad_Cod": 10,
    "Publicacion_Visibilidad_Desc": "Plus",
    "Publicacion_Visibilidad_Porcentaje": Decimal("0.10"),
    "Publicacion_Visibilidad_Precio": Decimal("50.00"),
}

COMPANY = {
    "Publ_Empresa_Cuit": "30-11111111-1",
    "Publ_Empresa_Razon_Social": "Acme Nº:7",
    "Publ_Empresa_Mail": "ventas@acme.example",
    "Publ_Empresa_Dom_Calle": "Av. Siempreviva",
    "Publ_Empresa_Nro_Calle": 742,
    "Publ_Empresa_Piso": 3,
    "Publ_Empresa_Depto": "A",
    "Publ_Empresa_Cod_Postal": "1425",
}


def buyer(dni: int, nombre: str, apellido: str, **extra) -> dict:
    row = {"Cli_Dni": dni, "Cli_Nombre": nombre, "Cli_Apeliido": apellido, "Cli_Mail": f"{dni}@mail.example",
           "Cli_Dom_Calle": "Calle Falsa", "Cli_Nro_Calle": dni % 1000, "Cli_Piso": 1, "Cli_Depto": "B",
           "Cli_Cod_Postal": "1000"}
    row.update(extra)
    return row


def seller(dni: int, nombre: str, apellido: str, **extra) -> dict:
    row = {"Publ_Cli_Dni": dni, "Publ_Cli_Nombre": nombre, "Publ_Cli_Apeliido": apellido,
           "Publ_Cli_Mail": f"{dni}@mail.example", "Publ_Cli_Dom_Calle": "Calle Falsa",
           "Publ_Cli_Nro_Calle": dni % 1000, "Publ_Cli_Piso": 1, "Publ_Cli_Depto": "B", "Publ_Cli_Cod_Postal": "1000"}
    row.update(extra)
    return row


def row(*parts: dict, **extra) -> dict:
    out = dict(LISTING)
    for p in parts:
        out.update(p)
    out.update(extra)
    return out


def source(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A wide extract from partial rows; columns not given are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in SOURCE_COLUMNS) for r in rows], SOURCE_SCHEMA)
