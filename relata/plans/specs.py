"""Specifications of the sixteen marketplace tables.

A spec is data: column types, primary key, required columns, text length
limits, defaults and references. Type conformance, defaults, the integrity
checks and the writer all read the same spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    loaded: bool = True

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def not_null(self) -> tuple[str, ...]:
        """Every key column plus the declared required columns, in column order."""
        wanted = set(self.key) | set(self.required)
        return tuple(c for c in self.column_names if c in wanted)

    @property
    def int_columns(self) -> tuple[str, ...]:
        return tuple(c for c, t in self.columns if t == "int")


def _ref(column: str, parent: str, parent_column: str) -> Reference:
    return Reference(column, parent, parent_column)


FUNCIONALIDAD = TableSpec(
    "Funcionalidad",
    (("func_id", "int"), ("func_descripcion", "string")),
    key=("func_id",), required=("func_descripcion",), lengths={"func_descripcion": 50},
)

ROL = TableSpec(
    "Rol",
    (("rol_id", "int"), ("rol_descripcion", "string"), ("rol_habilitado", "boolean")),
    key=("rol_id",), required=("rol_descripcion", "rol_habilitado"), lengths={"rol_descripcion": 50},
    defaults={"rol_habilitado": True},
)

FUNCIONALIDAD_ROL = TableSpec(
    "FuncionalidadRol",
    (("furo_idFuncionalidad", "int"), ("furo_idRol", "int")),
    key=("furo_idFuncionalidad", "furo_idRol"),
    references=(_ref("furo_idFuncionalidad", "Funcionalidad", "func_id"), _ref("furo_idRol", "Rol", "rol_id")),
)

USUARIO = TableSpec(
    "Usuario",
    (("usua_id", "int"), ("usua_username", "string"), ("usua_password", "string"),
     ("usua_fechaCreacion", "timestamp_ntz"), ("usua_habilitado", "boolean"), ("usua_idRol", "int"),
     ("usua_intentosLogin", "int")),
    key=("usua_id",),
    required=("usua_username", "usua_password", "usua_fechaCreacion", "usua_habilitado", "usua_idRol",
              "usua_intentosLogin"),
    lengths={"usua_username": 30, "usua_password": 64},
    defaults={"usua_habilitado": True, "usua_intentosLogin": 0},
    references=(_ref("usua_idRol", "Rol", "rol_id"),),
)

DOMICILIO = TableSpec(
    "Domicilio",
    (("domi_id", "int"), ("domi_calle", "string"), ("domi_nro", "int"), ("domi_piso", "int"),
     ("domi_depto", "string"), ("domi_codPostal", "string"), ("domi_ciudad", "string"),
     ("domi_localidad", "string")),
    key=("domi_id",),
    lengths={"domi_calle": 100, "domi_depto": 5, "domi_codPostal": 20, "domi_ciudad": 50, "domi_localidad": 50},
)

CLIENTE = TableSpec(
    "Cliente",
    (("clie_idUsuario", "int"), ("clie_tipoDocumento", "string"), ("clie_documento", "string"),
     ("clie_nombre", "string"), ("clie_apellido", "string"), ("clie_fechaNacimiento", "timestamp_ntz"),
     ("clie_mail", "string"), ("clie_telefono", "string"), ("clie_idDomicilio", "int")),
    key=("clie_tipoDocumento", "clie_documento"),
    required=("clie_idUsuario",),
    lengths={"clie_tipoDocumento": 30, "clie_documento": 50, "clie_nombre": 50, "clie_apellido": 50,
             "clie_mail": 100, "clie_telefono": 50},
    references=(_ref("clie_idUsuario", "Usuario", "usua_id"), _ref("clie_idDomicilio", "Domicilio", "domi_id")),
)

EMPRESA = TableSpec(
    "Empresa",
    (("empr_idUsuario", "int"), ("empr_tipoDocumento", "string"), ("empr_documento", "string"),
     ("empr_razonSocial", "string"), ("empr_nombreContacto", "string"), ("empr_rubroPrincipal", "string"),
     ("empr_mail", "string"), ("empr_telefono", "string"), ("empr_idDomicilio", "int")),
    key=("empr_tipoDocumento", "empr_documento"),
    required=("empr_idUsuario",),
    lengths={"empr_tipoDocumento": 30, "empr_documento": 50, "empr_razonSocial": 50, "empr_nombreContacto": 50,
             "empr_rubroPrincipal": 50, "empr_mail": 100, "empr_telefono": 50},
    references=(_ref("empr_idUsuario", "Usuario", "usua_id"), _ref("empr_idDomicilio", "Domicilio", "domi_id")),
)

VISIBILIDAD = TableSpec(
    "Visibilidad",
    (("visi_id", "int"), ("visi_descripcion", "string"), ("visi_precioPublicar", "decimal(18,2)"),
     ("visi_precioVenta", "decimal(18,2)"), ("visi_precioEnvio", "decimal(18,2)")),
    key=("visi_id",), required=("visi_descripcion",), lengths={"visi_descripcion": 50},
)

RUBRO = TableSpec(
    "Rubro",
    (("rubr_id", "int"), ("rubr_descripcionCorta", "string"), ("rubr_descripcionLarga", "string")),
    key=("rubr_id",), required=("rubr_descripcionCorta", "rubr_descripcionLarga"),
    lengths={"rubr_descripcionCorta": 30, "rubr_descripcionLarga": 100},
)

PUBLICACION = TableSpec(
    "Publicacion",
    (("publ_id", "int"), ("publ_descripcion", "string"), ("publ_stock", "int"),
     ("publ_fechaInicio", "timestamp_ntz"), ("publ_fechaVencimiento", "timestamp_ntz"),
     ("publ_precio", "decimal(18,2)"), ("publ_tipo", "int"), ("publ_estado", "int"),
     ("publ_idVisibilidad", "int"), ("publ_idUsuario", "int"), ("publ_idRubro", "int"),
     ("publ_aceptaPreguntas", "boolean")),
    key=("publ_id",),
    required=("publ_descripcion", "publ_stock", "publ_fechaInicio", "publ_fechaVencimiento", "publ_precio",
              "publ_tipo", "publ_idVisibilidad", "publ_idUsuario", "publ_idRubro"),
    lengths={"publ_descripcion": 50},
    defaults={"publ_aceptaPreguntas": True},
    references=(_ref("publ_idVisibilidad", "Visibilidad", "visi_id"), _ref("publ_idUsuario", "Usuario", "usua_id"),
                _ref("publ_idRubro", "Rubro", "rubr_id")),
)

COMPRA = TableSpec(
    "Compra",
    (("comp_id", "bigint"), ("comp_fecha", "timestamp_ntz"), ("comp_cantidad", "int"),
     ("comp_idPublicacion", "int"), ("comp_idUsuario", "int")),
    key=("comp_id",), required=("comp_fecha", "comp_cantidad", "comp_idPublicacion", "comp_idUsuario"),
    references=(_ref("comp_idPublicacion", "Publicacion", "publ_id"), _ref("comp_idUsuario", "Usuario", "usua_id")),
    loaded=False,
)

OFERTA = TableSpec(
    "Oferta",
    (("ofer_id", "bigint"), ("ofer_fecha", "timestamp_ntz"), ("ofer_monto", "decimal(18,2)"),
     ("ofer_idPublicacion", "int"), ("ofer_idUsuario", "int")),
    key=("ofer_id",), required=("ofer_fecha", "ofer_monto", "ofer_idPublicacion", "ofer_idUsuario"),
    references=(_ref("ofer_idPublicacion", "Publicacion", "publ_id"), _ref("ofer_idUsuario", "Usuario", "usua_id")),
    loaded=False,
)

CALIFICACION = TableSpec(
    "Calificacion",
    (("cali_id", "bigint"), ("cali_cantEstrellas", "int"), ("cali_descripcion", "string"),
     ("cali_idCompra", "bigint"), ("cali_idUsuario", "int")),
    key=("cali_id",), required=("cali_cantEstrellas", "cali_idCompra", "cali_idUsuario"),
    lengths={"cali_descripcion": 250},
    references=(_ref("cali_idCompra", "Compra", "comp_id"), _ref("cali_idUsuario", "Usuario", "usua_id")),
    loaded=False,
)

MEDIO_PAGO = TableSpec(
    "MedioPago",
    (("medi_id", "int"), ("medi_descripcion", "string")),
    key=("medi_id",), required=("medi_descripcion",), lengths={"medi_descripcion": 50},
    loaded=False,
)

FACTURA = TableSpec(
    "Factura",
    (("fact_id", "bigint"), ("fact_fecha", "timestamp_ntz"), ("fact_total", "decimal(18,2)"),
     ("fact_idMedioPago", "int"), ("fact_idUsuario", "int")),
    key=("fact_id",), required=("fact_fecha", "fact_total", "fact_idMedioPago", "fact_idUsuario"),
    references=(_ref("fact_idMedioPago", "MedioPago", "medi_id"), _ref("fact_idUsuario", "Usuario", "usua_id")),
    loaded=False,
)

ITEM_FACTURA = TableSpec(
    "ItemFactura",
    (("item_id", "bigint"), ("item_monto", "decimal(18,2)"), ("item_cantidad", "int"),
     ("item_descripcion", "string"), ("item_idFactura", "bigint")),
    key=("item_id",), required=("item_monto", "item_cantidad", "item_descripcion", "item_idFactura"),
    lengths={"item_descripcion": 50},
    references=(_ref("item_idFactura", "Factura", "fact_id"),),
    loaded=False,
)

# All sixteen tables in dependency order (parents before children).
TABLES: tuple[TableSpec, ...] = (
    FUNCIONALIDAD, ROL, FUNCIONALIDAD_ROL, USUARIO, DOMICILIO, CLIENTE, EMPRESA, VISIBILIDAD, RUBRO,
    PUBLICACION, COMPRA, OFERTA, CALIFICACION, MEDIO_PAGO, FACTURA, ITEM_FACTURA,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in TABLES}

LOADED_TABLES = tuple(s.name for s in TABLES if s.loaded)
OPERATIONAL_TABLES = tuple(s.name for s in TABLES if not s.loaded)

# Lookup columns that the clustered layout sorts each lookup table by.
LOOKUP_COLUMNS = {
    "Usuario": ("usua_username",),
    "Domicilio": ("domi_calle", "domi_nro"),
    "Rol": ("rol_descripcion",),
}
