"""The marketplace migration: from the wide extract to sixteen keyed tables.

Builders take DataFrames and return DataFrames in a *wide* form: generated ids
and source integers stay 64-bit so the checks can report values that do not
fit the declared 32-bit columns; :func:`conform` casts to the declared types.

Dependencies between the builders::

    access (features, roles, grants) -> users
    source -> addresses, tiers, categories
    source, users, addresses -> clients, companies
    source, users, categories -> listings (checked against tiers)
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import (
    company_username,
    digits,
    fold,
    password_digest,
    person_username,
    stamp_load,
    text_to_int,
)
from relata.operators.aggregates import distinct_folded, mode_per_key
from relata.operators.joins import attach_scalar, lookup_key, shuffled
from relata.operators.keys import assign_keys
from relata.operators.rows import conform_types, recode
from relata.plans import specs
from relata.plans.parties import COMPANY, address_tuples, person_records

# The application's features and roles, seeded in this order (ids 1, 2, ...).
FEATURES = [
    "ABM de Rol",
    "ABM de Usuarios",
    "ABM de Rubro",
    "ABM de Visibilidad",
    "Generar Publicaciones",
    "Comprar-Ofertar",
    "Historial del cliente",
    "Calificar al Vendedor",
    "Consulta de Facturas",
    "Listado Estadistico",
]
ROLES = ["Administrador", "Cliente", "Empresa"]
ADMIN_ROLE, PERSON_ROLE, COMPANY_ROLE = ROLES

# Initial passwords: the administrator's and the one every migrated user shares.
DEFAULT_PASSWORDS = {"admin": "admin", "migrated": "password"}
ADMIN_USERNAME = "admin"

# Listing type and status codes.
LISTING_TYPES = {"Compra Inmediata": 1}
LISTING_TYPE_OTHER = 2
LISTING_STATES = {"Publicada": 1}
LISTING_STATE_OTHER = 0

CATEGORY_LONG_DESCRIPTION = "Sin Descripcion"
PERSON_DOCUMENT = "DNI"
COMPANY_DOCUMENT = "CUIT"

# Load time the folder-level jobs pin, so that a rerun gives identical tables.
DEFAULT_AS_OF = "2017-01-01 00:00:00"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Casts a wide table to its declared column types and order."""
    return conform_types(df, specs.SPECS[table])


def _nulls_last(*cols):
    return [c.asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- access


def build_access(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features, roles and grants.

    Administrators get every feature, clients 'Comprar-Ofertar', companies
    'Generar Publicaciones'.
    """
    features = spark.createDataFrame([(i + 1, d) for i, d in enumerate(FEATURES)],
                                     "func_id bigint, func_descripcion string")
    roles = spark.createDataFrame([(i + 1, d, True) for i, d in enumerate(ROLES)],
                                  "rol_id bigint, rol_descripcion string, rol_habilitado boolean")
    # Each grant rule names one role, so grants attach that role's id to the features the rule allows.
    rules = [
        (ADMIN_ROLE, F.lit(True)),
        (PERSON_ROLE, F.col("func_descripcion") == "Comprar-Ofertar"),
        (COMPANY_ROLE, F.col("func_descripcion") == "Generar Publicaciones"),
    ]
    grants = None
    for role, allowed in rules:
        part = attach_scalar(features.where(allowed), role_id(roles, role), "furo_idRol").select(
            F.col("func_id").alias("furo_idFuncionalidad"), "furo_idRol")
        grants = part if grants is None else grants.unionByName(part)
    return features, roles, grants


def role_id(roles: DataFrame, name: str) -> DataFrame:
    """The one-row, one-column query giving a role's id by its name."""
    return roles.where(fold("rol_descripcion") == F.lit(name.lower())).select("rol_id")


# ---------------------------------------------------------------- users


def company_username_candidates(src: DataFrame) -> DataFrame:
    """Distinct company usernames (folded duplicates merged, smallest spelling kept)."""
    names = src.where(F.col("Publ_Empresa_Razon_Social").isNotNull()).select(
        company_username("Publ_Empresa_Razon_Social").alias("usua_username"))
    return distinct_folded(names, ["usua_username"])


def person_username_candidates(src: DataFrame) -> DataFrame:
    """Distinct person usernames over buyers and person sellers; NULL when a name is NULL."""
    names = person_records(src, {"nombre": "Nombre", "apellido": "Apeliido"})
    usernames = names.select(person_username("nombre", "apellido").alias("usua_username"))
    return distinct_folded(usernames, ["usua_username"])


def user_order():
    return _nulls_last(F.col("_batch"), fold("usua_username"), F.col("usua_username"))


def build_users(src: DataFrame, roles: DataFrame, as_of=None, passwords: Mapping[str, str] | None = None,
                start: int = 1) -> DataFrame:
    """Login users in three batches: the administrator, companies, then persons.

    Within a batch, usernames equal when folded are one user with the smallest
    spelling; nothing merges across batches. Ids follow batch, folded username
    and spelling, NULL last.
    """
    spark = src.sparkSession
    pw = dict(DEFAULT_PASSWORDS, **(passwords or {}))
    admin = spark.createDataFrame([(ADMIN_USERNAME,)], "usua_username string").withColumn("_batch", F.lit(1))
    admin = attach_scalar(admin, role_id(roles, ADMIN_ROLE), "usua_idRol") \
        .withColumn("usua_password", password_digest(F.lit(pw["admin"])))
    companies = attach_scalar(company_username_candidates(src).withColumn("_batch", F.lit(2)),
                              role_id(roles, COMPANY_ROLE), "usua_idRol")
    persons = attach_scalar(person_username_candidates(src).withColumn("_batch", F.lit(3)),
                            role_id(roles, PERSON_ROLE), "usua_idRol")
    migrated = companies.unionByName(persons).withColumn("usua_password", password_digest(F.lit(pw["migrated"])))
    users = admin.unionByName(migrated)
    keyed = assign_keys(users, user_order(), "usua_id", start=start, name="users")
    return finish_users(keyed, as_of)


def finish_users(keyed: DataFrame, as_of) -> DataFrame:
    return keyed.select(
        "usua_id", "usua_username", "usua_password",
        stamp_load(as_of).alias("usua_fechaCreacion"),
        F.lit(True).alias("usua_habilitado"),
        F.col("usua_idRol").cast("bigint").alias("usua_idRol"),
        F.lit(0).cast("bigint").alias("usua_intentosLogin"),
    )


# ---------------------------------------------------------------- addresses


def address_candidates(src: DataFrame) -> DataFrame:
    """Distinct address tuples of all present parties, text folded, smallest spelling kept."""
    tuples = address_tuples(src)
    return distinct_folded(tuples, ["calle", "depto", "cod_postal"], ["nro", "piso"])


def address_columns(tuples: DataFrame) -> DataFrame:
    """Target columns of address tuples, with floor and postal code swapped as the legacy load does.

    ``domi_piso`` is the postal code as an integer (blank gives 0; any other
    non-integer fails the job); ``domi_codPostal`` is the floor in digits.
    """
    return tuples.select(
        F.col("calle").alias("domi_calle"),
        F.col("nro").alias("domi_nro"),
        text_to_int("cod_postal").alias("domi_piso"),
        F.col("depto").alias("domi_depto"),
        digits("piso").alias("domi_codPostal"),
        F.lit(None).cast("string").alias("domi_ciudad"),
        F.lit(None).cast("string").alias("domi_localidad"),
        F.col("cod_postal").alias("_cod_postal_text"),
        F.col("piso").alias("_piso"),
    )


def address_order():
    return _nulls_last(fold("domi_calle"), F.col("domi_nro"), F.col("domi_piso"), fold("domi_depto"),
                       F.col("_piso"), fold("_cod_postal_text"), F.col("domi_calle"), F.col("domi_depto"),
                       F.col("_cod_postal_text"))


def build_addresses(src: DataFrame, start: int = 1) -> DataFrame:
    """Every distinct address of buyers, person sellers and companies, numbered in address order."""
    rows = address_columns(address_candidates(src))
    keyed = assign_keys(rows, address_order(), "domi_id", start=start, name="addresses")
    return keyed.select("domi_id", "domi_calle", "domi_nro", "domi_piso", "domi_depto", "domi_codPostal",
                        "domi_ciudad", "domi_localidad")


# ---------------------------------------------------------------- clients and companies


def lookup_user(df: DataFrame, users: DataFrame, username, out: str) -> DataFrame:
    return lookup_key(df, users, [(fold(username), fold("usua_username"))], "usua_id", out, "user lookup")


def lookup_address(df: DataFrame, addresses: DataFrame, street: str, number: str, out: str) -> DataFrame:
    return lookup_key(df, addresses, [(fold(street), fold("domi_calle")), (F.col(number), F.col("domi_nro"))],
                      "domi_id", out, "address lookup by street and number")


def build_clients(src: DataFrame, users: DataFrame, addresses: DataFrame, as_of=None) -> DataFrame:
    """Clients from buyers and person sellers, linked to their user and address.

    Person records are deduplicated before the lookups, and the result again,
    because different unmatched keys all become NULL.
    """
    people = person_records(src, {"dni": "Dni", "nombre": "Nombre", "apellido": "Apeliido", "mail": "Mail",
                                  "calle": "Dom_Calle", "nro": "Nro_Calle"})
    people = lookup_user(people, users, person_username("nombre", "apellido"), "clie_idUsuario")
    people = lookup_address(people, addresses, "calle", "nro", "clie_idDomicilio")
    return people.select(
        "clie_idUsuario",
        F.lit(PERSON_DOCUMENT).alias("clie_tipoDocumento"),
        digits("dni").alias("clie_documento"),
        F.col("nombre").alias("clie_nombre"),
        F.col("apellido").alias("clie_apellido"),
        stamp_load(as_of).alias("clie_fechaNacimiento"),
        F.col("mail").alias("clie_mail"),
        F.lit(None).cast("string").alias("clie_telefono"),
        "clie_idDomicilio",
    ).distinct()


def main_categories(src: DataFrame) -> DataFrame:
    """Each company's category with the most source rows; ties to the smallest folded value, NULL last."""
    rows = src.where(F.col("Publ_Empresa_Cuit").isNotNull()).select("Publ_Empresa_Cuit",
                                                                     "Publicacion_Rubro_Descripcion")
    return mode_per_key(rows, ["Publ_Empresa_Cuit"], "Publicacion_Rubro_Descripcion", prefix="main")


def build_companies(src: DataFrame, users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Companies from company sellers, linked to user and address, with their main category."""
    companies = src.where(F.col(f"{COMPANY}_Cuit").isNotNull()).select(
        F.col("Publ_Empresa_Cuit").alias("cuit"), F.col("Publ_Empresa_Razon_Social").alias("razon"),
        F.col("Publ_Empresa_Mail").alias("mail"), F.col("Publ_Empresa_Dom_Calle").alias("calle"),
        F.col("Publ_Empresa_Nro_Calle").alias("nro"),
    ).distinct()
    companies = lookup_user(companies, users, company_username("razon"), "empr_idUsuario")
    companies = lookup_address(companies, addresses, "calle", "nro", "empr_idDomicilio")
    main = main_categories(src).select(F.col("Publ_Empresa_Cuit").alias("cuit"), "main_value")
    companies = companies.join(shuffled(main), "cuit", "left")
    return companies.select(
        "empr_idUsuario",
        F.lit(COMPANY_DOCUMENT).alias("empr_tipoDocumento"),
        F.col("cuit").alias("empr_documento"),
        F.col("razon").alias("empr_razonSocial"),
        F.lit(None).cast("string").alias("empr_nombreContacto"),
        F.col("main_value").alias("empr_rubroPrincipal"),
        F.col("mail").alias("empr_mail"),
        F.lit(None).cast("string").alias("empr_telefono"),
        "empr_idDomicilio",
    ).distinct()


# ---------------------------------------------------------------- tiers, categories, listings


def tier_candidates(src: DataFrame) -> DataFrame:
    tiers = src.select(
        F.col("Publicacion_Visibilidad_Cod").alias("visi_id"),
        F.col("Publicacion_Visibilidad_Desc").alias("visi_descripcion"),
        F.col("Publicacion_Visibilidad_Porcentaje").alias("visi_precioPublicar"),
        F.col("Publicacion_Visibilidad_Precio").alias("visi_precioVenta"),
    )
    return distinct_folded(tiers, ["visi_descripcion"], ["visi_id", "visi_precioPublicar", "visi_precioVenta"])


def build_tiers(src: DataFrame) -> DataFrame:
    """Visibility tiers keyed by their source code.

    As the legacy load does, the percentage lands in ``visi_precioPublicar``
    and the price in ``visi_precioVenta``; shipping is 0.00.
    """
    return tier_candidates(src).select(
        "visi_id", "visi_descripcion", "visi_precioPublicar", "visi_precioVenta",
        F.lit(0).cast("decimal(18,2)").alias("visi_precioEnvio"),
    )


def category_candidates(src: DataFrame) -> DataFrame:
    names = src.select(F.col("Publicacion_Rubro_Descripcion").alias("rubr_descripcionCorta"))
    return distinct_folded(names, ["rubr_descripcionCorta"])


def category_order():
    return _nulls_last(fold("rubr_descripcionCorta"))


def build_categories(src: DataFrame, start: int = 1) -> DataFrame:
    """Distinct folded category names (NULL is one), smallest spelling, ids in folded order."""
    keyed = assign_keys(category_candidates(src), category_order(), "rubr_id", start=start, name="categories")
    return keyed.select("rubr_id", "rubr_descripcionCorta",
                        F.lit(CATEGORY_LONG_DESCRIPTION).alias("rubr_descripcionLarga"))


def listing_rows(src: DataFrame) -> DataFrame:
    """Distinct company listing rows with coded type and status, before lookups."""
    return src.where(F.col("Publ_Empresa_Cuit").isNotNull()).select(
        F.col("Publicacion_Cod").alias("publ_id"),
        F.col("Publicacion_Descripcion").alias("publ_descripcion"),
        F.col("Publicacion_Stock").alias("publ_stock"),
        F.col("Publicacion_Fecha").alias("publ_fechaInicio"),
        F.col("Publicacion_Fecha_Venc").alias("publ_fechaVencimiento"),
        F.col("Publicacion_Precio").alias("publ_precio"),
        recode("Publicacion_Tipo", LISTING_TYPES, LISTING_TYPE_OTHER).cast("bigint").alias("publ_tipo"),
        recode("Publicacion_Estado", LISTING_STATES, LISTING_STATE_OTHER).cast("bigint").alias("publ_estado"),
        F.col("Publicacion_Visibilidad_Cod").alias("publ_idVisibilidad"),
        F.col("Publ_Empresa_Razon_Social").alias("_razon"),
        F.col("Publicacion_Rubro_Descripcion").alias("_rubro"),
    ).distinct()


LISTING_COLUMNS = ["publ_id", "publ_descripcion", "publ_stock", "publ_fechaInicio", "publ_fechaVencimiento",
                   "publ_precio", "publ_tipo", "publ_estado", "publ_idVisibilidad", "publ_idUsuario",
                   "publ_idRubro", "publ_aceptaPreguntas"]


def build_listings(src: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Listings sold by companies, keeping source codes, with tier, seller user and category resolved."""
    rows = listing_rows(src)
    rows = lookup_user(rows, users, company_username("_razon"), "publ_idUsuario")
    rows = lookup_key(rows, categories, [(fold("_rubro"), fold("rubr_descripcionCorta"))], "rubr_id",
                      "publ_idRubro", "category lookup")
    return rows.withColumn("publ_aceptaPreguntas", F.lit(True)).select(*LISTING_COLUMNS).distinct()


# ---------------------------------------------------------------- all tables


@dataclass
class Migration:
    """The sixteen tables of one migration run, in wide form."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], specs.SPECS[table].schema)


class MigrationBuilder:
    """Builds the migrated tables on demand, each at most once, in dependency order.

    With ``stage`` every built table is written once to the checkpoint area,
    so later steps read it instead of recomputing its plan, and an ambiguous
    lookup fails while building, before anything is written.
    """

    def __init__(self, src: DataFrame, as_of=None, passwords: Mapping[str, str] | None = None,
                 stage: bool = True):
        self.src = src
        self.spark = src.sparkSession
        self.as_of = as_of
        self.passwords = passwords
        self.stage = stage
        self._built: dict[str, DataFrame] = {}

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        from relata.session import materialize

        return materialize(df, name) if self.stage else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def _build(self, name: str) -> DataFrame:
        src, spark = self.src, self.spark
        if name in ("Funcionalidad", "Rol", "FuncionalidadRol"):
            features, roles, grants = build_access(spark)
            self._built.update({"Funcionalidad": features, "Rol": roles, "FuncionalidadRol": grants})
            return self._built[name]
        # Keyed tables are already written once while their keys are assigned.
        if name == "Usuario":
            return build_users(src, self["Rol"], self.as_of, self.passwords)
        if name == "Domicilio":
            return build_addresses(src)
        if name == "Rubro":
            return build_categories(src)
        if name == "Visibilidad":
            return self._keep(name, build_tiers(src))
        if name == "Cliente":
            return self._keep(name, build_clients(src, self["Usuario"], self["Domicilio"], self.as_of))
        if name == "Empresa":
            return self._keep(name, build_companies(src, self["Usuario"], self["Domicilio"]))
        if name == "Publicacion":
            return self._keep(name, build_listings(src, self["Usuario"], self["Rubro"]))
        if name in specs.OPERATIONAL_TABLES:
            return empty_table(spark, name)
        raise KeyError(name)

    def build(self, names) -> None:
        """Builds the named tables side by side; they must not depend on each other."""
        from relata.session import run_concurrently

        missing = [n for n in names if n not in self._built]
        built = run_concurrently({n: (lambda n=n: self._build(n)) for n in missing})
        self._built.update(built)

    def all(self) -> Migration:
        """All sixteen tables, built in dependency waves."""
        self["Rol"]
        self.build(["Usuario", "Domicilio", "Rubro", "Visibilidad"])
        self.build(["Cliente", "Empresa", "Publicacion"])
        return Migration({s.name: self[s.name] for s in specs.TABLES})


def build_all(src: DataFrame, as_of=None, passwords: Mapping[str, str] | None = None,
              stage: bool = True) -> Migration:
    """Builds all sixteen tables in dependency order; six operational tables stay empty."""
    return MigrationBuilder(src, as_of, passwords, stage).all()
