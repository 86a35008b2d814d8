"""The parties of a wide extract row: buyer, person seller and company seller.

A row holds up to three parties; each is present when its id column is not
NULL. These helpers stack the parties' column groups in one scan of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.rows import union_roles

BUYER = "Cli"
PERSON_SELLER = "Publ_Cli"
COMPANY = "Publ_Empresa"

PERSON_ROLES = (BUYER, PERSON_SELLER)
ADDRESS_FIELDS = ("Dom_Calle", "Nro_Calle", "Piso", "Depto", "Cod_Postal")


def presence(role: str) -> str:
    return f"{role}_Cuit" if role == COMPANY else f"{role}_Dni"


def person_records(src: DataFrame, fields: dict[str, str], distinct: bool = True, tag: bool = False) -> DataFrame:
    """Present buyers and person sellers as rows of ``fields`` (output name -> suffix).

    The suffix ``Dni`` gives the national id. With ``tag`` a ``role`` column
    tells buyer (``Cli``) from seller (``Publ_Cli``).
    """
    roles = []
    for role in PERSON_ROLES:
        mapping = {name: F.col(f"{role}_{suffix}") for name, suffix in fields.items()}
        if tag:
            mapping["role"] = F.lit(role)
        roles.append((presence(role), mapping))
    return union_roles(src, roles, distinct=distinct)


def address_tuples(src: DataFrame, distinct: bool = True, with_party: bool = False) -> DataFrame:
    """Address columns (street, number, floor, apartment, postal code) of every present party.

    With ``with_party`` each tuple carries its party: the national id in
    decimal digits or the tax id, prefixed 'P' or 'C'.
    """
    roles = []
    for role in (BUYER, PERSON_SELLER, COMPANY):
        mapping = {
            "calle": F.col(f"{role}_Dom_Calle"),
            "nro": F.col(f"{role}_Nro_Calle"),
            "piso": F.col(f"{role}_Piso"),
            "depto": F.col(f"{role}_Depto"),
            "cod_postal": F.col(f"{role}_Cod_Postal"),
        }
        if with_party:
            ident = F.col(presence(role))
            mapping["party"] = F.concat(F.lit("C" if role == COMPANY else "P"), ident.cast("string"))
        roles.append((presence(role), mapping))
    return union_roles(src, roles, distinct=distinct)
