"""Repairing an extract in which one id comes with different records, which the migration's keys do not allow."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.plans.parties import BUYER, COMPANY, PERSON_SELLER, person_records
from relata.session import materialize, run_concurrently, scratch_path
from relata.sources.tables import SOURCE_COLUMNS, read_source

PERSON_FIELDS = [c.removeprefix(f"{BUYER}_") for c in SOURCE_COLUMNS if c.startswith(f"{BUYER}_")]
COMPANY_COLUMNS = [c for c in SOURCE_COLUMNS if c.startswith(f"{COMPANY}_")]
TIER_COLUMNS = [c for c in SOURCE_COLUMNS if c.startswith("Publicacion_Visibilidad_")]
LISTING, SELLER_ID, COMPANY_ID, TIER = "Publicacion_Cod", f"{PERSON_SELLER}_Dni", f"{COMPANY}_Cuit", "Publicacion_Visibilidad_Cod"
BUYER_ID = f"{BUYER}_Dni"
LISTING_COLUMNS = [c for c in SOURCE_COLUMNS if c in (SELLER_ID, COMPANY_ID, TIER)
                   or c.startswith("Publicacion_") and c not in TIER_COLUMNS]


def split_records(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The most frequent record of every key, and all its other records with their number of ``rows``.

    A record is what the other columns hold. Of equally frequent ones the first in column order stays, NULLs last.
    """
    columns = [c for c in rows.columns if c != key]
    counts = materialize(rows.where(F.col(key).isNotNull()).groupBy(key, *columns).agg(F.count("*").alias("rows")), f"records-{key}")
    rank = F.struct((-F.col("rows")).alias("_fewer"), *[part for c in columns for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    best = materialize(counts.groupBy(key).agg(F.min(rank).alias("_best"), F.count("*").alias("_records")), f"best-{key}")
    contested = materialize(best.where("_records > 1").select(key, "_best"), f"contested-{key}")
    discarded = counts.join(contested, key).where(~rank.eqNullSafe(F.col("_best"))).drop("_best")
    return best.select(key, *[F.col("_best")[c].alias(c) for c in columns]), discarded


def _filled(df: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """``df`` with the columns of its key's record; rows whose key is NULL keep their own."""
    columns = [c for c in records.columns if c != key]
    named = records.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = df.join(named, F.col(key) == F.col("_key"), "left")
    return joined.select(*[F.when(F.col("_key").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in df.columns])


def _rebuilt(src: DataFrame, listings: DataFrame, others: DataFrame, by_listing: Mapping[str, DataFrame], buyers: DataFrame
             ) -> DataFrame:
    """Every row with a listing code, put together from the records of its listing and its buyer.

    The records that a listing names are joined to the listings, which are far fewer than the rows. A row itself brings only
    its two ids, and what it holds beside an id that is NULL or that its listing loses. ``others`` are the listings' discarded
    records.
    """
    ids = others.select(LISTING, *[F.col(key).alias(f"_{key}") for key in by_listing]).join(listings, LISTING)
    loses = reduce(Column.__or__, [F.col(key).isNull() & F.col(f"_{key}").isNotNull() for key in by_listing])
    losing = materialize(ids.where(loses).select(LISTING, F.lit(True).alias("_loses")).distinct(), "losing")
    offers = reduce(lambda df, key: df.join(by_listing[key], key, "left"), by_listing, listings)
    beside = {key: [c for c in records.columns if c != key] for key, records in {**by_listing, BUYER_ID: buyers}.items()}
    owner = {c: key for key, columns in beside.items() for c in columns}
    holds = {key: reduce(Column.__or__, [F.col(c).isNotNull() for c in columns]) for key, columns in beside.items()}
    given = [F.when((F.col(key).isNull() | F.col("_loses")) & holds[key], F.struct(*columns)).alias(f"_{key}")
             for key, columns in beside.items()]
    rows = src.where(F.col(LISTING).isNotNull()).join(losing, LISTING, "left").select(LISTING, BUYER_ID, *given)
    return rows.join(buyers, BUYER_ID, "left").join(offers, LISTING, "left").select(*[
        F.when(F.col(owner[c]).isNull(), F.col(f"_{owner[c]}")[c]).otherwise(F.col(c)).alias(c) if c in owner else F.col(c)
        for c in src.columns])


def repair(src: DataFrame) -> tuple[DataFrame, Mapping[str, DataFrame]]:
    """The extract with one record for each person, company, tier and listing, and the discarded records by kind.

    Every row takes its listing's record first, then the records of the seller, company, tier and buyer that it now names.
    Rows are neither dropped nor added.
    """
    people = person_records(src, {c: c for c in PERSON_FIELDS}, distinct=False)
    found = run_concurrently({
        "person": lambda: split_records(people, "Dni"),
        "company": lambda: split_records(src.select(*COMPANY_COLUMNS), COMPANY_ID),
        "tier": lambda: split_records(src.select(*TIER_COLUMNS), TIER),
        "listing": lambda: split_records(src.select(*LISTING_COLUMNS), LISTING),
    })
    kept = {kind: records for kind, (records, _) in found.items()}
    buyers, sellers = (kept["person"].select(*[F.col(c).alias(f"{role}_{c}") for c in PERSON_FIELDS]) for role in (BUYER, PERSON_SELLER))
    by_listing = {SELLER_ID: sellers, COMPANY_ID: kept["company"], TIER: kept["tier"]}
    repaired, unlisted = _rebuilt(src, kept["listing"], found["listing"][1], by_listing, buyers), src.where(F.col(LISTING).isNull())
    if not unlisted.isEmpty():
        repaired = repaired.unionByName(reduce(lambda df, key: _filled(df, {**by_listing, BUYER_ID: buyers}[key], key),
                                               [*by_listing, BUYER_ID], unlisted))
    return repaired, {kind: discarded for kind, (_, discarded) in found.items()}


def repair_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the repaired extract to ``maestra.parquet`` and the discarded records to ``discarded/<kind>``, and returns it.

    The output folder can be the input of a migration.
    """
    target = out_dir or scratch_path(spark, "repair")
    repaired, discarded = repair(read_source(spark, base_dir))
    run_concurrently({
        "extract": lambda: repaired.write.mode("overwrite").parquet(f"{target}/maestra.parquet"),
        **{kind: (lambda kind=kind, df=df: df.write.mode("overwrite").parquet(f"{target}/discarded/{kind}"))
           for kind, df in discarded.items()}})
    return read_source(spark, target)
