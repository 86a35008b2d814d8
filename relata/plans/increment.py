"""Incremental loads: a later extract applied to the migrated tables.

A later extract (``maestra_delta``) first goes through the quarantine rules;
only its loadable rows are applied. New entities continue the existing ids,
changed listings replace their earlier version, and changed e-mails are
carried into the client table. Every comparison uses the folded text key the
migration uses, so applying the same delta twice adds nothing.

Every job takes ``out_dir``, the folder of the migrated tables, and changes the
tables there. Tables that the folder lacks are first built from the first
extract, so one load after another builds on what the earlier ones left.

Restartable appends (:func:`apply_appends`) first write a delta's new rows with
their ids to a folder of their own and then add those that the table lacks, so
a resumed run adds the same rows, each once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import fold
from relata.operators.keys import assign_keys, max_key
from relata.plans import specs
from relata.plans.integrity import table_violations
from relata.plans.migration import (
    COMPANY_ROLE,
    DEFAULT_AS_OF,
    PERSON_ROLE,
    DEFAULT_PASSWORDS,
    LISTING_COLUMNS,
    Migration,
    address_candidates,
    address_columns,
    address_order,
    build_clients,
    build_companies,
    build_listings,
    category_candidates,
    conform,
    company_username_candidates,
    finish_users,
    person_username_candidates,
    role_id,
    tier_candidates,
)
from relata.functions.text import password_digest
from relata.operators.joins import attach_scalar, looked_up, shuffled
from relata.plans.parties import BUYER, COMPANY, PERSON_SELLER, presence
from relata.plans.quality import loadable_rows, with_reasons
from relata.plans.stored import StoredTables, is_written
from relata.session import materialize, run_concurrently, scratch_path
from relata.sources.tables import read_source


def _null_safe(pairs: list[tuple[Column, Column]]) -> Column:
    cond = None
    for a, b in pairs:
        c = a.eqNullSafe(b)
        cond = c if cond is None else cond & c
    return cond


# ---------------------------------------------------------------- appends


def new_users(existing: DataFrame, delta: DataFrame, roles: DataFrame, as_of=None,
              passwords: dict[str, str] | None = None) -> DataFrame:
    """Users for usernames of the delta that no existing user of the same role has (folded)."""
    pw = dict(DEFAULT_PASSWORDS, **(passwords or {}))
    companies = attach_scalar(company_username_candidates(delta).withColumn("_batch", F.lit(2)),
                              role_id(roles, COMPANY_ROLE), "usua_idRol")
    persons = attach_scalar(person_username_candidates(delta).withColumn("_batch", F.lit(3)),
                            role_id(roles, PERSON_ROLE), "usua_idRol")
    candidates = companies.unionByName(persons).withColumn("_f", fold("usua_username"))
    known = existing.select(F.col("usua_idRol").alias("_role"), fold("usua_username").alias("_known")).distinct()
    fresh = candidates.join(shuffled(known), (F.col("usua_idRol") == F.col("_role")) & F.col("_f").eqNullSafe(F.col("_known")),
                            "left_anti").drop("_f")
    fresh = fresh.withColumn("usua_password", password_digest(F.lit(pw["migrated"])))
    start = max_key(existing, "usua_id") + 1
    order = [c.asc_nulls_last() for c in (F.col("_batch"), fold("usua_username"), F.col("usua_username"))]
    return finish_users(assign_keys(fresh, order, "usua_id", start=start, name="new-users"), as_of)


def new_addresses(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Addresses of the delta that no existing address equals (numbers exact, text folded, NULLs equal)."""
    candidates = address_columns(address_candidates(delta))
    text = ["domi_calle", "domi_depto", "domi_codPostal"]
    numbers = ["domi_nro", "domi_piso"]
    known = existing.select(*[fold(c).alias(f"_k_{c}") for c in text], *[F.col(c).alias(f"_k_{c}") for c in numbers])
    pairs = [(fold(c), F.col(f"_k_{c}")) for c in text] + [(F.col(c), F.col(f"_k_{c}")) for c in numbers]
    fresh = candidates.join(shuffled(known.distinct()), _null_safe(pairs), "left_anti")
    start = max_key(existing, "domi_id") + 1
    keyed = assign_keys(fresh, address_order(), "domi_id", start=start, name="new-addresses")
    return keyed.select("domi_id", "domi_calle", "domi_nro", "domi_piso", "domi_depto", "domi_codPostal",
                        "domi_ciudad", "domi_localidad")


def new_categories(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Folded categories of the delta that no existing category has."""
    candidates = category_candidates(delta).withColumn("_f", fold("rubr_descripcionCorta"))
    known = existing.select(fold("rubr_descripcionCorta").alias("_known")).distinct()
    fresh = candidates.join(known, F.col("_f").eqNullSafe(F.col("_known")), "left_anti").drop("_f")
    start = max_key(existing, "rubr_id") + 1
    keyed = assign_keys(fresh, [fold("rubr_descripcionCorta").asc_nulls_last()], "rubr_id", start=start,
                        name="new-categories")
    return keyed.select("rubr_id", "rubr_descripcionCorta", F.lit("Sin Descripcion").alias("rubr_descripcionLarga"))


def new_tiers(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Tiers of the delta whose code is new; a known code with different values fails the job."""
    candidates = tier_candidates(delta).select(
        "visi_id", "visi_descripcion", "visi_precioPublicar", "visi_precioVenta",
        F.lit(0).cast("decimal(18,2)").alias("visi_precioEnvio"))
    known = existing.select(F.col("visi_id").alias("_id"), fold("visi_descripcion").alias("_d"),
                            F.col("visi_precioPublicar").alias("_p"), F.col("visi_precioVenta").alias("_v"))
    matched = candidates.join(known, F.col("visi_id") == F.col("_id"), "left")
    same = (fold("visi_descripcion").eqNullSafe(F.col("_d")) & F.col("visi_precioPublicar").eqNullSafe(F.col("_p"))
            & F.col("visi_precioVenta").eqNullSafe(F.col("_v")))
    per_candidate = matched.groupBy(*candidates.columns).agg(
        F.count("_id").alias("_known_rows"), F.count_if(F.coalesce(same, F.lit(False))).alias("_same_rows"))
    guarded = per_candidate.withColumn("_check", F.when(
        (F.col("_known_rows") > 0) & (F.col("_same_rows") == 0),
        F.raise_error(F.concat(F.lit("tier code "), F.col("visi_id").cast("string"),
                               F.lit(" is known with different values")))))
    # Filtering on the guard first evaluates it for every candidate, so a conflict always fails.
    return guarded.where(F.col("_check").isNull()).where(F.col("_known_rows") == 0).select(*candidates.columns)


def merged_listings(existing: DataFrame, delta_listings: DataFrame) -> DataFrame:
    """Existing listings with every listing code of the delta replaced by its delta row.

    A code with more than one distinct delta row fails the job.
    """
    delta = delta_listings.select(*LISTING_COLUMNS).distinct()
    counted = delta.groupBy("publ_id").agg(F.count(F.lit(1)).alias("_variants"))
    delta = delta.join(shuffled(counted), "publ_id").withColumn("_one", F.when(
        F.col("_variants") > 1,
        F.raise_error(F.concat(F.lit("listing "), F.col("publ_id").cast("string"),
                               F.lit(" has several versions in the delta")))).otherwise(F.lit(True)))
    delta = delta.where(F.col("_one")).select(*LISTING_COLUMNS)
    kept = existing.join(shuffled(delta.select("publ_id")), "publ_id", "left_anti")
    return kept.select(*LISTING_COLUMNS).unionByName(delta)


def person_mails(src: DataFrame) -> DataFrame:
    """Distinct (dni, mail) of present persons, exact text, NULL a value."""
    buyers = src.where(F.col("Cli_Dni").isNotNull()).select(F.col("Cli_Dni").alias("dni"), F.col("Cli_Mail").alias("mail"))
    sellers = src.where(F.col("Publ_Cli_Dni").isNotNull()).select(F.col("Publ_Cli_Dni").alias("dni"),
                                                                  F.col("Publ_Cli_Mail").alias("mail"))
    return buyers.unionByName(sellers).distinct()


def single_mail(src: DataFrame, name: str) -> DataFrame:
    return person_mails(src).groupBy("dni").agg(F.count(F.lit(1)).alias("_n"), F.min("mail").alias(name),
                                                F.count("mail").alias("_non_null")) \
        .where(F.col("_n") == 1).select("dni", name)


def changed_emails(first: DataFrame, delta: DataFrame) -> DataFrame:
    """National ids with exactly one e-mail in each extract, the two differing."""
    old = single_mail(first, "old_mail")
    new = single_mail(delta, "new_mail")
    return old.join(shuffled(new), "dni").where(~F.col("old_mail").eqNullSafe(F.col("new_mail")))


def apply_emails(clients: DataFrame, changes: DataFrame) -> DataFrame:
    """Clients with ``clie_mail`` set to the new e-mail where it changed."""
    updates = changes.select(F.col("dni").cast("string").alias("_doc"), "new_mail")
    joined = clients.join(shuffled(updates), F.col("clie_documento") == F.col("_doc"), "left")
    return joined.withColumn("clie_mail", F.when(F.col("_doc").isNotNull(), F.col("new_mail"))
                             .otherwise(F.col("clie_mail"))).select(*clients.columns)


LISTING_TUPLE = ["Publicacion_Descripcion", "Publicacion_Stock", "Publicacion_Fecha", "Publicacion_Fecha_Venc",
                 "Publicacion_Precio", "Publicacion_Tipo", "Publicacion_Estado", "Publicacion_Rubro_Descripcion",
                 "Publicacion_Visibilidad_Cod", "Publ_Empresa_Cuit", "Publ_Cli_Dni"]


def classify_listings(first: DataFrame, delta: DataFrame) -> DataFrame:
    """Every listing code of the delta as new, changed or same against the first extract.

    The two sets of tuples per code are compared with one aggregate over their
    union (NULLs group together), with no join on the tuple columns.
    """
    code = "Publicacion_Cod"
    d = delta.select(code, *LISTING_TUPLE).withColumn("_in_delta", F.lit(True)).withColumn("_in_first", F.lit(False))
    codes = delta.select(code).distinct()
    f = first.select(code, *LISTING_TUPLE).join(codes, code, "left_semi") \
        .withColumn("_in_delta", F.lit(False)).withColumn("_in_first", F.lit(True))
    per_tuple = d.unionByName(f).groupBy(code, *LISTING_TUPLE).agg(
        F.max("_in_delta").alias("_d"), F.max("_in_first").alias("_f"))
    per_code = per_tuple.groupBy(code).agg(
        F.count_if(F.col("_f")).alias("_first_tuples"),
        F.count_if(F.col("_d") != F.col("_f")).alias("_differing"))
    rows = delta.groupBy(code).agg(F.count(F.lit(1)).alias("delta_rows"))
    change = F.when(F.col("_first_tuples") == 0, "new").when(F.col("_differing") > 0, "changed").otherwise("same")
    return per_code.join(rows, code).select(F.col(code).alias("code"), change.alias("change"), "delta_rows")


# ---------------------------------------------------------------- jobs


def _open(spark: SparkSession, base_dir: str, as_of, out_dir: str | None) -> tuple[StoredTables, DataFrame]:
    """The stored tables and the loadable rows of the later extract."""
    tables = StoredTables(spark, base_dir, out_dir or scratch_path(spark, "increment"), as_of)
    return tables, materialize(loadable_rows(read_source(spark, base_dir, "maestra_delta")), "delta")


def _add(tables: StoredTables, table: str, rows: DataFrame) -> DataFrame:
    """Appends new rows to their stored table and returns them."""
    added = materialize(conform(rows, table), f"new-{table}")
    tables.append(table, added)
    return added


def append_new_users(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, delta_as_of=None,
                     out_dir: str | None = None) -> DataFrame:
    """Appends users for company and person names first seen in the later extract; returns the new rows."""
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Rol", "Usuario"])
    return _add(tables, "Usuario", new_users(tables["Usuario"], delta, tables["Rol"], delta_as_of or as_of))


def append_new_addresses(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                         ) -> DataFrame:
    """Appends addresses first seen in the later extract; returns the new rows."""
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Domicilio"])
    return _add(tables, "Domicilio", new_addresses(tables["Domicilio"], delta))


def append_new_categories(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                          ) -> DataFrame:
    """Appends categories first seen in the later extract; returns the new rows."""
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Rubro"])
    return _add(tables, "Rubro", new_categories(tables["Rubro"], delta))


def append_new_tiers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                     ) -> DataFrame:
    """Appends tiers whose codes first appear in the later extract; returns the new rows."""
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Visibilidad"])
    return _add(tables, "Visibilidad", new_tiers(tables["Visibilidad"], delta))


def upsert_listings(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, delta_as_of=None,
                    out_dir: str | None = None) -> DataFrame:
    """Rewrites the listing table with the later extract's company listings merged in, and returns it.

    The users and categories that the new listings name are appended first.
    """
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Rol", "Usuario", "Rubro", "Publicacion"])
    _add(tables, "Usuario", new_users(tables["Usuario"], delta, tables["Rol"], delta_as_of or as_of))
    _add(tables, "Rubro", new_categories(tables["Rubro"], delta))
    listings = build_listings(delta, tables["Usuario"], tables["Rubro"])
    merged = materialize(conform(merged_listings(tables["Publicacion"], listings), "Publicacion"), "Publicacion")
    tables.replace("Publicacion", merged)
    return merged


def update_client_emails(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
                         ) -> DataFrame:
    """Carries changed e-mails into the client table; returns them as dni, old_mail, new_mail.

    Changed are the e-mails of national ids with a single one in each extract, the two differing.
    """
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    changes = materialize(changed_emails(read_source(spark, base_dir, "maestra"), delta), "emails")
    tables.ensure(["Cliente"])
    tables.replace("Cliente", materialize(apply_emails(tables["Cliente"], changes), "Cliente"))
    return changes


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing code of the later extract classified as new, changed or same."""
    return classify_listings(read_source(spark, base_dir, "maestra"), read_source(spark, base_dir, "maestra_delta"))


def set_aside_ambiguous(addresses: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Takes the parties off the delta rows whose street and number several addresses share.

    The address lookup of their client or company would fail. Returns the rows with only the other parties present,
    and the parties taken off: kind, document, street, number, reason (``address_ambiguous``).
    """
    keys = addresses.where(F.col("domi_calle").isNotNull() & F.col("domi_nro").isNotNull()) \
        .groupBy(fold("domi_calle").alias("_street"), F.col("domi_nro").alias("_number")) \
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_street", "_number", F.lit(True).alias("_hit"))
    keys = looked_up(keys, "ambiguous-addresses")
    roles = (BUYER, PERSON_SELLER, COMPANY)
    flagged = delta
    for role in roles:
        hit = keys.select("_street", "_number", F.col("_hit").alias(f"_hit_{role}"))
        flagged = flagged.join(hit, (fold(f"{role}_Dom_Calle") == F.col("_street"))
                               & (F.col(f"{role}_Nro_Calle") == F.col("_number")), "left").drop("_street", "_number")
    flagged = materialize(flagged, "delta-parties")
    left_out = reduce(DataFrame.unionByName, [
        flagged.where(F.col(f"_hit_{role}") & F.col(presence(role)).isNotNull()).select(
            F.lit("company" if role == COMPANY else "person").alias("kind"),
            F.col(presence(role)).cast("string").alias("document"), F.col(f"{role}_Dom_Calle").alias("street"),
            F.col(f"{role}_Nro_Calle").alias("number"), F.lit("address_ambiguous").alias("reason"))
        for role in roles]).distinct()
    kept = flagged.withColumns({presence(role): F.when(F.col(f"_hit_{role}").isNull(), F.col(presence(role)))
                                for role in roles})
    return kept.select(*delta.columns), left_out


def increment_tables(tables: StoredTables | Mapping[str, DataFrame], emails: DataFrame, delta: DataFrame, as_of=None
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The seven tables that a loadable delta changes, as they are afterwards, and the parties left out.

    Entities are appended, listings merged, changed ``emails`` (dni, new_mail) carried over, and clients and companies added for documents that
    are new. Nothing is written to the stored tables.
    """
    def extended(name: str, new: DataFrame) -> DataFrame:
        return materialize(tables[name].unionByName(new), name)

    after = run_concurrently({
        "Usuario": lambda: extended("Usuario", new_users(tables["Usuario"], delta, tables["Rol"], as_of)),
        "Domicilio": lambda: extended("Domicilio", new_addresses(tables["Domicilio"], delta)),
        "Rubro": lambda: extended("Rubro", new_categories(tables["Rubro"], delta)),
        "Visibilidad": lambda: extended("Visibilidad", new_tiers(tables["Visibilidad"], delta)),
    })
    users, addresses = after["Usuario"], after["Domicilio"]
    parties, left_out = set_aside_ambiguous(addresses, delta)
    clients = apply_emails(tables["Cliente"], emails)
    companies = tables["Empresa"]
    client_key, company_key = ["clie_tipoDocumento", "clie_documento"], ["empr_tipoDocumento", "empr_documento"]
    new_clients = build_clients(parties, users, addresses, as_of) \
        .join(shuffled(clients.select(*client_key)), client_key, "left_anti")
    new_companies = build_companies(parties, users, addresses) \
        .join(shuffled(companies.select(*company_key)), company_key, "left_anti")
    listings = build_listings(delta, users, after["Rubro"])
    after |= run_concurrently({
        "Publicacion": lambda: materialize(merged_listings(tables["Publicacion"], listings), "Publicacion"),
        "Cliente": lambda: materialize(clients.unionByName(new_clients), "Cliente"),
        "Empresa": lambda: materialize(companies.unionByName(new_companies), "Empresa"),
    })
    known = after["Cliente"].select(F.lit("person").alias("kind"), F.col("clie_documento").alias("document")) \
        .unionByName(after["Empresa"].select(F.lit("company").alias("kind"), F.col("empr_documento").alias("document")))
    return after, left_out.join(shuffled(known), ["kind", "document"], "left_anti")


def migrate_increment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, delta_as_of=None,
                      out_dir: str | None = None, delta_id: str = "maestra_delta") -> DataFrame:
    """Loads the later extract into the migrated tables: quarantine, append, merge, check and write.

    Rows that cannot load go to ``quarantine/delta=<delta_id>`` with all their reasons, and parties that get no client
    or company because their address is ambiguous to ``parties_left_out/delta=<delta_id>``. Returns per table: rows
    before, rows after, violations after, and whether the tables were written (only when nothing is violated).
    """
    tables = StoredTables(spark, base_dir, out_dir or scratch_path(spark, "increment"), as_of)
    tables.ensure()
    tagged = materialize(with_reasons(read_source(spark, base_dir, "maestra_delta")), "delta")
    tagged.where(F.size("reasons") > 0).write.mode("overwrite") \
        .parquet(f"{tables.target}/quarantine/delta={delta_id}")
    delta = tagged.where(F.size("reasons") == 0).drop("reasons")
    before = run_concurrently({s.name: tables[s.name].count for s in specs.TABLES})
    emails = changed_emails(read_source(spark, base_dir), delta)
    changed, left_out = increment_tables(tables, emails, delta, delta_as_of or as_of)
    left_out.write.mode("overwrite").parquet(f"{tables.target}/parties_left_out/delta={delta_id}")
    report = table_violations(Migration({s.name: changed.get(s.name, tables[s.name]) for s in specs.TABLES}))
    clean = all(v == 0 for _, v in report.values())
    if clean:
        run_concurrently({name: (lambda name=name, df=df: tables.replace(name, df)) for name, df in changed.items()})
    rows = [(s.name, before[s.name], *report[s.name], clean) for s in specs.TABLES]
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint, violations bigint, "
                                       "written boolean")


# ---------------------------------------------------------------- restartable appends

APPEND_ORDER = ("Usuario", "Domicilio", "Rubro", "Visibilidad")


def apply_appends(tables: StoredTables, delta: DataFrame, delta_id: str, as_of=None, stop_after: int | None = None
                  ) -> DataFrame:
    """Appends the delta's new users, addresses, categories and tiers to the stored tables.

    Each table's new rows are first written with their ids to ``_appends/<delta_id>/<table>``; a completed folder is
    never computed again. Then those whose id the table lacks are added to it, which makes a repeated or interrupted
    append harmless. ``stop_after`` ends the run after that many tables, as an interruption would. Returns (table,
    added) for the tables done so far.
    """
    spark = tables.spark
    builders = {
        "Usuario": lambda t: new_users(t, delta, tables["Rol"], as_of),
        "Domicilio": lambda t: new_addresses(t, delta),
        "Rubro": lambda t: new_categories(t, delta),
        "Visibilidad": lambda t: new_tiers(t, delta),
    }
    results = [spark.createDataFrame([], "table string, added bigint")]
    for table in APPEND_ORDER[:stop_after]:
        path = f"{tables.target}/_appends/{delta_id}/{table}"
        if not is_written(spark, path):
            conform(builders[table](tables[table]), table).write.mode("overwrite").parquet(path)
        new = spark.read.parquet(path)
        tables.append(table, new.join(tables[table], list(specs.SPECS[table].key), "left_anti"))
        results.append(new.agg(F.count(F.lit(1)).alias("added")).select(F.lit(table).alias("table"), "added"))
    return reduce(DataFrame.unionByName, results)


def resume_increment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, delta_as_of=None,
                     out_dir: str | None = None, delta_id: str = "maestra_delta") -> DataFrame:
    """Runs (or resumes) the restartable appends of the later extract into the migrated tables."""
    tables, delta = _open(spark, base_dir, as_of, out_dir)
    tables.ensure(["Rol", *APPEND_ORDER])
    return apply_appends(tables, delta, delta_id, delta_as_of or as_of)
