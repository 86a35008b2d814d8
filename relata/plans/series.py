"""Loads of later extracts into published versions of the marketplace's tables.

Every load without violations becomes a version of all sixteen tables. It is published at once when all its tables are
written, so a load that stops at any point leaves the last complete version as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.joins import shuffled
from relata.plans import specs
from relata.plans.increment import changed_emails, increment_tables, single_mail
from relata.plans.integrity import table_violations
from relata.plans.migration import DEFAULT_AS_OF, Migration, build_all, conform
from relata.plans.quality import with_reasons
from relata.session import materialize, run_concurrently, scratch_path
from relata.sources.tables import read_source, read_table
from relata.sources.versions import TableVersions

AUDIT_SCHEMA = "lote int, table string, rows_before bigint, rows_after bigint, violations bigint, written boolean"
FIRST = "maestra"


def publish_migration(versions: TableVersions, src: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, list[int]]:
    """Migrates the first extract and publishes it as version 1 if nothing is violated.

    Returns rows and violations of every table. Where versions exist, it only reports what the first one noted.
    """
    if versions.numbers():
        return versions.describe(1)["report"]
    migration = build_all(src, as_of, stage=True)
    report = {name: [int(rows), int(bad)] for name, (rows, bad) in table_violations(migration).items()}
    if not any(bad for _, bad in report.values()):
        versions.publish({name: conform(df, name) for name, df in migration.tables.items()}, load=FIRST, report=report)
    return report


def publish_increment(versions: TableVersions, tagged: DataFrame, emails: DataFrame, load: str, as_of=DEFAULT_AS_OF
                      ) -> dict[str, list[int]]:
    """Applies a later extract to the newest version and publishes the result if nothing is violated.

    ``tagged`` holds the extract's rows with their ``reasons`` not to load. Rejected rows and parties without an
    unambiguous address are written under ``set_aside/<load>``. Returns rows and violations of every table.
    """
    tables, aside = versions.read(), f"{versions.root}/set_aside/{load}"
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{aside}/rows")
    changed, left_out = increment_tables(tables, emails, tagged.where(F.size("reasons") == 0).drop("reasons"), as_of)
    left_out.write.mode("overwrite").parquet(f"{aside}/parties")
    found = table_violations(Migration({s.name: changed.get(s.name, tables[s.name]) for s in specs.TABLES}))
    report = {name: [int(rows), int(bad)] for name, (rows, bad) in found.items()}
    if not any(bad for _, bad in report.values()):
        versions.publish({name: conform(df, name) for name, df in changed.items()}, load=load, report=report)
    return report


def published_loads(versions: TableVersions) -> dict[str, int]:
    """The load that each version came from."""
    return {versions.describe(number)["load"]: number for number in versions.numbers()}


# ---------------------------------------------------------------- changes between versions


def count_changes(before: DataFrame | None, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: rows after, keys added, keys with another value in any column, and keys removed; NULLs are equal.

    Both versions meet in one aggregate over all columns and one over the key, without a join.
    """
    sides = after.withColumns({"_new": F.lit(True), "_old": F.lit(False)})
    if before is not None:
        sides = sides.unionByName(before.withColumns({"_new": F.lit(False), "_old": F.lit(True)}))
    either = lambda *columns: [F.max(c).alias(c) for c in columns]
    rows = sides.groupBy(*after.columns).agg(*either("_new", "_old")).withColumn("_differs", F.col("_new") != F.col("_old"))
    keys = rows.groupBy(*key).agg(*either("_new", "_old", "_differs"))
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    return keys.agg(count("_new", "rows"), count("_new and not _old", "added"),
                    count("_new and _old and _differs", "changed"), count("_old and not _new", "removed"))


def version_changes(versions: TableVersions) -> DataFrame:
    """Rows, added, changed and removed keys of every table in every version, against the version before."""
    tasks, folders = {}, {}
    for number in versions.numbers():
        earlier, folders = folders, versions.describe(number)["tables"]
        for spec in specs.TABLES:
            tables = [versions.spark.read.parquet(f"{versions.root}/{at[spec.name]}") if at else None for at in (earlier, folders)]
            if earlier.get(spec.name) == folders[spec.name]:
                tasks[number, spec.name] = lambda df=tables[1]: (df.count(), 0, 0, 0)
            else:
                tasks[number, spec.name] = lambda t=tables, key=spec.key: tuple(count_changes(*t, key).first())
    rows = [(*name, *counts) for name, counts in run_concurrently(tasks).items()]
    return versions.spark.createDataFrame(
        rows, "version int, table string, rows bigint, added bigint, changed bigint, removed bigint")


# ---------------------------------------------------------------- jobs


def publish_table_versions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Publishes the migration of the first extract and the load of the later one as versions of all tables.

    Returns what each version changed. A load with violations publishes nothing. A job that runs again in the same
    ``out_dir`` goes on after the last complete version. Read tables with ``TableVersions(spark, out_dir).read()``.
    """
    versions = TableVersions(spark, out_dir or scratch_path(spark, "versions"))
    publish_migration(versions, read_source(spark, base_dir), as_of)
    if versions.numbers() and "maestra_delta" not in published_loads(versions):
        tagged = materialize(with_reasons(read_source(spark, base_dir, "maestra_delta")), "delta")
        emails = changed_emails(read_source(spark, base_dir), tagged.where(F.size("reasons") == 0))
        publish_increment(versions, tagged, emails, "maestra_delta", as_of)
    return version_changes(versions)


def emails_to_change(clients: DataFrame, delta: DataFrame) -> DataFrame:
    """National ids (dni, new_mail) for which the extract has a single e-mail that differs from the client's."""
    known = clients.select(F.col("clie_documento").alias("_document"), "clie_mail")
    new = single_mail(delta, "new_mail")
    return new.join(shuffled(known), F.col("dni").cast("string") == F.col("_document")) \
        .where(~F.col("new_mail").eqNullSafe(F.col("clie_mail"))).select("dni", "new_mail").distinct()


def _audit(number: int, before: Mapping[str, list[int]], after: Mapping[str, list[int]], written: bool) -> list[tuple]:
    return [(number, s.name, before[s.name][0], *after[s.name], written) for s in specs.TABLES]


def migrate_extract_series(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Loads the extracts of ``maestra_lotes`` one after another, each into the tables that the earlier ones left.

    Returns for every extract and table its rows before and after, violations, and whether the extract was written. The
    published versions say which extracts are in: a job that runs again in the same ``out_dir`` skips these and reports
    what they noted. An extract with violations changes nothing, and is tried again.
    """
    versions = TableVersions(spark, out_dir or scratch_path(spark, "series"))
    first = publish_migration(versions, read_source(spark, base_dir), as_of)
    batches = read_table(spark, base_dir, "maestra_lotes")
    if not versions.numbers():
        raise ValueError("the first extract violates the tables' rules; later ones have nothing to build on")
    rows, done = [], published_loads(versions)
    for (number,) in batches.select("lote").distinct().orderBy("lote").collect():
        load = f"lote={number}"
        if load in done:
            before, after = (versions.describe(version)["report"] for version in (done[load] - 1, done[load]))
        else:
            before = versions.describe(versions.numbers()[-1])["report"]
            tagged = materialize(with_reasons(batches.where(F.col("lote") == number).drop("lote")), "delta")
            emails = emails_to_change(versions.read()["Cliente"], tagged.where(F.size("reasons") == 0))
            after = publish_increment(versions, tagged, emails, load, as_of)
        rows += _audit(number, before, after, not any(bad for _, bad in after.values()))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
