"""The marketplace rules applied to tables read as streams.

Each job reads a table with Structured Streaming, keeps its running state in
Spark's state store (exactly once, restored from the checkpoint after a stop),
and writes every micro-batch's updated rows to ``<out>/batch=<id>`` with
``foreachBatch``. A replayed batch overwrites its own folder, so a restart
never counts a row twice. The current result is the latest row per key over
all batch folders (:func:`latest_per_key`), or the sum over batches for
stateless counts.

Copies of one record (equal ids) are merged with a streaming
``dropDuplicates`` on the id, wherever they arrive; no row is dropped for
lateness, so that state keeps every id seen. The state store (RocksDB on a
cluster) holds it on local disk with checkpointed changelogs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import company_username, fold, person_username
from relata.plans.quality import LOADABLE, REASONS, with_reasons
from relata.session import materialize, scratch_path
from relata.sources.tables import TABLE_SCHEMAS

BatchWriter = Callable[[DataFrame, int], None]


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files under ``path`` as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def source_stream(spark: SparkSession, base_dir: str, name: str, source_dir: str | None,
                  max_files_per_trigger: int | None) -> DataFrame:
    """``source_dir`` holds only the table's files; otherwise ``<base_dir>/<name>.parquet`` is streamed.

    The table may be one file or a folder of part files. A stream takes a single file only by a pattern, so the name's
    last letter is written as one.
    """
    if source_dir:
        return read_stream(spark, source_dir, name, max_files_per_trigger)
    return read_stream(spark, f"{base_dir}/{name}.parque[t]", name, max_files_per_trigger)


def batch_folder_writer(out: str) -> BatchWriter:
    """Writes each micro-batch to ``<out>/batch=<id>``, replacing a replayed batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run_until_caught_up(df: DataFrame, writer: BatchWriter, checkpoint: str, mode: str = "update") -> None:
    """Processes everything available now, in as many micro-batches as the source allows, then stops."""
    query = (df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch int")


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from its latest batch."""
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _dirs(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    root = out_dir or scratch_path(spark, name)
    return f"{root}/updates", f"{root}/checkpoint"


# ---------------------------------------------------------------- purchases per day


def purchases_per_day_updates(purchases: DataFrame) -> DataFrame:
    """Running purchases and units per calendar day, copies of a purchase merged."""
    return purchases.dropDuplicates(["comp_id"]).groupBy(F.to_date("comp_fecha").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("comp_cantidad").cast("bigint").alias("units"))


def stream_purchases_per_day(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases and units per day as the purchase export arrives, late rows included."""
    out, checkpoint = _dirs(spark, out_dir, "purchases-per-day")
    stream = source_stream(spark, base_dir, "compras", source_dir, max_files_per_trigger)
    run_until_caught_up(purchases_per_day_updates(stream), batch_folder_writer(out), checkpoint)
    updates = read_batches(spark, out, "day date, purchases bigint, units bigint")
    return latest_per_key(updates, ["day"], ["purchases", "units"])


# ---------------------------------------------------------------- bid leaders


def bid_leader_updates(bids: DataFrame) -> DataFrame:
    """Running number of valid bids and the leading bid per listing.

    The leader is the minimum of (-amount, time, id): highest amount, then the
    earliest, then the smallest id, whatever the arrival order.
    """
    valid = bids.where((F.col("ofer_monto") > 0) & F.col("ofer_dniOferente").isNotNull()).dropDuplicates(["ofer_id"])
    best = F.min(F.struct((-F.col("ofer_monto")).alias("neg"), F.col("ofer_fecha").alias("at"),
                          F.col("ofer_id").alias("id"), F.col("ofer_dniOferente").alias("dni")))
    return valid.groupBy(F.col("ofer_idPublicacion").alias("code")).agg(
        F.count(F.lit(1)).alias("bids"), best.alias("_best")).select(
        "code", "bids", (-F.col("_best.neg")).cast("decimal(18,2)").alias("top_bid"),
        F.col("_best.dni").alias("leader_dni"), F.col("_best.at").alias("leader_at"))


def stream_bid_leaders(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current highest bid and bidder per listing as bids arrive."""
    out, checkpoint = _dirs(spark, out_dir, "bid-leaders")
    stream = source_stream(spark, base_dir, "ofertas", source_dir, max_files_per_trigger)
    run_until_caught_up(bid_leader_updates(stream), batch_folder_writer(out), checkpoint)
    updates = read_batches(spark, out, "code bigint, bids bigint, top_bid decimal(18,2), leader_dni bigint, "
                                       "leader_at timestamp_ntz")
    return latest_per_key(updates, ["code"], ["bids", "top_bid", "leader_dni", "leader_at"])


# ---------------------------------------------------------------- usernames


def username_updates(rows: DataFrame) -> DataFrame:
    """Running set of (role, folded username) with the smallest spelling seen so far."""
    company = F.struct(F.lit(3).alias("role"), company_username("Publ_Empresa_Razon_Social").alias("u"))
    company = F.when(F.col("Publ_Empresa_Razon_Social").isNotNull(), company)
    buyer = F.when(F.col("Cli_Dni").isNotNull(),
                   F.struct(F.lit(2).alias("role"), person_username("Cli_Nombre", "Cli_Apeliido").alias("u")))
    seller = F.when(F.col("Publ_Cli_Dni").isNotNull(),
                    F.struct(F.lit(2).alias("role"), person_username("Publ_Cli_Nombre", "Publ_Cli_Apeliido").alias("u")))
    names = rows.select(F.explode(F.array(company, buyer, seller)).alias("n")) \
        .where(F.col("n").isNotNull() & F.col("n.u").isNotNull())
    return names.groupBy(F.col("n.role").alias("usua_idRol"), fold("n.u").alias("folded")).agg(
        F.min("n.u").alias("usua_username"))


def new_username_writer(out: str) -> BatchWriter:
    """Writes each username once: when it is first seen, and again only when a smaller spelling replaces it.

    A group that merely met further rows is left out, by comparison with what earlier batches wrote.
    """
    write_batch = batch_folder_writer(out)

    def write(df: DataFrame, batch_id: int) -> None:
        earlier = read_batches(df.sparkSession, out, "usua_idRol int, folded string, usua_username string")
        known = earlier.where(F.col("batch") < batch_id).select(df.columns)
        write_batch(materialize(df.join(known, df.columns, "left_anti"), "usernames"), batch_id)

    return write


def stream_new_usernames(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The company and person usernames of all extract rows seen so far, one per role and folded name."""
    out, checkpoint = _dirs(spark, out_dir, "usernames")
    stream = source_stream(spark, base_dir, "maestra", source_dir, max_files_per_trigger)
    run_until_caught_up(username_updates(stream), new_username_writer(out), checkpoint)
    updates = read_batches(spark, out, "usua_idRol int, folded string, usua_username string")
    return latest_per_key(updates, ["usua_idRol", "folded"], ["usua_username"]).select(
        F.col("usua_idRol").cast("int"), "usua_username")


# ---------------------------------------------------------------- quarantine


def quarantine_writer(out: str) -> BatchWriter:
    """Per micro-batch: loadable rows, quarantined rows with reasons, and counts per reason."""

    def write(df: DataFrame, batch_id: int) -> None:
        tagged = with_reasons(df)
        tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite") \
            .parquet(f"{out}/loadable/batch={batch_id}")
        tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        reasons = F.when(F.size("reasons") == 0, F.array(F.lit(LOADABLE))).otherwise(F.col("reasons"))
        tagged.select(F.explode(reasons).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    return write


def stream_quarantine_source_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  source_dir: str | None = None, max_files_per_trigger: int | None = None
                                  ) -> DataFrame:
    """Checks extract rows as they arrive; returns rows received so far per reason plus 'none'."""
    root = out_dir or scratch_path(spark, "stream-quarantine")
    stream = source_stream(spark, base_dir, "maestra_delta", source_dir, max_files_per_trigger)
    run_until_caught_up(stream, quarantine_writer(root), f"{root}/checkpoint", mode="append")
    counts = read_batches(spark, f"{root}/counts", "reason string, rows bigint")
    every = spark.createDataFrame([(r,) for r in [*REASONS, LOADABLE]], "reason string")
    totals = counts.groupBy("reason").agg(F.sum("rows").alias("rows"))
    return every.join(totals, "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
