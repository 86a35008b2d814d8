"""Session helpers: building a local session and finding the shared scratch area.

Jobs that must cut lineage (dense key assignment, staged migration output,
streaming checkpoints) write into the folder the cluster names in
``spark.checkpoint.dir``. Only when nothing is configured and the session runs
in local mode do we create a private folder, as a test or a laptop run would.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "relata", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this library."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, read from the session.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. A local
    session with neither gets a private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="relata-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/relata/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage: later actions read the written files instead of
    recomputing (and possibly re-sampling) the plan, and a lost executor costs
    only a re-read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Runs independent Spark actions from several driver threads and returns their results by name.

    Spark schedules jobs submitted from different threads side by side, so
    many small jobs (one per table) share the executors instead of queueing.
    The first failure is raised.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
