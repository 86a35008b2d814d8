"""Numbers sent between Spark tasks as arrays: one row for each target partition instead of one for each number."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitions_for(df: DataFrame) -> int:
    """How many partitions a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def small_table(spark: SparkSession, columns: Mapping[str, pa.Array]) -> DataFrame:
    """A DataFrame of a few rows that the driver holds.

    Arrow data goes to Spark as it is. From a list of rows, Spark starts further Python workers on the executors, which
    then keep their memory while other tasks run.
    """
    return spark.createDataFrame(pa.table(dict(columns)))


def schema(names: Iterable[str]) -> str:
    return "part int, " + ", ".join(f"{name} binary" for name in names)


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per distinct part, holding that part's entries of every column in their given order."""
    order = np.argsort(part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    edges = np.append(first, len(part))
    arrays = [pa.array(ids.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])


def exchange(df: DataFrame, partitions: int) -> DataFrame:
    """Bring the rows of part p to partition p."""
    return df.repartitionById(partitions, F.col("part"))


def unpack(batches: Iterable[pa.RecordBatch], **kinds: type) -> dict[str, np.ndarray]:
    """All entries that reached this task, column by column; ``part`` tells which part they had."""
    parts, found = [], {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            found[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
        parts += batch.column("part").to_pylist()
    sizes = [len(x) for x in next(iter(found.values()))]
    return {name: np.concatenate([np.zeros(0, kinds[name]), *x]) for name, x in found.items()} | {
        "part": np.repeat(np.array(parts, np.int64), sizes)}
