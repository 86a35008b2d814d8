"""Dense, repeatable surrogate keys.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` leaves gaps that depend on the layout. Keys
here are assigned in a distributed way:

1. range-partition on a total order and sort within partitions;
2. tag every row with its partition and position (one 64-bit id);
3. write the result to the shared checkpoint area, because sampled range
   bounds may move if the plan were evaluated twice;
4. count rows per partition, turn the counts into running offsets, and add
   each row's offset and position.

Only the per-partition counts reach the driver, as a literal array of
offsets; their size is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import materialize

# monotonically_increasing_id() keeps the partition index above bit 33.
_POSITION_BITS = 33


def assign_keys(df: DataFrame, order_by: Sequence[Column], out: str, start: int = 1, name: str = "keys"
                ) -> DataFrame:
    """Numbers rows ``start``, ``start + 1``, ... in ``order_by`` order, which must be total."""
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_key_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, name)
    part = F.shiftright(F.col("_key_pos"), _POSITION_BITS)
    # One row per partition reaches the driver: the row count of each range.
    counts = {int(r[0]): int(r[1]) for r in
              ranged.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect()}
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    position = F.col("_key_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    if not offsets:
        return ranged.withColumn(out, F.lit(None).cast("bigint")).drop("_key_pos")
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    return ranged.withColumn(out, (offset + position + F.lit(start)).cast("bigint")).drop("_key_pos")


def max_key(df: DataFrame, key: str) -> int:
    """The highest existing key, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(F.col(key))).first()[0]
    return int(value) if value is not None else 0


def continue_keys(existing: DataFrame, new: DataFrame, key: str, order_by: Sequence[Column], name: str = "keys"
                  ) -> DataFrame:
    """Keeps the existing ids and numbers the new rows after the highest one."""
    start = max_key(existing, key) + 1
    return assign_keys(new, order_by, key, start=start, name=name)
