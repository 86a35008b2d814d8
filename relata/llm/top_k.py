"""Exact top-k search by inner product, in three phases with one threshold for all blocks of vectors.

1. Every block of vectors reports a short list of its best scores for each query. The k-th best of all lists is a safe
   cutoff: k vectors reach it, so nothing below it can be in the result.
2. The cutoffs go back to the blocks, and each block sends every score that reaches them.
3. What arrived, hardly more than k rows a query, is ranked exactly.

Blocks send a few rows in the first phase and what is needed in the second, instead of k rows for each query and block.
Scores are integer products of quantized vectors, so equal vectors tie exactly; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.llm import packed
from relata.session import materialize

SCALE = 64
QUERIES_AT_ONCE = 256
QUERY_BLOCK = 50_000
LOWEST, HIGHEST = -2**63, 2**63 - 1


def quantize(vectors: pa.Array, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable (not null, all components finite), and ``floor(scale * x)`` of those, end to end."""
    flat, lengths = vectors.flatten(), pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(flat.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    bad = np.append(0, np.cumsum(~np.isfinite(values)))
    ends = np.cumsum(lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - lengths])
    return usable, np.floor(values[np.repeat(usable, lengths)] * scale).astype(np.int64)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where its precision suffices."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def _search(vectors: DataFrame, queries: DataFrame, parts: int, blocks: int, most: int) -> DataFrame:
    """For each query and part of the vectors, at most ``most`` best scores that reach the query's cutoff.

    Queries come in blocks of a limited size. Each pair of a part and a block is a partition of its own.
    """
    number = lambda hash_of, n: F.pmod(F.xxhash64(hash_of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    everywhere = queries.withColumn("part", every(parts)) \
        .withColumn("part", F.col("part") * blocks + number("id", blocks))
    dealt = vectors.withColumn("part", every(blocks)) \
        .withColumn("part", number("id", parts) * blocks + F.col("part"))
    rows = everywhere.unionByName(dealt, allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows_here := list(batches)):
            return
        table = pa.Table.from_batches(rows_here).sort_by("id").combine_chunks()
        sizes = pc.list_value_length(table.column("vector"))
        for size in pc.unique(sizes).to_pylist():
            same = table.filter(pc.equal(sizes, size))
            asks = same.filter(same.column("least_score").is_valid())
            held = same.filter(same.column("least_score").is_null())
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), size)
            ids, vectors_here = held.column("id").to_numpy(), matrix(held)
            for at in range(0, len(asks) if len(held) else 0, QUERIES_AT_ONCE):
                some = asks.slice(at, QUERIES_AT_ONCE)
                scores = _products(matrix(some), vectors_here)
                found = []
                for query, least, last, row in zip(*(some.column(c).to_pylist() for c in
                                                     ("id", "least_score", "last_id")), scores):
                    row[ids == query] = LOWEST
                    floor = max(least, np.partition(row, -most)[-most] if len(row) > most else least)
                    near = np.flatnonzero(row >= floor)
                    near = near[(ids[near] != query) & ((row[near] > least) | (ids[near] <= last))]
                    near = near[np.argsort(-row[near], kind="stable")][:most]
                    found.append((np.full(len(near), query), ids[near], row[near]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["query_id", "id", "score"])

    return packed.exchange(rows, parts * blocks).mapInArrow(search, "query_id long, id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """The ``k`` best partners of every query among all other vectors: query_id, rank (from 1), vec_id and score.

    Null vectors, vectors with a null or non-finite component and rows without an id take no part. A vector is compared
    with those of its own length. A repeated query row is asked once; a repeated candidate row counts each time.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, values = quantize(batch.column("vector"), scale)
            kept = batch.filter(pa.array(usable))
            lengths = pc.list_value_length(kept.column("vector")).to_numpy(zero_copy_only=False)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("asks"), lists], ["id", "asks", "vector"])

    parts = packed.partitions_for(vectors)
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.col(vector).alias("vector")).where("id is not null")
    numbers = materialize(named.mapInArrow(convert, "id long, asks boolean, vector array<long>"), "vectors")
    held, queries = numbers.select("id", "vector"), numbers.where("asks").select("id", "vector").distinct()

    blocks = 1 + queries.count() // QUERY_BLOCK
    open_bound = queries.withColumn("least_score", F.lit(LOWEST)).withColumn("last_id", F.lit(HIGHEST))
    lists = _search(held, open_bound, parts, blocks, -(-k // 4))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    cutoffs = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k) \
        .select(F.col("query_id").alias("id"), F.col("score").alias("least_score"), F.col("id").alias("last_id"))
    bounded = queries.join(materialize(cutoffs, "cutoffs"), "id", "left") \
        .fillna({"least_score": LOWEST, "last_id": HIGHEST})
    return _search(held, bounded, parts, blocks, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
