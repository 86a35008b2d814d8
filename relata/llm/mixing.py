"""Mix the sources of a corpus to target weights along a low-discrepancy schedule.

The mix is a row of slots. The golden-ratio sequence gives slot i a point in [0, 1), and the sources' cumulative targets
say whose slot that is; every stretch of slots, short or long, then holds the sources very nearly in proportion. The
words of each source are shuffled by document and cut into equal blocks, hardly fewer than it has slots, and its k-th slot
takes its k-th block. A source whose target exceeds its size starts again from its first document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.llm import packed
from relata.llm.words import text_blocks, words
from relata.session import materialize

SLOT_WORDS = 4096
MAX_REPEATS = 2
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
RANK_CHUNK = 1 << 16


def _digest(text: str, source: str, seed: int) -> Column:
    return F.xxhash64(text, source, F.lit(seed))


def _buckets(docs: DataFrame) -> int:
    return 8 * packed.partitions_for(docs)


def _order(id_column: str, digest: str) -> Column:
    """Place of a document among those of its bucket; the buckets of a source follow each other."""
    return F.xxhash64(id_column, digest)


def _bucket(order: str, buckets: int) -> Column:
    return F.pmod(F.shiftright(order, 16), F.lit(buckets))


def share_targets(sizes: Mapping, weights: Mapping, total: float, max_repeats: float = MAX_REPEATS) -> dict:
    """Divide ``total`` by weight; what a source cannot take (``max_repeats`` times its size) goes to the others."""
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(max_repeats * sizes[s] for s in full)
        open_sources -= full
    return targets


def _sized(docs: DataFrame, text: str) -> DataFrame:
    """Every row with its number of words instead of its text, and a digest of the text."""
    others = [c for c in docs.columns if c != text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(words(block).counts(), pa.int64())],
                                                 [*others, "size"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.mapInArrow(count, ", ".join([*fields, "size long"]))


def schedule(docs: DataFrame, targets: list[float], slot_words: int = SLOT_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, the source's place in ``targets``, and the slot's rank within its source.

    A source too small to be met by any point gets one slot at the end.
    """
    spark, bounds = docs.sparkSession, np.cumsum(targets) / max(sum(targets), 1e-9)
    slots = int(np.ceil(sum(targets) / slot_words))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (batch.column("id").to_numpy().astype(np.uint64) * GOLDEN).astype(float) / 2.0**64
            source = np.minimum(np.searchsorted(bounds, points, "right"), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(source, pa.int64())], ["slot", "source_no"])

    drawn = spark.range(slots).mapInArrow(place, "slot long, source_no long")
    met = {r[0] for r in drawn.select("source_no").distinct().collect()}
    missed = [(slots + i, i) for i, target in enumerate(targets) if target > 0 and i not in met]
    if missed:
        drawn = drawn.unionByName(packed.small_table(
            spark, {name: pa.array(column, pa.int64()) for name, column in zip(("slot", "source_no"), zip(*missed))}))
    drawn = drawn.withColumn("chunk", F.expr(f"slot div {RANK_CHUNK}"))
    before = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n"))
    inner = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot"))
    return drawn.withColumn("inner", inner).join(before, ["source_no", "chunk"]) \
        .select("slot", "source_no", (F.col("before") + F.col("inner") - 1).alias("rank"))


def mix_sources(docs: DataFrame, weights: Mapping | None = None, share: float = 1.5, id_column: str = "doc_id",
                text: str = "text", source: str = "source", slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """The pieces of every document in the mix, which holds ``share`` times the words of the corpus.

    ``weights`` gives each source's weight; by default sources in code-point order, null last, weigh 3, 1, 2 and so on.
    Returns one row per row of ``docs``: its id and source, ``digest`` (of text and source), ``size`` in words (a null text has 0),
    ``source_size``, ``target``, ``taken`` (words in the mix, repeats counted) and ``pieces``: slot, first word and
    number of words of each piece. One row per source reaches the driver. Equal inputs give equal mixes.
    """
    spark = docs.sparkSession
    digest = _digest(text, source, seed)
    sized = materialize(_sized(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"),
                                           digest.alias("digest"), F.col(text).alias("text")), "text"), "sized")
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = weights or {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    targets = share_targets(totals, weights, share * sum(totals.values()))

    slots = materialize(schedule(docs, [targets[s] for s in names], slot_words), "slots")
    counts = {r[0]: r[1] for r in slots.groupBy("source_no").count().collect()}
    sources = packed.small_table(spark, {
        "source_no": pa.array(range(len(names)), pa.int64()),
        "name": pa.array(names, pa.string()),
        "source_size": pa.array([totals[s] for s in names], pa.int64()),
        "target": pa.array([targets[s] for s in names], pa.float64()),
        "block": pa.array([max(1, -(-round(targets[s]) // counts.get(i, 1))) for i, s in enumerate(names)], pa.int64())})

    buckets = _buckets(docs)
    named = sized.join(sources, sized.source.eqNullSafe(sources.name)).drop("name") \
        .withColumn("order", _order("id", "digest")).withColumn("bucket", _bucket("order", buckets))
    starts = named.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "start", F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words"))
    starts = materialize(starts.drop("words"), "starts")
    within = Window.partitionBy("source_no", "bucket").orderBy("order", "id", "digest")
    placed = named.withColumn("row", F.row_number().over(within)) \
        .withColumn("inner", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")) \
        .join(starts, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("inner"))

    # In pass p over its source a document's words stand at start + p * source_size; a slot holds a block of them.
    row = ["source_no", "bucket", "row", "id", "source", "digest", "size", "source_size", "target"]
    passes = placed.withColumn("pass", F.explode(F.expr("sequence(0L, greatest(0L, cast(ceil(target / greatest("
                                                        "source_size, 1)) as long) - 1))"))) \
        .withColumn("from", F.expr("start + pass * source_size")) \
        .withColumn("to", F.expr("least(from + size, cast(round(target) as long))"))
    ranks = passes.withColumn("rank", F.explode_outer(F.expr(
        "case when to > from then sequence(from div block, (to - 1) div block) end")))
    pieces = ranks.join(slots, ["source_no", "rank"], "left") \
        .withColumn("first", F.expr("greatest(from, rank * block)")) \
        .withColumn("n", F.expr("least(to, (rank + 1) * block) - first"))
    piece = F.when(F.col("n") > 0, F.struct("slot", (F.col("first") - F.col("from")).alias("first"), F.col("n")))
    return pieces.groupBy(*row).agg(F.sort_array(F.collect_list(piece)).alias("pieces")) \
        .withColumn("taken", F.expr("aggregate(pieces, 0L, (total, p) -> total + p.n)")) \
        .select(F.col("id").alias(id_column), F.col("source").alias(source), "digest", "size", "source_size", "target", "taken",
                "pieces")


def _shortened(docs: DataFrame, text: str, limit: str) -> DataFrame:
    """The same rows with only the first ``limit`` words of each text; the limit column goes."""
    others = [c for c in docs.columns if c not in (text, limit)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                rest, found = batch.slice(block.first_row, len(block)), words(block)
                last = found.offsets[:-1] + np.minimum(rest.column(limit).to_numpy(), found.counts()) - 1
                texts = [block.data[start: found.end[i]].tobytes().decode() if i >= first else ""
                         for start, first, i in zip(block.offsets, found.offsets, last)]
                yield pa.RecordBatch.from_arrays([*rest.select(others).columns, pa.array(texts, pa.string())],
                                                 [*others, text])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others, text).schema]
    return docs.select(*others, text, limit).mapInArrow(cut, ", ".join(fields))


def mixed_documents(docs: DataFrame, weights: Mapping | None = None, share: float = 1.5, id_column: str = "doc_id",
                    text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for each time a document is taken.

    A source sends all its documents a number of times and then once more those up to a last one, which may be cut to the
    words that its target still has room for. Only that last document of each source is looked up, so texts are not
    shuffled. Each partition holds its rows in the order in which the mix takes them, which keeps the sources in proportion
    throughout. A document without words stays once, since it weighs nothing.
    """
    buckets, key = _buckets(docs), F.struct("_bucket", "_order", "_id", "_digest")
    mix = mix_sources(docs, weights, share, id_column, text, source, seed=seed).where("size > 0").select(
        F.col(source).alias("_source"), F.col(id_column).alias("_id"), F.col("digest").alias("_digest"), "size", "taken",
        F.expr("cast(round(target) as long) div source_size").alias("_rounds"),
        (F.col("source_size") / F.col("target")).alias("_step")).withColumn("_order", _order("_id", "_digest"))
    alike = mix.withColumn("_bucket", _bucket("_order", buckets)).groupBy("_source", "_rounds", "_step", key.alias("_last")) \
        .agg(F.max("size").alias("_size"), F.expr("sum(taken) div count(*)").alias("_taken"))
    more = F.when(F.col("_taken") > F.col("_rounds") * F.col("_size"), F.struct("_last", "_size", "_taken"))
    sources = materialize(alike.groupBy("_source", "_rounds", "_step").agg(F.max(more).alias("_edge")), "sources")

    marked = docs.withColumn("_id", F.col(id_column)).withColumn("_digest", _digest(text, source, seed)) \
        .withColumn("_order", _order("_id", "_digest")).withColumn("_bucket", _bucket("_order", buckets)).withColumn("_key", key)
    known = marked.join(F.broadcast(sources), marked[source].eqNullSafe(sources["_source"]), "left")
    last = F.coalesce(F.col("_key") == F.col("_edge._last"), F.lit(False))
    times = F.when(~F.coalesce(F.col(text).rlike("[^\\x20\\x09-\\x0D]"), F.lit(False)), 1) \
        .when(last, F.expr("(_edge._taken - 1) div _edge._size + 1")) \
        .otherwise(F.col("_rounds") + F.coalesce((F.col("_key") < F.col("_edge._last")).cast("int"), F.lit(0)))
    copies = known.withColumn("_times", times).where("_times > 0").withColumn("_copy", F.explode(F.expr("sequence(1L, _times)")))
    when = (F.col("_copy") + (F.col("_bucket") + F.col("_order") / 2.0**64 + 0.5) / buckets) * F.col("_step")
    cut = last & (F.col("_copy") == F.col("_times")) & F.expr("_times * _edge._size > _edge._taken")
    columns = [*docs.columns, F.coalesce(when, F.lit(0.0)).alias("_when")]
    rest = F.expr("_edge._taken - (_times - 1) * _edge._size").alias("_words")
    return copies.where(~cut).select(*columns).unionByName(_shortened(copies.where(cut).select(*columns, rest), text, "_words")) \
        .sortWithinPartitions("_when").select(*docs.columns)
