"""Texts that share most of their word n-grams, found exactly by T-occurrence search over inverted lists.

A text's set holds its distinct n-word shingles; a shorter text is one shingle, and one without words has none and is
linked with nothing. Two texts are linked when their sets' intersection makes up at least ``percent`` of their union.

The search follows DivideSkip. Of a text's inverted lists, the long ones are never merged: a partner must share so many
shingles that it also stands in one of the short lists. Spark merges the short lists by shuffling them, and binary
search in the partner's sorted set probes the long ones. Three steps keep the lists short:

1. A text sends only its smallest shingle hashes, enough of them that any partner has at least ``_common`` in common.
2. Lists of a single text lead nowhere. A text whose other lists are too few for any partner leaves the search here,
   as most texts do.
3. Of what is left, only the rarest lists are kept, again just enough to meet every partner.

Texts with equal sets are one class from the start, and classes that are already connected are not compared again, so a
large group of copies costs one comparison or a few for each member rather than one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm import packed
from relata.llm.words import Spans, distinct, mix, ngrams, per_text, text_blocks, words
from relata.operators.graph import connected_components
from relata.session import materialize

WORDS = 5
PERCENT = 75
HASH_BITS = 52
BLOCK_BYTES = 1 << 20
SMALL_TABLE_ROWS = 2_000_000
PAIRS_AT_ONCE = 500_000
PARTNERS_AT_ONCE = 256
TASKS_PER_FAMILY = 8


def _least(n: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shingles that a set of n shares with any partner; also the fewest that a partner has."""
    return -(-n * percent // 100)


def _common(n: np.ndarray) -> np.ndarray:
    """How many of the sent hashes two linked sets of n or more shingles have in common at least."""
    return 1 + n // 8


def shingle_sets(found: Spans, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    hashes, at = ngrams(found, n_words)
    row = found.rows()[at]
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < n_words))
    whole = [mix(found.hash[found.offsets[r]: found.offsets[r + 1]] + np.arange(counts[r], dtype=np.uint64)).sum()
             for r in short]
    hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
    row = np.concatenate([row, short]).astype(np.uint64)
    keys = distinct((row << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    edges = np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
    return keys & np.uint64((1 << HASH_BITS) - 1), np.append(np.searchsorted(keys, edges[:-1]), len(keys))


def set_keys(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets."""
    return mix(per_text(mix(ids + np.uint64(1)), edges) + np.diff(edges).astype(np.uint64))


def _profiles(docs: DataFrame, text: str, n_words: int) -> DataFrame:
    """Every row with the size of its text's set and a 64-bit key that equal sets share (null without words)."""
    others = [c for c in docs.columns if c != text]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text), BLOCK_BYTES):
                ids, edges = shingle_sets(words(block, fold=True), n_words)
                sizes = np.diff(edges)
                keys = set_keys(ids, edges)
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(sizes, pa.int64()), pa.array(keys.view(np.int64), mask=sizes == 0)],
                    [*others, "n_shingles", "set_key"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop(text).schema]
    return docs.select(*others, text).mapInArrow(profile, ", ".join([*fields, "n_shingles long", "set_key long"]))


def _short_lists(docs: DataFrame, text: str, n_words: int, percent: int) -> DataFrame:
    """The few rarest inverted lists that a partner of each text must share: rows of list, set_key, n_shingles."""
    parts = packed.partitions_for(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(text), BLOCK_BYTES):
                ids, edges = shingle_sets(words(block, fold=True), n_words)
                n, keys = np.diff(edges), set_keys(ids, edges)
                fresh = np.array([size > 0 and key not in seen and not seen.add(key)
                                  for key, size in zip(keys.tolist(), n.tolist())], bool)
                sent = np.where(fresh, n - _least(n, percent) + _common(n), 0)
                place = np.arange(len(ids)) - np.repeat(edges[:-1], n)
                chosen = place < np.repeat(sent, n)
                part = (ids[chosen] >> np.uint64(20)) * np.uint64(parts) >> np.uint64(HASH_BITS - 20)
                yield packed.pack(part, list=ids[chosen].astype(np.uint32), owner=np.repeat(keys, n)[chosen],
                                  size=np.repeat(n, n)[chosen].astype(np.uint32))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, list=np.uint32, owner=np.uint64, size=np.uint32)
        lists = (got["part"].astype(np.uint64) << np.uint64(32)) | got["list"]
        order = np.lexsort((got["owner"], lists))
        lists, owner, size = lists[order], got["owner"][order], got["size"][order]
        new = np.ones(len(lists), bool)
        new[1:] = (lists[1:] != lists[:-1]) | (owner[1:] != owner[:-1])
        lists, owner, size = lists[new], owner[new], size[new]
        _, place, lengths = np.unique(lists, return_inverse=True, return_counts=True)
        length = lengths[place] if len(lists) else lengths
        many = length > 1
        yield packed.pack(owner[many] % np.uint64(parts), list=lists[many], owner=owner[many], size=size[many],
                          length=length[many].astype(np.uint32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, list=np.uint64, owner=np.uint64, size=np.uint32, length=np.uint32)
        order = np.lexsort((got["list"], got["length"], got["owner"]))
        lists, owner, size = got["list"][order], got["owner"][order], got["size"][order].astype(np.int64)
        _, first, counts = np.unique(owner, return_index=True, return_counts=True)
        place = np.arange(len(owner)) - np.repeat(first, counts)
        kept = place < np.repeat(counts, counts) - _common(_least(size, percent)) + 1
        sent = size - _least(size, percent) + _common(size)
        alone = 1 - np.repeat(counts, counts) / sent
        yield pa.RecordBatch.from_arrays(
            [pa.array(lists[kept].view(np.int64)), pa.array(owner[kept].view(np.int64)), pa.array(size[kept]),
             pa.array(alone[kept])], ["list", "set_key", "n_shingles", "alone"])

    names = ("list", "owner", "size")
    sent = packed.exchange(docs.select(text).mapInArrow(send, packed.schema(names)), parts)
    common = packed.exchange(sent.mapInArrow(shared, packed.schema([*names, "length"])), parts)
    return common.mapInArrow(rarest, "list long, set_key long, n_shingles long, alone double")


def pack_set(ids: np.ndarray) -> bytes:
    """A sorted set as its steps, byte place by byte place: the upper places are mostly zero and compress to little."""
    return np.diff(ids, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_set(stored: bytes) -> np.ndarray:
    """The sorted set that ``pack_set`` stored."""
    return np.cumsum(np.frombuffer(stored, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _sets(docs: DataFrame, text: str, n_words: int) -> DataFrame:
    """The whole sorted set of every row, each set_key once.

    Sets are large, so they are shuffled to drop repeats only where some rows do repeat.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text), BLOCK_BYTES):
                ids, edges = shingle_sets(words(block, fold=True), n_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(ids, edges).view(np.int64)),
                     pa.array([pack_set(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())],
                    ["set_key", "ids"])

    sets = materialize(docs.select(text).mapInArrow(collect, "set_key long, ids binary"), "sets")
    if sets.groupBy("set_key").count().where("count > 1").isEmpty():
        return sets
    return materialize(sets.dropDuplicates(["set_key"]), "sets")


def _typical(lists: DataFrame) -> DataFrame:
    """The most typical member of each list of two or more: the one with the fewest shingles of its own."""
    typical = lists.groupBy("list").agg(F.min(F.struct("alone", "set_key")).alias("m"), F.count("*").alias("n"))
    return typical.where("n > 1").select("list", F.col("m.set_key").alias("other"))


def _typical_pairs(lists: DataFrame, typical: DataFrame, side: int) -> DataFrame:
    """Each text with the most typical member of each of its lists."""
    pairs = lists.join(typical, "list").where("other <> set_key") \
        .select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _by_cell(batch.column("a").to_numpy(), batch.column("b").to_numpy(), side)

    return pairs.distinct().mapInArrow(send, packed.schema("ab"))


def _open_pairs(lists: DataFrame, typical: DataFrame, components: DataFrame, side: int, percent: int) -> DataFrame:
    """Pairs on a common list that are not connected yet and whose sizes allow a link.

    Lists with the same typical member hold much the same texts. They go to a few tasks, which send a pair once for all
    lists that they see it on.
    """
    members = lists.join(components, lists.set_key == components.node, "left").join(typical, "list") \
        .select("list", "set_key", "n_shingles", F.coalesce("component", "set_key").alias("component"), "other")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        lists, keys, sizes, groups = (table.column(i).to_numpy() for i in range(4))
        order = np.argsort(lists, kind="stable")
        lists, keys, sizes, groups = lists[order], keys[order], sizes[order], groups[order]
        at, step, found, waiting = np.arange(len(lists)), 1, [], 0
        while len(at):
            at = at[at + step < len(lists)]
            at = at[lists[at] == lists[at + step]]
            x, y = at, at + step
            fits = (groups[x] != groups[y]) & (np.minimum(sizes[x], sizes[y]) * 100
                                               >= np.maximum(sizes[x], sizes[y]) * percent)
            x, y = keys[x[fits]], keys[y[fits]]
            found.append(np.stack([np.minimum(x, y), np.maximum(x, y)], 1))
            waiting, step = waiting + len(x), step + 1
            if waiting > PAIRS_AT_ONCE or not len(at):
                a, b = np.concatenate(found).T
                order = np.lexsort((b, a))
                a, b = a[order], b[order]
                new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
                yield _by_cell(a[new], b[new], side)
                found, waiting = [], 0

    near = members.repartition(packed.partitions_for(lists), "other", F.pmod("list", F.lit(TASKS_PER_FAMILY)))
    return near.mapInArrow(pair, packed.schema("ab"))


def _by_cell(a: np.ndarray, b: np.ndarray, side: int) -> pa.RecordBatch:
    """Pairs packed by the cell of a side x side grid that compares them."""
    return packed.pack(a % side * side + b % side, a=a, b=b)


def _links(pairs: DataFrame, sets: DataFrame, side: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.

    A cell of the grid receives each set that its pairs name once, however many pairs name it.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, a=np.int64, b=np.int64)
        order = np.lexsort((got["b"], got["a"]))
        a, b, part = got["a"][order], got["b"][order], got["part"][order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
        yield packed.pack(part[new], a=a[new], b=b[new])

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *sides in zip(*(column.to_pylist() for column in batch.columns)):
                keys = distinct(np.frombuffer(b"".join(sides), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), part, np.int32)), pa.array(keys)],
                                                 ["part", "set_key"])

    def probe(pair_rows: pa.Table, set_rows: pa.Table) -> pa.Table:
        ids = {key.as_py(): unpack_set(stored.as_buffer())
               for key, stored in zip(set_rows.column("set_key"), set_rows.column("ids"))}
        both = [np.frombuffer(b"".join(pair_rows.column(c).to_pylist()), np.int64) for c in "ab"]
        a, b = both
        kept = np.zeros(len(a), bool)
        _, starts = np.unique(a, return_index=True)
        for start, end in zip(starts, np.append(starts[1:], len(a))):
            query = ids[a[start]]
            for at in range(start, end, PARTNERS_AT_ONCE):
                to = min(at + PARTNERS_AT_ONCE, end)
                partners = [ids[key] for key in b[at:to].tolist()]
                sizes = np.array([len(x) for x in partners])
                theirs = np.concatenate(partners)
                hits = query[np.minimum(np.searchsorted(query, theirs), len(query) - 1)] == theirs
                common = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
                kept[at:to] = 100 * common >= percent * (len(query) + sizes - common)
        return pa.table({"a": a[kept], "b": b[kept]})

    pairs = materialize(packed.exchange(pairs, side * side).mapInArrow(merge, packed.schema("ab")), "pairs")
    cells = pairs.mapInArrow(needed, "part int, set_key long").join(sets, "set_key")
    return pairs.groupBy("part").cogroup(cells.groupBy("part")).applyInArrow(probe, "a long, b long")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n_words: int = WORDS,
                     percent: int = PERCENT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id and ``carry`` columns, with ``n_shingles`` and ``component_id``.

    component_id is the smallest id that links reach from the row, its own included. A null or wordless text has no
    shingles and keeps its own id. Rows may repeat, ids too; a null id stands for itself only where nothing linked has
    an id. An empty table gives an empty one.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), *carry)
    profiles = materialize(_profiles(source, "text", n_words), "profiles")
    lists = materialize(_short_lists(source, "text", n_words, percent), "lists")
    classes = materialize(profiles.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id")),
                          "classes")
    searched = classes.join(lists.select("set_key").distinct(), "set_key").select(F.col("first_id").alias("id"))
    searched = materialize(searched.distinct(), "searched")
    if searched.count() <= SMALL_TABLE_ROWS:
        searched = F.broadcast(searched)
    sets = _sets(source.join(searched, source.id.eqNullSafe(searched.id), "left_semi"), "text", n_words)

    side = max(2, round(packed.partitions_for(docs) ** 0.4))
    typical = materialize(_typical(lists), "typical")
    first = materialize(_links(_typical_pairs(lists, typical, side), sets, side, percent), "links")
    components = connected_components(first, "a", "b")
    rest = _links(_open_pairs(lists, typical, components, side, percent), sets, side, percent)
    components = connected_components(materialize(first.unionByName(rest), "links"), "a", "b")

    classes = classes.join(components, classes.set_key == components.node, "left") \
        .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(classes.join(smallest, "component").select("set_key", "component_id"), "named")
    return profiles.join(named, "set_key", "left").select(
        F.col("id").alias(id_column), *carry, "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The same columns, with one document left of each group of near copies: the one with the smallest id.

    Texts without words stay, and so do groups in which no row has an id, but for exact repeats.
    """
    marked = docs.withColumn("_digest", F.xxhash64(text))
    groups = materialize(near_copy_groups(marked, id_column, text, carry=("_digest",)), "groups").where("n_shingles > 0")
    first = groups.where(F.col(id_column) == F.col("component_id")).groupBy("component_id") \
        .agg(F.min("_digest").alias("first"))
    extra = groups.join(materialize(first, "first"), "component_id") \
        .where(~(F.col(id_column).eqNullSafe(F.col("component_id")) & (F.col("_digest") == F.col("first"))))
    extra = materialize(extra.select(F.col(id_column).alias("id"), F.col("_digest").alias("digest")).distinct(), "extra")
    repeated = materialize(groups.groupBy(F.col(id_column).alias("id"), F.col("_digest").alias("digest")).count()
                           .where("count > 1").select("id", "digest"), "repeated")
    match = lambda other: marked[id_column].eqNullSafe(other.id) & (marked["_digest"] == other.digest)
    small = lambda table: F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table
    kept = marked.join(small(extra), match(extra), "left_anti")
    if repeated.isEmpty():
        return kept.drop("_digest")
    again = kept.join(small(repeated), match(repeated), "left_semi").dropDuplicates([id_column, "_digest"])
    return kept.join(small(repeated), match(repeated), "left_anti").unionByName(again).drop("_digest")
