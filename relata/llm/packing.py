"""Pack token streams into training sequences that hold the sources in target proportions.

Every source is a queue of documents. Deficit round-robin fills one window of sequences after another: with each window a
source earns its share of the window's tokens, it sends while it has credit, and what it overdraws or leaves over is
carried to the next window. Documents are cut where a sequence ends and go on in the next.

Windows are filled in many tasks at once, each with runs of documents that follow each other in the input. The credit that
a source brings into a task is what earlier tasks owe it or have overpaid, so deficits are carried across partitions as well
as windows. Shares and credits count the bytes of the texts. These are known before any text is encoded, so token ids go
straight to the task that packs them and are stored once, in the shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.llm import packed
from relata.llm.tokens import Encoder
from relata.llm.words import text_blocks
from relata.session import materialize

SEQUENCE_TOKENS = 1024
PARTITION_BYTES = 32_000_000
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
PIECES_AT_ONCE = 512
RUN_ROWS = 64


def _encoded(docs: DataFrame, folder: str, end_token: int) -> DataFrame:
    """The rows with the token ids of their texts (16 bits each), each closed by ``end_token``, instead of the texts."""
    others = ["id", "source", "place", "size"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, offsets = encoder.encode(block)
                raw = np.insert(ids, offsets[1:], end_token).astype("<u2").tobytes()
                edges = 2 * (offsets + np.arange(len(offsets)))
                texts = [raw[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(np.diff(edges) // 2), pa.array(texts, pa.binary())],
                    [*others, "tokens", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select(*others, "text").mapInArrow(
        encode, f"id {kind}, source string, place long, size long, tokens long, ids binary")


def deficit_round_robin(queues: dict[int, list[tuple[int, int]]], credit: dict[int, float], shares: dict[int, float],
                        window: float = WINDOW_TOKENS) -> list[int]:
    """The order in which queues of (document, size) send. ``credit`` holds what each source is owed at the start.

    In every window each source earns its share of ``window`` and sends documents while it has credit. What the
    last one overdraws, or what an early end leaves over, counts in the next window.
    """
    order, place, live = [], dict.fromkeys(queues, 0), list(queues)
    while live:
        for source in live:
            credit[source] = credit.get(source, 0.0) + shares[source] * window
            queue, at = queues[source], place[source]
            while at < len(queue) and credit[source] > 0:
                order.append(queue[at][0])
                credit[source] -= queue[at][1]
                at += 1
            place[source] = at
        live = [source for source in live if place[source] < len(queues[source])]
    return order


def cut_sequences(tokens: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, ...]:
    """Cut documents that follow each other into sequences: document, start, length, sequence and offset of each piece.

    What is left after the last full sequence makes sequences of a power of two tokens each, which need no padding.
    """
    total = int(tokens.sum())
    rest = total % size
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    edges = np.cumsum([0, *[size] * (total // size), *tail])
    ends = np.cumsum(tokens)
    cuts = np.union1d(np.append(0, ends), edges)
    begin, end = cuts[:-1], cuts[1:]
    document, sequence = np.searchsorted(ends, begin, "right"), np.searchsorted(edges, begin, "right") - 1
    return document, begin - (ends - tokens)[document], end - begin, sequence, begin - edges[sequence]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                   tokenizer_dir: str | None = None, end_token: int = 0, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every token of every document into sequences of at most ``size`` tokens, each source at its corpus share.

    Returns one row per piece: id, ``start`` (tokens of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null text counts as empty and
    gives its end token alone; a null source is a source of its own. Rows may repeat: each is packed by itself. Documents of
    a source that follow each other in ``docs`` mostly stay together, so an order given to them has its effect. ``docs`` is
    read twice, first for the lengths of its texts; a result that is costly to compute is better stored before.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    named = docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"),
                        F.col(text).alias("text"), F.monotonically_increasing_id().alias("place"),
                        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = materialize(named.select("source", "place", "size"), "sizes")
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    every = sum(totals.values())
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    numbers = {s: i for i, s in enumerate(names)}
    shares = {i: totals[s] / every for s, i in numbers.items()}
    parts = max(packed.partitions_for(docs), -(-every // PARTITION_BYTES))
    part = F.pmod(F.xxhash64(F.expr(f"place div {RUN_ROWS}")), F.lit(parts)).cast("int").alias("part")

    # What each task's sources are owed when it starts: their share of all bytes in earlier tasks, less their own.
    sources = packed.small_table(docs.sparkSession, {
        "source": pa.array(names, pa.string()), "share": pa.array([shares[numbers[s]] for s in names], pa.float64())})
    sent = sizes.groupBy(part, "source").agg(F.sum("size").alias("own"))
    whole = sent.groupBy("part").agg(F.sum("own").alias("all"))
    none = whole.crossJoin(F.broadcast(sources)).withColumn("own", F.lit(0))
    grid = none.unionByName(sent, allowMissingColumns=True).groupBy("part", "source").agg(
        F.sum("own").alias("own"), F.sum(F.col("all") * F.col("share")).alias("due"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    credits = grid.select("part", "source", F.coalesce(F.sum(F.col("due") - F.col("own")).over(earlier), F.lit(0.0)).alias("credit"))
    encoded = _encoded(named, folder, end_token).select(part, "*")
    rows = encoded.withColumn("credit", F.lit(None).cast("double")).unionByName(credits, allowMissingColumns=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        is_credit = table.column("credit").is_valid().to_numpy()
        opening = table.filter(pa.array(is_credit))
        credit = {numbers[s]: owed for s, owed in zip(*(opening.column(c).to_pylist() for c in ("source", "credit")))}
        # The token ids stay where they arrived; only the other columns are put in order.
        rows = np.flatnonzero(~is_credit)
        rows = rows[np.argsort(table.column("place").fill_null(-1).to_numpy()[rows])]
        waiting, ids = table.drop_columns("ids").take(pa.array(rows)), table.column("ids")
        tokens, part = waiting.column("tokens").to_numpy(), table.column("part")[0].as_py()
        queues: dict[int, list[tuple[int, int]]] = {}
        sizes = waiting.column("size").to_numpy()
        for i, (name, n) in enumerate(zip(waiting.column("source").to_pylist(), sizes.tolist())):
            queues.setdefault(numbers[name], []).append((i, n))
        window = WINDOW_TOKENS * sizes.sum() / max(tokens.sum(), 1)
        order = np.array(deficit_round_robin(dict(sorted(queues.items())), credit, shares, window), np.int64)
        place, start, length, sequence, offset = cut_sequences(tokens[order], size)
        document = order[place]
        for at in range(0, len(document), PIECES_AT_ONCE):
            some = slice(at, at + PIECES_AT_ONCE)
            raw = [np.frombuffer(ids[d].as_buffer(), "<u2", n, 2 * s).astype("<u4").tobytes()
                   for d, s, n in zip(rows[document[some]].tolist(), start[some].tolist(), length[some].tolist())]
            yield pa.RecordBatch.from_arrays(
                [waiting.column("id").take(pa.array(document[some])).combine_chunks(), pa.array(start[some]),
                 pa.array(length[some]), pa.array(raw, pa.binary()), pa.array(tokens[document[some]]),
                 pa.array((part << 32) + sequence[some]), pa.array(offset[some])],
                [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[id_column].dataType.simpleString()
    return packed.exchange(rows, parts).mapInArrow(
        pack, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
              "offset long")
