"""Drop lines that an earlier document already has, by an index of all repeated lines instead of a join.

A line's key is the line without white space at its ends and with A-Z in lower case, named by 128 bits. Spark counts the
keys by shard. Each shard stores those found in two documents or more as a minimal perfect hash and, at each key's place,
a fingerprint, the first document and the number of documents. Tasks that clean documents map the shards into memory and
look their lines up, so a line that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm import mapped, packed, perfect_hash
from relata.llm.words import NEWLINE, SPACE, TextBlock, text_blocks

LEAST_CHARS = 10
LINES_AT_ONCE = 1_000_000
NO_ID = np.iinfo(np.int64).max
COUNTED = {"key": np.uint64, "check": np.uint64, "first": np.int64, "last": np.int64, "holders": np.uint32}
STORED = np.dtype([("check", "<u8"), ("first", "<i8"), ("holders", "<u4")])
_HALF = np.uint64(32)


@dataclass
class Lines:
    """All lines of a block: the text each belongs to, its bytes, and the keys of those long enough to be compared."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    long: np.ndarray
    key: np.ndarray
    check: np.ndarray


def read_lines(block: TextBlock, least_chars: int = LEAST_CHARS) -> Lines:
    """Split every text at line feeds; an empty text is one empty line."""
    data, texts = block.data, len(block)
    feeds = np.flatnonzero(data == NEWLINE)
    counts = np.diff(np.searchsorted(feeds, block.offsets)) + 1
    row, start = np.repeat(np.arange(texts), counts), np.sort(np.concatenate([block.offsets[:-1], feeds + 1]))
    end = np.append(start[1:], 0) - 1
    end[np.cumsum(counts) - 1] = block.offsets[1:]

    solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    key_start, key_end = solid[first], np.where(last > first, solid[last - 1] + 1, solid[first])
    long = np.flatnonzero((last > first) & (chars[key_end] - chars[key_start] >= least_chars))
    raw = data.tobytes().lower()
    names = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(key_start[long].tolist(), key_end[long].tolist())]
    key, check = np.frombuffer(b"".join(names), "<u8").reshape(-1, 2).T
    return Lines(row, start, end, long, key, check)


def _merged(key: np.ndarray, check: np.ndarray, first: np.ndarray, last: np.ndarray, holders: np.ndarray
            ) -> dict[str, np.ndarray]:
    """One entry for each distinct key: its first and last document and the number of documents."""
    order = np.lexsort((check, key))
    key, check = key[order], check[order]
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1]))[: len(key)])
    if not len(new):
        return dict(zip(COUNTED, (key, check, first, last, holders)))
    return dict(zip(COUNTED, (key[new], check[new], np.minimum.reduceat(first[order], new),
                              np.maximum.reduceat(last[order], new),
                              np.add.reduceat(holders[order], new).astype(np.uint32))))


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    """The ids in the first column; rows without one are one document that comes after all others."""
    return rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def index_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> str:
    """Store every line of ``least_chars`` or more characters that two documents hold; returns the index's folder."""
    folder, parts = mapped.shared_folder(docs, "repeated-lines"), packed.partitions_for(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            found = _merged(*(np.concatenate(column) for column in zip(*waiting)))
            waiting.clear()
            return packed.pack(_shard(found["key"], parts), **found)

        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = read_lines(block, least_chars)
                row = found.row[found.long]
                order = np.lexsort((found.check, found.key, row))
                row, key, check = row[order], found.key[order], found.check[order]
                new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]) | (check[1:] != check[:-1]))[: len(row)]
                ids = _ids(batch.slice(block.first_row, len(block)))[row[new]]
                waiting.append((key[new], check[new], ids, ids, np.ones(len(ids), np.uint32)))
                if sum(len(x[0]) for x in waiting) > LINES_AT_ONCE:
                    yield flush()
        if waiting:
            yield flush()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = packed.unpack(batches, **COUNTED)
        if len(got["part"]):
            part = int(got.pop("part")[0])
            found = _merged(**got)
            shared = found["first"] != found["last"]
            key, check = found["key"][shared], found["check"][shared]
            index, lines = perfect_hash.build(key, check), np.empty(len(key), STORED)
            place = perfect_hash.places(index, key, check)
            for name in STORED.names:
                lines[name][place] = found[name][shared]
            mapped.save(folder, part, index=index, lines=lines)
        yield pa.RecordBatch.from_arrays([pa.array([1])], ["n"])

    counted = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(count, packed.schema(COUNTED))
    packed.exchange(counted, parts).mapInArrow(store, "n long").agg(F.sum("n")).collect()
    return folder


def _shard(key: np.ndarray, parts: int) -> np.ndarray:
    return ((key >> _HALF) * np.uint64(parts) >> _HALF).astype(np.int64)


class LineIndex:
    """The stored shards of an index, mapped into memory."""

    def __init__(self, folder: str, parts: int) -> None:
        self.parts, self.arrays = parts, mapped.stored(folder)

    def find(self, key: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; a key that is not repeated has 0 documents."""
        first, holders = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        shard = _shard(key, self.parts)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.parts + 1))
        for part, index in self.arrays.get("index", {}).items():
            asked = order[edges[part]: edges[part + 1]]
            place = perfect_hash.places(index, key[asked], check[asked])
            asked, place = asked[place >= 0], place[place >= 0]
            lines = self.arrays["lines"][part][place]
            same = lines["check"] == check[asked]
            first[asked[same]], holders[asked[same]] = lines["first"][same], lines["holders"][same]
        return first, holders


def _without(block: TextBlock, lines: Lines, dropped: np.ndarray) -> pa.StringArray:
    """The block's texts without the dropped lines. Each line but a text's first takes the line feed before it along."""
    opens = np.append(True, lines.row[1:] != lines.row[:-1])
    kept = np.repeat(~dropped, lines.end - lines.start + ~opens)
    stay = np.flatnonzero(~dropped)
    leads = stay[np.append(True, lines.row[stay][1:] != lines.row[stay][:-1])[: len(stay)]]
    kept[lines.start[leads[~opens[leads]]] - 1] = False
    offsets = np.append(0, np.cumsum(kept))[block.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(block.data[kept]))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every row with the lines taken out of its text that a document with a smaller id holds too.

    Lines compare without white space at their ends and with A-Z in lower case; shorter ones than ``least_chars`` stay, as
    do repeats within the first document that holds them. Adds ``n_lines`` (before), ``n_dropped`` and ``most_holders``, the
    number of documents that share the text's most widespread line (0 if none is shared). A null text is one empty line
    and comes out empty. Rows of one id are one document, and so are rows without an id, which comes last. Columns of
    ``docs`` with the name of an added one are replaced.
    """
    added = {"n_lines": "long", "n_dropped": "long", "most_holders": "long", text: "string"}
    others = [c for c in docs.columns if c not in added]
    folder, parts = index_lines(docs, id_column, text, least_chars), packed.partitions_for(docs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(folder, parts)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = batch.slice(block.first_row, len(block))
                lines = read_lines(block, least_chars)
                first, holders = index.find(lines.key, lines.check)
                dropped, row = np.zeros(len(lines.row), bool), lines.row[lines.long]
                dropped[lines.long] = (holders > 0) & (first != _ids(rows)[row])
                most = np.zeros(len(block), np.int64)
                np.maximum.at(most, row, holders)
                counts = [np.bincount(lines.row, minlength=len(block)),
                          np.bincount(lines.row[dropped], minlength=len(block)), most]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[2:], *map(pa.array, counts), _without(block, lines, dropped)], [*others, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    numbered = [F.col(c).alias(f"other{i}") for i, c in enumerate(others)]
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), *numbered).mapInArrow(
        clean, ", ".join([*fields, *(f"`{k}` {v}" for k, v in added.items())]))
