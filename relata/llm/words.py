"""Words, lines and n-grams of many texts at once, as numpy arrays over Arrow's own text buffers.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return. Words
are named by 64-bit hashes; two different words share one with a chance of about 2**-64. Texts are handled in blocks
of a megabyte, so memory does not depend on the size of an Arrow batch; a longer text is a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
WINDOW = 1 << 15
NEWLINE = 10

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LIBC = ctypes.CDLL(None)
_rng = np.random.default_rng(20160601)
_EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(WINDOW + 1, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(WINDOW + 1, pow(_STEP, -1, 1 << 64), np.uint64))
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; equal numbers stay equal, different ones stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of an array in ascending order."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[: len(x)]]


@dataclass
class TextBlock:
    """Some texts of a batch: their UTF-8 bytes end to end, and where each text begins (one entry more than texts)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte ranges in a block (words or lines), their hashes, and where each text's ranges begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text, by its place in the block, that each range belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps its Python workers, which would hold it while other tasks need it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks; a null text counts as an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(column))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    release_memory()


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each byte range, the same for equal bytes."""
    values = _FOLDED if fold else _EXACT
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = int(np.searchsorted(end, base + WINDOW, "right"))
        if to <= at:
            raw = data[base : end[at]].tobytes()
            out[at] = xxhash.xxh64_intdigest(raw.lower() if fold else raw)
            at += 1
            continue
        terms = values[data[base : end[to - 1]]] * _POWERS[: end[to - 1] - base]
        edges = np.stack([start[at:to], end[at:to]], 1).ravel() - base
        sums = np.add.reduceat(np.append(terms, np.uint64(0)), edges)[::2]
        out[at:to] = mix(sums * _INVERSES[start[at:to] - base])
        at = to
    return out


def words(block: TextBlock, fold: bool = False) -> Spans:
    """All words of a block. With fold, the letters A-Z count as a-z in the hashes."""
    inside = ~SPACE[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(block.offsets) > 0
    first, last = block.offsets[:-1][full], block.offsets[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(start, end, span_hashes(block.data, start, end, fold), np.searchsorted(start, block.offsets))


def lines(block: TextBlock) -> Spans:
    """The non-empty lines of a block, divided at line feeds."""
    inside = block.data != NEWLINE
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(block.offsets) > 0
    first, last = block.offsets[:-1][full], block.offsets[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(start, end, span_hashes(block.data, start, end, False), np.searchsorted(start, block.offsets))


def ngrams(found: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's place of every n-word window that lies within one text."""
    at = np.arange(len(found.hash) - n + 1) if len(found.hash) >= n else np.zeros(0, np.int64)
    left = np.repeat(found.offsets[1:], found.counts())
    at = at[at + n <= left[: len(at)]]
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total += found.hash[at + k] * _PLACES[k]
    return mix(total), at


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 for a text without any."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
