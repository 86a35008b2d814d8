"""Repetition inside a text, measured with a suffix array over its words.

Sorting the suffixes of a text brings equal beginnings together. The longest common prefix of two neighbours in that
order is a repeated substring that cannot be extended to the right, and an interval of neighbours that share it holds
all its occurrences. The union of these spans says how much of a text is repeated, their maximum how long its longest
repeat is. Texts without any repeated ``least``-word window, most of them, need no suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from relata.llm.words import Spans, TextBlock, lines, mix, ngrams, per_text, text_blocks, words

LEAST_WORDS = 5
MAX_COVERED = 0.2
MAX_LONGEST = 0.1

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries equal another entry."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def suffix_array(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of several texts end to end, and the common prefix of each suffix with the one before it.

    ``symbols`` are word hashes, compared as numbers, and ``text`` says which text each word is in; no common prefix
    reaches past the end of a text. Built by prefix doubling: only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    order = np.lexsort((symbols, text))
    new = np.append(True, (symbols[order][1:] != symbols[order][:-1]) | (text[order][1:] != text[order][:-1]))[:n]
    heads = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = heads
    ranks, width = [rank], 1
    last = np.searchsorted(text, text, "right")
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        at = order[places]
        after = at + width
        following = np.where(after < last[at], rank[np.minimum(after, n - 1)], -1)
        inner = np.lexsort((following, rank[at]))
        at, following = at[inner], following[inner]
        old = rank[at]
        fresh = np.append(True, (old[1:] != old[:-1]) | (following[1:] != following[:-1]))
        order[places] = at
        new[places] = fresh
        rank = rank.copy()
        rank[at] = places[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        ranks.append(rank)
        width *= 2
    common = np.zeros(n, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = (left < n) & (right < n)
        x, y = np.minimum(left, n - 1), np.minimum(right, n - 1)
        same = inside & (ranks[level][x] == ranks[level][y])
        common[1:] += same << level
        left, right = left + (same << level), right + (same << level)
    return order, common


def measure(found: Spans, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words within repeats of at least ``least`` words, and the words of its longest repeat."""
    rows = found.rows()
    covered, longest = np.zeros(len(found.offsets) - 1, np.int64), np.zeros(len(found.offsets) - 1, np.int64)
    windows, at = ngrams(found, least)
    again = _repeated(mix(windows + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    repeating = np.zeros(len(covered), bool)
    repeating[rows[at[again]]] = True
    chosen = np.flatnonzero(repeating[rows])
    if not len(chosen):
        return covered, longest
    text = rows[chosen]
    order, common = suffix_array(found.hash[chosen], text)
    reach = np.maximum(common, np.append(common[1:], 0))
    long = reach >= least
    change = np.zeros(len(chosen) + 1, np.int64)
    np.add.at(change, order[long], 1)
    np.add.at(change, order[long] + reach[long], -1)
    covered += np.bincount(text, np.cumsum(change[:-1]) > 0, minlength=len(covered)).astype(np.int64)
    np.maximum.at(longest, text[order[long]], reach[long])
    return covered, longest


def _repeated_lines(block: TextBlock, found: Spans) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    all_lines = lines(block)
    full = np.searchsorted(found.start, all_lines.end) > np.searchsorted(found.start, all_lines.start)
    rows = all_lines.rows()[full]
    keys = mix(all_lines.hash[full] + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    later = np.append(False, keys[order][1:] == keys[order][:-1])[: len(keys)]
    return np.bincount(rows[order[later]], minlength=len(block))


def repetition(docs: DataFrame, text: str = "text", max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST,
               least: int = LEAST_WORDS) -> DataFrame:
    """Every row without its text, with its repetition figures and whether it stays within the limits.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in repeats of at least ``least`` words),
    ``longest_repeat`` (words) and ``repetitive``: repeats cover more than ``max_covered`` of the words, or the longest
    one, which may overlap itself, is longer than ``max_longest`` of them. A null text counts as empty; an empty text
    has zeros and is not repetitive.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    others = [c for c in docs.columns if c not in (text, "repetitive", *added)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                found = words(block)
                n = found.counts()
                begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                covered, longest = measure(found, least)
                symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data])])
                figures = [n, per_text(begins[found.end] - begins[found.start], found.offsets),
                           np.diff(symbols[block.offsets]), _repeated_lines(block, found), covered, longest]
                repetitive = (covered > max_covered * n) | (longest > max_longest * n)
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *(pa.array(x, pa.int64()) for x in figures), pa.array(repetitive)],
                    [*others, *added, "repetitive"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others, text).mapInArrow(
        count, ", ".join([*fields, *(f"{name} long" for name in added), "repetitive boolean"]))
