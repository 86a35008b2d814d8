"""Rearrange texts for fill-in-the-middle training: a prefix, a suffix, and the middle that a model learns to write.

A text is cut between units: runs of the letters A-Z and a-z, and single other characters. One match of the repeated
unit keeps the end of every repetition, which gives the number of units and both cuts at once. The draws that cut a text
depend on its id and the seed alone, so equal inputs give equal outputs on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.words import text_blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: The library keeps about 200 bytes for each repetition of a match, so longer texts take one match for each window.
WINDOW = 1 << 19

_UNITS = regex.compile("([A-Za-z]+|[^A-Za-z])*")
_LETTERS = regex.compile("[A-Za-z]*")


def unit_ends(text: str, window: int = WINDOW) -> list[int]:
    """Where each unit of a text ends. A window that would cut a run of letters goes on to the end of the run."""
    ends, at = [], 0
    while at < len(text):
        to = _LETTERS.match(text, min(at + window, len(text))).end()
        ends += _UNITS.fullmatch(text, at, to).ends(1)
        at = to
    return ends


def draws(row_id: object, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers for a row; a null id draws like an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if row_id is None else row_id}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(text: str, row_id: object, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of the prefix and of the middle, and the text as a model sees it."""
    ends, (one, other, plain, order) = unit_ends(text), draws(row_id, seed)
    if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
        return len(ends), "plain", None, None, text
    first, last = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    a, b = (ends[cut - 1] if cut else 0 for cut in (first, last))
    before, middle, after = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if order % 100 < suffix_first_percent:
        return len(ends), "spm", a, b - a, after + before + middle
    return len(ends), "psm", a, b - a, before + after + middle


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Every row with its text rearranged, and what was done to it.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: unchanged, as are
    ``plain_percent`` of all texts, empty ones and those that hold a mark. ``n_units``, ``prefix_chars`` and
    ``middle_chars`` describe the cuts; the last two are null for plain texts. A null text comes out empty. Rows may
    repeat and ids too: equal rows come out equal. Columns of ``docs`` with the name of an added one are replaced.
    """
    added = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", text: "string"}
    others = [c for c in docs.columns if c not in added]
    id_at = others.index(id_column)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                rows = batch.slice(block.first_row, len(block))
                rest = rows.select(others)
                found = [rearrange(value or "", row_id, seed, plain_percent, suffix_first_percent)
                         for value, row_id in zip(rows.column(text).to_pylist(), rest.column(id_at).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *(pa.array(column, kind) for column, kind in zip(zip(*found), types))],
                    [*others, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others, text).mapInArrow(change, ", ".join([*fields, *(f"`{k}` {v}" for k, v in added.items())]))


def restored_text(text: str = "text", form: str = "form") -> Column:
    """The original text of a rearranged one. No mark occurs in the parts, so the first of each is the true one."""
    parts = {"psm": (PREFIX, SUFFIX, "$1$3$2"), "spm": (SUFFIX, PREFIX, "$2$3$1")}
    moved = [F.when(F.col(form) == name, F.regexp_replace(text, f"(?s)^{one}(.*?){two}(.*?){MIDDLE}(.*)", order))
             for name, (one, two, order) in parts.items()]
    return F.coalesce(*moved, F.col(text))
