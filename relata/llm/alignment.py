"""Align the tokens of two tokenizers: the smallest groups of tokens on both sides that cover the same bytes.

Every token points to the token farthest to the right among those of the other side that overlap it. Following these
pointers leads to the last token of its group. All pointers of a block of texts are followed at once, each step doubling
the distance, so a long group costs a few steps more rather than one for each of its tokens.

Where two tokens end together, one is a suffix of the other. The two vocabularies thus allow hardly more linked pairs of
ids than they have bytes, some hundred thousand, however large the corpus is. Their corpus-wide counts fit in every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.tokens import BLANK, Encoder
from relata.llm.words import TextBlock, per_text, span_hashes, text_blocks

BLOCK_BYTES = 2 << 20
DIGITS = 6
COMMA, SEMICOLON, BAR = np.frombuffer(b",;|", np.uint8)


class PieceEncoder:
    """Encodes blocks of texts by ``piece_bpe_32k.model``, with each distinct word of a block encoded once.

    No piece of the vocabulary holds a blank after another character, so words can be encoded by themselves.
    """

    def __init__(self, folder: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        size = self.model.get_piece_size()
        self.bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(size)))]
        self.lengths = np.array([len(x) for x in self.bytes])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each text's begin, and which texts the ids spell. Every text starts with a blank."""
        data = block.data
        cut = data == BLANK
        cut[1:] &= data[:-1] != BLANK
        cut[block.offsets[:-1]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        _, shown, kind = np.unique(span_hashes(data, start, end, False), return_index=True, return_inverse=True)
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start[shown].tolist(), end[shown].tolist())]
        found = self.model.encode([piece[1:].decode() for piece in pieces], num_threads=1)
        found = [ids or [self.model.piece_to_id("▁")] for ids in found]
        spelled = np.array([b"".join([self.bytes[i] for i in ids]) == piece for ids, piece in zip(found, pieces)])

        counts = np.array([len(ids) for ids in found])
        begins, n = np.cumsum(counts) - counts, counts[kind]
        ends = np.cumsum(n)
        places = np.repeat(begins[kind] - (ends - n), n) + np.arange(ends[-1])
        first = np.searchsorted(start, block.offsets)
        ids = np.concatenate([np.array(ids, np.uint32) for ids in found])[places]
        return ids, np.append(0, ends)[first], per_text((~spelled[kind]).astype(np.int64), first) == 0


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token, first side first, the number of its group's last token, which is one of the second side.

    The ends are ascending byte offsets of two token sequences over the same bytes.
    """
    holds_a, holds_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    follow = np.concatenate([len(a_ends) + holds_a, np.where(a_ends[holds_b] == b_ends, own, holds_b)])
    while not np.array_equal(further := follow[follow], follow):
        follow = further
    return follow


def _digits(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number below ``most`` in decimal, with a place for a separator after it, and its length with that."""
    text = np.array([str(i) for i in range(most)], f"S{DIGITS}")
    return text.view(np.uint8).reshape(-1, DIGITS), np.char.str_len(text) + 1


def write_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, closes: np.ndarray,
                 digits: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3``: all bytes, and where each group's begin; groups in ``closes`` end their text."""
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    ids, side = np.concatenate([a, b])[order], np.repeat([BAR, SEMICOLON], [len(a), len(b)])[order]
    text, length = digits[0][ids], digits[1][ids]
    group = np.concatenate([a_group, b_group])[order]
    same = np.append((group[1:] == group[:-1]) & (side[1:] == side[:-1]), False)[: len(ids)]
    text[np.arange(len(ids)), length - 1] = np.where(same, COMMA, side)
    last = ~same & (side == SEMICOLON)
    length[np.flatnonzero(last)[closes]] -= 1
    begins = np.searchsorted(group, np.arange(b_group[-1] + 2))
    return text[np.arange(DIGITS) < length[:, None]], np.append(0, np.cumsum(length))[begins]


def align_tokenizers(docs: DataFrame, id_column: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None
                     ) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each text, and which of their tokens belong together.

    Both encode a blank and the text, without special tokens. Returns the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``groups`` (ids of each group, ``a1,a2|b1;a3|b2,b3``) and ``links``: the pair of ids at the end of each group, the first
    in the upper half of a little-endian unsigned 32-bit number, in ascending order. Null and empty texts and those whose
    tokens do not spell them, such as texts with U+2581, have no tokens. Rows may repeat.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = Encoder(folder), PieceEncoder(folder)
        digits = _digits(max(len(one.lengths), len(other.lengths)))
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                full = np.flatnonzero(np.diff(block.offsets) > 0)
                counts, texts, links = np.zeros((3, len(block)), np.int64), [""] * len(block), [b""] * len(block)
                if len(full):
                    firsts = block.offsets[full]
                    spaced = TextBlock(0, np.insert(block.data, firsts, BLANK),
                                       np.append(firsts, len(block.data)) + np.arange(len(full) + 1))
                    _align_block(spaced, full, one, other, digits, counts, texts, links)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), *map(pa.array, counts),
                     pa.array(texts, pa.string()), pa.array(links, pa.binary())],
                    [id_column, "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text).alias("_text")).mapInArrow(
        align, f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def _align_block(block: TextBlock, rows: np.ndarray, one: Encoder, other: PieceEncoder,
                 digits: tuple[np.ndarray, np.ndarray], counts: np.ndarray, texts: list[str], links: list[bytes]) -> None:
    """Fill in the results of a block's texts, which start with a blank, at their places ``rows``."""
    (a, a_edges), (b, b_edges, good) = one.encode(block, special=False), other.encode(block)
    a_good, b_good = np.repeat(good, np.diff(a_edges)), np.repeat(good, np.diff(b_edges))
    a, b, rows = a[a_good], b[b_good], rows[good]
    if not len(rows):
        return
    a_ends, b_ends = np.cumsum(one.lengths[a]), np.cumsum(other.lengths[b])
    last = last_of_group(a_ends, b_ends) - len(a)
    ends = np.flatnonzero(last[len(a):] == np.arange(len(b)))
    group = np.searchsorted(ends, last)
    pairs = a[np.searchsorted(a_ends, b_ends[ends])].astype(np.uint32) << np.uint32(16) | b[ends]

    edges = np.searchsorted(b_ends[ends], np.cumsum(np.diff(block.offsets)[good]), "right")
    raw, begins = write_groups(a, b, group[: len(a)], group[len(a):], edges - 1, digits)
    raw, edges = raw.tobytes(), np.append(0, edges)
    counts[:, rows] = np.diff(a_edges)[good], np.diff(b_edges)[good], np.diff(edges)
    for row, start, end in zip(rows.tolist(), edges.tolist(), edges[1:].tolist()):
        texts[row] = raw[begins[start]: begins[end]].decode()
        links[row] = np.sort(pairs[start:end]).astype("<u4").tobytes()


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of ids in ascending order and how often each is linked in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    found = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = found.toArrow().sort_by("pair")
    return found.column("pair").to_numpy(), found.column("n").to_numpy()


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokenizers`` with ``n_best`` and ``count_sum`` instead of ``links``.

    ``count_sum`` adds up how often the pair of each link is linked in all rows. ``n_best`` counts the links whose pair is
    the most frequent one of its second id, ties included. Store the rows before, since they are read twice.
    """
    pairs, n = link_counts(aligned)
    others = [c for c in aligned.columns if c != "links"]
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, pairs & 0xFFFF, n)
    best = n == most[pairs & 0xFFFF]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links").to_pylist()
            edges = np.cumsum([0, *(len(x) // 4 for x in links)])
            place = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<u4"))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(others).columns, pa.array(per_text(best[place].astype(np.int64), edges)),
                 pa.array(per_text(n[place], edges))], [*others, "n_best", "count_sum"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*others).schema]
    return aligned.mapInArrow(weigh, ", ".join([*fields, "n_best long", "count_sum long"]))
