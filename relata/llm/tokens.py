"""Token ids of many texts by a byte-level BPE vocabulary, with each distinct word of a block encoded once."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from relata.llm.words import SPACE, TextBlock, span_hashes

#: The vocabulary's split pattern, part of its published definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = b"<|endoftext|>"
BLANK = 32


class Encoder:
    """Encodes blocks of texts to unsigned 32-bit ids.

    ``folder`` holds ``byte_bpe_50k.tiktoken`` and the same vocabulary as ``byte_bpe_50k.json``. A text with the special
    token's name in it goes to the second, which knows special tokens.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full: Tokenizer | None = None

    def _pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and where each piece's begin. Pieces that join without merging are encoded in one call."""
        ids = self.encoding.encode_to_numpy(b"".join(pieces).decode())
        ends = np.cumsum([len(piece) for piece in pieces], dtype=np.int64)
        return ids, np.append(0, np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)

    def encode(self, block: TextBlock, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin (one entry more than texts).

        Without ``special``, the special token's name in a text is plain text.
        """
        data = block.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        # A blank after anything but white space starts a new piece. Where earlier bytes could end a wide white space,
        # the piece goes on, which costs a little repetition and changes no id.
        cut = data == BLANK
        closed = ~SPACE[data]
        closed[1:] &= data[:-1] != 0xC2
        closed[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        cut[1:] &= closed[:-1]
        firsts = block.offsets[:-1][np.diff(block.offsets) > 0]
        cut[firsts] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes = span_hashes(data, start, end, False)
        order = np.argsort(hashes)
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new) - 1
        shown = order[new]
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start[shown].tolist(), end[shown].tolist())]

        joins = (data[start[shown]] == BLANK) & closed[end[shown] - 1]
        together, edges = self._pieces([pieces[i] for i in np.flatnonzero(joins)])
        alone = [np.array(self.encoding.encode_ordinary(pieces[i].decode()), np.uint32) for i in np.flatnonzero(~joins)]
        ids = np.concatenate([together.astype(np.uint32), *alone])
        counts, begins = np.empty(len(shown), np.int64), np.empty(len(shown), np.int64)
        counts[joins], begins[joins] = np.diff(edges), edges[:-1]
        counts[~joins] = [len(x) for x in alone]
        begins[~joins] = len(together) + np.cumsum(counts[~joins]) - counts[~joins]

        n = counts[kind]
        ends = np.cumsum(n)
        places = np.repeat(begins[kind] - (ends - n), n) + np.arange(ends[-1])
        offsets = np.append(0, ends)[np.searchsorted(start, block.offsets)]
        ids = ids[places]
        return self._with_special(block, raw, ids, offsets) if special and SPECIAL in raw else (ids, offsets)

    def _with_special(self, block: TextBlock, raw: bytes, ids: np.ndarray, offsets: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
        self.full = self.full or Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        texts = [raw[a:b] for a, b in zip(block.offsets.tolist(), block.offsets[1:].tolist())]
        parts = [np.array(self.full.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                 if SPECIAL in text else ids[offsets[i]: offsets[i + 1]] for i, text in enumerate(texts)]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
