"""How many tokens a unigram vocabulary cuts each text into, without producing the tokens.

A word's best segmentation is the one whose pieces' log probabilities sum highest. Its forward score at a character
depends only on the characters before it, so words share the scores of their common beginnings. The distinct words of a
block are walked as a trie, in sorted order: each new word keeps the path it shares with the one before and computes the
rest. The count at the node where a word ends serves every occurrence of that word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from relata.llm.words import per_text, text_blocks, words

WORD_START = "▁"
BYTE_SCORE = -20.0
BLOCK_BYTES = 16 << 20
MISSING = object()


def piece_scores(folder: str) -> dict[str, float]:
    """Log probability of each piece of ``piece_bpe_32k.model``, by Zipf's law over its place in the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def terminal_counts(ordered: list[str], scores: Mapping[str, float]) -> list[int]:
    """Tokens of each word. Words come in sorted order; a higher score wins, then fewer tokens.

    A character without a piece of its own costs one token for each of its bytes.
    """
    # Every ending of a piece is in the table, so a stretch of text that is not there has no piece to its left either.
    endings: dict[str, float | None] = {piece[i:]: None for piece in scores for i in range(len(piece))}
    endings.update(scores)
    best, count, out, before = [0.0], [0], [], ""
    get = endings.get
    for word in ordered:
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            last = word[end - 1]
            size = 1 if last in scores else len(last.encode())
            top, tokens = best[end - 1] + scores.get(last, size * BYTE_SCORE), count[end - 1] + size
            for start in range(end - 2, -1, -1):
                score = get(word[start:end], MISSING)
                if score is MISSING:
                    break
                if score is not None:
                    score += best[start]
                    if score > top or score == top and count[start] + 1 < tokens:
                        top, tokens = score, count[start] + 1
            best.append(top)
            count.append(tokens)
        out.append(count[-1])
        before = word
    return out


def count_tokens(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Every row without its text, with ``n_words`` and ``n_tokens``; a null or empty text has 0 of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    others = [c for c in docs.columns if c not in (text, "n_words", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(folder)
        for batch in batches:
            for block in text_blocks(batch.column(text), BLOCK_BYTES):
                found = words(block)
                _, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
                raw = block.data.tobytes()
                named = [WORD_START + raw[a:b].decode()
                         for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
                order = sorted(range(len(named)), key=named.__getitem__)
                tokens = np.zeros(len(named), np.int64)
                tokens[order] = terminal_counts([named[i] for i in order], scores)
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(found.counts(), pa.int64()), pa.array(per_text(tokens[place], found.offsets))],
                    [*others, "n_words", "n_tokens"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others, text).mapInArrow(count, ", ".join([*fields, "n_words long, n_tokens long"]))
