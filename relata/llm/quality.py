"""Naive Bayes support vectors: a text quality classifier trained on a bounded sample of labelled rows.

A text is the set of its word unigrams, word pairs and triples of word shapes, hashed into ``2**FEATURE_BITS`` places.
Each indicator is scaled by the log ratio of its smoothed frequencies in good and bad texts, the scaled text is brought
to unit length, and dual coordinate descent fits a linear hinge-loss model to it. A logistic curve, fitted on rows that
the descent has not seen, turns the distance from the plane into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.words import Spans, TextBlock, distinct, mix, ngrams, text_blocks, words

FEATURE_BITS = 18
SAMPLE_ROWS = 8000

_CLASS = np.full(256, 3, np.uint64)
_CLASS[33:128] = 2
_CLASS[48:58] = 4
_CLASS[65:91] = 1
_CLASS[97:123] = 0
_CLASS[[44, 46]] = 5


@dataclass
class QualityModel:
    """Weight of each hashed indicator, the bias, and slope and shift of the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=float)])[edges])
        length = np.sqrt(total(self.ratios[features] ** 2))
        return total(self.weights[features]) / np.maximum(length, 1e-9) + self.bias

    def scores(self, features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features, edges) + self.shift, -30, 30)))


def _shapes(block: TextBlock, found: Spans) -> np.ndarray:
    """First, second and last kind of character of each word, and whether it repeats the word before it."""
    second = np.minimum(found.start + 1, found.end - 1)
    same = np.append(False, found.hash[1:] == found.hash[:-1])[: len(found.hash)]
    kinds = [_CLASS[block.data[at]] for at in (found.start, second, found.end - 1)]
    return kinds[0] + kinds[1] * np.uint64(8) + kinds[2] * np.uint64(64) + same.astype(np.uint64) * np.uint64(512)


def indicators(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, end to end, and where each text's begin."""
    found = words(block)
    rows = found.rows().astype(np.uint64)
    shaped = Spans(found.start, found.end, mix(_shapes(block, found) + np.uint64(1)), found.offsets)
    pairs, pairs_at = ngrams(found, 2)
    triples, triples_at = ngrams(shaped, 3)
    hashes = np.concatenate([found.hash, pairs, triples]) >> np.uint64(64 - FEATURE_BITS)
    rows = np.concatenate([rows, rows[pairs_at], rows[triples_at]])
    keys = distinct((rows << np.uint64(FEATURE_BITS)) | hashes)
    edges = np.searchsorted(keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), edges


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, passes: int
             ) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss (Hsieh et al., 2008) over unit-length scaled indicators."""
    plane, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    alpha, random = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (plane[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                plane[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return plane, bias


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton's method with a weak prior."""
    x, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (p - good) + 0.01 * (theta - [1.0, 0.0])
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(max(theta[0], 0.0)), float(theta[1])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", cost: float = 1.0, passes: int = 12
                ) -> QualityModel:
    """Fit the classifier. ``labelled`` is small: its features (not its texts) come to the driver.

    Rows with a null label are left out; a null text counts as empty. With one class or none, every text scores that
    class's share (one half without rows).
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                features, edges = indicators(block)
                features = features.astype(np.uint32)
                packed = [features[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(block.first_row, len(block)), pa.array(packed, pa.binary())],
                    ["label", "features"])

    chosen = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label is not null")
    table = chosen.mapInArrow(extract, "label int, features binary").toArrow().combine_chunks()
    good = table.column("label").to_numpy() == 1
    rows = [np.frombuffer(x, np.uint32).astype(np.int64) for x in table.column("features").to_pylist()]
    size = 1 << FEATURE_BITS
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(size, np.float32), np.ones(size, np.float32), 0.0, 0.0,
                            float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    tune = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    learn = np.flatnonzero(~tune)
    counts = [1 + np.bincount(np.concatenate([rows[i] for i in learn if good[i] == side] or [np.zeros(0, np.int64)]),
                              minlength=size) for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    plane, bias = _descend([rows[i] for i in learn], np.where(good[learn], 1.0, -1.0), ratios, cost, passes)
    model = QualityModel((plane * ratios).astype(np.float32), ratios.astype(np.float32), bias)
    shown = np.flatnonzero(tune) if tune.any() else learn
    edges = np.cumsum([0, *(len(rows[i]) for i in shown)])
    model.slope, model.shift = _curve(model.margins(np.concatenate([rows[i] for i in shown]), edges), good[shown])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score", keep_text: bool = False
                  ) -> DataFrame:
    """Every row with the probability that its text is good; without the text unless ``keep_text`` is set."""
    others = [c for c in docs.columns if c != score and (keep_text or c != text)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                rest = batch.slice(block.first_row, len(block)).select(others)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(model.scores(*indicators(block)), pa.float64())],
                                                 [*others, score])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*dict.fromkeys([*others, text])).mapInArrow(judge, ", ".join([*fields, f"`{score}` double"]))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` texts with their label, for training: the ids with the smallest hashes among the usable ones.

    An id with contradicting labels is left out. The bound is on training rows only; every text is scored.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & usable).groupBy("doc_id") \
        .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
