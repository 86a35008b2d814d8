"""A text's quality score does not depend on the texts that are read with it."""

from __future__ import annotations

import numpy as np

from relata.llm.quality import FEATURE_BITS, QualityModel


def test_margin_is_the_same_alone_and_after_many_texts():
    random = np.random.default_rng(1)
    size = 1 << FEATURE_BITS
    model = QualityModel(random.normal(1, 1, size).astype(np.float32), random.normal(1, 1, size).astype(np.float32), 0.0)
    text, others = random.integers(0, size, 50), random.integers(0, size, 1_000_000)
    alone = model.margins(text, np.array([0, 50]))[0]
    after = model.margins(np.concatenate([others, text]), np.array([0, len(others), len(others) + 50]))[1]
    assert abs(alone - after) < 1e-6
