"""The language model's weights cover all training texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hatchery.llm import lm_scoring


def test_weights_learn_from_every_text(spark):
    """Ten texts of their own words, each many times: the model knows all of them better than by single words."""
    text = F.concat_ws(" ", *[F.concat(F.lit(f"w{k}x"), (F.col("id") % 10).cast("string")) for k in range(12)])
    docs = spark.range(0, 20_000, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text")).checkpoint()
    scores = lm_scoring.score_texts(docs, F.lit(True))
    assert scores.where("score > base_score").count() == 20_000


@pytest.mark.parametrize("scale", [1, 300])  # 300: exponentials of the sums exceed 32-bit floats
def test_probabilities_are_those_of_a_plain_softmax(scale):
    rng = np.random.default_rng(5)
    weights = lm_scoring.Weights()
    weights.levels = [(scale * rng.normal(size=w.shape)).astype(np.float32) for w in weights.levels]
    outcomes, offsets = rng.integers(0, lm_scoring.CLASSES * lm_scoring.MEMBERS, 300), np.array([0, 120, 120, 300])
    features = weights.features(outcomes, offsets, 0)
    first, second = np.divmod(outcomes, lm_scoring.MEMBERS)
    expected = np.zeros(300)
    for table, rows, target in ((weights.levels[0], features, first), (weights.levels[1], weights.member_rows(features, first), second)):
        logits = sum(table[r].astype(float) for r in rows)
        logits -= logits.max(axis=1, keepdims=True)
        expected += logits[np.arange(300), target] - np.log(np.exp(logits).sum(axis=1))
    found = weights.log_probabilities(outcomes, offsets, 0, size=128)
    np.testing.assert_allclose(found, expected, rtol=1e-4, atol=1e-3)
