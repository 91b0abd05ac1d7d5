"""Chunks reach the end of each text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from hatchery.llm.quality import compression_ratios
from hatchery.llm.textblocks import Texts


def test_the_end_of_a_text_is_a_chunk():
    """The noise is made up for the test."""
    rng = random.Random(1)
    prose = " ".join(rng.choices(["some", "words", "that", "come", "again"], k=4000))
    noise = "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(4095))
    texts = [prose[:8192] + noise, prose[:2000] + noise, prose[:4096], prose[:4095]]
    _, least, most = compression_ratios(Texts.of(pa.array(texts)))
    assert most[0] > 0.8 and most[1] > 0.8
    assert least[2] == most[2] < 0.5 and np.isnan(least[3])
