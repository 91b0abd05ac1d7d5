"""A task keeps the ids of a bounded number of pieces."""

import numpy as np
import pyarrow as pa

from hatchery.llm.pieces import PieceCache, pieces
from hatchery.llm.textblocks import Texts


def test_pieces_kept_are_bounded():
    cache = PieceCache(lambda words: (np.array([int(w) for w in words]), np.ones(len(words), np.int64)))
    for start in range(0, 600_000, 100_000):
        text = " ".join(map(str, range(start, start + 100_000)))
        ids, counts = cache.look_up(pieces(Texts.of(pa.array([text])), with_space=False))
        assert counts.tolist() == [100_000] and (ids == np.arange(start, start + 100_000)).all()
        assert len(cache.first) <= 400_000
