"""Quality rules for texts: word measures and compression bands.

Repeated text compresses far better than prose, and random text far worse.
Each text is compressed whole and in fixed chunks; a ratio outside the band for
its length rejects the text.  The chunks catch a repetitive or random stretch
inside an otherwise ordinary long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.textblocks import (
    NON_SPACE,
    SMALL_BLOCK_BYTES,
    Texts,
    Words,
    byte_set,
    column_function,
    covered,
    mix,
    run_hashes,
    span_hashes,
    sums,
    windows,
)

CHUNK_BYTES = 4096


class Band(NamedTuple):
    """Ratios of compressed to plain bytes that are allowed from a length on."""

    from_bytes: int
    least: float
    most: float


# Short texts hardly compress and carry the frame of the format, so their limits are wider.
BANDS = (
    Band(0, 0.0, float("inf")),
    Band(200, 0.25, 1.0),
    Band(1000, 0.18, 0.85),
    Band(CHUNK_BYTES, 0.12, 0.80),
    Band(16 * CHUNK_BYTES, 0.08, 0.78),
)
CHUNK_BAND = Band(CHUNK_BYTES, 0.12, 0.80)

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, ratio double, least_chunk_ratio double, most_chunk_ratio double, kept boolean"
)

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LATER_BYTES = byte_set((0x80, 0xBF))  # of a code point
_LINE = ~byte_set((0x0A, 0x0A))


def compression_ratios(texts: Texts, chunk: int = CHUNK_BYTES, level: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: the ratio of the whole, and the least and the greatest ratio of its chunks (NaN if it is shorter than one).

    The last chunk ends with the text, so it may overlap the one before.
    """
    squeeze = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    view = memoryview(np.ascontiguousarray(texts.data))
    whole, least, most = (np.full(len(texts), np.nan) for _ in range(3))
    for i, (start, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        if end > start:
            whole[i] = len(squeeze(view[start:end])) / (end - start)
        if end - start >= chunk:
            places = [*range(start, end - chunk, chunk), end - chunk]
            parts = [len(squeeze(view[at : at + chunk])) / chunk for at in places]
            least[i], most[i] = min(parts), max(parts)
    return whole, least, most


def in_bands(sizes: np.ndarray, whole: np.ndarray, least: np.ndarray, most: np.ndarray, bands: Sequence[Band], chunk_band: Band) -> np.ndarray:
    table = np.array(sorted(bands))
    own = table[np.searchsorted(table[:, 0], sizes, side="right") - 1]
    outside = (whole < own[:, 1]) | (whole > own[:, 2]) | (least < chunk_band.least) | (most > chunk_band.most)
    return ~outside


def measure(texts: Texts, bands: Sequence[Band] = BANDS, chunk_band: Band = CHUNK_BAND) -> pa.StructArray:
    words = Words(texts, NON_SPACE)
    n_words = words.counts
    code_points = texts.per_text(NON_SPACE[texts.data] & ~_LATER_BYTES[texts.data])

    starts, at = windows(words.offsets, 8)
    again = _repeated(run_hashes(words.hashes(), starts, starts + 8), at, first_too=True)
    repeat_words = sums(covered(len(words), starts[again], starts[again] + 8), words.offsets)

    lines = Words(texts, _LINE)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_hashes = span_hashes(texts.data, lines.starts[with_word], lines.ends[with_word])
    line_at = np.concatenate(([0], np.cumsum(with_word)))[lines.offsets]
    dup_lines = sums(_repeated(line_hashes, line_at, first_too=False), line_at)

    failed = (n_words < 20) | (100 * repeat_words > 30 * n_words)
    whole, least, most = compression_ratios(texts)
    kept = ~failed & in_bands(np.diff(texts.offsets), whole, least, most, bands, chunk_band)
    columns = {
        "n_words": n_words, "word_chars": code_points, "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "base_failed": failed,
        "ratio": whole, "least_chunk_ratio": least, "most_chunk_ratio": most, "kept": kept,
    }
    arrays = [pa.array(x, mask=np.isnan(x)) if x.dtype == float else pa.array(x) for x in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def _repeated(hashes: np.ndarray, offsets: np.ndarray, first_too: bool) -> np.ndarray:
    """Flags of hashes that occur again within one text: all of them, or all but the first."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashes = mix(hashes ^ mix(text.astype(np.uint64)))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


def quality(text: Column | str, bands: Sequence[Band] = BANDS, chunk_band: Band = CHUNK_BAND) -> Column:
    """A struct of measures and the verdict `kept` for each text.

    A null or empty text has no words, fails the base rules and is not kept.
    """
    return column_function(lambda texts: measure(texts, bands, chunk_band), MEASURES, SMALL_BLOCK_BYTES)(text)


def keep_good(docs: DataFrame, text: str = "text", bands: Sequence[Band] = BANDS) -> DataFrame:
    """The rows whose text passes the word rules and the compression bands; all columns stay as they are."""
    return docs.where(quality(F.col(text), bands)["kept"])


def quality_measures(docs: DataFrame) -> DataFrame:
    """doc_id with every measure and verdict; one row for each row of docs."""
    return docs.select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")
