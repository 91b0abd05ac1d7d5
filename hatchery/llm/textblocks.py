"""Array helpers for operators that work on whole texts inside Spark tasks.

Spark hands a task its rows as Arrow batches.  The helpers here cut a batch into
blocks of bounded size, find words in all texts of a block at once, and hash
words and runs of words with rolling (Rabin-Karp) hashes, all in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20  # text bytes worked on at once; one longer text makes a block of its own
SMALL_BLOCK_BYTES = 1 << 18  # for work that gains nothing from larger blocks: its arrays fit the processor's cache

_BYTE = np.arange(256)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the byte values in the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words are runs of anything but ASCII white space, or runs of letters, digits and non-ASCII.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


class Texts:
    """UTF-8 texts as one byte array; text i is data[offsets[i]:offsets[i + 1]].  Null is empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        if column.null_count:
            column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
        kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
        _, offsets, data = column.buffers()
        if len(column) == 0 or offsets is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(raw[at[0] : at[-1]], at - at[0])

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words:
    """Words of all texts in a block: byte spans, and offsets of each text's words."""

    def __init__(self, texts: Texts, in_word: np.ndarray, cuts: np.ndarray | None = None):
        """in_word: flags by byte value.  cuts: further byte positions at which a word begins anew."""
        inside = in_word[texts.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = texts.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        if cuts is not None:
            edges = np.concatenate((edges, cuts))
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.texts = texts
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.starts, self.ends)


# Two odd multipliers and a value per byte, drawn once; equal words get equal hashes in every task.
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASES = {"bytes": 0x9E3779B97F4A7C15 | 1, "words": 0xC2B2AE3D27D4EB4F | 1}


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 2**64)

    def powers(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(base), powers(inverse)


def _powers(kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(_BASES[kind], max(1 << 16, 1 << int(size).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    power, inverse = _powers("bytes", len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit Rabin-Karp hash of each run hashes[start:end]."""
    power, inverse = _powers("words", len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all windows of so many items that stay within one text, and offsets of each text's windows."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    at = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], counts), at


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions that lie in any of the intervals (their union)."""
    steps = np.zeros(size + 1, np.int64)
    steps += np.bincount(starts, minlength=size + 1)
    steps -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values[offsets[i]:offsets[i + 1]]; 0 where that is empty."""
    if values.dtype == bool:
        values = values.astype(np.int64)
    out = np.zeros(len(offsets) - 1, values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full])
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    at = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - at, lengths)


class SortedHashes:
    """Look-up in a sorted array of distinct 64-bit hashes.

    The leading bits of a hash give the place where its neighbours begin, so a
    look-up reads few entries, whatever the array's size.
    """

    def __init__(self, keys: np.ndarray):
        """keys: sorted and distinct."""
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.size = len(keys)
        bits = max(1, len(keys)).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        below = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first = np.concatenate(([0], np.cumsum(below)[:-1])).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash among the keys, or -1."""
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        found = self.keys[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        return np.where((self.keys[at] == hashes) & (at < self.size), at, -1)


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose texts have about `limit` bytes at most."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def per_block(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies `function` to blocks of bounded size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, column, limit):
                yield function(block)

    return run


def column_function(function: Callable[[Texts], pa.Array], returns: str, limit: int = BLOCK_BYTES) -> Callable[[Column | str], Column]:
    """A column expression that applies `function` to blocks of bounded size of a text column."""

    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        parts = [function(Texts.of(block.column(0))) for block in blocks(batch, "text", limit)]
        return pa.concat_arrays(parts) if parts else function(Texts.of(column))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns)
