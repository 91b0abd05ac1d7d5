"""How the vocabulary of each source of a language differs from its other sources.

The counts of a language form a matrix with a row for each source and a column for
each term.  Most of it is zero.  Spark deals the columns into blocks; each block
becomes a quadtree that keeps only the quadrants with a count.  Two sources are
compared by walking the tree for both at once: a quadrant that is empty for both is
priced in one step, since all its terms have the same smoothed shares there, and
only single counts are compared one by one.

All shares and values are whole numbers, so no result depends on the order of sums.
The number of sources of a language is taken to be small enough to list its pairs,
since these are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatchery.llm.exchange import bundles
from hatchery.llm.textblocks import Texts, Words, byte_set, mix, ragged
from hatchery.session import materialize

LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))  # after lower-casing A-Z
SCALE_STEPS = (100_000, 10_000)  # shares are parts of their product, 1,000,000,000
COLUMNS_PER_BLOCK = 16_384
WALKED_AT_ONCE = 1 << 20
COUNTED = "lang string, source string, term string, n bigint, docs bigint"
COMPARED = "lang string, source string, part string, item string, value bigint"


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each run of them begins in it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(keys) else np.zeros(0, np.int64)


class _TermCounts:
    """Counts of the terms of each group in one block of texts, or in several."""

    def __init__(self, keys, group, n, docs, texts: Texts):
        self.keys, self.group, self.n, self.docs, self.texts = keys, group, n, docs, texts

    @classmethod
    def of_block(cls, texts: Texts, group: np.ndarray) -> _TermCounts:
        words = Words(texts, LETTERS)
        doc = np.repeat(np.arange(len(texts)), words.counts)
        keys = mix(words.hashes() + group[doc].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order, first = _runs(keys)
        if not len(first):
            return cls(keys, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), Texts(texts.data[:0], np.zeros(1, np.int64)))
        # Equal keys stay in the order of their documents, so each change of document counts one.
        doc = doc[order]
        new_doc = np.concatenate(([True], doc[1:] != doc[:-1]))
        new_doc[first] = True
        at = order[first]
        lengths = words.ends[at] - words.starts[at]
        terms = Texts(texts.data[ragged(words.starts[at], lengths)], np.concatenate(([0], np.cumsum(lengths))))
        return cls(keys[at], group[doc[first]], np.diff(np.append(first, len(keys))), np.add.reduceat(new_doc.astype(np.int64), first), terms)

    @classmethod
    def merged(cls, parts: list[_TermCounts]) -> _TermCounts:
        keys = np.concatenate([p.keys for p in parts])
        order, first = _runs(keys)
        if not len(first):
            return parts[0]
        data = np.concatenate([p.texts.data for p in parts])
        lengths = np.concatenate([np.diff(p.texts.offsets) for p in parts])
        at = order[first]
        starts = np.cumsum(lengths) - lengths
        terms = Texts(data[ragged(starts[at], lengths[at])], np.concatenate(([0], np.cumsum(lengths[at]))))
        n, docs = (np.add.reduceat(np.concatenate([getattr(p, x) for p in parts])[order], first) for x in ("n", "docs"))
        return cls(keys[at], np.concatenate([p.group for p in parts])[at], n, docs, terms)


def _strings(texts: Texts) -> pa.Array:
    buffers = [None, pa.py_buffer(texts.offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(texts.data))]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lang, source and text to the terms of each group in each bundle of texts: uses, and texts with the term."""
    for _, held in bundles(batches, "text"):
        groups: dict[tuple[str, str], int] = {}
        parts = []
        for block in held:
            pairs = zip(block.column("lang").to_pylist(), block.column("source").to_pylist())
            group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs], np.int64)
            parts.append(_TermCounts.of_block(Texts.of(block.column("text")).lower(), group))
        found = _TermCounts.merged(parts)
        names = [pa.array(x, pa.string()).take(pa.array(found.group)) for x in zip(*groups)]
        yield pa.RecordBatch.from_arrays([*names, _strings(found.texts), pa.array(found.n), pa.array(found.docs)], names=["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division so that no product overflows."""
    below = totals + 2 * terms
    whole, rest = np.divmod((counts + 2) * SCALE_STEPS[0], below)
    return 1 + whole * SCALE_STEPS[1] + rest * SCALE_STEPS[1] // below


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q))."""
    return (p - q) * (p - q) // (p + q)


class CountTree:
    """A quadtree of the counts: for each level, the quadrants that hold one.  Level 0 has the counts themselves."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, height: int, width: int):
        self.height, self.width = height, width
        self.top = max(height - 1, width - 1, 1).bit_length()
        keys = rows << 32 | columns
        order = np.argsort(keys)
        self.counts, self.levels = counts[order], [keys[order]]
        for _ in range(self.top):
            below = self.levels[-1]
            self.levels.append(np.unique(below >> 33 << 32 | (below & 0xFFFFFFFF) >> 1))

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Where each quadrant is in its level, or -1 if it is empty."""
        keys, wanted = self.levels[level], rows << 32 | columns
        if not len(keys):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, at, -1)

    def pair_values(self, totals: np.ndarray, terms: int) -> np.ndarray:
        """For rows a < b: the sum over all columns of the distance between their shares."""
        zero = shares(np.zeros_like(totals), totals, terms)
        empty = [np.zeros((((self.height - 1) >> k) + 1,) * 2, np.int64) for k in range(self.top + 1)]
        value = np.zeros((self.height, self.height), np.int64)
        start = np.zeros(1, np.int64)
        waiting = [(self.top, start, start, start)] if self.height and self.width else []
        while waiting:
            level, a, b, c = waiting.pop()
            if len(a) > WALKED_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half], c[:half]), (level, a[half:], b[half:], c[half:])]
                continue
            in_a, in_b = self.find(level, a, c), self.find(level, b, c)
            none = (in_a < 0) & (in_b < 0)
            columns = np.minimum((c[none] + 1) << level, self.width) - (c[none] << level)
            np.add.at(empty[level], (a[none], b[none]), columns)
            a, b, c, in_a, in_b = (x[~none] for x in (a, b, c, in_a, in_b))
            if level == 0:
                p, q = (
                    np.where(i < 0, zero[r], shares(np.append(self.counts, 0)[i], totals[r], terms)) for i, r in ((in_a, a), (in_b, b))
                )
                np.add.at(value, (a, b), distance(p, q))
                continue
            a, b, c = (np.concatenate([2 * x + (child >> bit & 1) for child in range(8)]) for bit, x in enumerate((a, b, c)))
            last = (self.height - 1) >> (level - 1)
            kept = (a <= b) & (b <= last) & (c <= (self.width - 1) >> (level - 1))
            if level == 1:
                kept &= a < b
            waiting.append((level - 1, a[kept], b[kept], c[kept]))
        row = np.arange(self.height)
        both = sum(x[np.ix_(row >> k, row >> k)] for k, x in enumerate(empty))
        return np.triu(value + both * distance(zero[:, None], zero[None, :]), 1)


def _best_terms(row, column, p, q, terms: pa.Array, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` cells of each row whose share is most above that of the language, and their values."""
    more = np.flatnonzero(p > q)
    value, place = distance(p[more], q[more]), np.empty(len(terms), np.int64)
    place[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
    order = np.lexsort((place[column[more]], -value, row[more]))
    ranked = row[more][order]
    first = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]
    return more[first], value[first]


def _compare(top: int):
    """Price one block of columns: a row holds its terms with their counts by source, and all sources with their totals."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, sources, cells, kept = (batch.column(x)[i] for x in ("lang", "sources", "cells", "terms"))
                names, totals = (sources.values.field(x) for x in ("source", "total"))
                totals, height, kept = totals.to_numpy(), len(names), kept.as_py()
                out = []
                if cells.is_valid:
                    terms, counts = cells.values.field("term"), cells.values.field("counts")
                    found = counts.flatten()
                    n = found.field("n").to_numpy()
                    row = pc.index_in(found.field("source"), value_set=names).to_numpy(zero_copy_only=False).astype(np.int64)
                    lengths = pc.list_value_length(counts).to_numpy()
                    first = np.cumsum(lengths) - lengths
                    # Columns that the same sources have lie side by side, which leaves larger quadrants empty.
                    order = np.lexsort((np.maximum.reduceat(row, first), lengths, np.minimum.reduceat(row, first)))
                    place = np.empty(len(order), np.int64)
                    place[order] = np.arange(len(order))
                    column = np.repeat(np.arange(len(lengths)), lengths)
                    values = CountTree(row, place[column], n, height, len(lengths)).pair_values(totals, kept)
                    p = shares(n, totals[row], kept)
                    q = shares(np.add.reduceat(n, first), totals.sum(keepdims=True), kept)[column]
                    best, worth = _best_terms(row, column, p, q, terms, top)
                    out.append((row[best], "term", terms.take(pa.array(column[best])), worth))
                else:
                    values = np.zeros((height, height), np.int64)
                values = values + values.T
                a, b = np.nonzero(~np.eye(height, dtype=bool))
                out.append((a, "pair", names.take(pa.array(b)), values[a, b]))
                for source, part, item, value in out:
                    same = [pa.array([x] * len(value), pa.string()) for x in (lang.as_py(), part)]
                    columns = [same[0], names.take(pa.array(source)), same[1], item, pa.array(value)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "part", "item", "value"])

    return run


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank, for every lang and source that occur together.

    part `pair`: the distance to each other source of the language, summed over its terms.
    part `term`: the `top` terms that the source uses more than the language does.
    A language keeps the terms that at least min_docs of its documents use.  Null in any
    column counts as the empty string; a language without such terms has distances of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    cells = docs.mapInArrow(count_terms, COUNTED).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    columns = cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    columns = materialize(columns.where(F.col("docs") >= min_docs).drop("docs"))
    parts = 1 + columns.count() // COLUMNS_PER_BLOCK

    used = columns.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
    sources = groups.groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))).alias("sources"))
    terms = columns.groupBy("lang").agg(F.count("*").alias("terms"))
    languages = sources.join(terms, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
    # Each block gets its own copy of its language's few sources, so a large language spreads over tasks.
    languages = languages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    block = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("block")
    blocks = columns.groupBy("lang", block).agg(F.collect_list(F.struct("term", "counts")).alias("cells"))
    compared = languages.join(blocks, ["lang", "block"], "left").select("lang", "terms", "sources", "cells").mapInArrow(_compare(top), COMPARED)

    found = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(by_value))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
