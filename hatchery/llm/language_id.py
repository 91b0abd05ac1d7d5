"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of four characters, learned
from a bounded sample of labelled texts.  The probabilities of all languages for
one n-gram stand side by side behind one sorted array of hashes, so a text takes
one look-up per character for nearly all of its length.  The language with the
lowest cross-entropy per character wins.  Texts kept out of the counts calibrate
how sure a decision is, and the cross-entropy beyond which a text is rejected as
being in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.textblocks import SortedHashes, Texts, blocks, byte_set, column_function, mix, sums

ORDER = 4
SPACE = 32
TEXTS_PER_LANGUAGE = 1500  # bound on the labelled texts of each language that are learned from
UNDETERMINED = "und"

_LATER_BYTES = byte_set((0x80, 0xBF))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letters map to themselves, everything else to a space.  Characters beyond 16 bits share one code."""
    table = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(0x10000)]
    return np.array([*table, 0xFFFF], np.uint64)


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letters, with one space between words and ORDER - 1 before each text; offsets of the texts."""
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = _letters()[np.minimum(points, 0x10000)]
    far = np.flatnonzero(points >= 0x10000)
    distinct, place = np.unique(points[far], return_inverse=True)
    other = np.array([not chr(c).isalpha() for c in distinct.tolist()], bool)
    codes[far[other[place]]] = SPACE
    offsets = np.concatenate(([0], np.cumsum(~_LATER_BYTES[texts.data])))[texts.offsets]
    keep = codes != SPACE
    keep[:-1] |= codes[1:] != SPACE
    keep[offsets[1:][np.diff(offsets) > 0] - 1] = codes[offsets[1:][np.diff(offsets) > 0] - 1] != SPACE
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    codes = np.insert(codes[keep], np.repeat(offsets[:-1], ORDER - 1), SPACE)
    return codes, offsets + (ORDER - 1) * np.arange(len(offsets))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, 16 bits a character, and offsets of the texts' n-grams."""
    codes, offsets = _characters(texts)
    if len(codes) < ORDER:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    grams = codes[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        grams |= codes[ORDER - 1 - k : len(codes) - k] << np.uint64(16 * k)
    inside = np.ones(len(grams), bool)
    starts = offsets[1:-1]
    for k in range(ORDER - 1):  # those that end within the spaces before a later text
        at = starts - (ORDER - 1) + k
        inside[at[at < len(grams)]] = False
    return grams[inside], offsets - (ORDER - 1) * np.arange(len(offsets))


class LanguageModels:
    """Kneser-Ney models of all languages, and their calibration."""

    def __init__(self, counts: pd.DataFrame):
        """counts: lang, gram (of ORDER characters) and n."""
        self.languages = sorted(counts["lang"].unique())
        of = counts["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy()
        grams, n = counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy().astype(float)
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by order: n-grams, and counts by language
        for k in range(ORDER, 0, -1):
            keys, place = np.unique(grams, return_inverse=True)
            table = np.zeros((len(keys), len(self.languages)))
            np.add.at(table, (place, of), n)
            known[k] = keys, table
            # The shorter n-grams count in how many ways they are continued to the left.
            row, of = np.nonzero(table)
            grams, n = keys[row] & np.uint64((1 << 16 * (k - 1)) - 1), np.ones(len(row))
        hashes, values = [], []
        shorter = np.full((1, len(self.languages)), 1 / (len(known[1][0]) + 1))
        below = np.zeros(1, np.uint64)
        self.unseen = np.log(shorter[0])
        for k in range(1, ORDER + 1):
            keys, table = known[k]
            context, place = np.unique(keys >> np.uint64(16), return_inverse=True)
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            total, kinds = np.zeros((2, len(context), len(self.languages)))
            np.add.at(total, place, table)
            np.add.at(kinds, place, (table > 0).astype(float))
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)  # for shorter contexts
            suffix = keys & np.uint64((1 << 16 * (k - 1)) - 1)
            lower = shorter[np.searchsorted(below, suffix)]
            share = np.maximum(table - discount, 0) / np.maximum(total[place], 1) + left[place] * lower
            hashes += [mix(keys), mix(~context ^ np.uint64(k))]
            values += [np.log(share), np.log(left)]
            shorter, below = share, keys
        every = np.concatenate(hashes)
        order = np.argsort(every)
        self.index, self.values = SortedHashes(every[order]), np.concatenate(values)[order].astype(np.float32)
        self.sharpness, self.limits = 1.0, np.full(len(self.languages), np.inf)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram, by language."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for k in range(ORDER, 0, -1):
            own = grams[left] & np.uint64((1 << 16 * k) - 1)
            at = self.index.find(mix(own))
            out[left[at >= 0]] += self.values[at[at >= 0]]
            left, own = left[at < 0], own[at < 0]
            at = self.index.find(mix(~(own >> np.uint64(16)) ^ np.uint64(k)))
            out[left[at >= 0]] += self.values[at[at >= 0]]
        out[left] += self.unseen.astype(np.float32)
        return out

    def cross_entropies(self, texts: Texts) -> np.ndarray:
        """Nats per character, by text and language; NaN for texts without a letter."""
        grams, offsets = _grams(texts)
        out = np.full((len(texts), len(self.languages)), np.nan)
        lettered = sums((grams & np.uint64(0xFFFF)) != SPACE, offsets) > 0
        if lettered.any():
            each = self.log_probabilities(grams)
            totals = np.stack([sums(each[:, i].astype(float), offsets) for i in range(each.shape[1])], axis=1)
            out[lettered] = -totals[lettered] / np.diff(offsets)[lettered, None]
        return out

    def shares(self, entropies: np.ndarray, sharpness: float) -> np.ndarray:
        weights = np.exp(-(entropies - entropies.min(axis=1, keepdims=True)) * sharpness)
        return weights / weights.sum(axis=1, keepdims=True)

    def calibrate(self, entropies: np.ndarray, languages: np.ndarray) -> None:
        """Fit the sharpness of the shares, and each language's limit, to texts that were not counted."""
        known = np.flatnonzero(~np.isnan(entropies[:, 0]) & np.isin(languages, self.languages))
        if not len(known):
            return
        entropies, right = entropies[known], np.searchsorted(self.languages, languages[known])
        loss = {s: -np.log(self.shares(entropies, s)[np.arange(len(right)), right] + 1e-9).mean() for s in 2.0 ** np.arange(9)}
        self.sharpness = min(loss, key=loss.get)
        for i in range(len(self.languages)):
            own = entropies[right == i, i]
            if len(own):
                self.limits[i] = own.mean() + 5 * own.std() + 0.5

    def decide(self, texts: Texts) -> pa.StructArray:
        entropies = self.cross_entropies(texts)
        known = ~np.isnan(entropies[:, 0])
        entropies[~known] = 0
        best = entropies.argmin(axis=1)
        score = np.where(known, self.shares(entropies, self.sharpness).max(axis=1), 0.0)
        lowest = entropies[np.arange(len(best)), best]
        names = np.where(known, np.array(self.languages, object)[best], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(lowest, mask=~known), pa.array(known & (lowest <= self.limits[best]))],
            names=["lang", "score", "cross_entropy", "accepted"],
        )


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About so many texts of each language at most, chosen by a hash of the text."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    return labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models from rows of text and lang; None without any.  One text in eight is kept for the calibration."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sample = _sample(labelled, per_language)
    kept = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(8)) == 0

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                grams, offsets = _grams(Texts.of(block.column(0)))
                lang = np.repeat(block.column(1).to_numpy(zero_copy_only=False), np.diff(offsets))
                for x in np.unique(lang):
                    keys, n = np.unique(grams[lang == x], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([x] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counted = sample.where(~kept).mapInArrow(count, "lang string, gram bigint, n bigint")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    models = LanguageModels(counts)
    held = sample.where(kept).toPandas()
    if len(held):
        texts = pa.RecordBatch.from_arrays([pa.array(held["text"], pa.string())], names=["text"])
        models.calibrate(np.concatenate([models.cross_entropies(Texts.of(b.column(0))) for b in blocks(texts, "text")]), held["lang"].to_numpy())
    return models


def identify(models: Broadcast, text: Column | str) -> Column:
    """A struct of lang, score (0 to 1), cross_entropy and accepted.

    lang is `und`, with score 0 and not accepted, if the text is null or has no
    letter, or if there was nothing to learn from.
    """

    def run(texts: Texts) -> pa.Array:
        if models.value is not None:
            return models.value.decide(texts)
        n = len(texts)
        return pa.StructArray.from_arrays(
            [pa.array([UNDETERMINED] * n, pa.string()), pa.array(np.zeros(n)), pa.nulls(n, pa.float64()), pa.array(np.zeros(n, bool))],
            names=["lang", "score", "cross_entropy", "accepted"],
        )

    return column_function(run, "lang string, score double, cross_entropy double, accepted boolean")(text)


def language_report(docs: DataFrame) -> DataFrame:
    """The predicted language of each row of docs, by models that never see a quarter of the rows (held_out)."""
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out")
    models = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(F.coalesce(~held_out, F.lit(True)))))
    found = docs.select("doc_id", held_out, identify(models, "text").alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score"), F.col("l.cross_entropy"), F.col("l.accepted"))
