"""Toxicity scores that disguised spelling does not escape.

Writers hide insults: digits and signs stand for letters, letters repeat, or spaces and
dots part them.  A word with such marks becomes a lattice of the letters that each sign
may stand for, and the likeliest path through it under a character model of the corpus
(the Viterbi algorithm) gives the word back.  The restored text is then scored by a
logistic model of the words and beginnings of words that set labelled toxic texts apart.

The character model counts all texts.  The word weights are fitted to at most
`TEXTS_PER_CLASS` labelled texts of each class.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.textblocks import NON_SPACE, SortedHashes, Texts, Words, blocks, byte_set, mix
from hatchery.session import materialize

TEXTS_PER_CLASS = 8_000
MOST_FEATURES = 1_000
MIN_EVIDENCE = 15.0  # log-likelihood ratio (G squared) of a feature's use in the two classes
BEGINNINGS = range(4, 10)  # in bytes
SHORT_TEXT = 20  # words; a shorter text counts as this long

# Letters that a digit or sign may stand for.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SWAP_COST = 1.0  # of reading a sign as a letter, in nats
LETTER_COST = 5.0  # the most that a letter of a restored word may cost on average, in nats; random letters cost over 10
LONGEST_WORD = 40  # longer strings without a space are keys or addresses, not words

_LETTER = byte_set((0x61, 0x7A), (0x80, 0xFF))
_SIGN = np.zeros(256, bool)
_SIGN[[ord(x) for x in STAND_INS if ord(x) < 128]] = True
_ASCII_LETTER = byte_set((0x61, 0x7A))
_CODE = np.where(_ASCII_LETTER, np.arange(256) - 0x60, 0).astype(np.int64)  # 1 to 26; 0 is any edge of a word
_EDGES = re.compile(r"^[^\w@$!|+(€£]+|[^\w@$|+€£]+$")
_PARTED = re.compile(r"[^.\-_*~](?:[.\-_*~][^.\-_*~]){2,}")
_PART = re.compile(r"[^.\-_*~]+")


class Speller:
    """Restores disguised words by a character model of three letters."""

    def __init__(self, counts: np.ndarray):
        """counts: how often each run of three codes occurs, as a flat array of 27 ** 3."""
        three = counts.reshape(27, 27, 27).astype(float)
        two, one = three.sum(axis=0), three.sum(axis=(0, 1)) + 1
        after_one = (two + 20 * one / one.sum()) / (two.sum(axis=1, keepdims=True) + 20)
        self.cost = -np.log((three + 20 * after_one) / (three.sum(axis=2, keepdims=True) + 20))
        self.restore = lru_cache(1 << 16)(self._restore)

    def __reduce__(self):
        return _speller, (self.cost,)

    def _restore(self, word: str) -> str:
        """The likeliest plain spelling of a lower-case word, or the word itself if none is likely."""
        core = _EDGES.sub("", word)
        if _PARTED.fullmatch(core):
            core = core[::2]
        elif not _PART.fullmatch(core):
            return _PART.sub(lambda part: self.restore(part[0]), word)
        if not 3 < len(core) <= LONGEST_WORD:
            return word
        # Each step is a run of one repeated character; three or more stand for one letter or for two.
        steps, at = [], 0
        while at < len(core):
            end = at + 1
            while end < len(core) and core[end] == core[at]:
                end += 1
            letters = STAND_INS.get(core[at], core[at])
            if any(not "a" <= x <= "z" for x in letters):
                return word
            swap = SWAP_COST * (core[at] in STAND_INS)
            steps.append([(x * n, swap) for x in letters for n in ((end - at,) if end - at < 3 else (1, 2))])
            at = end
        paths = {(0, 0): (0.0, "")}
        for step in steps:
            better: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for letters, extra in step:
                    x, y, total = a, b, cost + extra
                    for letter in letters:
                        code = ord(letter) - 0x60
                        total, x, y = total + self.cost[x, y, code], y, code
                    if (x, y) not in better or total < better[x, y][0]:
                        better[x, y] = (total, text + letters)
            paths = better
        cost, text = min((cost + self.cost[a, b, 0], text) for (a, b), (cost, text) in paths.items())
        return text if cost <= LETTER_COST * (len(text) + 1) else word

    def texts(self, column: pa.Array) -> Texts:
        """The texts in lower case, with disguised words restored."""
        texts = Texts.of(pc.utf8_lower(pc.fill_null(column, "")))
        words = Words(texts, NON_SPACE)
        if not len(words):
            return texts
        starts, ends = _suspects(texts, words)
        if not len(starts):
            return texts
        data, out, done = texts.data.tobytes(), [], 0
        sizes = np.zeros(len(texts), np.int64)
        owner = np.searchsorted(texts.offsets, starts, side="right") - 1
        for i, start, end in zip(owner.tolist(), starts.tolist(), ends.tolist()):
            word = re.sub(r"\s", "", data[start:end].decode())
            plain = self.restore(word).encode()
            out += [data[done:start], plain]
            sizes[i] += len(plain) - (end - start)
            done = end
        out.append(data[done:])
        lengths = np.diff(texts.offsets) + sizes
        return Texts(np.frombuffer(b"".join(out), np.uint8), np.concatenate(([0], np.cumsum(lengths))))


def _speller(cost: np.ndarray) -> Speller:
    found = Speller.__new__(Speller)
    found.cost = cost
    found.restore = lru_cache(1 << 16)(found._restore)
    return found


def _suspects(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of words that may be disguised, and of runs of three or more single letters."""
    data, starts, ends = texts.data, words.starts, words.ends
    letter, sign = _LETTER[data], _SIGN[data]
    near = np.zeros(len(data), bool)  # a sign or a dot before a letter, or a digit after one
    near[:-1] = (sign[:-1] | (data[:-1] == 0x2E) | (data[:-1] == 0x2D) | (data[:-1] == 0x5F) | (data[:-1] == 0x2A)) & letter[1:]
    near[1:] |= sign[1:] & letter[:-1] & (data[1:] != 0x21) & (data[1:] != 0x28)
    near[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    total = np.concatenate(([0], np.cumsum(near)))
    letters = np.concatenate(([0], np.cumsum(letter | sign)))
    length = ends - starts
    alone = (length == 1) & (letters[ends] > letters[starts])
    # Single letters in a row, within one text, make one span.
    text = np.repeat(np.arange(len(texts)), words.counts)
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = ~alone[1:] | ~alone[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first)
    first = first[:-1]
    marked = (total[ends[first]] > total[starts[first]]) & (length[first] <= 2 * LONGEST_WORD) & (size == 1)
    wanted = marked | ((size > 2) & (size <= LONGEST_WORD))
    return starts[first[wanted]], ends[first[wanted] + size[wanted] - 1]


def learn_spelling(texts: DataFrame) -> Speller:
    """The character model of all texts: counts of three letters in a row, a table of fixed size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(27**3, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                code = _CODE[Texts.of(block.column(0)).lower().data]
                code = np.concatenate(([0, 0], code, [0]))
                start = np.where(code[1:-1] == 0, 0, code[:-2])  # nothing before the edge of a word counts
                found += np.bincount(start * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["run", "n"])

    counts = np.zeros(27**3, np.int64)
    for run, n in texts.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n")).collect():
        counts[run] = n
    return Speller(counts)


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words and of their beginnings, with the text that each is in."""
    words = Words(texts, _LETTER)
    text, length = np.repeat(np.arange(len(texts)), words.counts), words.ends - words.starts
    yield mix(words.hashes() + np.uint64(1)), text
    for size in BEGINNINGS:
        long = np.flatnonzero(length >= size)
        part = Words.__new__(Words)
        part.texts, part.starts, part.ends = texts, words.starts[long], words.starts[long] + size
        yield part.hashes(), text[long]


def _word_counts(texts: Texts) -> np.ndarray:
    return np.maximum(Words(texts, _LETTER).counts, SHORT_TEXT)


class ToxicityModel:
    """Weights of features by their share of a text's words."""

    def __init__(self, speller: Speller, features: np.ndarray):
        """features: sorted hashes."""
        self.speller, self.features = speller, SortedHashes(features)
        self.weights, self.bias = np.zeros(len(features)), -20.0

    def shares(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature and percentage of the text's words, for each feature that a text has."""
        found = []
        for hashes, text in _features(texts):
            at = self.features.find(hashes)
            found.append((text[at >= 0] * max(self.features.size, 1) + at[at >= 0]))
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        text, feature = np.divmod(keys, max(self.features.size, 1))
        return text, feature, np.minimum(100 * n / _word_counts(texts)[text], 5.0)

    def fit(self, row: np.ndarray, feature: np.ndarray, share: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> None:
        """Logistic regression by steps of a fixed curvature, which bounds that of the loss."""
        x = np.zeros((len(toxic), len(self.weights)), np.float32)
        x[row, feature] = share
        step = np.linalg.inv((x.T @ x).astype(float) / 4 / len(toxic) + penalty * np.eye(len(self.weights)))
        share_toxic = toxic.mean()
        self.bias = float(np.log(share_toxic / (1 - share_toxic)))
        for _ in range(200):
            off = 1 / (1 + np.exp(-(x @ self.weights + self.bias))) - toxic
            self.weights -= step @ (x.T @ off / len(toxic) + penalty * self.weights)
            self.bias -= 4 * off.mean()

    def score(self, column: pa.Array) -> np.ndarray:
        texts = self.speller.texts(column)
        text, feature, share = self.shares(texts)
        total = np.bincount(text, share * self.weights[feature], minlength=len(texts)) if len(text) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """The log-likelihood ratio of a feature that toxic texts have more often; 0 for others."""
    texts, having = all_toxic + all_clean, toxic + clean
    out = np.zeros(len(toxic))
    for seen, have, size in ((toxic, having, all_toxic), (clean, having, all_clean),
                             (all_toxic - toxic, texts - having, all_toxic), (all_clean - clean, texts - having, all_clean)):
        expected = have * size / texts
        out += 2 * np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)
    return np.where(toxic * all_clean > clean * all_toxic, out, 0)


def learn_toxicity(texts: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """A model from labelled texts.

    texts: doc_id and text; all of them teach spelling.  labels: doc_id and toxic (0 or 1;
    others are left out).  With one class only, every text scores about 0 or 1.
    """
    speller = learn_spelling(texts)
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(min(1.0, per_class / sizes.get(0, 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    # About 2 * per_class rows, whatever the number of labels.
    sample = materialize(texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    sizes = dict(sample.groupBy("toxic").count().collect())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                toxic, used = block.column("toxic").to_numpy(), []
                for hashes, text in _features(speller.texts(block.column("text"))):
                    order = np.lexsort((text, hashes))
                    hashes, text = hashes[order], text[order]
                    new = np.ones(len(text), bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                    used.append((hashes[new], toxic[text[new]]))
                hashes, toxic = (np.concatenate(x) for x in zip(*used))
                keys, at = np.unique(hashes, return_inverse=True)
                both = np.bincount(at, minlength=len(keys)), np.bincount(at, toxic, minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(both[1]), pa.array(both[0] - both[1])], names=["feature", "toxic", "clean"])

    if min(sizes.get(0, 0), sizes.get(1, 0)) == 0:
        model = ToxicityModel(speller, np.zeros(0, np.uint64))
        model.bias = 20.0 if sizes.get(1, 0) else -20.0
        return model
    counted = sample.mapInArrow(count, "feature bigint, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worth = _evidence(batch.column("toxic").to_numpy(), batch.column("clean").to_numpy(), sizes[1], sizes[0])
            good = np.flatnonzero(worth > MIN_EVIDENCE)
            yield pa.RecordBatch.from_arrays([batch.column("feature").take(pa.array(good)), pa.array(worth[good])], names=["feature", "worth"])

    best = counted.where("toxic > 2").mapInArrow(weigh, "feature bigint, worth double").orderBy(F.desc("worth"), "feature").limit(MOST_FEATURES)
    model = ToxicityModel(speller, np.sort(np.array([r["feature"] for r in best.collect()], np.int64).view(np.uint64)))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, feature, share = model.shares(speller.texts(block.column("text")))
                ends = np.searchsorted(text, np.arange(block.num_rows + 1))
                packed = [[x[a:b].tobytes() for a, b in zip(ends, ends[1:])] for x in (feature.astype(np.int32), share.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([block.column("toxic"), *[pa.array(x, pa.binary()) for x in packed]], names=["toxic", "feature", "share"])

    kind = sample.schema["toxic"].dataType.simpleString()
    rows = sample.mapInArrow(measure, f"toxic {kind}, feature binary, share binary").collect()
    feature, share = ([np.frombuffer(r[x], t) for r in rows] for x, t in (("feature", np.int32), ("share", np.float32)))
    row = np.repeat(np.arange(len(rows)), [len(x) for x in feature])
    model.fit(row, np.concatenate(feature), np.concatenate(share), np.array([r["toxic"] for r in rows], float))
    return model


def toxicity(model: Broadcast, text: Column | str) -> Column:
    """How likely each text is to be toxic, from 0 to 1.  Null counts as the empty text."""

    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        return pa.array(np.concatenate([model.value.score(b.column(0)) for b in blocks(batch, "text")] or [np.zeros(0)]))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)


def restored(speller: Broadcast, text: Column | str) -> Column:
    """Each text in lower case, with disguised words in plain spelling."""

    def run(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        out = []
        for block in blocks(batch, "text"):
            found = speller.value.texts(block.column(0))
            data = found.data.tobytes()
            out += [data[a:b].decode() for a, b in zip(found.offsets, found.offsets[1:])]
        return pa.array(out, pa.string())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on); the labels of a quarter of the rows (held_out) are never used."""

    def fold(ids: Column) -> Column:
        return F.pmod(F.crc32(ids.cast("string")), F.lit(4)) == 2

    model = learn_toxicity(docs, labels.where(~fold(F.col("doc_id"))))
    score = toxicity(docs.sparkSession.sparkContext.broadcast(model), "text")
    found = docs.select("doc_id", fold(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
