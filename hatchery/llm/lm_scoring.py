"""Score texts with a maximum-entropy language model.

The model predicts each word from the three before it, by hashed features: each
word before, the last two together, and those further back with a gap.  Its
softmax has three factors.  It predicts a class, then an outcome within the
class; an outcome is one frequent word, or all rarer words with like endings,
which share its probability by their counts.

Counts and feature weights cover every training document.  Rare words have too
many counts to send to each task, so the words go to the partition that counts
them, and come back as a sum for each document.  For the feature weights, tasks
take gradient steps on their own documents, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.exchange import bundles, by_part, deal, hash_parts, unpack
from hatchery.llm.textblocks import NON_SPACE, SortedHashes, Texts, Words, blocks, mix, sums
from hatchery.session import materialize

CLASSES = 32
MEMBERS = 32
ENDINGS = 64  # groups of rarer words
FREQUENT = CLASSES * MEMBERS - ENDINGS
PAIR_FEATURES = 4096
MEMBER_FEATURES = 1 << 15
TOKENS_PER_TASK = 4_000_000  # that one set of weights is fitted to before the sets are averaged
LEAST_TASKS = 4
WEIGHT_BLOCKS = 64  # parts in which the sets are averaged
ROUNDS = 2
STEP = 0.15
LARGEST_LOGIT = 80  # up to which 32-bit floats hold the sum of exponentials

_END = np.uint64(1) << np.uint64(63)  # the word that ends each text


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and of the end of each text; offsets of the texts.  The last bits tell a word's ending."""
    words = Words(texts.lower(), NON_SPACE)
    data, ends = words.texts.data, words.ends
    last = data[ends - 1].astype(np.uint64) if len(ends) else np.zeros(0, np.uint64)
    second = np.where(ends - 2 >= words.starts, data[np.maximum(ends - 2, 0)] if len(ends) else 0, 0).astype(np.uint64)
    ending = mix(last << np.uint64(8) | second) % np.uint64(ENDINGS)
    hashes = words.hashes() & ~np.uint64(ENDINGS - 1) | ending
    return np.insert(hashes, words.offsets[1:], _END), words.offsets + np.arange(len(words.offsets))


class Vocabulary(NamedTuple):
    """What every task knows of the words."""

    frequent: SortedHashes
    counts: np.ndarray  # of the frequent words
    outcomes: np.ndarray  # of the frequent words
    ending_outcomes: np.ndarray
    ending_totals: np.ndarray  # the counts of each ending's words, each raised by one, and one for unseen words
    tokens: int
    types: int
    end_outcome: int

    def outcome(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The outcome of each token, and its place among the frequent words or -1."""
        at = self.frequent.find(hashes)
        rare = self.ending_outcomes[(hashes & np.uint64(ENDINGS - 1)).astype(np.int64)]
        return np.where(at >= 0, np.append(self.outcomes, 0)[at], rare), at


_PACKED = "part int, bundle bigint, kind int, a binary, b binary, c binary"
_COUNTED, _ASKED, _LOCAL, _ANSWER = range(4)


def _packed(part: int, bundle: int, kind: int, *arrays: np.ndarray) -> pa.RecordBatch:
    raw = [x.tobytes() for x in arrays] + [b""] * (3 - len(arrays))
    columns = [pa.array([part], pa.int32()), pa.array([bundle]), pa.array([kind], pa.int32()), *(pa.array([x], pa.binary()) for x in raw)]
    return pa.RecordBatch.from_arrays(columns, names=["part", "bundle", "kind", "a", "b", "c"])


def _added(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with their total counts."""
    if counts is None:
        keys, total = np.unique(hashes, return_counts=True)
        return keys, total.astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    keys, first = np.unique(hashes[order], return_index=True)
    return keys, np.add.reduceat(counts[order], first) if len(keys) else np.zeros(0, np.int64)


def count_words(docs: DataFrame, parts: int) -> DataFrame:
    """One row for each partition: its words' hashes, sorted, and their counts in all docs."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, held in bundles(batches, "text"):
            keys, counts = _added(np.concatenate([_tokens(Texts.of(b.column(0)))[0] for b in held]))
            order, at = deal(keys, parts)
            for part in np.flatnonzero(np.diff(at)).tolist():
                some = order[at[part] : at[part + 1]]
                yield _packed(part, number, _COUNTED, keys[some], counts[some].astype(np.uint32))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, part = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
        for batch in batches:
            part = batch.column(0)[0].as_py() if batch.num_rows else part
            keys, counts = _added(
                np.concatenate([keys, *unpack(batch.column(3), np.uint64)]), np.concatenate([counts, *unpack(batch.column(4), np.uint32)])
            )
        if part is not None:
            yield _packed(part, 0, _COUNTED, keys, counts)

    return by_part(docs.select("text").mapInArrow(send, _PACKED), parts).mapInArrow(add, _PACKED)


def _vocabulary(counted: DataFrame) -> Vocabulary:
    def top(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(unpack(batch.column(0), np.uint64), unpack(batch.column(1), np.int64)):
                some = np.argsort(-counts, kind="stable")[:FREQUENT]
                yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(counts[some])], names=["word", "n"])

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(unpack(batch.column(0), np.uint64), unpack(batch.column(1), np.int64)):
                ending = (keys & np.uint64(ENDINGS - 1)).astype(np.int64)
                n, types = np.bincount(ending, counts, ENDINGS).astype(np.int64), np.bincount(ending, minlength=ENDINGS)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS)), pa.array(n), pa.array(types)], names=["ending", "n", "types"])

    packed = counted.select("a", "b")
    frequent = packed.mapInArrow(top, "word bigint, n bigint").orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    totals = packed.mapInArrow(total, "ending bigint, n bigint, types bigint").groupBy("ending").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).toPandas()
    by_ending = np.zeros((ENDINGS, 2), np.int64)
    by_ending[totals["ending"]] = totals[["n", "types"]]
    tokens, types = (int(x) for x in by_ending.sum(axis=0))
    words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    own = (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    np.subtract.at(by_ending, own, np.stack((n, np.ones_like(n)), axis=1))
    # Outcomes of like frequency share a class.
    rank = np.argsort(-np.concatenate((n, by_ending[:, 0])), kind="stable")
    outcome = np.empty(len(rank), np.int64)
    outcome[rank] = np.arange(len(rank))
    order = np.argsort(words)
    end = np.flatnonzero(words == _END)
    return Vocabulary(
        SortedHashes(words[order]), n[order], outcome[: len(words)][order], outcome[len(words) :], by_ending.sum(axis=1) + 1,
        tokens, types, int(outcome[end[0]]) if len(end) else int(outcome[len(words)]),
    )


class Weights:
    """Feature weights of both softmax levels, with the squared gradients that set the size of each step."""

    def __init__(self) -> None:
        outcomes = CLASSES * MEMBERS
        self.levels = [np.zeros((1 + 3 * outcomes + PAIR_FEATURES, CLASSES), np.float32), np.zeros((MEMBER_FEATURES, MEMBERS), np.float32)]
        self.squares = [np.full((len(w), 1), 1.0, np.float32) for w in self.levels]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (*self.levels, *self.squares)])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Weights:
        out = cls()
        arrays = [*out.levels, *out.squares]
        parts = np.split(values.astype(np.float32), np.cumsum([x.size for x in arrays])[:-1])
        shaped = [part.reshape(x.shape) for part, x in zip(parts, arrays)]
        out.levels, out.squares = shaped[:2], shaped[2:]
        return out

    @staticmethod
    def features(outcomes: np.ndarray, offsets: np.ndarray, end: int) -> list[np.ndarray]:
        """Rows of the class weights for each token: the bias, the three words before, and the last two together."""
        size, before = CLASSES * MEMBERS, []
        for k in (1, 2, 3):
            previous = np.concatenate((np.full(k, end), outcomes[:-k]))[: len(outcomes)]
            for j in range(k):  # words of the text before do not count
                at = offsets[:-1] + j
                previous[at[at < offsets[1:]]] = end
            before.append(previous)
        pair = mix((before[0] * size + before[1]).astype(np.uint64)) % np.uint64(PAIR_FEATURES)
        return [np.zeros(len(outcomes), np.int64), *(1 + i * size + b for i, b in enumerate(before)), 1 + 3 * size + pair.astype(np.int64)]

    @staticmethod
    def member_rows(features: list[np.ndarray], classes: np.ndarray) -> list[np.ndarray]:
        return [(mix((f * CLASSES + classes).astype(np.uint64)) % np.uint64(MEMBER_FEATURES)).astype(np.int64) for f in features]

    def room(self, size: int) -> list[np.ndarray]:
        """Two arrays for each level that hold a value for each of `size` tokens and weight columns.

        They are used again for all tokens of a block: fresh memory costs more than the sums in it.
        """
        return [np.empty((2, size, w.shape[1]), np.float32) for w in self.levels]

    def logits(self, level: int, rows: list[np.ndarray], room: list[np.ndarray]) -> np.ndarray:
        """The sums of each token's weights, in the first array of the level's room."""
        out, more = room[level][:, : len(rows[0])]
        self.levels[level].take(rows[0], axis=0, out=out, mode="clip")
        for r in rows[1:]:
            out += self.levels[level].take(r, axis=0, out=more, mode="clip")
        if max(out.max(), -out.min()) > LARGEST_LOGIT:
            out -= out.max(axis=1, keepdims=True)
        return out

    def log_chosen(self, level: int, rows: list[np.ndarray], target: np.ndarray, room: list[np.ndarray]) -> np.ndarray:
        logits = self.logits(level, rows, room)
        chosen = logits[np.arange(len(target)), target]
        return chosen - np.log(np.einsum("ij->i", np.exp(logits, out=logits)))

    def log_probabilities(self, outcomes: np.ndarray, offsets: np.ndarray, end: int, size: int = 8192) -> np.ndarray:
        """The natural logarithm of each outcome's probability, given the words before it."""
        features, out, room = self.features(outcomes, offsets, end), np.zeros(len(outcomes)), self.room(size)
        for i in range(0, len(outcomes), size):
            some = slice(i, i + size)
            rows, (first, second) = [f[some] for f in features], np.divmod(outcomes[some], MEMBERS)
            out[some] = self.log_chosen(0, rows, first, room) + self.log_chosen(1, self.member_rows(rows, first), second, room)
        return out

    def learn(self, outcomes: np.ndarray, offsets: np.ndarray, end: int, size: int = 8192) -> None:
        """One gradient step for each so many tokens."""
        features, room = self.features(outcomes, offsets, end), self.room(size)
        for i in range(0, len(outcomes), size):
            some = slice(i, i + size)
            rows, (first, second) = [f[some] for f in features], np.divmod(outcomes[some], MEMBERS)
            for level, at, target in ((0, rows, first), (1, self.member_rows(rows, first), second)):
                error = self.logits(level, at, room)
                np.exp(error, out=error)
                error /= np.einsum("ij->i", error)[:, None]
                error[np.arange(len(target)), target] -= 1
                for r in at:
                    order = np.argsort(r.astype(np.uint16), kind="stable")  # numbers of 16 bits sort in linear time
                    ordered = r[order]
                    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                    known = ordered[start]
                    if len(known) == 1:
                        gradient = error.sum(axis=0, keepdims=True)
                    else:  # two columns are added at once, as the parts of a complex number
                        by_row = error.take(order, axis=0, out=room[level][1, : len(order)], mode="clip")
                        gradient = np.add.reduceat(by_row.view(np.complex64), start).view(np.float32)
                    squares = self.squares[level][known] + np.einsum("ij,ij->i", gradient, gradient)[:, None] / gradient.shape[1]
                    self.squares[level][known] = squares
                    gradient *= STEP / np.sqrt(squares)
                    self.levels[level][known] -= gradient


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average of each block of weights, by the tokens that each task has seen."""
    totals: dict[int, tuple[float, np.ndarray]] = {}
    for batch in batches:
        for part, seen, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), unpack(batch.column(2), np.float32)):
            before = totals.get(part, (0.0, 0.0))
            totals[part] = before[0] + seen, before[1] + seen * values.astype(float)
    for part, (seen, total) in totals.items():
        raw = pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([seen]), raw], names=["part", "seen", "weights"])


def fit_weights(docs: DataFrame, words: Vocabulary) -> Weights:
    """Weights from all docs.  The number of tasks follows that of the tokens."""
    docs = docs.select("text").coalesce(max(LEAST_TASKS, words.tokens // TOKENS_PER_TASK))
    columns, weights = "part int, seen double, weights binary", Weights()
    for _ in range(ROUNDS):
        sent = docs.sparkSession.sparkContext.broadcast((words, weights.flat()))

        def learn(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, start = sent.value
            own, seen = Weights.from_flat(start), 0  # a copy, since later tasks get the same broadcast
            for batch in batches:
                for block in blocks(batch, "text"):
                    hashes, offsets = _tokens(Texts.of(block.column(0)))
                    own.learn(known.outcome(hashes)[0], offsets, known.end_outcome)
                    seen += len(hashes)
            if seen:
                raw = pa.array([x.tobytes() for x in np.array_split(own.flat(), WEIGHT_BLOCKS)], pa.binary())
                part = pa.array(np.arange(WEIGHT_BLOCKS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part, pa.array(np.full(WEIGHT_BLOCKS, float(seen))), raw], names=["part", "seen", "weights"])

        averages = by_part(docs.mapInArrow(learn, columns), WEIGHT_BLOCKS).mapInArrow(_average, columns).toArrow()  # one set of weights
        if not averages.num_rows:
            break
        averages = averages.sort_by("part")
        weights = Weights.from_flat(np.concatenate(unpack(averages["weights"].combine_chunks(), np.float32)))
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, in_training, n_tokens, n_known, train_tokens, base_score and score of every row of docs.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, and
    one end for each text; a null text is its end only.  `training` tells the rows
    to learn from.  base_score is the text's log10 probability by single words
    with add-one smoothing, score that by the model; n_known counts the tokens
    that occur in training.  docs should come from files or a checkpoint, since
    answers are matched to the documents by their place in them.
    """
    parts = hash_parts(docs)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("in_training"), "text")
    learned = docs.where("in_training")
    counted = materialize(count_words(learned, parts))
    words = _vocabulary(counted)
    sent = docs.sparkSession.sparkContext.broadcast((words, fit_weights(learned, words)))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = sent.value
        log_counts, log_totals = np.append(np.log10(known.counts + 1), 0), np.log10(known.ending_totals)
        for number, held in bundles(batches, "text"):
            rare, rare_doc, local, ids, before = [], [], [], [], 0
            for block in held:
                hashes, offsets = _tokens(Texts.of(block.column(2)))
                outcomes, at = known.outcome(hashes)
                unknown = np.flatnonzero(at < 0)
                model = weights.log_probabilities(outcomes, offsets, known.end_outcome) / np.log(10)
                model[unknown] -= log_totals[(hashes[unknown] & np.uint64(ENDINGS - 1)).astype(np.int64)]
                local.append(np.stack([np.diff(offsets).astype(float), sums(at >= 0, offsets).astype(float), sums(np.where(at >= 0, log_counts[at], 0), offsets), sums(model, offsets)]))
                rare.append(hashes[unknown])
                rare_doc.append(before + np.repeat(np.arange(block.num_rows), np.diff(offsets))[unknown])
                ids.append((block.column(0).is_valid().to_numpy(zero_copy_only=False), block.column(0).fill_null(0).to_numpy(), block.column(1).to_numpy(zero_copy_only=False)))
                before += block.num_rows
            flags = np.concatenate([valid + 2 * trained for valid, _, trained in ids]).astype(np.uint8)
            yield _packed(number % parts, number, _LOCAL, np.concatenate([i for _, i, _ in ids]), flags, np.concatenate(local, axis=1))
            hashes, doc = np.concatenate(rare), np.concatenate(rare_doc)
            order, at = deal(hashes, parts)
            for part in np.flatnonzero(np.diff(at)).tolist():
                some = order[at[part] : at[part + 1]]
                yield _packed(part, number, _ASKED, hashes[some], np.bincount(doc[some], minlength=before).astype(np.uint32))

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, keys, counts = [], SortedHashes(np.zeros(0, np.uint64)), np.zeros(0)
        for batch in batches:
            for i, kind in enumerate(batch.column(2).to_pylist()):
                row = batch.slice(i, 1)
                if kind == _LOCAL:
                    yield row
                elif kind == _COUNTED:
                    keys, counts = SortedHashes(unpack(row.column(3), np.uint64)[0]), unpack(row.column(4), np.int64)[0]
                else:
                    asked.append((row.column(1)[0].as_py(), unpack(row.column(3), np.uint64)[0], unpack(row.column(4), np.uint32)[0]))
        logs = np.append(np.log10(counts + 1), 0)
        for bundle, hashes, sizes in asked:
            at, offsets = keys.find(hashes), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            yield _packed(0, bundle, _ANSWER, sums(at >= 0, offsets).astype(np.uint32), sums(logs[at], offsets))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local: dict[int, tuple[np.ndarray, ...]] = {}
        answers: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, (bundle, kind) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                row = batch.slice(i, 1)
                if kind == _LOCAL:
                    local[bundle] = tuple(unpack(row.column(j), k)[0] for j, k in ((3, np.int64), (4, np.uint8), (5, np.float64)))
                else:
                    answers[bundle] = answers.get(bundle, 0) + np.stack((unpack(row.column(3), np.uint32)[0].astype(float), unpack(row.column(4), np.float64)[0]))
        for bundle, (ids, flags, values) in local.items():
            size, n_known, base, model = values.reshape(4, -1)
            more = answers.get(bundle, np.zeros((2, len(ids))))
            base = base + more[1]
            columns = [
                pa.array(ids, mask=flags & 1 == 0), pa.array(flags & 2 > 0), pa.array(size.astype(np.int64)), pa.array((n_known + more[0]).astype(np.int64)),
                pa.array(np.full(len(ids), total)), pa.array(base - size * np.log10(total + types + 1)), pa.array(model + more[1]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "in_training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    total, types = words.tokens, words.types
    answers = by_part(docs.mapInArrow(ask, _PACKED).union(counted), parts).mapInArrow(answer, _PACKED)
    return answers.repartition(parts, "bundle").mapInArrow(
        gather, "doc_id bigint, in_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of every row of docs, by a model that never sees a seventh of them (held_out)."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score_texts(docs, F.coalesce(~held_out, F.lit(True)))
    return scores.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
