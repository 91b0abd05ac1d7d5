"""Remove passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash.  Spark counts the
hashes over all documents and keeps the smallest doc_id of each.  A document
loses the words of each window that also starts in a document with a smaller id;
windows that overlap or touch merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatchery.llm.exchange import bundles, by_part, deal, hash_parts, unpack
from hatchery.llm.textblocks import NON_SPACE, Texts, Words, blocks, covered, run_hashes, sums, windows

WINDOW = 50

_SENT = "part int, bundle bigint, done boolean, ids binary, counts binary, hashes binary"
_NAMES = ["part", "bundle", "done", "ids", "counts", "hashes"]


def _window_hashes(texts: Texts, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words; first word and hash of each window; offsets of each text's windows."""
    words = Words(texts, NON_SPACE)
    starts, at = windows(words.offsets, window)
    return words, starts, run_hashes(words.hashes(), starts, starts + window), at


def _row(part: int, bundle: int, done: bool, ids: np.ndarray, doc: np.ndarray, hashes: np.ndarray) -> dict:
    """hashes, in the order of doc (a place in ids), with the number for each document."""
    counts = np.bincount(doc, minlength=len(ids))
    full = np.flatnonzero(counts)
    return {
        "part": part, "bundle": bundle, "done": done, "ids": ids[full].tobytes(),
        "counts": counts[full].astype(np.uint32).tobytes(), "hashes": hashes.tobytes(),
    }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(_NAMES, kinds)], names=_NAMES)


def _first_uses(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a bundle's windows, in the order of their documents: the first of each hash, and those with an earlier document."""
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])) if len(order) else np.zeros(0, bool)
    first = order[new][np.cumsum(new) - 1]  # for each place in order
    return np.sort(order[new]), np.sort(order[doc[order] > doc[first]])


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id with the hashes of its windows that also start in a document with a smaller id."""
    parts = hash_parts(docs)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, held in bundles(batches, "text"):
            ids = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in held]).astype(np.int64)
            found = [(h, np.diff(at)) for b in held for _, _, h, at in [_window_hashes(Texts.of(b.column(1)), window)]]
            hashes = np.concatenate([h for h, _ in found])
            doc = np.repeat(np.arange(len(ids)), np.concatenate([n for _, n in found]))
            known, place = np.unique(ids, return_inverse=True)
            doc = place[doc]  # now in the order of the ids
            by_id = np.argsort(doc, kind="stable")
            hashes, doc = hashes[by_id], doc[by_id]
            first, late = _first_uses(hashes, doc)
            if len(late):
                yield _batch([_row(number % parts, number, True, known, doc[late], hashes[late])])
            hashes, doc = hashes[first], doc[first]
            order, at = deal(hashes, parts)
            for part in np.flatnonzero(np.diff(at)).tolist():
                some = order[at[part] : at[part + 1]]
                yield _batch([_row(part, number, False, known, doc[some], hashes[some])])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = []
        for batch in batches:
            for i, done in enumerate(batch.column(2).to_pylist()):
                if done:
                    yield batch.slice(i, 1)
                else:
                    row = batch.slice(i, 1)
                    ids, counts, hashes = (unpack(row.column(j), k)[0] for j, k in ((3, np.int64), (4, np.uint32), (5, np.uint64)))
                    sent.append((row.column(1)[0].as_py(), np.repeat(ids, counts), hashes))
        if not sent:
            return
        hashes, doc = np.concatenate([x[2] for x in sent]), np.concatenate([x[1] for x in sent])
        order = np.argsort(hashes)
        new = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
        least = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(order))))
        late = np.zeros(len(order), bool)
        late[order[doc[order] > least]] = True
        at = 0
        for bundle, ids, own in sent:
            mine = late[at : at + len(own)]
            at += len(own)
            if mine.any():
                known, place = np.unique(ids[mine], return_inverse=True)
                yield _batch([_row(0, bundle, True, known, place, own[mine])])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for bundle, ids, counts, hashes in zip(
                batch.column(1).to_pylist(), unpack(batch.column(3), np.int64), unpack(batch.column(4), np.uint32), unpack(batch.column(5), np.uint64)
            ):
                held.setdefault(bundle, []).append((np.repeat(ids, counts), hashes))
        for rows in held.values():
            ids, hashes = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
            order = np.argsort(ids, kind="stable")
            known, first = np.unique(ids[order], return_index=True)
            packed = [x.tobytes() for x in np.split(hashes[order], first[1:])]
            for i in range(0, len(known), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(known[i : i + 1000]), pa.array(packed[i : i + 1000], pa.binary())], names=["doc_id", "hashes"])

    sent = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(send, _SENT)
    late = by_part(sent, parts).mapInArrow(compare, _SENT)
    return late.repartition(parts, "bundle").mapInArrow(gather, "doc_id bigint, hashes binary")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of docs.

    Words are runs of anything but ASCII white space; kept_text joins those left
    by single spaces.  Null texts have no words.  Rows without a doc_id are
    neither compared nor changed; rows that share one are treated alike.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, starts, hashes, at = _window_hashes(Texts.of(block.column(1)), window)
                gone = np.zeros(len(hashes), bool)
                for i, late in enumerate(block.column(2).to_pylist()):
                    for some in late or ():
                        own = slice(at[i], at[i + 1])
                        gone[own] |= np.isin(hashes[own], np.frombuffer(some, np.uint64))
                removed = covered(len(words), starts[gone], starts[gone] + window)
                lost = sums(removed, words.offsets)
                text = words.texts.data.tobytes()
                spans = [text[a:b] for a, b in zip(words.starts[~removed].tolist(), words.ends[~removed].tolist())]
                left = np.concatenate(([0], np.cumsum(words.counts - lost))).tolist()
                kept = pa.array([b" ".join(spans[a:b]) for a, b in zip(left[:-1], left[1:])], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(words.counts), pa.array(lost), kept], names=["doc_id", "n_words", "n_removed", "kept_text"])

    late = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_list("hashes").alias("late"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.join(late, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row for each row of docs: its words, those removed as repeats, and a digest of the text that is left."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
