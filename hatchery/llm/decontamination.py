"""Find passages of benchmark items in documents.

An item is cut into windows of consecutive words, and a document holds an item's
passage if it has all words of a window in a row.  This is a set join with a
prefix filter: the words of a window form short shingles, ordered by how rare
they are in the documents.  A document that holds the window must hold its
rarest shingle, so only those are joined; the place of the shingle then bounds
where the window lies, and its words are compared one by one.

The items are worked through in blocks of bounded size, each broadcast to the
tasks that read the documents, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.textblocks import (
    ALPHANUMERIC,
    SMALL_BLOCK_BYTES,
    SortedHashes,
    Texts,
    Words,
    blocks,
    column_function,
    ragged,
    run_hashes,
    windows,
)
from hatchery.session import materialize

WINDOW = 10
SHINGLE = 3
ITEM_BYTES = 16 << 20  # text of the items that are broadcast at once

HITS = "n_words bigint, spans array<struct<start:bigint, end:bigint>>, items array<string>"


class Passages:
    """The windows of one block of items, found by one shingle of each."""

    def __init__(self, ids: list[str | None], texts: Texts, window: int, shingle: int):
        words = Words(texts.lower(), ALPHANUMERIC)
        self.hashes, counts = words.hashes(), words.counts
        full, _ = windows(words.offsets, window)
        short = np.flatnonzero((counts > 0) & (counts < window))
        starts = np.concatenate((full, words.offsets[short]))
        lengths = np.concatenate((np.full(len(full), window), counts[short]))
        item = np.searchsorted(words.offsets, starts, side="right") - 1
        # Equal windows are looked up once and name all their items.
        _, first, same = np.unique(run_hashes(self.hashes, starts, starts + lengths), return_index=True, return_inverse=True)
        self.starts, self.lengths = starts[first], lengths[first]
        order = np.argsort(same, kind="stable")
        self.items = np.split(item[order], np.cumsum(np.bincount(same, minlength=len(first)))[:-1]) if len(first) else []
        self.ids = ids
        self.shingle = shingle
        self.sizes = np.minimum(self.lengths, shingle)  # words of the shingles of each window

    def shingles(self) -> dict[int, np.ndarray]:
        """Sorted distinct shingle hashes, by their number of words."""
        return {int(k): np.unique(self._parts(np.flatnonzero(self.sizes == k))[0]) for k in np.unique(self.sizes)}

    def _parts(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of some windows: the hash, the window and the place of each shingle."""
        many = self.lengths[some] - self.sizes[some] + 1
        at = ragged(self.starts[some], many)
        window = np.repeat(some, many)
        return run_hashes(self.hashes, at, at + self.sizes[window]), window, at - self.starts[window]

    def choose(self, counts: dict[int, np.ndarray]) -> None:
        """Keep the rarest shingle of each window, given the number of each of `shingles()` in the documents."""
        self.index: dict[int, tuple[SortedHashes, np.ndarray, np.ndarray, np.ndarray]] = {}
        for k, known in self.shingles().items():
            hashes, window, place = self._parts(np.flatnonzero(self.sizes == k))
            order = np.lexsort((place, hashes, counts[k][np.searchsorted(known, hashes)], window))
            order = order[np.concatenate(([True], window[order][1:] != window[order][:-1]))]
            order = order[np.argsort(hashes[order], kind="stable")]
            keys, first = np.unique(hashes[order], return_index=True)
            self.index[k] = (SortedHashes(keys), np.append(first, len(order)), window[order], place[order])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of every occurrence of a window."""
        hashes = words.hashes()
        found = []
        for k, (keys, first, window, place) in self.index.items():
            at, _ = windows(words.offsets, k)
            key = keys.find(run_hashes(hashes, at, at + k))
            at, key = at[key >= 0], key[key >= 0]
            many = first[key + 1] - first[key]
            entry = ragged(first[key], many)
            start, which = np.repeat(at, many) - place[entry], window[entry]
            text = np.searchsorted(words.offsets, np.repeat(at, many), side="right") - 1
            inside = (start >= words.offsets[text]) & (start + self.lengths[which] <= words.offsets[text + 1])
            text, start, which = text[inside], start[inside], which[inside]
            for i in range(int(self.lengths[which].max()) if len(which) else 0):
                in_window = i < self.lengths[which]
                equal = ~in_window
                equal[in_window] = hashes[start[in_window] + i] == self.hashes[self.starts[which[in_window]] + i]
                text, start, which = text[equal], start[equal], which[equal]
            found.append((text, start, which))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))


def _hits(passages: Passages, texts: Texts) -> pa.StructArray:
    words = Words(texts.lower(), ALPHANUMERIC)
    text, start, which = passages.find(words)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for i in np.lexsort((start, text)).tolist():
        t = int(text[i])
        begin = int(start[i] - words.offsets[t])
        end = begin + int(passages.lengths[which[i]])
        if spans[t] and begin <= spans[t][-1]["end"]:
            spans[t][-1]["end"] = max(end, spans[t][-1]["end"])
        else:
            spans[t].append({"start": begin, "end": end})
        items[t].update(x for j in passages.items[which[i]].tolist() if (x := passages.ids[j]) is not None)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), pa.array(spans, span), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        names=["n_words", "spans", "items"],
    )


def _count_shingles(docs: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each shingle of the items occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = {k: SortedHashes(v) for k, v in sent.value.items()}
        totals = {k: np.zeros(len(v), np.int64) for k, v in sent.value.items()}
        for batch in batches:
            for block in blocks(batch, batch.schema.names[0], SMALL_BLOCK_BYTES):
                words = Words(Texts.of(block.column(0)).lower(), ALPHANUMERIC)
                hashes = words.hashes()
                for k, index in keys.items():
                    at, _ = windows(words.offsets, k)
                    found = index.find(run_hashes(hashes, at, at + k))
                    totals[k] += np.bincount(found[found >= 0], minlength=len(totals[k]))
        for k, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(total[seen])], names=["size", "shingle", "n"])

    rows = docs.select(text).mapInArrow(count, "size bigint, shingle bigint, n bigint").groupBy("size", "shingle").agg(F.sum("n").alias("n")).toPandas()
    out = {k: np.zeros(len(v), np.int64) for k, v in wanted.items()}
    for k, group in rows.groupby("size"):
        out[int(k)][group["shingle"].to_numpy()] = group["n"].to_numpy()
    return out


def _item_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[tuple[list[str | None], Texts]]:
    """The distinct items with a text, in blocks of about `limit` bytes."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // limit)
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i) if n > 1 else items
        rows = part.toArrow()
        if rows.num_rows:
            yield rows["id"].to_pylist(), Texts.of(rows["text"].cast(pa.large_string()).combine_chunks())


def mark_passages(
    docs: DataFrame, items: DataFrame, into: str = "passages", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """docs with a column `into`: a struct of n_words, the spans of words that lie in a passage, and the ids of the items.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case.  Items of fewer words than a window are one window.  Null texts have no
    words; an item without an id is found but not named; repeated items count
    once.  A column of docs that is already called `into` is replaced.  More than
    `item_bytes` of items take one pass over the documents for each such block.
    """
    marks: list[Column] = []
    blocks_done = 0
    for ids, texts in _item_blocks(items, item_id, item_text, item_bytes):
        passages = Passages(ids, texts, window, SHINGLE)
        if not len(passages.starts):
            continue
        passages.choose(_count_shingles(docs, text, passages.shingles()))
        mark = _marker(docs.sparkSession.sparkContext.broadcast(passages))(text)
        if blocks_done:  # so that a task holds one block of items at a time
            docs = materialize(docs.withColumn(into, _merged(F.col(into), mark)))
        else:
            docs = docs.withColumn(into, mark)
        blocks_done += 1
    if not blocks_done:
        docs = docs.withColumn(into, column_function(lambda t: _nothing(t), HITS)(text))
    return docs


def _marker(sent: Broadcast):
    return column_function(lambda texts: _hits(sent.value, texts), HITS, SMALL_BLOCK_BYTES)


def _nothing(texts: Texts) -> pa.StructArray:
    passages = Passages([], Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)), WINDOW, SHINGLE)
    passages.choose({})
    return _hits(passages, texts)


def _merged(a: Column, b: Column) -> Column:
    """Both sets of hits; spans may overlap."""
    return F.struct(
        a["n_words"].alias("n_words"),
        F.array_union(a["spans"], b["spans"]).alias("spans"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


def n_hit_words(passages: Column) -> Column:
    """How many words of the document lie in a passage."""
    each = F.transform(passages["spans"], lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.size(F.array_distinct(F.flatten(each))).cast("bigint")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs that hold no passage of any item; columns stay as they are."""
    into = "__passages"
    return mark_passages(docs, items, into, text).where(F.size(F.col(into)["items"]) + F.size(F.col(into)["spans"]) == 0).drop(into)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each row of docs: its words, the words in benchmark passages, and a digest of the items' sorted ids."""
    marked = mark_passages(docs.select("doc_id", "text"), items)
    p = F.col("passages")
    n_hit = n_hit_words(p)
    return marked.select(
        "doc_id", p["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(p["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
