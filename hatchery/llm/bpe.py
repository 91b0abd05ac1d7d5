"""Byte-pair encoding and decoding of whole texts.

Each word is held as a contiguous array of its parts with an array of the ranks
of adjacent pairs.  The least rank is found by a scan, its boundary is deleted,
and the ranks on both sides are refreshed, until no pair has a rank.  Words of
like length are worked through side by side.  Very long words use a heap, since
scans would take time in the square of their length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.llm.pieces import PieceCache, pieces
from hatchery.llm.textblocks import SortedHashes, Texts, column_function, mix, ragged

LONG_WORD = 128  # bytes from which on a heap finds the next pair
MERGED_BYTES = 1 << 17  # of words, with their padding, that are worked through at once; each takes about 100 bytes of memory
_NO_RANK = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """An encoder made from the JSON text of a lower-casing byte-level vocabulary with word ends."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + end] for c in byte_characters()], np.int32)
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else tuple(p) for p in model["merges"]]
        keys = mix(np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.uint64))
        order = np.argsort(keys)
        self.pairs, self.rank = SortedHashes(keys[order]), np.append(order, _NO_RANK).astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.tokens = np.empty(max([*ids.values(), *self.special.values()]) + 1, object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token.encode()
        self.cache = PieceCache(self._encode_pieces)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        return self.rank[self.pairs.find(key.ravel())].reshape(key.shape)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and their number for each word.  No word is empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in ((1, 4), (5, 8), (9, 12), (13, 20), (21, 40), (41, LONG_WORD)):
            some = np.flatnonzero((sizes >= low) & (sizes <= high))
            step = MERGED_BYTES // high
            for i in range(0, len(some), step):
                group = some[i : i + step]
                done.append((group, *self._merge([words[k] for k in group.tolist()], sizes[group], high)))
        for k in np.flatnonzero(sizes > LONG_WORD).tolist():
            ids = self._merge_long(words[k])
            done.append((np.array([k]), ids, np.array([len(ids)])))
        if not done:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        which, ids, counts = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(which)
        return ids[ragged((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    def _merge(self, words: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        place, rows = np.arange(width), np.arange(len(words))
        parts = self.inner[raw]
        parts[rows, sizes - 1] = self.last[raw[rows, sizes - 1]]
        parts = np.where(place < sizes[:, None], parts, -1)
        ranks = np.full(parts.shape, _NO_RANK)
        ranks[:, :-1] = np.where(parts[:, 1:] >= 0, self.ranks(parts[:, :-1], parts[:, 1:]), _NO_RANK)
        done = parts.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            left = least == _NO_RANK
            done[rows[left]] = parts[left]
            rows, parts, ranks, at, least = rows[~left], parts[~left], ranks[~left], at[~left], least[~left]
            if not len(rows):
                break
            own, behind = np.arange(len(rows)), place > at[:, None]
            parts[own, at] = self.merged[least]
            parts = np.where(behind, np.pad(parts[:, 1:], ((0, 0), (0, 1)), constant_values=-1), parts)
            ranks = np.where(place >= at[:, None], np.pad(ranks[:, 1:], ((0, 0), (0, 1)), constant_values=_NO_RANK), ranks)
            for here in (at - 1, at):
                fresh = np.flatnonzero((here >= 0) & (here < width - 1))
                a, b = parts[fresh, here[fresh]], parts[fresh, here[fresh] + 1]
                ranks[fresh, here[fresh]] = np.where(b >= 0, self.ranks(a, b), _NO_RANK)
        return done[done >= 0], (done >= 0).sum(axis=1)

    def _merge_long(self, word: bytes) -> np.ndarray:
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        queue = [(r, i, a, b) for i, (r, a, b) in enumerate(zip(self.ranks(parts[:-1], parts[1:]).tolist(), parts[:-1].tolist(), parts[1:].tolist())) if r < _NO_RANK]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(parts) and (r := int(self.ranks(parts[x : x + 1], parts[y : y + 1])[0])) < _NO_RANK:
                    heapq.heappush(queue, (r, int(x), int(parts[x]), int(parts[y])))
        return parts[parts >= 0]

    def _encode_pieces(self, some: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = unicodedata.normalize("NFC", b"\n".join(some).decode())
        text = text.lower() if text.isascii() or "Σ" not in text else "".join(c.lower() for c in text)
        words = [[w] if w.isalpha() else self.pattern.findall(w) for w in text.split("\n")]
        ids, counts = self.encode_words([w.encode() for group in words for w in group])
        total = np.concatenate(([0], np.cumsum(counts)))
        at = np.concatenate(([0], np.cumsum([len(group) for group in words])))
        return ids, np.diff(total[at])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number for each text."""
        marks = np.flatnonzero((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|")))
        if not len(marks):
            return self.cache.look_up(pieces(texts, with_space=False))
        # Special tokens are found before anything else: cut the texts there.
        parts, owner, tokens = [], [], []
        for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
            for k, part in enumerate(self.special_pattern.split(texts.data[a:b].tobytes().decode())):
                parts.append("" if k % 2 else part)
                tokens.append(self.special[part] if k % 2 else -1)
                owner.append(i)
        ids, counts = self.cache.look_up(pieces(Texts.of(pa.array(parts, pa.large_string())), with_space=False))
        known = np.array(tokens)
        ids = np.insert(ids, (np.cumsum(counts) - counts)[known >= 0], known[known >= 0])
        return ids, np.bincount(owner, counts + (known >= 0), minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts, joined by spaces, in UTF-8."""
        return b" ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def send_file(spark: SparkSession, path: str) -> Broadcast:
    """The text of a vocabulary file on the driver, for all tasks; such files have a few MB."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(vocabulary: Broadcast, text: Column | str) -> Column:
    """The token ids of a text; null is taken as empty, and has none."""

    def run(texts: Texts) -> pa.Array:
        ids, counts = _encoder(vocabulary.value).encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids))

    return column_function(run, "array<int>")(text)


def decode_ids(vocabulary: Broadcast, ids: Column | str) -> Column:
    """The text of an array of token ids; null is taken as empty."""

    def run(column: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary.value)
        return pa.array([encoder.decode(np.array(x.as_py() or [], np.int64)) for x in column], pa.binary()).cast(pa.string())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)


def encoding_digest(vocabulary: Broadcast, text: Column | str) -> Column:
    """A struct of n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and decoded_sha256, by encoding and then decoding."""

    def run(texts: Texts) -> pa.Array:
        encoder = _encoder(vocabulary.value)
        ids, counts = encoder.encode(texts)
        each = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1]) if len(texts) else []
        digests = [[hashlib.sha256(x).hexdigest() for x in group] for group in (map(bytes, each), map(encoder.decode, each))]
        return pa.StructArray.from_arrays([pa.array(counts), *(pa.array(d, pa.string()) for d in digests)], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return column_function(run, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(text)


def encoding_report(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row for each row of docs: the number of tokens, and digests of the ids and of the decoded text."""
    vocabulary = send_file(docs.sparkSession, vocabulary_path)
    return docs.select("doc_id", encoding_digest(vocabulary, "text").alias("e")).select("doc_id", "e.*")
