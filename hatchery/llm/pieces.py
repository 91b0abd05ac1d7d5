"""Cut texts where no token can reach across, and encode each distinct piece once.

Byte-pair encoders first split a text into words, numbers and punctuation.  A
text can be cut before white space, and between a letter and a punctuation mark
other than an apostrophe, without changing any token.  Most pieces recur, so a
task keeps the ids of those it has met.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from hatchery.llm.textblocks import NON_SPACE, SortedHashes, Texts, Words, byte_set, ragged

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[~NON_SPACE] = _SPACE
_KIND[byte_set((0x41, 0x5A), (0x61, 0x7A))] = _LETTER
_KIND[byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))] = _MARK
_LATIN_LEAD = 0xC3  # of the accented Latin letters, and of the two signs below
_TIMES, _DIVIDED = 0x97, 0xB7


def _kinds(data: np.ndarray) -> np.ndarray:
    kinds = _KIND[data]
    lead = np.flatnonzero(data[:-1] == _LATIN_LEAD)
    lead = lead[(data[lead + 1] != _TIMES) & (data[lead + 1] != _DIVIDED)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    return kinds


def pieces(texts: Texts, with_space: bool) -> Words:
    """The pieces of each text.  with_space: white space belongs to the piece after it; else it is left out."""
    if not len(texts.data):
        return Words(texts, NON_SPACE)
    kinds = _kinds(texts.data)
    before, here = kinds[:-1], kinds[1:]
    cut = ((before == _LETTER) & (here == _MARK)) | ((before == _MARK) & (here == _LETTER))
    if with_space:
        cut |= (here == _SPACE) & (before != _SPACE)
    return Words(texts, np.ones(256, bool) if with_space else NON_SPACE, np.flatnonzero(cut) + 1)


class PieceCache:
    """Ids of the pieces met so far.  Beyond `limit` pieces it starts anew with those in hand."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 300_000):
        """encode: gives the ids of all pieces in a row, and their number for each piece."""
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.ids, self.first, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)
        # Most pieces are in one large index; new ones gather in a small one, which is cheap to extend.
        self.old = self.new = SortedHashes(np.zeros(0, np.uint64))
        self.old_entry = self.new_entry = np.zeros(0, np.int64)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and their number for each text."""
        hashes = words.hashes()
        entry = self._entries(hashes)
        if (entry < 0).any():
            if len(self.first) > self.limit:
                self._clear()
                entry[:] = -1
            self._learn(words, hashes, np.flatnonzero(entry < 0))
            entry = self._entries(hashes)
        counts = self.counts[entry]
        total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return self.ids[ragged(self.first[entry], counts)], np.diff(total[words.offsets])

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        out = self.old.find(hashes).astype(np.int64)
        known = out >= 0
        out[known] = self.old_entry[out[known]]
        rest = np.flatnonzero(~known)
        at = self.new.find(hashes[rest])
        out[rest[at >= 0]] = self.new_entry[at[at >= 0]]
        return out

    def _learn(self, words: Words, hashes: np.ndarray, unknown: np.ndarray) -> None:
        keys, first = np.unique(hashes[unknown], return_index=True)
        at, data = unknown[first], words.texts.data.tobytes()
        ids, counts = self.encode([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        entry = np.arange(len(keys)) + len(self.first)
        self.first = np.concatenate((self.first, np.cumsum(counts) - counts + len(self.ids)))
        self.ids = np.concatenate((self.ids, ids)).astype(np.int32)
        self.counts = np.concatenate((self.counts, counts)).astype(np.int32)
        self.new, self.new_entry = _joined(self.new, self.new_entry, keys, entry)
        if self.new.size > 50_000 + self.old.size // 4:
            self.old, self.old_entry = _joined(self.old, self.old_entry, self.new.keys[:-1], self.new_entry)
            self.new, self.new_entry = SortedHashes(np.zeros(0, np.uint64)), np.zeros(0, np.int64)


def _joined(index: SortedHashes, entry: np.ndarray, keys: np.ndarray, more: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
    keys, entry = np.concatenate((index.keys[:-1], keys)), np.concatenate((entry, more))
    order = np.argsort(keys, kind="stable")
    return SortedHashes(keys[order]), entry[order]
