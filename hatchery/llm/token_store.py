"""Token ids in compressed files that can be searched without unpacking them.

Each block of a file is a wavelet matrix: one plane of bits for each binary digit
of the ids, the highest first, with the ids stably sorted by each digit before
the next plane.  Counts of set bits (rank) and their inverse (select) then give
the id at any place, the number of times an id occurs, and where it occurs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hatchery.llm.bpe import byte_characters, send_file
from hatchery.llm.pieces import PieceCache, pieces
from hatchery.llm.textblocks import Texts, blocks, ragged
from hatchery.session import default_partitions, run_dir

BLOCK_TOKENS = 1 << 20  # a block ends with the document that reaches this many

_HEAD = struct.Struct("<4sBQ")  # mark, planes, ids
_MARK = b"WVM1"


class WaveletMatrix:
    """A sequence of non-negative integers with access, count and occurrences."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        """planes: packed bits, the highest digit first."""
        self.size, self.planes = size, planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        digits = int(values.max()).bit_length() if len(values) else 0
        left = values.astype(np.uint16 if digits <= 16 else np.uint64)
        planes = []
        for digit in range(digits - 1, -1, -1):
            bits = (left >> left.dtype.type(digit)) & left.dtype.type(1) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            left = np.concatenate((left.take(np.flatnonzero(~bits)), left.take(np.flatnonzero(bits))))
        return cls(len(values), planes)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.size, bitorder="little").view(bool)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint64
        out = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            bits = self._bits(level)
            zeros = self.size - int(np.count_nonzero(bits))
            here = np.empty_like(out)
            here[np.flatnonzero(~bits)] = out[:zeros]
            here[np.flatnonzero(bits)] = out[zeros:] | kind(1 << (len(self.planes) - 1 - level))
            out = here
        return out

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Set bits before each place (rank)."""
        if self._ranks is None:
            self._ranks = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in self.planes]
        byte = np.append(self.planes[plane], np.uint8(0))[at >> 3]
        return self._ranks[plane][at >> 3] + np.bitwise_count(byte & ((1 << (at & 7)) - 1).astype(np.uint8))

    def _zeros(self, plane: int) -> int:
        return self.size - int(self._ones(plane, np.array([self.size]))[0])

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, plane in enumerate(self.planes):
            bit = (plane[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            ones = self._ones(level, at)
            at = np.where(bit == 1, self._zeros(level) + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, value: int) -> tuple[int, int]:
        """Where the occurrences of a value stand after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        ends = np.array([0, self.size])
        for level in range(len(self.planes)):
            ones = self._ones(level, ends)
            ends = self._zeros(level) + ones if value >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, value: int) -> int:
        start, end = self._range(value)
        return end - start

    def occurrences(self, value: int) -> np.ndarray:
        """All places that hold a value, in ascending order (select)."""
        at = np.arange(*self._range(value))
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self._zeros(level) if one else at, bool(one))
        return at

    def _select(self, plane: int, nth: np.ndarray, ones: bool) -> np.ndarray:
        self._ones(plane, np.array([0]))
        before = self._ranks[plane]
        before = before if ones else np.arange(len(before)) * 8 - before
        byte = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane][byte, None], axis=1, bitorder="little") == ones
        return byte * 8 + np.argmax(np.cumsum(bits, axis=1) > (nth - before[byte])[:, None], axis=1)

    def to_bytes(self) -> bytes:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        packed = [squeeze(p.tobytes()) for p in self.planes]
        return b"".join((_HEAD.pack(_MARK, len(packed), self.size), struct.pack(f"<{len(packed)}Q", *map(len, packed)), *packed))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        mark, count, size = _HEAD.unpack_from(data)
        if mark != _MARK:
            raise ValueError("not a wavelet matrix")
        lengths = struct.unpack_from(f"<{count}Q", data, _HEAD.size)
        at, planes = _HEAD.size + 8 * count, []
        for length in lengths:
            planes.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(data[at : at + length]), np.uint8))
            at += length
        return cls(size, planes)


# White space beyond ASCII joins with spaces into one token, so texts with it are not cut into pieces.
_WIDE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_WIDE = np.unique([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in _WIDE_SPACES])
_WIDE_LEADS = np.isin(np.arange(256), _WIDE >> 16)


class ByteBpe:
    """Encodes texts with a byte-level vocabulary of the tokenizers library, each distinct piece once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.characters = dict(enumerate(byte_characters()))
        self.cache = PieceCache(self._encode_pieces)

    def _encode_pieces(self, some: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        model, out = self.tokenizer.model, []
        for piece in some:
            text = piece.decode()
            if text.removeprefix(" ").isalpha():  # one word, which the model takes without a further split
                out.append([t.id for t in model.tokenize(piece.decode("latin-1").translate(self.characters))])
            else:
                out.append(self.tokenizer.encode(text, add_special_tokens=False).ids)
        counts = np.fromiter(map(len, out), np.int64, len(out))
        return np.fromiter((i for ids in out for i in ids), np.int32, int(counts.sum())), counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number for each text."""
        ids, counts = self.cache.look_up(pieces(texts, with_space=True))
        whole = self._uncut(texts)
        if not len(whole):
            return ids, counts
        each = np.split(ids, np.cumsum(counts)[:-1])
        for i in whole.tolist():
            text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
            each[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))

    def _uncut(self, texts: Texts) -> np.ndarray:
        """Texts with wide spaces, or with what may be a special token."""
        data = np.append(texts.data, np.zeros(2, np.uint8)).astype(np.int64)
        lead = np.flatnonzero(_WIDE_LEADS[texts.data])
        code = data[lead] << 16 | data[lead + 1] << 8 | data[lead + 2]
        code[data[lead] < 0xE0] &= 0xFFFF00
        at = np.concatenate((lead[np.isin(code, _WIDE)], np.flatnonzero((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|")))))
        return np.unique(np.searchsorted(texts.offsets, at, side="right") - 1)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


_FILE = "shard int, before bigint, doc_ids array<bigint>, counts array<bigint>, n_tokens bigint, matrix binary"


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 0) -> None:
    """Encode every text, end it with `end_id`, and write the ids in ascending order of doc_id.

    A file holds consecutive documents.  Null texts are empty; rows without a
    doc_id come first; rows that share one stay next to each other, in any order.
    """
    vocabulary = send_file(docs.sparkSession, vocabulary_path)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            doc_ids, ids, counts = (x for x in zip(*held))
            values = np.concatenate(ids)
            row = [shard, before, [pa.concat_arrays(doc_ids)], [np.concatenate(counts)], len(values), WaveletMatrix.of(values).to_bytes()]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            arrays = [_one_list(x[0]) if isinstance(x, list) else pa.array([x], k) for x, k in zip(row, kinds)]
            return pa.RecordBatch.from_arrays(arrays, names=["shard", "before", "doc_ids", "counts", "n_tokens", "matrix"])

        for batch in batches:
            for part in blocks(batch, "text"):
                ids, counts = encoder.encode(Texts.of(part.column(1)))
                held.append((part.column(0), np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1))
                if sum(len(x[1]) for x in held) >= BLOCK_TOKENS:
                    yield block()
                    before += sum(len(x[1]) for x in held)
                    held.clear()
        if held:
            yield block()

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    docs = docs.repartitionByRange(default_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    docs.mapInArrow(pack, _FILE).write.parquet(path)


def _one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()) if isinstance(values, np.ndarray) else values)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: doc_id, start (ids of all documents before it) and its ids."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, counts, start, ids in _stored(batches):
            for i in range(0, len(counts), 500):
                some = slice(i, i + 500)
                at = np.concatenate(([0], np.cumsum(counts[some])))
                skipped = int(counts[:i].sum())
                own = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids[skipped : skipped + at[-1]], pa.int32()))
                yield pa.RecordBatch.from_arrays([doc_ids[some], pa.array(start[some]), own], names=["doc_id", "start", "ids"])

    return _with_start(spark, path).mapInArrow(unpack, "doc_id bigint, start bigint, ids array<int>")


def _with_start(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of all files with the number of ids before each.  Only one total per file is summed up in order."""
    files = spark.read.schema(_FILE).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("shard", earlier.alias("earlier"))
    return files.join(totals, "shard").select("doc_ids", "counts", (F.col("before") + F.col("earlier")).alias("start"), "matrix")


def _stored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids, counts = batch.column(0)[i].values, batch.column(1)[i].values.to_numpy()
            start = batch.column(2)[i].as_py() + np.cumsum(counts) - counts
            yield doc_ids, counts, start, WaveletMatrix.from_bytes(batch.column(3)[i].as_py()).values()


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: where its ids start, how many there are, and their checksum."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, counts, start, ids in _stored(batches):
            raw, at = memoryview(ids.astype("<u4")).cast("B"), np.concatenate(([0], 4 * np.cumsum(counts))).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), pa.array(counts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_start(spark, path).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Write the ids of all documents to the shared folder and report what the files hold."""
    path = run_dir(docs.sparkSession, "token-ids")
    write_tokens(docs, path, vocabulary_path)
    return stored_documents(docs.sparkSession, path)
