"""Send hashes from blocks of documents to the tasks that count them, and answers back.

A row per hash would cost several times the hash itself.  These helpers pack the
hashes that one bundle of documents sends to one partition into a single row, so
Spark still partitions and shuffles the work while each row carries thousands of
hashes.  A bundle sends each distinct hash once, so a very common one cannot pile
up in a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hatchery.llm.textblocks import blocks
from hatchery.session import default_partitions

BUNDLE_BYTES = 16 << 20


def bundles(batches: Iterable[pa.RecordBatch], column: str, limit: int = BUNDLE_BYTES) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The task's rows in bundles of about `limit` text bytes, each a list of small blocks, with a number for the bundle."""
    context = TaskContext.get()
    number = (context.partitionId() if context else 0) << 24
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for block in blocks(batch, column):
            held.append(block)
            size += block.nbytes
            if size >= limit:
                yield number, held
                held, size, number = [], 0, number + 1
    if held:
        yield number, held


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition, from 0 to parts - 1, that counts each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def deal(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts the hashes of each partition together, and the offsets of the partitions in it."""
    part = part_of(hashes, parts)
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    return order, np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts))))


def by_part(rows: DataFrame, parts: int) -> DataFrame:
    """Rows in the partition that their column `part` names."""
    return rows.repartitionById(parts, "part")


def hash_parts(docs: DataFrame) -> int:
    """Partitions to count hashes in: the session's shuffle partitions, which follow the size of the data."""
    return default_partitions(docs.sparkSession)


def unpack(column: pa.Array, kind: type) -> list[np.ndarray]:
    """The arrays in a binary column."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]
