"""Sums along a linked list that is spread over a cluster.

Each element names the next one.  A round joins elements that lie in the same
partition into segments, keeps how far each element is into its segment, and passes
on only the segments, which form a shorter list.  The first round partitions by a
place that the caller gives, which should put neighbours together.  Later rounds toss
a coin for each segment: heads move to the partition of the next segment, tails stay
at their own, so a quarter of all links meet whatever the order of the list.  Once the
segments fit one task, it joins them all.  Positions then pass back down the rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatchery.session import default_partitions, materialize

END = -1
SEGMENTS_PER_TASK = 500_000


def _join_neighbours(sums: list[str]):
    """Segments within a partition: each element's head and the sums before it; a head also has its segment's next and totals."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held)
        ids, following = (table.column(c).to_numpy() for c in ("id", "next"))
        weights = [table.column(c).to_numpy() for c in sums]
        order = np.argsort(ids)
        ranked = ids[order]
        at = np.minimum(np.searchsorted(ranked, following), len(ids) - 1)
        here = np.flatnonzero(ranked[at] == following)
        head = np.arange(len(ids))
        head[order[at[here]]] = here
        before = []
        for w in weights:
            x = np.zeros(len(ids), np.int64)
            x[order[at[here]]] = w[here]
            before.append(x)
        while True:
            further = head[head]
            if (further == head).all():
                break
            for x in before:
                x += x[head]
            head = further
        last = np.ones(len(ids), bool)
        last[here] = False
        last = np.flatnonzero(last)
        after, totals = np.full(len(ids), END), [np.zeros(len(ids), np.int64) for _ in sums]
        after[head[last]] = following[last]
        for total, x, w in zip(totals, before, weights):
            total[head[last]] = x[last] + w[last]
        names = ["id", "head", "next", *[f"{c}_before" for c in sums], *sums]
        yield from pa.table([ids, ids[head], after, *before, *totals], names=names).to_batches()

    return run


def sums_before(elements: DataFrame, sums: list[str], per_task: int = SEGMENTS_PER_TASK) -> DataFrame:
    """id, and for each column in `sums` its total over all elements before that one.

    elements: id and next (whole numbers; `END` after the last one), place, and the columns in `sums`.
    """
    spark = elements.sparkSession
    schema = "id bigint, head bigint, next bigint, " + ", ".join([f"{c}_before bigint" for c in sums] + [f"{c} bigint" for c in sums])
    tasks = max(default_partitions(spark), 1 + elements.count() // per_task)
    dealt = elements.repartitionByRange(tasks, "place", "id").select("id", "next", *sums)
    rounds: list[DataFrame] = []
    while True:
        joined = materialize(dealt.mapInArrow(_join_neighbours(sums), schema))
        if tasks == 1:
            break
        rounds.append(joined.select("id", "head", *[f"{c}_before" for c in sums]))
        left = joined.where("id = head").select("id", "next", *sums)
        tasks = 1 + left.count() // per_task
        heads = (F.xxhash64("id", F.lit(len(rounds))) % 2 == 0) & (F.col("next") != END)
        dealt = left.repartition(tasks, F.when(heads, F.col("next")).otherwise(F.col("id")))
    found = joined.select("id", *[F.col(f"{c}_before").alias(c) for c in sums])
    for r in reversed(rounds):
        base = found.select(F.col("id").alias("head"), *[F.col(c).alias(f"{c}_base") for c in sums])
        found = r.join(base, "head").select("id", *[(F.col(f"{c}_before") + F.col(f"{c}_base")).alias(c) for c in sums])
    return found
