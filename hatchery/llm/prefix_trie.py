"""A prefix trie of conversations, to see what a cache of shared beginnings saves.

A node is a sequence of first turns that some conversations share.  Nothing walks the
trie: each node adds an arc into it and an arc out of it to a tour of the whole trie
(an Euler tour), and one distributed ranking of that list gives, for each arc, the sums
over all arcs before it.  What a subtree holds is the difference between the two arcs
of its top, however deep or wide it is.

Turns and nodes are numbered over Spark's range partitions, so neither a very long
conversation nor a beginning that a third of all conversations share lands in one task.
A node is known by 128 bits of hash over its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatchery.llm.list_ranking import END, sums_before
from hatchery.operators.ordering import range_buckets
from hatchery.session import default_partitions, materialize

IDS_PER_ROW = 65_536  # conversation ids joined into one row on their way to a digest
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
KEY = ["k1", "k2"]


def _running(turns: DataFrame, name: str, local: Column, total: Column, combine: Column) -> DataFrame:
    """Add a running aggregate over each conversation's turns.

    It runs within each range partition.  A conversation that began in an earlier one
    adds what it has there: one row for each partition at most, so that table is small.
    """
    spans = turns.groupBy("conv_id", "bucket").agg(total.alias("carried"))
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.withColumn("carried", combine.over(earlier)).where("carried is not null")
    within = Window.partitionBy("bucket", "conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumn(name, local.over(within)).join(F.broadcast(carried), ["conv_id", "bucket"], "left")


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, key, parent's key and code points of the last text, for every first part of every conversation."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    ranged = turns.repartitionByRange(default_partitions(turns.sparkSession), F.col("conv_id"), F.col("turn").asc_nulls_first())
    placed = ranged.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", F.spark_partition_id().alias("bucket"), F.monotonically_increasing_id().alias("at"),
        F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit("second"), "text", "role").alias("h2"), F.length("text").alias("chars"),
    )
    deep = _running(materialize(placed), "depth", F.count("*"), F.count("*"), F.sum("carried"))
    deep = deep.withColumn("depth", F.col("depth") + F.coalesce("carried", F.lit(0))).drop("carried")
    # Each turn is hashed with its place, so the exclusive or of a sequence tells it from every other one.
    deep = deep.withColumn("h1", F.xxhash64("depth", "h1", "h2")).withColumn("h2", F.xxhash64("h2", "depth", "h1"))
    for h, key in zip(("h1", "h2"), KEY):
        deep = _running(deep, key, F.bit_xor(h), F.bit_xor(h), F.bit_xor("carried"))
        deep = deep.withColumn(key, F.col(key).bitwiseXOR(F.coalesce("carried", F.lit(0)))).drop("carried")
    return deep.select("conv_id", "depth", *KEY, *[F.col(k).bitwiseXOR(F.col(h)).alias(f"up_{k}") for k, h in zip(KEY, ("h1", "h2"))], "chars")


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From conversations sorted by key to rows that hold many ids of one key, as text."""
    for batch in batches:
        k1, k2, ids = (batch.column(c).to_numpy() for c in (*KEY, "conv_id"))
        new = np.ones(len(ids), bool)
        new[1:] = (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
        new[::IDS_PER_ROW] = True
        first = np.flatnonzero(new)
        text = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, np.append(first[1:], len(ids)))]
        yield pa.RecordBatch.from_arrays([pa.array(k1[first]), pa.array(k2[first]), pa.array(ids[first]), pa.array(text, pa.string())], names=[*KEY, "first", "ids"])


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of all ids of each key; rows are sorted by key and first id, and pass through one at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*[batch.column(c).to_pylist() for c in (*KEY, "ids")]):
            if (k1, k2) == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if key is not None:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=[*KEY, "ends_sha256"])


def _ends(whole: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node."""
    n = default_partitions(whole.sparkSession)
    ids = whole.repartitionByRange(n, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").select(*KEY, "conv_id")
    rows = ids.mapInArrow(_join_ids, "k1 bigint, k2 bigint, first bigint, ids string")
    return rows.repartition(n, *KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digest_ids, "k1 bigint, k2 bigint, ends_sha256 string")


def _nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct first part, the empty one included, with a number."""
    members = _prefixes(turns)
    members = materialize(members)
    last = members.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("k"))
    whole = conversations.select("conv_id").distinct().join(last, "conv_id", "left")
    whole = materialize(whole.select("conv_id", *[F.coalesce(f"k.{k}", F.lit(0)).alias(k) for k in KEY]))
    no_parent = F.lit(None).cast("bigint")
    root = whole.select("conv_id", F.lit(0).cast("bigint").alias("depth"), *[F.lit(0).cast("bigint").alias(k) for k in KEY],
                        *[no_parent.alias(f"up_{k}") for k in KEY], F.lit(0).alias("chars"))
    rows = members.union(root).unionByName(_ends(whole), allowMissingColumns=True)
    values = [F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.max("ends_sha256").alias("ends_sha256")]
    nodes = rows.groupBy(*KEY).agg(*values, *[F.max(c).alias(c) for c in ("depth", "up_k1", "up_k2", "chars")])
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    return materialize(nodes.select(F.monotonically_increasing_id().alias("node"), "*", saved))


def _families(nodes: DataFrame) -> DataFrame:
    """Every node twice: under its own key as a parent, and under its parent's key among its siblings.

    Adds `after`, the next sibling (for a parent: its first child), and `parent`; null if there is none.
    """
    as_parent = nodes.withColumn("child", F.lit(False))
    as_child = nodes.withColumn("child", F.lit(True)).withColumn("k1", F.col("up_k1")).withColumn("k2", F.col("up_k2"))
    order = [*KEY, "child", "conv_id"]
    both = as_parent.union(as_child).select(*order, "node", "depth", "n_convs", "saved", "ends_sha256")
    rows = range_buckets(both, order)
    here, parent = F.struct(*KEY, "node"), F.when(~F.col("child"), F.struct(*KEY, "node", "conv_id"))
    within = Window.partitionBy("__bucket").orderBy(*order)
    rows = rows.withColumn("after", F.lead(here).over(within)).withColumn("parent", F.last(parent, ignorenulls=True).over(within))
    # What a partition needs of its neighbours is one row for each partition.
    edges = rows.groupBy("__bucket").agg(F.min_by(here, F.struct(*order)).alias("first"), F.max("parent").alias("latest"))
    across = Window.orderBy("__bucket")
    edges = edges.select("__bucket", F.lead("first").over(across).alias("first"),
                         F.last("latest", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"))
    rows = rows.join(F.broadcast(edges), "__bucket")
    after, parent = F.coalesce("after", "first"), F.coalesce("parent", "latest")
    same = [(x["k1"] == F.col("k1")) & (x["k2"] == F.col("k2")) for x in (after, parent)]
    return rows.withColumn("after", F.when(same[0], after["node"])).withColumn("parent", F.when(same[1], parent)).drop("first", "latest")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node, from the empty beginning (depth 0) on.

    conv_id (its smallest member) and depth name a node; parent_conv_id is its parent's
    conv_id, null at the top.  n_convs counts members and n_children children; n_leaves
    counts childless nodes in the subtree, and saved_tokens adds up what its nodes' last
    texts save if each is stored once.  ends_sha256 is a digest of the conversations that
    end there: their ids in ascending order, joined by commas.

    turns: conv_id, turn, role and text.  Turns are ordered by turn, null first, then by
    role and text; null role and text count as empty.  conversations: a conv_id for each
    conversation, also those without turns; by default those in turns.  Without any there
    is no node.
    """
    nodes = _nodes(turns, turns if conversations is None else conversations)
    rows = materialize(_families(nodes))
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    leaf = ~F.col("child") & F.col("after").isNull()
    following = F.when(F.col("after").isNotNull(), F.col("after") * 2).when(~F.col("child"), leave).otherwise(F.coalesce(F.col("parent.node") * 2 + 1, F.lit(END)))
    arcs = rows.select(
        F.when(F.col("child"), leave).otherwise(enter).alias("id"), following.alias("next"), F.col("conv_id").alias("place"),
        leaf.cast("bigint").alias("leaves"), F.when(F.col("child"), 0).otherwise(F.col("saved")).alias("saved"),
    )
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    sums = sums_before(arcs, ["leaves", "saved"]).select(
        F.shiftright("id", 1).alias("node"),
        (F.col("leaves") * sign).alias("n_leaves"), (F.col("saved") * sign).alias("saved_tokens"),
    )
    own = rows.where("child").select("node", "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "ends_sha256")
    children = rows.where("child and parent is not null").select(F.col("parent.node").alias("node"), F.lit(1).alias("n_children"))
    facts = own.unionByName(children, allowMissingColumns=True).unionByName(sums, allowMissingColumns=True)
    single = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256")]
    summed = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    found = facts.groupBy("node").agg(*single, *summed)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
