"""Group near-duplicate documents.

Two documents are linked if their sets of word shingles are alike enough, and all
documents that links connect form a group.  Candidates come from an LSH forest:
each document has several MinHash signatures, and each of them sorts all
documents.  Neighbours in an order share a long prefix of it.  A document meets
all others with its first two values where these are few, and only those with a
longer prefix in common where the region is dense.

Documents with equal sets are one class from the start.  Candidates are then
confirmed on their full sets.  A document first tries its likeliest partner;
two later passes look only at classes that this did not join, at more partners
and then at all that are left.

These passes see a dense region in stretches, which part some pairs.  So each class
of such a region is then compared with the region's best linked class, the likely
original of its copies.  What is still apart after that meets by its rarest shingles,
which finds every link that is left without comparing all with all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.llm.components import LINKS_PER_TASK, connected_components
from hatchery.llm.textblocks import NON_SPACE, SMALL_BLOCK_BYTES, Texts, Words, blocks, mix, run_hashes, sums
from hatchery.session import default_partitions, materialize

SHINGLE = 5
SIMILARITY = 0.8
TREES = 12
DEPTH = 8  # values of each tree's signature
REGION = 2  # leading values that documents must share to be compared
BINS = 256  # of the sketch that estimates how alike two sets are
NEIGHBOURS = 512  # documents of one stretch of an order that are compared with each other
DENSE = 64  # classes from which on a region may lie in several stretches or partitions
CLASSES_PER_TASK = 10_000  # of dense regions
RARITY_BINS = 1 << 21  # of shingles, in the table of their counts that every task gets
SENT_ROWS = 200_000  # the most rows of a few numbers each that a join sends to every task

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the offsets of the texts.  A text of fewer words is one shingle."""
    words = Words(texts.lower(), NON_SPACE)
    counts = words.counts
    many = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), many)
    start = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many) + words.offsets[text]
    hashes = run_hashes(words.hashes(), start, np.minimum(start + length, words.offsets[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
    return hashes[new], np.concatenate(([0], np.cumsum(np.bincount(text[new], minlength=len(texts)))))


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The MinHash values of each text, by rows; 0 for an empty set."""
    out = np.zeros((len(offsets) - 1, len(_FACTORS)), np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for i, factor in enumerate(_FACTORS):
            out[full, i] = np.minimum.reduceat(hashes * factor >> np.uint64(32), offsets[full])
    return out


def _sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One byte for each bin of each set: from the bin's least hash, or 0 if it is empty.  The hashes of a set are sorted."""
    out = np.zeros((len(offsets) - 1, BINS), np.uint8)
    text, place = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), (hashes >> np.uint64(56)).astype(np.int64)
    first = np.concatenate(([True], (text[1:] != text[:-1]) | (place[1:] != place[:-1])))[: len(hashes)]
    out[text[first], place[first]] = 1 + mix(hashes[first]) % np.uint64(255)
    return out


def _alike(sketch: np.ndarray, similarity: float) -> np.ndarray:
    """The estimated share of common shingles between all rows of a stretch; 0 if it is surely below `similarity`."""
    out = np.empty((len(sketch), len(sketch)))
    filled = np.empty_like(out)
    for i, own in enumerate(sketch):
        filled[i] = np.count_nonzero(sketch | own, axis=1)
        out[i] = np.count_nonzero((sketch == own) & (own > 0), axis=1) / filled[i]
    # The filled bins are a sample of the shingles, nearly all of them if there are few.
    shingles = -BINS * np.log(np.maximum(1 - filled / BINS, 1e-9))
    deviation = np.sqrt(similarity * (1 - similarity) * np.maximum(1 / filled - 1 / shingles, 0))
    out[out < similarity - 4 * deviation - 0.01] = 0
    return out


def _sign(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, node (which equal sets share), the signature, and the sketch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", SMALL_BLOCK_BYTES):
                hashes, offsets = _shingle_sets(Texts.of(block.column(1)), shingle)
                values, sizes = _signatures(hashes, offsets), np.diff(offsets)
                node = mix(sums(mix(hashes), offsets) ^ sizes.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(0), pa.array(sizes), pa.array(node, mask=sizes == 0),
                        pa.array([v.tobytes() for v in values.astype(">u4")], pa.binary()),
                        pa.array([v.tobytes() for v in _sketches(hashes, offsets)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "node", "signature", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint, signature binary, sketch binary"
    )


def _likely_pairs(classes: DataFrame, similarity: float, partners: int) -> DataFrame:
    """Pairs (a, b) of classes that look alike, are in different groups and have not been tried."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or rows.num_rows < 2:
            return
        region = np.frombuffer(b"".join(x[: 1 + 4 * REGION] for x in rows["place"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        node, group, tried = rows["node"].to_numpy(), rows["group"].to_numpy(), rows["tried"].to_pylist()
        starts = np.flatnonzero(np.concatenate(([True], (region[1:] != region[:-1]).any(axis=1), [True])))
        a, b = [], []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            for at in range(start, max(end - NEIGHBOURS // 2, start + 1), NEIGHBOURS // 2):
                some = np.arange(at, min(at + NEIGHBOURS, end))
                if len(some) < 2 or (group[some] == group[some[0]]).all():
                    continue
                some = some[np.argsort(node[some])]
                alike = _alike(sketch[some], similarity)
                central = alike.mean(axis=0)
                alike[group[some][:, None] == group[some]] = 0
                for i, k in enumerate(some.tolist()):
                    if tried[k]:
                        alike[i, np.isin(node[some], tried[k])] = 0
                # Copies of one text are most alike to that text, so all turn to it first.
                alike[alike > 0] += np.broadcast_to(central, alike.shape)[alike > 0]
                best = np.argsort(-alike, axis=1, kind="stable")[:, :partners]
                i, j = np.nonzero(np.take_along_axis(alike, best, axis=1))
                a.append(node[some[i]])
                b.append(node[some[best[i, j]]])
        if a:
            pairs = np.unique(np.sort(np.stack((np.concatenate(a), np.concatenate(b))), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    trees = classes.select("*", F.explode("trees").alias("tree"))
    place = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)))
    rows = trees.select(place.alias("place"), "sketch", "node", "group", "tried")
    # Partitions follow the order, so a dense region spreads over several.
    rows = rows.repartitionByRange(default_partitions(classes.sparkSession), "place", "node").sortWithinPartitions("place", "node")
    return rows.mapInArrow(run, "a bigint, b bigint").distinct()


def _region_of_each_tree() -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.xxhash64(t, F.substring("signature", t * (4 * DEPTH) + 1, F.lit(4 * REGION))),
    )


def _regions(classes: DataFrame) -> DataFrame:
    """node, group, tree and region of each class in each tree."""
    return classes.select("node", "group", F.posexplode("regions").alias("tree", "region"))


def _mixed(classes: DataFrame) -> DataFrame:
    """The classes that share the region of a tree with a class of another group; `trees` lists those trees."""
    rows = _regions(classes)
    shared = rows.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    trees = rows.join(shared, "region", "left_semi").groupBy("node").agg(F.collect_set("tree").alias("trees"))
    return classes.join(trees, "node")


def _sent(rows: DataFrame, n: int) -> DataFrame:
    """The n rows, to be sent to every task if they are few; otherwise a join shuffles them."""
    return F.broadcast(rows) if n <= SENT_ROWS else rows


def _sets(docs: DataFrame, classes: DataFrame, n: int, shingle: int) -> DataFrame:
    """node and its set, each shingle as 32 bits, read from one document of each of the n classes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", SMALL_BLOCK_BYTES):
                hashes, offsets = _shingle_sets(Texts.of(block.column(1)), shingle)
                own = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                node = mix(sums(mix(hashes), offsets) ^ np.diff(offsets).astype(np.uint64)).view(np.int64)
                right = pa.array(node == block.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays([block.column(0), own], names=["node", "shingles"]).filter(right)

    wanted = classes.select(F.col("first_id").alias("doc_id"), "node")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(_sent(wanted, n), "doc_id")
    return texts.select("node", "text").mapInArrow(run, "node bigint, shingles array<int>").dropDuplicates(["node"])


def _compare(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) with `linked`: whether their full sets are alike enough."""
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("own")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), "shingles"), "b")
    common = F.size(F.array_intersect("own", "shingles"))
    union = F.size("own") + F.size("shingles") - common
    compared = materialize(pairs.select("a", "b", (100 * common >= round(100 * similarity) * union).alias("linked")))
    return compared.coalesce(1 + compared.count() // LINKS_PER_TASK)


def _dense(rows: DataFrame) -> DataFrame:
    """Dense regions with several groups, and the largest group of each."""
    sizes = rows.groupBy("region", "group").count().groupBy("region")
    dense = sizes.agg(F.sum("count").alias("n"), F.max_by("group", "count").alias("main"), F.max("count").alias("most"))
    return materialize(dense.where((F.col("n") > DENSE) & (F.col("most") < F.col("n"))).select("region", "main"))


def _pairs_with_hubs(rows: DataFrame, dense: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of each class of a dense region and the class there that has the most links."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    hubs = rows.join(dense.select("region"), "region", "left_semi").join(degrees, "node").groupBy("region")
    hubs = hubs.agg(F.max_by(F.struct("node", "group"), F.struct("count", "node")).alias("hub"))
    apart = rows.join(hubs, "region").where("group <> hub.group")
    return apart.selectExpr("least(node, hub.node) as a", "greatest(node, hub.node) as b").distinct()


def _rarities(classes: DataFrame) -> np.ndarray:
    """How many classes have the shingles of each bin; 0 if these cannot link two groups.

    They can if several classes have them, one of them outside its region's largest group.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, outside = np.zeros(RARITY_BINS, np.int64), np.zeros(RARITY_BINS, bool)
        for batch in batches:
            for is_outside, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
                bins = shingles.values.to_numpy() % RARITY_BINS
                np.add.at(counts, bins, 1)
                outside[bins] |= is_outside
        bins = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts[bins]), pa.array(outside[bins])], names=["bin", "count", "outside"])

    bins = classes.select("outside", "shingles").mapInArrow(count, "bin bigint, count bigint, outside boolean")
    bins = bins.groupBy("bin").agg(F.sum("count").alias("count"), F.max("outside").alias("outside"))
    found = bins.where("count > 1 and outside").select("bin", "count").toArrow()
    out = np.zeros(RARITY_BINS, np.int64)
    out[found["bin"].to_numpy()] = found["count"].to_numpy()
    return out


def _rarest_shingles(nodes: DataFrame, sets: DataFrame, ratio: int) -> DataFrame:
    """For each class: its rarest shingles, of which it shares one with all that are alike enough, and their places in the set's order.

    All sets follow one order: by the rarity of a shingle's bin, then by the shingle.  Those that
    cannot link two groups come first and match nothing, so only their number matters.
    """
    # Dense regions are few beside all documents, so the tasks follow the number of their classes.
    nodes = materialize(nodes)
    n = nodes.count()
    tasks = min(1 + n // CLASSES_PER_TASK, default_partitions(nodes.sparkSession))
    classes = sets.join(_sent(nodes, n), "node").coalesce(tasks).select("node", "group", "outside", "shingles")
    sent = nodes.sparkSession.sparkContext.broadcast(_rarities(classes))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarities = sent.value
        for batch in batches:
            for node, group, shingles in zip(batch.column(0), batch.column(1), batch.column(2)):
                own = shingles.values.to_numpy()
                rarity = rarities[own % RARITY_BINS]
                first = np.lexsort((own, rarity))[: len(own) * (100 - ratio) // 100 + 1]
                place = np.flatnonzero(rarity[first])
                columns = [pa.repeat(node, len(place)), pa.repeat(group, len(place)), pa.array(np.full(len(place), len(own))), pa.array(own[first[place]]), pa.array(place + 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "group", "size", "shingle", "place"])

    return classes.drop("outside").mapInArrow(run, "node bigint, group bigint, size bigint, shingle int, place bigint")


def _pairs_by_rare_shingles(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of classes in different groups that may be linked: a prefix-filtered join.

    If two sets are alike enough, they share one of their rarest shingles: the larger set
    misses too few of its own to hide it.  How many of the rarest count follows from
    the similarity, for the smaller set also from its being the smaller one.  Sets that only share
    common text have more shingles of their own than that, and never meet.
    """
    ratio = round(100 * similarity)
    size, place = F.col("size"), F.col("place")
    rows = materialize(_rarest_shingles(nodes, sets, ratio))
    small = rows.where(place <= size - F.ceil(size * 2 * ratio / (100 + ratio)) + 1).select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "group", "size", "place")])
    large = rows.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "group", "size", "place")])
    pairs = small.join(large, "shingle").where(
        "group_a <> group_b and (size_a < size_b or size_a = size_b and node_a < node_b)"
    ).where(F.col("size_a") * 100 >= F.col("size_b") * ratio)
    # Up to the first shingle in common the sets share nothing, which bounds what they can share in all.
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + 1
    pairs = pairs.where(rest * (100 + ratio) >= (F.col("size_a") + F.col("size_b")) * ratio)
    return pairs.selectExpr("least(node_a, node_b) as a", "greatest(node_a, node_b) as b").distinct()


def _with_groups(classes: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return classes.withColumn("group", F.col("node"))
    return classes.join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))


def _join_dense_regions(close: DataFrame, sets: DataFrame, links: DataFrame | None, similarity: float) -> DataFrame | None:
    """The groups (node, component) by links, and by those within dense regions between groups that are still apart."""
    close, groups = close.select("node", "regions"), None if links is None else connected_components(links)
    rows = _regions(materialize(_with_groups(close, groups)))
    dense = _dense(rows)
    if links is not None and not dense.isEmpty():
        found = _compare(_pairs_with_hubs(rows, dense, links), sets, similarity).where("linked").select("a", "b")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
            rows = _regions(materialize(_with_groups(close, groups)))
            dense = _dense(rows)
    if not dense.isEmpty():
        nodes = rows.join(dense, "region").groupBy("node", "group").agg(F.max(F.col("group") != F.col("main")).alias("outside"))
        pairs = materialize(_pairs_by_rare_shingles(nodes, sets, similarity))
        found = pairs if pairs.isEmpty() else _compare(pairs, sets, similarity).where("linked").select("a", "b")
        if not found.isEmpty():
            groups = connected_components(found if links is None else links.union(found))
    return groups


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of docs.

    Documents are linked if they share at least `similarity` of all their distinct
    shingles; component_id is the smallest doc_id that links reach, and the
    document that has it is kept.  Letters A-Z count as lower case.  A text of
    fewer words than a shingle is one shingle; one without words, or null, has
    none and is linked with nothing.  Rows without a doc_id are kept.
    """
    signed = materialize(_sign(docs, shingle))
    classes = signed.where("node is not null and doc_id is not null").groupBy("node")
    classes = materialize(classes.agg(F.min("doc_id").alias("first_id"), F.first(_region_of_each_tree()).alias("regions")))
    # Signatures, sketches and sets are long, so only classes that share a region take theirs along.
    close = materialize(_mixed(classes.withColumn("group", F.col("node"))).select("node", "first_id", "trees"))
    n = close.count()
    sets = materialize(_sets(docs, close, n, shingle))
    signatures = signed.select("node", "signature", "sketch").join(_sent(close.select("node", "trees"), n), "node")
    close = materialize(signatures.dropDuplicates(["node"]).withColumn("regions", _region_of_each_tree()))

    state = close.withColumn("group", F.col("node")).withColumn("tried", F.array().cast("array<bigint>"))
    tried, groups = None, None
    for partners in (1, 16, NEIGHBOURS):  # the last pass tries every likely partner that is left
        pairs = _likely_pairs(state if tried is None else _mixed(state.drop("trees")), similarity, partners)
        fresh = _compare(pairs, sets, similarity)
        if fresh.isEmpty():
            break
        tried = fresh if tried is None else tried.union(fresh)
        if groups is None:
            groups = connected_components(tried.where("linked"))
        if partners == NEIGHBOURS:
            break
        failed = tried.where("not linked")
        failed = failed.select("a", "b").union(failed.select("b", "a")).groupBy("a").agg(F.collect_set("b").alias("tried"))
        # Whoever had a likely partner has tried one by now; the others are done.
        likely = tried.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        state = close.join(likely, "node").join(groups.withColumnRenamed("component", "group"), "node", "left").join(failed.withColumnRenamed("a", "node"), "node", "left")
        state = materialize(state.withColumn("group", F.coalesce("group", "node")).withColumn("tried", F.coalesce("tried", F.array().cast("array<bigint>"))))

    groups = _join_dense_regions(close, sets, None if tried is None else tried.where("linked").select("a", "b"), similarity)

    named = classes.select("node", "first_id")
    if groups is not None:
        grouped = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = grouped.join(lowest, "component").select("node", F.col("component_id").alias("first_id"))
    out = signed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """docs without near duplicates: of each group, the rows with the smallest doc_id stay, with all columns."""
    gone = near_duplicates(docs, similarity).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    return near_duplicates(docs, similarity=0.85)
