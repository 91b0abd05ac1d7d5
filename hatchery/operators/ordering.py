"""Order-dependent computations that stay parallel when one key is huge.

A window partitioned by a skewed key sends that key's rows to one task.  The
operators here avoid that:

* ``range_buckets`` cuts a total order into contiguous ranges and stores the
  rows with their range, so a key with many rows spans many ranges.
* ``global_position`` numbers rows within each range and adds the row count
  of the ranges before it, a table with one row per range.
* ``attach_next`` / ``attach_previous`` take the neighbour row within a range
  with ``lead``/``lag`` and, at range edges, from the first or last row of the
  adjacent range, again a table with one row per range.
* ``clamped_running_sum`` and ``running_max_before`` are prefix scans cut into
  range buckets: each bucket is scanned in its own task and the per-bucket
  summaries, a table far smaller than the log, are combined in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatchery.session import default_partitions, materialize


def _bucketed(df: DataFrame, order: Sequence[str], buckets: int | None) -> tuple[DataFrame, int]:
    """``range_buckets`` plus the largest number of buckets."""
    n = buckets or default_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    return materialize(ranged.withColumn("__bucket", F.spark_partition_id())), n


def range_buckets(df: DataFrame, order: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``__bucket``: contiguous ranges of the ascending, nulls-first order
    ``order``, of roughly equal size.

    A bucket is the partition that Spark's range partitioning gives a row.  The
    rows are stored with it once, in the shared checkpoint folder, so every pass
    over the result agrees.  Since the order ends with a unique column, a key
    holding many rows spans many buckets.
    """
    return _bucketed(df, order, buckets)[0]


def global_position(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row in the ascending, nulls-first order
    ``order``; end it with a unique column so the order is total.

    Rows are numbered within range buckets, each scanned by its own task, and
    shifted by the row count of the buckets before; that count table has one
    row per bucket, a bounded size that is safe to broadcast.
    """
    b, n = _bucketed(df, order, buckets)
    within = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = b.withColumn("__local", F.row_number().over(within))
    if n == 1:
        return numbered.withColumn(name, F.col("__local").cast("long")).drop("__bucket", "__local")
    sizes = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        numbered.join(F.broadcast(offsets), "__bucket")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__bucket", "__local", "__offset")
    )


def running_totals(df: DataFrame, order: Sequence[str], values: dict[str, Column], buckets: int | None = None) -> DataFrame:
    """Add, for each name in ``values``, the total of that value over all rows before this one in ``order``.

    Like ``global_position``: totals run within range buckets, and each bucket starts
    from the totals of those before it, a table with one row per bucket.
    """
    b, _ = _bucketed(df.select("*", *[v.alias(f"__v_{name}") for name, v in values.items()]), order, buckets)
    within = Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = b.groupBy("__bucket").agg(*[F.sum(f"__v_{name}").alias(f"__s_{name}") for name in values])
    starts = sums.select("__bucket", *[F.coalesce(F.sum(f"__s_{name}").over(before), F.lit(0)).alias(f"__o_{name}") for name in values])
    totals = [(F.coalesce(F.sum(f"__v_{name}").over(within), F.lit(0)) + F.col(f"__o_{name}")).alias(name) for name in values]
    return b.join(F.broadcast(starts), "__bucket").select(*df.columns, *totals)


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], step: int) -> DataFrame:
    keys = list(keys)
    total = [*keys, *order]
    b, n = _bucketed(df, total, None)
    sort = [F.col(c).asc_nulls_first() for c in total]
    lookup = Window.partitionBy("__bucket").orderBy(*sort)
    carried = [*keys, *columns]
    fetch = F.lead if step > 0 else F.lag
    w = b
    for c in carried:
        w = w.withColumn("__nv_" + c, fetch(F.col(c)).over(lookup))
    if n == 1:
        return w
    w = w.withColumn("__rn", F.row_number().over(lookup))
    w = w.withColumn("__cnt", F.count(F.lit(1)).over(Window.partitionBy("__bucket")))
    # Rows at a bucket edge take their neighbour from the adjacent non-empty
    # bucket: one row per bucket, a bounded table.
    edge_rank = F.lit(1) if step > 0 else F.col("__cnt")
    edges = w.filter(F.col("__rn") == edge_rank).select("__bucket", *[F.col(c).alias("__ev_" + c) for c in carried])
    adjacent = Window.orderBy("__bucket")
    edges = edges.select(
        (F.lag if step > 0 else F.lead)(F.col("__bucket")).over(adjacent).alias("__bucket"),
        *[F.col("__ev_" + c) for c in carried],
    ).filter(F.col("__bucket").isNotNull())
    joined = w.join(F.broadcast(edges), "__bucket", "left")
    at_edge = F.col("__rn") == (F.col("__cnt") if step > 0 else F.lit(1))
    out = joined
    for c in carried:
        out = out.withColumn("__nv_" + c, F.when(at_edge, F.col("__ev_" + c)).otherwise(F.col("__nv_" + c)))
    return out


def attach_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str, step: int) -> DataFrame:
    """Add the ``columns`` of the next (``step`` = 1) or previous (-1) row of the
    same key in the ascending, nulls-first order ``order``; null when there is
    none.  ``order`` must make the order within a key total."""
    keys = list(keys)
    marked = df.withColumn("__present", F.lit(True))
    out = _neighbour(marked, keys, order, [*columns, "__present"], step)
    same = F.coalesce(F.col("__nv___present"), F.lit(False))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("__nv_" + k))
    for c in columns:
        out = out.withColumn(prefix + c, F.when(same, F.col("__nv_" + c)))
    internal = {"__bucket", "__rn", "__cnt", "__present"}
    drop = [c for c in out.columns if c in internal or c.startswith(("__nv_", "__ev_"))]
    return out.drop(*drop)


def attach_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add the next row's ``columns`` within each key; null on the last row."""
    return attach_neighbour(df, keys, order, columns, prefix, 1)


def attach_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``columns`` within each key; null on the first row."""
    return attach_neighbour(df, keys, order, columns, prefix, -1)


def clamped_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    delta: str,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Per key, in ``position`` order, a running sum of ``delta`` that never goes below 0.

    With S the plain running sum, the clamped value is S - min(0, min of S so
    far); both parts are prefix scans.  Rows are cut into range buckets of
    (key, position), each scanned in its own task; one summary row per
    (key, bucket) carries the offset and running minimum between buckets.
    ``position`` must be unique within a key.
    """
    keys = list(keys)
    c = range_buckets(df, [*keys, position], buckets)
    in_chunk = Window.partitionBy(*keys, "__bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    local = c.withColumn("__s", F.sum(delta).over(in_chunk).cast("long"))
    local = local.withColumn("__m", F.min("__s").over(in_chunk))
    summary = local.groupBy(*keys, "__bucket").agg(
        F.sum(delta).cast("long").alias("__total"), F.min("__s").alias("__cmin")
    )
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).cast("long"))
    summary = summary.withColumn("__prior_min", F.min(F.col("__offset") + F.col("__cmin")).over(earlier))
    joined = local.join(summary.select(*keys, "__bucket", "__offset", "__prior_min"), [*keys, "__bucket"])
    s = F.col("__offset") + F.col("__s")
    m = F.least(F.coalesce(F.col("__prior_min"), F.lit(0)), F.col("__offset") + F.col("__m"), F.lit(0))
    return joined.withColumn(name, (s - m).cast("long")).drop("__bucket", "__s", "__m", "__offset", "__prior_min")


def clamped_final_sum(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    delta: str,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """One row per key: the last value of ``clamped_running_sum``."""
    keys = list(keys)
    c = range_buckets(df, [*keys, position], buckets)
    in_chunk = Window.partitionBy(*keys, "__bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    local = c.withColumn("__s", F.sum(delta).over(in_chunk).cast("long"))
    summary = local.groupBy(*keys, "__bucket").agg(
        F.sum(delta).cast("long").alias("__total"), F.min("__s").alias("__cmin")
    )
    upto = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("__end", F.sum("__total").over(upto).cast("long"))
    summary = summary.withColumn("__low", F.col("__end") - F.col("__total") + F.col("__cmin"))
    final = summary.groupBy(*keys).agg(
        F.max_by("__end", "__bucket").alias("__s"), F.min("__low").alias("__m")
    )
    return final.select(*keys, (F.col("__s") - F.least(F.col("__m"), F.lit(0))).cast("long").alias(name))


def running_max_before(
    df: DataFrame,
    position: str,
    value: str,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add the largest ``value`` among rows with a smaller ``position`` (null for the first)."""
    c, n = _bucketed(df, [position], buckets)
    before = Window.partitionBy("__bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("__local", F.max(value).over(before))
    if n == 1:
        return local.withColumnRenamed("__local", name).drop("__bucket")
    summary = c.groupBy("__bucket").agg(F.max(value).alias("__cmax"))
    # One row per bucket: a bounded table, scanned in one task and broadcast.
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("__bucket", F.max("__cmax").over(earlier).alias("__prior"))
    joined = local.join(F.broadcast(summary), "__bucket")
    return joined.withColumn(name, F.greatest(F.col("__prior"), F.col("__local"))).drop("__bucket", "__local", "__prior")
