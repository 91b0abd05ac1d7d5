"""Lifecycle stage jobs and log-shaping operators.

The stage jobs move orders forward in bulk: every New record yields an
EggIsReady record a few seconds later, every Shipped record a Delivered one.
The delay is chosen per record from a hash of its log position, so a rerun or
a replayed micro-batch produces the very same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.functions import DELIVERED, EGG_IS_READY, NEW, SHIPPED, plus_seconds, status_bucket
from hatchery.operators.ordering import attach_previous

ORDER_RECORD_COLUMNS = ["order_id", "location", "event_time", "status", "courier", "distance"]


def _stable_draw(identity: Column, n: Column) -> Column:
    """A whole number in [0, n) that depends only on ``identity``."""
    return F.pmod(F.xxhash64(identity), n.cast("long")).cast("int")


def record_identity(log: DataFrame) -> Column:
    """What identifies a record for the stable draw: its seq when present."""
    if "seq" in log.columns:
        return F.col("seq")
    return F.struct(*[F.col(c) for c in ORDER_RECORD_COLUMNS])


def advance_ready(log: DataFrame, min_delay: int = 5, max_delay: int = 9) -> DataFrame:
    """Each New record -> an EggIsReady record ``min_delay``..``max_delay``
    whole seconds later; distance null becomes 0."""
    new = log.filter(F.col("status") == NEW)
    delay = F.lit(min_delay) + _stable_draw(record_identity(new), F.lit(max_delay - min_delay + 1))
    return new.select(
        "order_id",
        "location",
        plus_seconds("event_time", delay).alias("event_time"),
        F.lit(EGG_IS_READY).alias("status"),
        "courier",
        F.coalesce(F.col("distance"), F.lit(0)).cast("int").alias("distance"),
    )


def advance_delivered(log: DataFrame) -> DataFrame:
    """Each Shipped record -> a Delivered record d..2d-1 whole seconds later,
    d being its distance; no delay when d is null or below 1."""
    shipped = log.filter(F.col("status") == SHIPPED)
    d = F.col("distance")
    delay = F.when(d >= 1, d + _stable_draw(record_identity(shipped), d)).otherwise(F.lit(0))
    return shipped.select(
        "order_id",
        "location",
        plus_seconds("event_time", delay).alias("event_time"),
        F.lit(DELIVERED).alias("status"),
        "courier",
        F.col("distance").cast("int").alias("distance"),
    )


def intake_orders(intake: DataFrame) -> DataFrame:
    """Shop-front orders shaped as New order records: courier slot [null],
    distance null, everything else unchanged."""
    return intake.select(
        "order_id",
        "location",
        "event_time",
        "status",
        F.array(F.lit(None).cast("string")).alias("courier"),
        F.lit(None).cast("int").alias("distance"),
    )


def control_events(couriers: DataFrame, routes: DataFrame) -> DataFrame:
    """Courier and route logs as one tagged stream of control events."""
    c = couriers.select(
        F.lit("courier").alias("kind"),
        F.col("courier").alias("entity"),
        "seq",
        "courier",
        "location",
        F.lit(None).cast("array<string>").alias("route"),
        "event_time",
        "ingest_time",
    )
    r = routes.select(
        F.lit("route").alias("kind"),
        F.col("location").alias("entity"),
        "seq",
        F.lit(None).cast("string").alias("courier"),
        "location",
        "route",
        F.lit(None).cast("timestamp").alias("event_time"),
        "ingest_time",
    )
    return c.unionByName(r)


def bucket_changes(log: DataFrame) -> DataFrame:
    """Signed count changes per fulfilment bucket as records update orders.

    A record that is its order's first adds +1 to its bucket; a later record
    moving the order to another bucket adds +1 there and -1 to the old one.
    """
    rows = log.select("order_id", "seq", status_bucket("status").alias("bucket"))
    paired = attach_previous(rows, ["order_id"], ["seq"], ["bucket"], prefix="prev_")
    entered = F.struct(F.col("bucket").alias("order_status"), F.lit(1).alias("delta"))
    left = F.struct(F.col("prev_bucket").alias("order_status"), F.lit(-1).alias("delta"))
    changes = (
        F.when(F.col("prev_bucket").isNull(), F.array(entered))
        .when(F.col("prev_bucket") != F.col("bucket"), F.array(entered, left))
        .otherwise(F.array().cast("array<struct<order_status:string,delta:int>>"))
    )
    exploded = paired.select("seq", F.explode(changes).alias("c"))
    return exploded.select("seq", F.col("c.order_status").alias("order_status"), F.col("c.delta").cast("int").alias("delta"))


def with_status(df: DataFrame, *statuses: str, negate: bool = False) -> DataFrame:
    """Rows whose status is exactly one of ``statuses`` (or, with ``negate``,
    every other row, null statuses included)."""
    hit = F.coalesce(F.col("status").isin(*statuses), F.lit(False))
    return df.filter(~hit if negate else hit)


def insert_rows(df: DataFrame, schema) -> DataFrame:
    """Shape ``df`` for a table of ``schema``: columns in the table's order and
    types; columns the input lacks become typed nulls, extra ones are dropped."""
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
