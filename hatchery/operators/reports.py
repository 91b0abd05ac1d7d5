"""Grouped counts behind the fulfilment, backlog, courier and history reports.

"Log" arguments are the append view (every record counts, repeats included);
"current" arguments are the latest-by-key view.  Mixing them changes the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.functions import DELIVERED, first_element, location_label, status_bucket
from hatchery.operators.ordering import attach_previous


def _stamp(as_of: Column | None) -> Column:
    return (as_of if as_of is not None else F.current_timestamp()).cast("timestamp")


def courier_count(current_couriers: DataFrame) -> DataFrame:
    """Number of current couriers."""
    return current_couriers.agg(F.count(F.lit(1)).alias("courier_count"))


def distinct_count(log: DataFrame, key: str, name: str) -> DataFrame:
    """Number of distinct values of ``key`` (null would be one value); the
    distinct step combines map-side, so copies of a hot key collapse early."""
    return log.select(key).distinct().agg(F.count(F.lit(1)).alias(name))


def events_per_order(log: DataFrame) -> DataFrame:
    """Log rows per order."""
    return log.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_statuses"))


def events_per_status(log: DataFrame) -> DataFrame:
    """Log rows per raw status value; null forms one group."""
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))


def fulfilment(current: DataFrame) -> DataFrame:
    """Current orders per bucket, bucketing first."""
    return current.groupBy(status_bucket("status").alias("status")).agg(F.count(F.lit(1)).alias("cnt"))


def fulfilment_report(current: DataFrame, as_of: Column | None = None, raw_groups: bool = False) -> DataFrame:
    """Report rows (event_timestamp, order_status, order_count).

    Grouped by bucket, so order_status is a key.  ``raw_groups`` gives the
    raw-group form: grouped by raw status and labelled afterwards, so a label
    can repeat.
    """
    if raw_groups:
        grouped = current.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
        label = status_bucket("status")
    else:
        grouped = current.groupBy(status_bucket("status").alias("order_status")).agg(
            F.count(F.lit(1)).alias("order_count")
        )
        label = F.col("order_status")
    return grouped.select(_stamp(as_of).alias("event_timestamp"), label.alias("order_status"), "order_count")


def status_history(log: DataFrame) -> DataFrame:
    """Per order, the multiset of non-null statuses and the number of rows."""
    per_status = log.groupBy("order_id", "status").agg(F.count(F.lit(1)).alias("n"))
    return per_status.groupBy("order_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("status").isNotNull(), F.struct("status", "n")))
        ).alias("statuses"),
        F.sum("n").cast("long").alias("row_count"),
    )


def delivery_time_range(log: DataFrame) -> DataFrame:
    """Earliest and latest event time of Delivered records."""
    d = log.filter(F.col("status") == DELIVERED)
    return d.agg(F.min("event_time").alias("first_delivery"), F.max("event_time").alias("last_delivery"))


def couriers_by_location(current_couriers: DataFrame) -> DataFrame:
    """Current couriers per raw location value, names sorted by code point."""
    return current_couriers.groupBy("location").agg(
        F.array_sort(F.collect_list("courier")).alias("couriers"),
        F.count(F.lit(1)).alias("courier_count"),
    )


def courier_assignment(current_couriers: DataFrame, raw_groups: bool = False) -> DataFrame:
    """Couriers per location label; null and empty locations are Egg Factory.

    ``raw_groups`` groups by the raw location and labels afterwards, so Egg
    Factory can appear twice (null and empty locations).
    """
    if raw_groups:
        grouped = current_couriers.groupBy("location").agg(F.count(F.lit(1)).alias("bunnies_count"))
        return grouped.select(location_label("location").alias("current_location"), "bunnies_count")
    return current_couriers.groupBy(location_label("location").alias("current_location")).agg(
        F.count(F.lit(1)).alias("bunnies_count")
    )


def undelivered(current: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Current orders whose status is not exactly Delivered, per location.

    The filter must follow the latest-by-key step: an order whose latest row
    is Delivered never counts, whatever came before.
    """
    open_orders = current.filter(~F.col("status").eqNullSafe(F.lit(DELIVERED)))
    grouped = open_orders.groupBy(F.col("location").alias("deliveryLocation")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return grouped.withColumn("measurement_date", _stamp(as_of))


def delivered_per_courier(log: DataFrame) -> DataFrame:
    """Delivered log rows per courier, named by the first element of the array."""
    d = log.filter(F.col("status") == DELIVERED)
    return d.groupBy(first_element("courier").alias("bunnyName")).agg(F.count(F.lit(1)).alias("deliveredOrders"))


def batch_sizes(log: DataFrame, arrival: str, every: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per processing-time batch: windows of ``every`` aligned to the epoch."""
    w = F.window(arrival, every)
    grouped = log.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "row_count"
    )


# Lifecycle stages between consecutive records of an order: (from, to, name).
STAGES = [
    ("New", "EggIsReady", "production"),
    ("EggIsReady", "Shipped", "waiting"),
    ("Shipped", "Delivered", "transit"),
]


def stage_durations(log: DataFrame) -> DataFrame:
    """Per location and stage, how long orders spent between consecutive
    records of that stage: transitions, and total, shortest and longest time
    in milliseconds.

    Records of an order are taken in event-time order (then seq), without
    null event times; a stage is counted when a record directly follows one
    of the stage's starting status.  The location is the later record's.
    """
    rows = log.filter(F.col("event_time").isNotNull()).select("order_id", "seq", "event_time", "status", "location")
    paired = attach_previous(rows, ["order_id"], ["event_time", "seq"], ["status", "event_time"], prefix="prev_")
    stage = None
    for start, end, name in STAGES:
        cond = (F.col("prev_status") == start) & (F.col("status") == end)
        stage = F.when(cond, F.lit(name)) if stage is None else stage.when(cond, F.lit(name))
    ms = F.unix_millis("event_time") - F.unix_millis("prev_event_time")
    steps = paired.select("location", stage.alias("stage"), ms.alias("ms")).filter(F.col("stage").isNotNull())
    return steps.groupBy("location", "stage").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.sum("ms").cast("long").alias("total_ms"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
    )
