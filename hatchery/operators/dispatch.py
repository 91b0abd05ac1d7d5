"""One dispatch round: ship waiting orders to free couriers under a load cap.

A round works on current state only, all as DataFrames:

1. ready orders (current status EggIsReady) get their location's current route;
   those without one wait (``no_route``);
2. each location admits its oldest ready orders by seq, at most
   ``max_load - load`` of them (the capacity gate);
3. admitted orders, oldest first across all locations, are paired one to one
   with free couriers in name order: the k-th order gets the k-th courier;
4. the round returns the Shipped records, the courier allocations, the load
   after the round and the orders left pending with a reason.

The gate ranks orders with ``row_number() <= max_load`` so Spark keeps at most
``max_load`` rows per location in each task before the shuffle; the pairing
numbers both sides with ``global_position``, which stays parallel however
large either side is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatchery.functions import DELIVERED, EGG_IS_READY, SHIPPED, is_blank, plus_millis, plus_seconds
from hatchery.operators.ordering import clamped_final_sum, clamped_running_sum, global_position
from hatchery.session import materialize

NO_ROUTE = "no_route"
AT_CAPACITY = "at_capacity"
NO_COURIER = "no_courier"


def ready_orders(current_orders: DataFrame) -> DataFrame:
    """Current orders whose status is exactly EggIsReady."""
    return current_orders.filter(F.col("status") == EGG_IS_READY)


def attach_route(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Orders with their location's current route (exact text match)."""
    return orders.join(routes.select("location", "route", "route_length"), "location")


def unroutable(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Orders whose location has no current route; they wait."""
    return orders.join(routes.select("location"), "location", "left_anti")


def free_couriers(current_couriers: DataFrame) -> DataFrame:
    """Current couriers whose location is null or only white space."""
    return current_couriers.filter(is_blank("location"))


def _load_deltas(log: DataFrame) -> DataFrame:
    s = F.col("status")
    rows = log.filter(s.isin(SHIPPED, DELIVERED))
    return rows.withColumn("__delta", F.when(s == SHIPPED, F.lit(1)).otherwise(F.lit(-1)))


def location_load_history(log: DataFrame) -> DataFrame:
    """Per Shipped or Delivered record: the location's load after it, in seq
    order, +1 per Shipped and -1 per Delivered, never below zero."""
    rows = _load_deltas(log.select("seq", "location", "status"))
    out = clamped_running_sum(rows, ["location"], "seq", "__delta", "load")
    return out.select("seq", "location", "status", "load")


def location_load(log: DataFrame) -> DataFrame:
    """Per location, the load after its last Shipped or Delivered record."""
    rows = _load_deltas(log.select("seq", "location", "status"))
    return clamped_final_sum(rows, ["location"], "seq", "__delta", "load")


def admit(ready_routed: DataFrame, load: DataFrame, max_load: int) -> DataFrame:
    """The oldest ``max_load - load`` ready orders of each routed location.

    Adds ``admit_rank``, the 1-based position within the location by seq.
    """
    by_age = Window.partitionBy("location").orderBy("seq")
    ranked = ready_routed.withColumn("admit_rank", F.row_number().over(by_age)).filter(
        F.col("admit_rank") <= F.lit(max_load)
    )
    with_load = ranked.join(load.select("location", F.col("load").alias("__load")), "location", "left")
    room = F.lit(max_load) - F.coalesce(F.col("__load"), F.lit(0))
    return with_load.filter(F.col("admit_rank") <= room).drop("__load")


def pair_couriers(admitted: DataFrame, free: DataFrame) -> DataFrame:
    """The k-th admitted order by seq gets the k-th free courier by name.

    Returns the admitted rows that got a courier, with ``courier_name`` and
    ``courier_event_time`` (the courier's current event time).
    """
    orders = global_position(admitted, ["seq"], "__k")
    couriers = global_position(
        free.select(F.col("courier").alias("courier_name"), F.col("event_time").alias("courier_event_time")),
        ["courier_name"],
        "__k",
    )
    return orders.join(couriers, "__k").drop("__k")


@dataclass
class Round:
    """Outputs of one dispatch round."""

    admitted: DataFrame
    shipped: DataFrame
    allocations: DataFrame
    pending: DataFrame
    load: DataFrame
    couriers: DataFrame


def shipped_records(paired: DataFrame, shipped_at: Column | None = None) -> DataFrame:
    """Shipped order records: ready time + 1 ms unless ``shipped_at`` is given,
    the courier as a one-element array, distance the route length."""
    stamp = shipped_at if shipped_at is not None else plus_millis("event_time", 1)
    return paired.select(
        "order_id",
        "location",
        stamp.alias("event_time"),
        F.lit(SHIPPED).alias("status"),
        F.array(F.col("courier_name")).alias("courier"),
        F.col("route_length").cast("int").alias("distance"),
    )


def dispatch_round(
    ready: DataFrame,
    routes: DataFrame,
    current_couriers: DataFrame,
    load: DataFrame,
    max_load: int = 2,
) -> Round:
    """Run one round over current state.

    ``ready``: order_id, location, event_time, seq (one row per order);
    ``routes``: location, route, route_length; ``current_couriers``: courier,
    location, event_time; ``load``: location, load before the round.
    """
    routed = attach_route(ready, routes)
    # The gate's and the pool's results each feed several passes of the
    # pairing; computing them once keeps the log scans from repeating.
    admitted = materialize(admit(routed, load, max_load))
    free = materialize(free_couriers(current_couriers).select("courier", "event_time"))
    paired = materialize(pair_couriers(admitted, free))
    shipped = shipped_records(paired)
    allocations = paired.select(
        F.col("courier_name").alias("courier"), "location", F.col("courier_event_time").alias("event_time")
    )
    shipped_per_location = paired.groupBy("location").agg(F.count(F.lit(1)).alias("__shipped"))
    load_after = (
        load.select("location", F.col("load").alias("__before"))
        .join(shipped_per_location, "location", "full")
        .select(
            "location",
            (F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__shipped"), F.lit(0))).cast("long").alias("load"),
        )
        .filter(F.col("load") > 0)
    )
    waiting = ready.join(paired.select("order_id"), "order_id", "left_anti")
    routed_locations = routes.select("location", F.lit(True).alias("__routed"))
    reasons = waiting.join(routed_locations, "location", "left").join(
        load_after.select("location", F.col("load").alias("__after")), "location", "left"
    )
    reason = (
        F.when(F.col("__routed").isNull(), F.lit(NO_ROUTE))
        .when(F.coalesce(F.col("__after"), F.lit(0)) >= F.lit(max_load), F.lit(AT_CAPACITY))
        .otherwise(F.lit(NO_COURIER))
    )
    pending = reasons.select("order_id", "location", "seq", reason.alias("reason"))
    allocated = allocations.select(F.col("courier"), F.col("location").alias("__new_location"))
    couriers_after = current_couriers.join(allocated, "courier", "left").withColumn(
        "location", F.coalesce(F.col("__new_location"), F.col("location"))
    ).drop("__new_location")
    return Round(admitted, shipped, allocations, pending, load_after, couriers_after)


def release_due(current_couriers: DataFrame, as_of: Column, hold_seconds: int = 8) -> DataFrame:
    """Release records for allocated couriers whose hold has run out.

    A courier is allocated when its current location is not blank; it is due
    ``hold_seconds`` after that record arrived.  Each allocation has its own
    due time, so couriers at one location are released separately.
    """
    allocated = current_couriers.filter(~is_blank("location"))
    due = allocated.withColumn("due_time", plus_seconds("ingest_time", hold_seconds))
    return due.filter(F.col("due_time") <= as_of).select(
        "courier", F.lit("").alias("location"), "event_time", "due_time"
    )
