"""Current-state views of the three logs and the order log's derived views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.operators import ordering
from hatchery.operators.latest import as_of as rows_as_of
from hatchery.operators.latest import first_copies, latest_by_key
from hatchery.sources import tables

ORDER_IDENTITY = ["order_id", "location", "event_time", "status", "courier", "distance"]


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's latest record in log order (highest seq), all columns."""
    return latest_by_key(tables.order_log(spark, base_dir), ["order_id"])


def current_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each courier's latest courier-log record; blank locations kept as stored."""
    return latest_by_key(tables.courier_log(spark, base_dir), ["courier"])


def routes_now(route_log: DataFrame) -> DataFrame:
    """Current route per location; a null latest route deletes the location."""
    latest = latest_by_key(route_log.select("location", "seq", "route"), ["location"], deleted=F.col("route").isNull())
    return latest.select("location", "route", F.size("route").cast("int").alias("route_length"), "seq")


def current_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current route of each location, deleted routes removed, with its length."""
    return routes_now(tables.route_log(spark, base_dir))


def orders_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The order table as it stood at ``as_of`` (default: now): the latest
    record per order among records ingested by then."""
    when = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return latest_by_key(rows_as_of(tables.order_log(spark, base_dir), "ingest_time", when), ["order_id"])


def dedupe_order_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order log without repeats appended by an at-least-once writer; the
    first copy (lowest seq) of each record is kept."""
    return first_copies(tables.order_log(spark, base_dir), ORDER_IDENTITY)


def timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log in ascending event time (nulls first, ties by seq), with
    each row's 1-based position."""
    log = tables.order_log(spark, base_dir)
    return ordering.global_position(log, ["event_time", "seq"], "position")


def late_order_events(spark: SparkSession, base_dir: str, lateness: str = "1 second") -> DataFrame:
    """Records behind the event-time watermark of the log read in seq order.

    A row's watermark is the largest event time among earlier rows minus
    ``lateness``; a row is late when its event time is strictly earlier.
    """
    log = tables.order_log(spark, base_dir).select("seq", "order_id", "status", "event_time")
    log = log.filter(F.col("event_time").isNotNull())
    marked = ordering.running_max_before(log, "seq", "event_time", "__max_before")
    marked = marked.withColumn("watermark", F.col("__max_before") - F.expr(f"INTERVAL {lateness}"))
    late = marked.filter(F.col("event_time") < F.col("watermark"))
    return late.select("seq", "order_id", "status", "event_time", "watermark")


# Reference SQL (DuckDB dialect) over views named like the tables; tests compare
# the jobs above with it.
CURRENT_ORDERS_SQL = """
SELECT seq, order_id, location, event_time, status, courier, distance, ingest_time
FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
"""

CURRENT_COURIERS_SQL = """
SELECT seq, courier, location, event_time, ingest_time
FROM courier_updates
QUALIFY row_number() OVER (PARTITION BY courier ORDER BY seq DESC) = 1
"""

CURRENT_ROUTES_SQL = """
SELECT location, route, CAST(len(route) AS INTEGER) AS route_length, seq
FROM (
  SELECT * FROM route_updates
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY seq DESC) = 1
) WHERE route IS NOT NULL
"""

DEDUPED_ORDER_LOG_SQL = """
SELECT seq, order_id, location, event_time, status, courier, distance, ingest_time
FROM order_events
QUALIFY row_number() OVER (
  PARTITION BY order_id, location, event_time, status, courier, distance ORDER BY seq) = 1
"""

TIMELINE_SQL = """
SELECT *, row_number() OVER (ORDER BY event_time ASC NULLS FIRST, seq) AS position
FROM order_events
"""

LATE_ORDER_EVENTS_SQL = """
SELECT seq, order_id, status, event_time, watermark FROM (
  SELECT seq, order_id, status, event_time,
         max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 SECOND AS watermark
  FROM order_events WHERE event_time IS NOT NULL
) WHERE event_time < watermark
"""
