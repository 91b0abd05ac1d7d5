"""The report queries: counts over the order and courier logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.functions import NEW, SHIPPED
from hatchery.operators import patterns, reports
from hatchery.operators.latest import latest_by_key
from hatchery.sources import tables


def _stamp(moment: dt.datetime | None) -> Column | None:
    return F.lit(moment).cast("timestamp") if moment is not None else None


def _current(spark, base_dir, columns):
    log = tables.order_log(spark, base_dir).select("order_id", "seq", *columns)
    return latest_by_key(log, ["order_id"])


def _current_couriers(spark, base_dir):
    log = tables.courier_log(spark, base_dir).select("courier", "seq", "location")
    return latest_by_key(log, ["courier"])


def courier_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct couriers in the courier log."""
    return reports.distinct_count(tables.courier_log(spark, base_dir), "courier", "courier_count")


def events_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records per order, repeats included."""
    return reports.events_per_order(tables.order_log(spark, base_dir).select("order_id"))


def events_per_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records per raw status value, repeats included."""
    return reports.events_per_status(tables.order_log(spark, base_dir).select("status"))


def fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per bucket Open, In Progress, Delivered."""
    return reports.fulfilment(_current(spark, base_dir, ["status"]))


def fulfilment_report(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fulfilment report rows, one per bucket, stamped with ``as_of`` (default now)."""
    return reports.fulfilment_report(_current(spark, base_dir, ["status"]), _stamp(as_of))


def fulfilment_raw_groups(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The fulfilment report grouped per raw status and labelled afterwards,
    so a bucket label can repeat."""
    return reports.fulfilment_report(_current(spark, base_dir, ["status"]), _stamp(as_of), raw_groups=True)


def status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the multiset of statuses of its records and the record count."""
    return reports.status_history(tables.order_log(spark, base_dir).select("order_id", "status"))


def delivery_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest event time of Delivered records."""
    return reports.delivery_time_range(tables.order_log(spark, base_dir).select("status", "event_time"))


def couriers_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current couriers grouped by raw location, with sorted names."""
    return reports.couriers_by_location(_current_couriers(spark, base_dir))


def courier_assignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current couriers per location label (null or empty is Egg Factory)."""
    return reports.courier_assignment(_current_couriers(spark, base_dir))


def courier_assignment_raw_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assignment report grouped per raw location and labelled afterwards,
    so Egg Factory can repeat."""
    return reports.courier_assignment(_current_couriers(spark, base_dir), raw_groups=True)


def undelivered_report(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Current orders not yet Delivered per location, stamped with ``as_of``."""
    current = _current(spark, base_dir, ["status", "location"])
    return reports.undelivered(current, _stamp(as_of))


def delivered_per_courier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered log records per courier name (first element of the array)."""
    return reports.delivered_per_courier(tables.order_log(spark, base_dir).select("status", "courier"))


def delivery_duration_report(spark: SparkSession, base_dir: str, within: str = "5 minutes") -> DataFrame:
    """Per order, the latest New-to-Delivered match within ``within``."""
    return patterns.delivery_duration(tables.order_log(spark, base_dir), within)


def delivery_duration_matches_15m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every New-to-Delivered match within fifteen minutes, with both ends."""
    return patterns.delivery_matches(tables.order_log(spark, base_dir), "15 minutes").drop("end_seq")


def event_sequences(spark: SparkSession, base_dir: str, within: str = "1 day") -> DataFrame:
    """Per user, signup then views or clicks then a purchase within a day."""
    ev = tables.events(spark, base_dir).select("user_id", "ts", "event_id", "event_type").distinct()
    et = F.col("event_type")
    m = patterns.match_sequence(
        ev,
        ["user_id"],
        "ts",
        ["event_id", "event_type"],
        start=et == "signup",
        middle=et.isin("view", "click"),
        end=et == "purchase",
        within=within,
    )
    return m.select(
        "user_id",
        F.col("event_id").alias("start_event_id"),
        F.col("ts").alias("start_ts"),
        F.col("end_event_id"),
        F.col("end_ts"),
    )


def factory_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of five-second arrival batches of New records."""
    log = tables.order_log(spark, base_dir).select("status", "ingest_time").filter(F.col("status") == NEW)
    return reports.batch_sizes(log, "ingest_time", "5 seconds")


def delivery_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of five-second arrival batches of Shipped records per location."""
    log = tables.order_log(spark, base_dir).select("status", "ingest_time", "location")
    log = log.filter(F.col("status") == SHIPPED)
    return reports.batch_sizes(log, "ingest_time", "5 seconds", ("location",))


# Reference SQL (DuckDB dialect) over views named like the tables; tests compare
# the jobs above with it.
_CURRENT_ORDERS = """(SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)"""
_CURRENT_COURIERS = """(SELECT * FROM courier_updates
  QUALIFY row_number() OVER (PARTITION BY courier ORDER BY seq DESC) = 1)"""
_BUCKET = """CASE WHEN status = 'New' THEN 'Open'
  WHEN status IN ('EggIsReady', 'Shipped') THEN 'In Progress' ELSE 'Delivered' END"""

COURIER_COUNT_SQL = "SELECT count(DISTINCT courier) AS courier_count FROM courier_updates"

EVENTS_PER_ORDER_SQL = "SELECT order_id, count(*) AS order_statuses FROM order_events GROUP BY order_id"

EVENTS_PER_STATUS_SQL = "SELECT status, count(*) AS row_count FROM order_events GROUP BY status"

FULFILMENT_SQL = f"""
SELECT {_BUCKET} AS status, count(*) AS cnt FROM {_CURRENT_ORDERS} GROUP BY 1
"""

STATUS_HISTORY_SQL = """
SELECT order_id,
       map_from_entries(list({'k': status, 'v': n}) FILTER (WHERE status IS NOT NULL)) AS statuses,
       CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT order_id, status, count(*) AS n FROM order_events GROUP BY order_id, status)
GROUP BY order_id
"""

DELIVERY_TIME_RANGE_SQL = """
SELECT min(event_time) AS first_delivery, max(event_time) AS last_delivery
FROM order_events WHERE status = 'Delivered'
"""

COURIERS_BY_LOCATION_SQL = f"""
SELECT location, list_sort(list(courier)) AS couriers, count(*) AS courier_count
FROM {_CURRENT_COURIERS} GROUP BY location
"""

COURIER_ASSIGNMENT_SQL = f"""
SELECT CASE WHEN location IS NULL OR location = '' THEN 'Egg Factory' ELSE location END
         AS current_location, count(*) AS bunnies_count
FROM {_CURRENT_COURIERS} GROUP BY 1
"""

COURIER_ASSIGNMENT_RAW_GROUPS_SQL = f"""
SELECT CASE WHEN location IS NULL OR location = '' THEN 'Egg Factory' ELSE location END
         AS current_location, count(*) AS bunnies_count
FROM {_CURRENT_COURIERS} GROUP BY location
"""

DELIVERED_PER_COURIER_SQL = """
SELECT CASE WHEN len(courier) > 0 THEN courier[1] END AS bunnyName, count(*) AS deliveredOrders
FROM order_events WHERE status = 'Delivered' GROUP BY 1
"""

_DELIVERY_MATCHES = """(
  SELECT order_id, status AS start_status, nxt_location AS location, event_time AS start_time,
         nxt_status AS end_status, nxt_time AS end_time, nxt_seq AS end_seq,
         CAST((epoch_us(nxt_time) - epoch_us(event_time)) // 1000000 AS BIGINT) AS duration_seconds
  FROM (
    SELECT *, lead(status) OVER w AS nxt_status, lead(event_time) OVER w AS nxt_time,
              lead(location) OVER w AS nxt_location, lead(seq) OVER w AS nxt_seq
    FROM order_events
    WHERE event_time IS NOT NULL AND (status IS NULL OR status NOT IN ('EggIsReady', 'Shipped'))
    WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
  )
  WHERE status = 'New' AND nxt_status = 'Delivered' AND nxt_time < event_time + INTERVAL {within}
)"""

DELIVERY_DURATION_SQL = f"""
SELECT order_id, location, duration_seconds, end_time AS deliveryTimestamp
FROM {_DELIVERY_MATCHES.format(within="5 MINUTE")}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY end_time DESC, end_seq DESC) = 1
"""

DELIVERY_MATCHES_15M_SQL = f"""
SELECT order_id, start_status, location, start_time, end_status, end_time, duration_seconds
FROM {_DELIVERY_MATCHES.format(within="15 MINUTE")}
"""

EVENT_SEQUENCES_SQL = """
SELECT user_id, event_id AS start_event_id, ts AS start_ts, nxt_id AS end_event_id, nxt_ts AS end_ts
FROM (
  SELECT *, lead(event_type) OVER w AS nxt_type, lead(ts) OVER w AS nxt_ts, lead(event_id) OVER w AS nxt_id
  FROM (SELECT DISTINCT user_id, ts, event_id, event_type FROM events)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND (event_type IS NULL OR event_type NOT IN ('view', 'click'))
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)
)
WHERE event_type = 'signup' AND nxt_type = 'purchase' AND nxt_ts < ts + INTERVAL 1 DAY
"""

FACTORY_BATCHES_SQL = """
SELECT to_timestamp(floor(epoch(ingest_time) / 5) * 5) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / 5) * 5 + 5) AS window_end,
       count(*) AS row_count
FROM order_events WHERE status = 'New' GROUP BY 1, 2
"""

DELIVERY_BATCHES_SQL = """
SELECT to_timestamp(floor(epoch(ingest_time) / 5) * 5) AS window_start,
       to_timestamp(floor(epoch(ingest_time) / 5) * 5 + 5) AS window_end,
       location, count(*) AS row_count
FROM order_events WHERE status = 'Shipped' GROUP BY 1, 2, 3
"""


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time spent per lifecycle stage, per location."""
    return reports.stage_durations(tables.order_log(spark, base_dir))


STAGE_DURATIONS_SQL = """
SELECT location, stage, count(*) AS transitions, CAST(sum(ms) AS BIGINT) AS total_ms,
       min(ms) AS min_ms, max(ms) AS max_ms
FROM (
  SELECT location,
    CASE WHEN prev_status = 'New' AND status = 'EggIsReady' THEN 'production'
         WHEN prev_status = 'EggIsReady' AND status = 'Shipped' THEN 'waiting'
         WHEN prev_status = 'Shipped' AND status = 'Delivered' THEN 'transit' END AS stage,
    epoch_ms(event_time) - epoch_ms(prev_time) AS ms
  FROM (
    SELECT *, lag(status) OVER w AS prev_status, lag(event_time) OVER w AS prev_time
    FROM order_events WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
  )
) WHERE stage IS NOT NULL
GROUP BY location, stage
"""
