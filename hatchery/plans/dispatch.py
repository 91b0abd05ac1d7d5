"""Dispatch jobs: one round over the current state of the three logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.operators import dispatch as ops
from hatchery.operators.latest import latest_by_key
from hatchery.plans.state import routes_now
from hatchery.session import run_dir
from hatchery.sources import codecs, logs, tables

DEFAULT_MAX_LOAD = 2


def _ready(spark, base_dir):
    log = tables.order_log(spark, base_dir).select("order_id", "seq", "location", "event_time", "status")
    return ops.ready_orders(latest_by_key(log, ["order_id"])).drop("status")


def _routes(spark, base_dir):
    return routes_now(tables.route_log(spark, base_dir))


def _couriers(spark, base_dir):
    log = tables.courier_log(spark, base_dir).select("courier", "seq", "location", "event_time", "ingest_time")
    return latest_by_key(log, ["courier"])


def _load(spark, base_dir):
    return ops.location_load(tables.order_log(spark, base_dir))


def route_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready orders with their location's current route and its length."""
    routed = ops.attach_route(_ready(spark, base_dir), _routes(spark, base_dir))
    return routed.select("order_id", "location", "route", "route_length")


def unroutable_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready orders whose location has no current route."""
    return ops.unroutable(_ready(spark, base_dir), _routes(spark, base_dir)).select("order_id", "location", "seq")


def free_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current couriers with a null or blank location."""
    return ops.free_couriers(_couriers(spark, base_dir)).select("courier", "location", "event_time", "seq")


def location_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load per location after each Shipped or Delivered record."""
    return ops.location_load_history(tables.order_log(spark, base_dir))


def run_round(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> ops.Round:
    """One round over the current state of the logs in ``base_dir``."""
    return ops.dispatch_round(
        _ready(spark, base_dir), _routes(spark, base_dir), _couriers(spark, base_dir), _load(spark, base_dir), max_load
    )


def admit_orders(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> DataFrame:
    """The capacity gate: orders each location may ship now."""
    routed = ops.attach_route(_ready(spark, base_dir), _routes(spark, base_dir))
    admitted = ops.admit(routed, _load(spark, base_dir), max_load)
    return admitted.select("order_id", "location", "seq", F.col("admit_rank").cast("int"))


def dispatch_shipped(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> DataFrame:
    """Shipped records of one round."""
    return run_round(spark, base_dir, max_load).shipped


def dispatch_pending(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> DataFrame:
    """Ready orders the round could not ship, with the reason."""
    return run_round(spark, base_dir, max_load).pending


def dispatch_allocations(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> DataFrame:
    """Courier allocations of one round."""
    return run_round(spark, base_dir, max_load).allocations


def dispatch_load(spark: SparkSession, base_dir: str, max_load: int = DEFAULT_MAX_LOAD) -> DataFrame:
    """Load per location after one round."""
    return run_round(spark, base_dir, max_load).load


def release_due(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None, hold_seconds: int = 8
) -> DataFrame:
    """Release records for couriers whose hold ran out by ``as_of`` (default now)."""
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return ops.release_due(_couriers(spark, base_dir), moment, hold_seconds)


def dispatch_round_records(
    spark: SparkSession, base_dir: str, target: str | None = None, run_id: int | str = 0, max_load: int = DEFAULT_MAX_LOAD
) -> DataFrame:
    """Write one round back to the logs and return the records written.

    Shipments go to the order log and allocations to the courier log, both under
    ``target``, in one commit: a retry with the same ``run_id`` leaves one copy of each.
    """
    target = target or run_dir(spark, "dispatch_round_records")
    rnd = run_round(spark, base_dir, max_load)
    records = {codecs.ORDERS_TOPIC: logs.new_order_records(rnd.shipped), codecs.COURIERS_TOPIC: logs.new_courier_records(rnd.allocations)}
    logs.append_together(spark, target, records, run_id)
    entity = F.coalesce(*[F.get_json_object("record_key", f"$.{name}") for name in ("id", "bunnyName")]).alias("entity")
    orders, couriers = (
        logs.read_committed(spark, target, topic).select(F.lit(topic).alias("topic"), entity, "record_key", "record_value") for topic in records
    )
    return orders.union(couriers)


# Reference SQL (DuckDB dialect) over views named like the tables; tests compare
# the jobs above with it.
_BLANK_SQL = (
    r"regexp_full_match(coalesce({c}, ''), '[\s\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}"
    r"\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{1C}}-\x{{1F}}]*')"
)

_STATE_SQL = f"""
WITH cur AS (SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
ready AS (SELECT order_id, seq, location, event_time FROM cur WHERE status = 'EggIsReady'),
routes AS (SELECT location, route, CAST(len(route) AS INTEGER) AS route_length FROM (
  SELECT * FROM route_updates QUALIFY row_number() OVER (PARTITION BY location ORDER BY seq DESC) = 1)
  WHERE route IS NOT NULL),
couriers AS (SELECT * FROM courier_updates
  QUALIFY row_number() OVER (PARTITION BY courier ORDER BY seq DESC) = 1),
free AS (SELECT * FROM couriers WHERE {_BLANK_SQL.format(c='location')}),
moves AS (SELECT seq, location, status,
    sum(CASE WHEN status = 'Shipped' THEN 1 ELSE -1 END)
      OVER (PARTITION BY location ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s
  FROM order_events WHERE status IN ('Shipped', 'Delivered')),
history AS (SELECT seq, location, status,
    CAST(s - least(0, min(s) OVER (PARTITION BY location ORDER BY seq ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS load
  FROM moves),
load AS (SELECT location, load FROM history
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY seq DESC) = 1),
admitted AS (SELECT * FROM (
    SELECT r.order_id, r.location, r.seq, r.event_time, rt.route_length,
      CAST(row_number() OVER (PARTITION BY r.location ORDER BY r.seq) AS INTEGER) AS admit_rank,
      coalesce(l.load, 0) AS load_before
    FROM ready r JOIN routes rt USING (location) LEFT JOIN load l USING (location))
  WHERE admit_rank <= {{max_load}} - load_before),
paired AS (
  SELECT a.*, f.courier AS courier_name, f.event_time AS courier_event_time FROM
    (SELECT *, row_number() OVER (ORDER BY seq) AS k FROM admitted) a
    JOIN (SELECT *, row_number() OVER (ORDER BY courier) AS k FROM free) f USING (k)),
load_after AS (
  SELECT location, CAST(sum(n) AS BIGINT) AS load FROM (
    SELECT location, load AS n FROM load UNION ALL SELECT location, 1 FROM paired)
  GROUP BY location HAVING sum(n) > 0)
"""

ROUTE_LOOKUP_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT order_id, location, route, route_length FROM ready JOIN routes USING (location)
"""

UNROUTABLE_ORDERS_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT order_id, location, seq FROM ready WHERE location NOT IN (SELECT location FROM routes)
"""

FREE_COURIERS_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT courier, location, event_time, seq FROM free
"""

LOCATION_LOAD_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT seq, location, status, load FROM history
"""

ADMIT_ORDERS_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT order_id, location, seq, admit_rank FROM admitted
"""

DISPATCH_SHIPPED_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT order_id, location, event_time + INTERVAL 1 MILLISECOND AS event_time, 'Shipped' AS status,
       [courier_name] AS courier, route_length AS distance
FROM paired
"""

DISPATCH_PENDING_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT r.order_id, r.location, r.seq,
  CASE WHEN r.location NOT IN (SELECT location FROM routes) THEN 'no_route'
       WHEN coalesce(la.load, 0) >= 2 THEN 'at_capacity' ELSE 'no_courier' END AS reason
FROM ready r LEFT JOIN load_after la USING (location)
WHERE r.order_id NOT IN (SELECT order_id FROM paired)
"""

DISPATCH_ALLOCATIONS_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT courier_name AS courier, location, courier_event_time AS event_time FROM paired
"""

DISPATCH_LOAD_SQL = _STATE_SQL.replace("{max_load}", "2") + """
SELECT location, load FROM load_after
"""

RELEASE_DUE_SQL = _STATE_SQL.replace("{max_load}", "2") + f"""
SELECT courier, '' AS location, event_time, ingest_time + INTERVAL 8 SECOND AS due_time
FROM couriers
WHERE NOT {_BLANK_SQL.format(c='location')} AND ingest_time + INTERVAL 8 SECOND <= current_timestamp
"""
