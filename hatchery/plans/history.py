"""The order log over time: one wide row per order, and the fulfilment counts of every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatchery.functions import (
    BUCKET_DELIVERED, BUCKET_IN_PROGRESS, BUCKET_OPEN, DELIVERED, EGG_IS_READY, NEW, SHIPPED, first_element, status_bucket,
)
from hatchery.sources import tables


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each order was placed, ready, shipped and delivered, where to and by whom.

    Times are the earliest of their status, as recorded; the location is the latest
    one, and the courier that of the latest Shipped record.
    """
    status = F.col("status")
    times = {"placed_at": NEW, "ready_at": EGG_IS_READY, "shipped_at": SHIPPED, "delivered_at": DELIVERED}
    return tables.order_log(spark, base_dir).groupBy("order_id").agg(
        F.max_by("location", "seq").alias("location"),
        F.max_by(first_element("courier"), F.when(status == SHIPPED, F.col("seq"))).alias("courier"),
        *[F.min(F.when(status == s, F.col("event_time"))).alias(name) for name, s in times.items()],
    )


def fulfilment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per fulfilment bucket at the end of every hour in which records arrived.

    Only an order's moves between buckets are counted, as +1 and -1 in their hour, and
    then summed over the hours, so the work follows the log and not hours times orders.
    """
    log = tables.order_log(spark, base_dir).select("order_id", "seq", "status", F.window("ingest_time", "1 hour")["end"].alias("hour_end"))
    hourly = log.groupBy("order_id", "hour_end").agg(F.max("seq").alias("seq"), F.max_by(status_bucket("status"), "seq").alias("bucket"))
    by_hour = Window.partitionBy("order_id").orderBy("hour_end")
    newest = F.max("seq").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    states = hourly.withColumn("newest", newest).where("newest is null or seq > newest")
    states = states.withColumn("before", F.lag("bucket").over(by_hour))
    moves = states.select("hour_end", F.explode(F.array(
        F.struct(F.col("bucket").alias("order_status"), F.lit(1).alias("n")),
        F.struct(F.col("before").alias("order_status"), F.lit(-1).alias("n")),
    )).alias("move")).select("hour_end", "move.*").where("order_status is not null")
    # One row per hour and bucket from here on.
    buckets = F.explode(F.array(*[F.lit(b) for b in (BUCKET_OPEN, BUCKET_IN_PROGRESS, BUCKET_DELIVERED)]))
    grid = log.select("hour_end").distinct().select("hour_end", buckets.alias("order_status"), F.lit(0).alias("n"))
    change = moves.unionByName(grid).groupBy("hour_end", "order_status").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("order_status").orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    return change.select("hour_end", "order_status", F.sum("n").over(upto).alias("order_count")).where("order_count > 0")


# Reference SQL (DuckDB dialect) over views named like the tables.
ORDER_LIFECYCLE_SQL = """
SELECT order_id, (SELECT l.location FROM order_events l WHERE l.order_id IS NOT DISTINCT FROM o.order_id ORDER BY l.seq DESC LIMIT 1) AS location,
  (SELECT s.courier[1] FROM order_events s WHERE s.order_id IS NOT DISTINCT FROM o.order_id AND s.status = 'Shipped' ORDER BY s.seq DESC LIMIT 1) AS courier,
  min(event_time) FILTER (status = 'New') AS placed_at, min(event_time) FILTER (status = 'EggIsReady') AS ready_at,
  min(event_time) FILTER (status = 'Shipped') AS shipped_at, min(event_time) FILTER (status = 'Delivered') AS delivered_at
FROM order_events o GROUP BY order_id
"""

FULFILMENT_HISTORY_SQL = """
WITH hours AS (SELECT DISTINCT date_trunc('hour', ingest_time) + INTERVAL 1 HOUR AS hour_end FROM order_events WHERE ingest_time IS NOT NULL),
latest AS (SELECT hour_end, order_id, arg_max(coalesce(status, ''), seq) AS status
  FROM hours JOIN order_events ON ingest_time < hour_end GROUP BY ALL)
SELECT hour_end, CASE WHEN status = 'New' THEN 'Open' WHEN status IN ('EggIsReady', 'Shipped') THEN 'In Progress' ELSE 'Delivered' END AS order_status,
  count(*) AS order_count
FROM latest GROUP BY ALL
"""
