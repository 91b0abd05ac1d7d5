"""Checks of what the logs say: captures that do not decode, and couriers in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.operators.ordering import running_totals
from hatchery.plans.history import order_lifecycle
from hatchery.session import materialize, run_dir
from hatchery.sources import codecs, tables


def raw_topic_audit(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per topic and partition: stored rows, distinct records, deletions, and how many decode or not.

    Records that do not decode are written to ``quarantine`` (default: a new folder
    under the shared folder), with their topic, key and value.
    """
    checked = materialize(codecs.check_records(tables.raw_records(spark, base_dir)))
    rejected = checked.where("not decoded").drop("copies", "decoded")
    rejected.write.mode("overwrite").parquet(quarantine or run_dir(spark, "quarantine"))
    return checked.groupBy("topic", "log_partition").agg(
        F.sum("copies").alias("stored_rows"), F.count("*").alias("records"), F.count_if(F.col("record_value").isNull()).alias("deletions"),
        F.count_if("decoded").alias("decoded"), F.count_if(~F.col("decoded")).alias("rejected"),
    )


def double_booked_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose courier carried other orders at the same time, with the number of these.

    No pair is listed.  Of a courier's deliveries, those that began before this one ended
    overlap it, except those that had ended before it began.  Both numbers come from
    one sort of all beginnings and ends.  Since every earlier courier adds as many
    beginnings as ends, the running totals need not start anew for each courier, and a
    courier with a third of all deliveries spreads over many tasks.
    """
    trips = order_lifecycle(spark, base_dir).where("courier is not null and shipped_at < delivered_at")
    moments = F.explode(F.array(
        F.struct(F.col("delivered_at").alias("at"), F.lit(0).alias("begins")), F.struct(F.col("shipped_at").alias("at"), F.lit(1).alias("begins")),
    )).alias("m")
    # An end comes before a beginning at the same time, so these do not overlap.
    events = trips.select("order_id", "courier", moments).select("order_id", "courier", "m.*")
    begins = F.col("begins").cast("long")
    counted = running_totals(events, ["courier", "at", "begins", "order_id"], {"begun": begins, "ended": 1 - begins})
    overlaps = F.sum(F.when(F.col("begins") == 0, F.col("begun")).otherwise(-F.col("ended"))) - 1
    times = [F.max(F.when(F.col("begins") == i, F.col("at"))).alias(name) for i, name in ((1, "shipped_at"), (0, "delivered_at"))]
    found = counted.groupBy("order_id", "courier").agg(*times, overlaps.alias("overlaps"))
    return found.where("overlaps > 0").select("order_id", "courier", "shipped_at", "delivered_at", "overlaps")


# Reference SQL (DuckDB dialect) over views named like the tables.
DOUBLE_BOOKED_DELIVERIES_SQL = """
WITH latest AS (SELECT order_id, courier[1] AS courier FROM order_events WHERE status = 'Shipped'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
times AS (SELECT order_id, min(event_time) FILTER (status = 'Shipped') AS shipped_at,
  min(event_time) FILTER (status = 'Delivered') AS delivered_at FROM order_events GROUP BY order_id),
trips AS (SELECT * FROM latest JOIN times USING (order_id) WHERE courier IS NOT NULL AND shipped_at < delivered_at)
SELECT a.order_id, a.courier, a.shipped_at, a.delivered_at, count(*) AS overlaps
FROM trips a JOIN trips b ON a.courier = b.courier AND a.order_id <> b.order_id
  AND a.shipped_at < b.delivered_at AND b.shipped_at < a.delivered_at
GROUP BY ALL
"""
