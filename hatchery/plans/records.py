"""Jobs on keyed records: decode, encode, round trip, topic reads, stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.operators import patterns, stages
from hatchery.session import run_dir
from hatchery.sources import codecs, logs, tables, topics
from hatchery.sources.sinks import merge_by_key


def _orders(spark, base_dir):
    return codecs.topic_records(tables.raw_records(spark, base_dir), codecs.ORDERS_TOPIC)


def decode_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order records of the raw log, typed, with defaults applied."""
    return codecs.decode_orders(_orders(spark, base_dir)).rows


def decode_order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order records that cannot be decoded, with their raw value."""
    return codecs.decode_orders(_orders(spark, base_dir)).rejects


def decode_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded courier location records."""
    raw = codecs.topic_records(tables.raw_records(spark, base_dir), codecs.COURIERS_TOPIC)
    return codecs.decode_couriers(raw).rows


def decode_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded route records; deletions kept as null routes."""
    raw = codecs.topic_records(tables.raw_records(spark, base_dir), codecs.ROUTES_TOPIC)
    return codecs.decode_routes(raw).rows


def current_orders_from_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order table from raw order records, deletions applied."""
    return codecs.current_orders_from_records(_orders(spark, base_dir))


def decode_orders_job(spark: SparkSession, base_dir: str, target: str, quarantine: str) -> None:
    """Decode the raw order topic into ``target``; rejects go to ``quarantine``."""
    decoded = codecs.decode_orders(_orders(spark, base_dir))
    decoded.rows.write.mode("overwrite").parquet(target)
    decoded.rejects.write.mode("overwrite").parquet(quarantine)


def encode_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log as keyed JSON records."""
    return codecs.encode_orders(tables.order_log(spark, base_dir))


def encode_courier_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The courier log as keyed JSON records."""
    return codecs.encode_couriers(tables.courier_log(spark, base_dir))


def write_order_log(spark: SparkSession, base_dir: str, target: str) -> None:
    """Write the order log as keyed records to ``target`` (a rerun replaces it)."""
    logs.write_records(logs.order_records(tables.order_log(spark, base_dir)), target)


def log_round_trip(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the order log as keyed records to ``target`` (default: a new
    folder under the shared folder) and read it back, typed."""
    target = target or run_dir(spark, "log_round_trip")
    write_order_log(spark, base_dir, target)
    return logs.read_order_log(spark, target)


def read_topic(
    spark: SparkSession, base_dir: str, topic: str = codecs.ORDERS_TOPIC, start: dict[int, int] | None = None
) -> DataFrame:
    """Records of one topic from the given starting offsets (default: earliest)."""
    return topics.read_topic(tables.raw_records(spark, base_dir), topic, start)


def advance_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """EggIsReady records for every New record, 5-9 s later."""
    return stages.advance_ready(tables.order_log(spark, base_dir))


def advance_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered records for every Shipped record, d..2d-1 s later."""
    return stages.advance_delivered(tables.order_log(spark, base_dir))


def advance_job(spark: SparkSession, base_dir: str, target_log: str, stage: str, run_id: str) -> DataFrame:
    """Run a stage job over the log and append its records to ``target_log``.

    Records are labelled with the five-second arrival batch of their input
    (keyed by location for the delivery stage) and keyed by order id.
    """
    log = tables.order_log(spark, base_dir)
    fn = {"ready": stages.advance_ready, "delivered": stages.advance_delivered}[stage]
    out = fn(log.withColumn("__batch", F.window("ingest_time", "5 seconds").start))
    records = codecs.encode_orders(out.withColumn("seq", F.lit(None).cast("long"))).drop("seq")
    logs.append_records(
        records.select(
            F.lit(None).cast("long").alias("log_offset"), "record_key", "record_value", F.current_timestamp().alias("record_time")
        ),
        target_log,
        run_id,
    )
    return out


def intake_new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop-front orders as New order records, repeats kept."""
    return stages.intake_orders(tables.order_intake(spark, base_dir))


def intake_job(spark: SparkSession, base_dir: str, target_log: str, run_id: str) -> None:
    """Append shop-front orders to the order log at ``target_log``, keyed by order id."""
    rows = stages.intake_orders(tables.order_intake(spark, base_dir))
    records = codecs.encode_orders(rows.withColumn("seq", F.lit(None).cast("long"))).drop("seq")
    logs.append_records(
        records.select(
            F.lit(None).cast("long").alias("log_offset"), "record_key", "record_value", F.current_timestamp().alias("record_time")
        ),
        target_log,
        run_id,
    )


def control_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courier and route logs merged into one tagged stream."""
    return stages.control_events(tables.courier_log(spark, base_dir), tables.route_log(spark, base_dir))


def fulfilment_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed bucket count changes as each record updates its order."""
    return stages.bucket_changes(tables.order_log(spark, base_dir))


def _merge_durations(spark, base_dir):
    changes = patterns.delivery_duration(tables.order_log(spark, base_dir))
    stored = tables.stored_duration_report(spark, base_dir).withColumnRenamed("delivery_ts", "deliveryTimestamp")
    return merge_by_key(stored, changes, ["order_id"])


def upsert_delivery_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored duration report after merging fresh durations by order id."""
    return _merge_durations(spark, base_dir)


# Reference SQL (DuckDB dialect) over views named like the tables; tests compare
# the jobs above with it.
_ORDER_RECORDS = """(SELECT * FROM raw_records WHERE topic = 'orders'
  QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset) = 1)"""

_DECODED_ORDERS = f"""(
  SELECT log_partition, log_offset, record_value,
    CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT'
      AND regexp_matches(record_value, '\\}}\\s*$')
      AND json_type(record_value, '$.id') = 'VARCHAR'
      AND json_type(record_value, '$.deliveryLocation') = 'VARCHAR'
      AND json_type(record_value, '$.status') = 'VARCHAR'
      AND json_extract_string(record_value, '$.status') IN ('New', 'EggIsReady', 'Shipped', 'Delivered')
      AND json_type(record_value, '$.eventTime') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(record_value, '$.eventTime'),
            '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,3}})?')
      AND try_strptime(json_extract_string(record_value, '$.eventTime'),
            ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) IS NOT NULL ELSE false END AS ok
  FROM {_ORDER_RECORDS} WHERE record_value IS NOT NULL)"""

DECODE_ORDER_REJECTS_SQL = f"""
SELECT log_partition, log_offset, record_value FROM {_DECODED_ORDERS} WHERE NOT coalesce(ok, false)
"""

ENCODE_KEYS_SQL = """
SELECT seq, '{"id":' || to_json(order_id) || '}' AS record_key FROM order_events
"""

CONTROL_EVENTS_SQL = """
SELECT 'courier' AS kind, courier AS entity, seq, courier, location, CAST(NULL AS VARCHAR[]) AS route,
       event_time, ingest_time FROM courier_updates
UNION ALL
SELECT 'route', location, seq, NULL, location, route, NULL, ingest_time FROM route_updates
"""

INTAKE_NEW_ORDERS_SQL = """
SELECT order_id, location, event_time, status, [NULL::VARCHAR] AS courier, NULL::INTEGER AS distance
FROM order_intake
"""

FULFILMENT_CHANGELOG_SQL = """
WITH b AS (
  SELECT order_id, seq, CASE WHEN status = 'New' THEN 'Open'
    WHEN status IN ('EggIsReady', 'Shipped') THEN 'In Progress' ELSE 'Delivered' END AS bucket
  FROM order_events),
p AS (SELECT *, lag(bucket) OVER (PARTITION BY order_id ORDER BY seq) AS prev FROM b)
SELECT seq, bucket AS order_status, 1 AS delta FROM p WHERE prev IS NULL OR prev <> bucket
UNION ALL
SELECT seq, prev, -1 FROM p WHERE prev IS NOT NULL AND prev <> bucket
"""
