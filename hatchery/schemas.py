"""Explicit schemas of the logs and reports.

Nothing is inferred: every reader passes one of these, so a scan never samples
the data and a column missing from a file reads as null instead of failing.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The order topic, typed: one row per record, `seq` is the log position.
ORDER_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("order_id", StringType()),
        StructField("location", StringType()),
        StructField("event_time", TimestampType()),
        StructField("status", StringType()),
        StructField("courier", ArrayType(StringType())),
        StructField("distance", IntegerType()),
        StructField("ingest_time", TimestampType()),
    ]
)

# The courier location topic, typed.  A null or blank location means free.
COURIER_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("courier", StringType()),
        StructField("location", StringType()),
        StructField("event_time", TimestampType()),
        StructField("ingest_time", TimestampType()),
    ]
)

# The location route topic, typed.  A null route deletes the location's route.
ROUTE_LOG = StructType(
    [
        StructField("seq", LongType()),
        StructField("location", StringType()),
        StructField("route", ArrayType(StringType())),
        StructField("ingest_time", TimestampType()),
    ]
)

# The current route table: one row per location with a live route.
CURRENT_ROUTE = StructType(
    [
        StructField("location", StringType()),
        StructField("route", ArrayType(StringType())),
        StructField("route_length", IntegerType()),
        StructField("seq", LongType()),
    ]
)

# Keyed JSON records of all topics, as a broker would hand them out.
RAW_RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("record_key", StringType()),
        StructField("record_value", StringType()),
        StructField("record_time", TimestampType()),
    ]
)

# New orders from the shop front.
ORDER_INTAKE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("location", StringType()),
        StructField("event_time", TimestampType()),
        StructField("status", StringType()),
        StructField("courier", ArrayType(StringType())),
    ]
)

# Order records as the jobs append them to the order log (no seq yet).
ORDER_RECORD = StructType(
    [
        StructField("order_id", StringType()),
        StructField("location", StringType()),
        StructField("event_time", TimestampType()),
        StructField("status", StringType()),
        StructField("courier", ArrayType(StringType())),
        StructField("distance", IntegerType()),
    ]
)

# Stored delivery duration report, as written by an earlier run.
DURATION_REPORT_STORED = StructType(
    [
        StructField("order_id", StringType()),
        StructField("location", StringType()),
        StructField("duration_seconds", LongType()),
        StructField("delivery_ts", TimestampType()),
    ]
)

# Report tables: (schema, key columns).
FULFILMENT_REPORT = StructType(
    [
        StructField("event_timestamp", TimestampType()),
        StructField("order_status", StringType()),
        StructField("order_count", LongType()),
    ]
)
DURATION_REPORT = StructType(
    [
        StructField("order_id", StringType()),
        StructField("location", StringType()),
        StructField("duration_seconds", LongType()),
        StructField("deliveryTimestamp", TimestampType()),
    ]
)
ASSIGNMENT_REPORT = StructType(
    [
        StructField("current_location", StringType()),
        StructField("bunnies_count", LongType()),
    ]
)
UNDELIVERED_REPORT = StructType(
    [
        StructField("deliveryLocation", StringType()),
        StructField("order_count", LongType()),
        StructField("measurement_date", TimestampType()),
    ]
)
PER_COURIER_REPORT = StructType(
    [
        StructField("bunnyName", StringType()),
        StructField("deliveredOrders", LongType()),
    ]
)

REPORTS = {
    "order_fulfilment_report": (FULFILMENT_REPORT, ["order_status"]),
    "delivery_duration_report": (DURATION_REPORT, ["order_id"]),
    "bunny_assignment": (ASSIGNMENT_REPORT, ["current_location"]),
    "undelivered_orders": (UNDELIVERED_REPORT, ["deliveryLocation"]),
    "delivered_per_bunny": (PER_COURIER_REPORT, ["bunnyName"]),
}
