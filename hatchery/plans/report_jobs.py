"""Jobs that write the five report tables.

Each report is a ``KeyedTable`` under a target folder given by the caller.
Count reports are complete recomputations, so a run replaces the table:
keys that no longer have rows (a bucket, location or label that became
empty) are deleted.  The duration report is upserted by order id and never
loses rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.plans import reports
from hatchery.session import default_partitions, run_dir
from hatchery.sources import tables
from hatchery.sources.sinks import KeyedTable

FULFILMENT = "order_fulfilment_report"
DURATIONS = "delivery_duration_report"
ASSIGNMENT = "bunny_assignment"
UNDELIVERED = "undelivered_orders"
PER_COURIER = "delivered_per_bunny"


def report_table(spark: SparkSession, target_root: str, name: str) -> KeyedTable:
    schema, keys = schemas.REPORTS[name]
    # Only the duration report grows with the orders.
    buckets = default_partitions(spark) if name == DURATIONS else 1
    return KeyedTable(spark, f"{target_root.rstrip('/')}/{name}", schema, keys, buckets)


def write_fulfilment_report(spark: SparkSession, base_dir: str, target_root: str, as_of: dt.datetime | None = None) -> int:
    """Replace the fulfilment report with current bucket counts."""
    return report_table(spark, target_root, FULFILMENT).replace(reports.fulfilment_report(spark, base_dir, as_of))


def write_undelivered_report(spark: SparkSession, base_dir: str, target_root: str, as_of: dt.datetime | None = None) -> int:
    """Replace the undelivered orders report with current counts per location."""
    return report_table(spark, target_root, UNDELIVERED).replace(reports.undelivered_report(spark, base_dir, as_of))


def write_courier_assignment_report(spark: SparkSession, base_dir: str, target_root: str) -> int:
    """Replace the courier assignment report with current counts per label."""
    return report_table(spark, target_root, ASSIGNMENT).replace(reports.courier_assignment_report(spark, base_dir))


def write_delivered_per_courier_report(spark: SparkSession, base_dir: str, target_root: str) -> int:
    """Upsert Delivered counts per courier name."""
    return report_table(spark, target_root, PER_COURIER).upsert(reports.delivered_per_courier_report(spark, base_dir))


def write_delivery_duration_report(spark: SparkSession, base_dir: str, target_root: str) -> int:
    """Upsert the latest duration per order; rows of other orders stay."""
    return report_table(spark, target_root, DURATIONS).upsert(reports.delivery_duration_report(spark, base_dir))


def refresh_all_reports(
    spark: SparkSession, base_dir: str, target_root: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Reset the five report tables and rebuild them from the logs.

    Each table is reset and rebuilt in one commit (its new version holds
    exactly the recomputed rows), so readers never see an emptied report.
    Returns one row per report: its name, the version written and its row
    count, read back from the written tables.
    """
    root = target_root or run_dir(spark, "reports")
    rebuilt = {
        FULFILMENT: reports.fulfilment_report(spark, base_dir, as_of),
        UNDELIVERED: reports.undelivered_report(spark, base_dir, as_of),
        ASSIGNMENT: reports.courier_assignment_report(spark, base_dir),
        PER_COURIER: reports.delivered_per_courier_report(spark, base_dir),
        DURATIONS: reports.delivery_duration_report(spark, base_dir),
    }
    summaries = []
    for name, rows in rebuilt.items():
        table = report_table(spark, root, name)
        version = table.replace(rows)
        summaries.append(
            table.read(version).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(version).cast("long").alias("version"), "row_count"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def upsert_delivery_durations_job(spark: SparkSession, base_dir: str, target: str) -> int:
    """Merge fresh durations into the stored report at ``target``.

    The first run seeds the table from the stored report in ``base_dir``;
    rerunning leaves the table unchanged.
    """
    table = KeyedTable(spark, target, schemas.DURATION_REPORT, ["order_id"], default_partitions(spark))
    if table.latest_version() == 0:
        stored = tables.stored_duration_report(spark, base_dir).withColumnRenamed("delivery_ts", "deliveryTimestamp")
        table.replace(stored)
    return table.upsert(reports.delivery_duration_report(spark, base_dir))
