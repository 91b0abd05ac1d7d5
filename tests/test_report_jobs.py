"""Report tables: replace, upsert, delete of emptied keys, idempotent reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.plans import records, report_jobs, reports
from hatchery.sources.sinks import KeyedTable
from tests.oracle import canonical, spark_rows

AS_OF = dt.datetime(2026, 4, 1)


def rows(df):
    return canonical(spark_rows(df)[1])


def test_refresh_all_reports(spark, sf0001, scratch):
    summary = {r.report: r for r in report_jobs.refresh_all_reports(spark, sf0001, scratch, AS_OF).collect()}
    assert set(summary) == set(schemas.REPORTS)
    ful = report_jobs.report_table(spark, scratch, report_jobs.FULFILMENT).read()
    assert rows(ful) == rows(reports.fulfilment_report(spark, sf0001, AS_OF))
    assert summary[report_jobs.DURATIONS].row_count == reports.delivery_duration_report(spark, sf0001).count()
    again = {r.report: r for r in report_jobs.refresh_all_reports(spark, sf0001, scratch, AS_OF).collect()}
    assert again[report_jobs.FULFILMENT].row_count == summary[report_jobs.FULFILMENT].row_count


def test_emptied_keys_are_deleted(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/u", schemas.UNDELIVERED_REPORT, ["deliveryLocation"])
    first = spark.createDataFrame([("A", 2, AS_OF), ("B", 1, AS_OF)], schemas.UNDELIVERED_REPORT)
    table.replace(first)
    # B's last open order was delivered: the new computation has no B row.
    table.replace(spark.createDataFrame([("A", 2, AS_OF)], schemas.UNDELIVERED_REPORT))
    assert [r.deliveryLocation for r in table.read().collect()] == ["A"]


def test_upsert_and_delete_by_key(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/p", schemas.PER_COURIER_REPORT, ["bunnyName"])
    table.upsert(spark.createDataFrame([("a", 1), (None, 2)], schemas.PER_COURIER_REPORT))
    table.upsert(
        spark.createDataFrame([("a", 5)], schemas.PER_COURIER_REPORT),
        deletes=spark.createDataFrame([(None,)], "bunnyName string"),
    )
    assert rows(table.read()) == [("a", 5)]
    # Rewriting the same version is a retry: it replaces, never duplicates.
    table.upsert(
        spark.createDataFrame([("a", 5)], schemas.PER_COURIER_REPORT),
        deletes=spark.createDataFrame([(None,)], "bunnyName string"),
        version=2,
    )
    assert rows(table.read()) == [("a", 5)]


def test_duration_upsert_job_is_idempotent(spark, sf0001, scratch):
    target = f"{scratch}/durations"
    report_jobs.upsert_delivery_durations_job(spark, sf0001, target)
    table = KeyedTable(spark, target, schemas.DURATION_REPORT, ["order_id"])
    once = rows(table.read())
    report_jobs.upsert_delivery_durations_job(spark, sf0001, target)
    assert rows(table.read()) == once
    assert once == rows(records.upsert_delivery_durations(spark, sf0001))
    assert table.read().filter(F.col("order_id").isNull()).count() == 0


def test_a_change_rewrites_one_bucket(spark, scratch):
    table = KeyedTable(spark, scratch, schemas.PER_COURIER_REPORT, ["bunnyName"], buckets=8)
    names = [None, *[f"courier {i}" for i in range(100)]]
    table.upsert(spark.createDataFrame([(n, 1) for n in names], schemas.PER_COURIER_REPORT))
    change = spark.createDataFrame([("courier 7", 2)], schemas.PER_COURIER_REPORT)
    for _ in range(2):  # the second time is a retry
        table.upsert(change, version=2)
        assert len([f for f in os.listdir(f"{scratch}/files/version=2") if f.startswith("bucket=")]) == 1
        assert rows(table.read()) == canonical([(n, 2 if n == "courier 7" else 1) for n in names])
    assert rows(table.read(1)) == canonical([(n, 1) for n in names])
    # A table opened with another number of buckets keeps its own, and a bucket may become empty.
    again = KeyedTable(spark, scratch, schemas.PER_COURIER_REPORT, ["bunnyName"], buckets=3)
    again.upsert(change.limit(0), deletes=table.read().select("bunnyName"))
    assert again.read().count() == 0 and again.latest_version() == 3
    assert len(again.unused_files(keep=1)) == 9 and again.unused_files(keep=3) == []
    again.upsert(change)
    assert again.reset() == 5 and again.read().count() == 0
