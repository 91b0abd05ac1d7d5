"""Streams equal their batch jobs, for any split into micro-batches and
across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.plans import records, reports, state
from hatchery.sources import tables
from hatchery.streaming import jobs
from hatchery.streaming import queries as sq
from tests.oracle import canonical, spark_rows


def split_log(df, folder, parts, order="seq"):
    """Write ``df`` as ``parts`` files in ``order``, one write each, so the
    file source picks them up in that order."""
    keys = [order] if isinstance(order, str) else list(order)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*keys)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def rows(df, drop=()):
    return canonical(spark_rows(df.drop(*drop))[1])


@pytest.fixture(scope="module")
def split_orders(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    split_log(tables.order_log(spark, sf0001), folder, 4)
    return folder + "/*"


@pytest.fixture(scope="module")
def split_couriers(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("couriers"))
    split_log(tables.courier_log(spark, sf0001), folder, 3)
    return folder + "/*"


def test_current_orders_stream(spark, sf0001, split_orders, scratch):
    out = sq.stream_current_orders(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                                   target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(state.current_orders(spark, sf0001))


def test_current_couriers_stream(spark, sf0001, split_couriers, scratch):
    out = sq.stream_current_couriers(spark, sf0001, source=split_couriers, max_files_per_trigger=1,
                                     target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(state.current_couriers(spark, sf0001))


def test_current_routes_stream(spark, odd, scratch):
    out = sq.stream_current_routes(spark, odd, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(state.current_routes(spark, odd))


def test_fulfilment_stream(spark, sf0001, split_orders, scratch):
    out = sq.stream_fulfilment(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                               target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out, ["event_timestamp"]) == rows(reports.fulfilment_report(spark, sf0001), ["event_timestamp"])


def test_undelivered_stream(spark, sf0001, split_orders, scratch):
    out = sq.stream_undelivered(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                                target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out, ["measurement_date"]) == rows(reports.undelivered_report(spark, sf0001), ["measurement_date"])


def test_courier_assignment_stream(spark, sf0001, split_couriers, scratch):
    out = sq.stream_courier_assignment(spark, sf0001, source=split_couriers, max_files_per_trigger=1,
                                       target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(reports.courier_assignment_report(spark, sf0001))


def test_delivered_per_courier_stream(spark, sf0001, split_orders, scratch):
    out = sq.stream_delivered_per_courier(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                                          target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(reports.delivered_per_courier_report(spark, sf0001))


def test_delivery_duration_stream(spark, sf0001, split_orders, scratch):
    out = sq.stream_delivery_duration(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                                      target=f"{scratch}/t", checkpoint=f"{scratch}/c", lateness="1 day")
    assert rows(out) == rows(reports.delivery_duration_report(spark, sf0001))
    assert sq.late_rows(spark, f"{scratch}/t").agg(F.sum("late_rows")).first()[0] == 0


def test_delivery_duration_stream_drops_late_rows(spark, sf0001, tmp_path_factory, scratch):
    folder = str(tmp_path_factory.mktemp("fine"))
    split_log(tables.order_log(spark, sf0001), folder, 20)
    out = sq.stream_delivery_duration(spark, sf0001, source=folder + "/*", max_files_per_trigger=1,
                                      target=f"{scratch}/t", checkpoint=f"{scratch}/c", lateness="1 second")
    dropped = sq.late_rows(spark, f"{scratch}/t").agg(F.sum("late_rows")).first()[0]
    assert dropped > 0
    # Every reported order has a New and a Delivered record in the log.
    log = tables.order_log(spark, sf0001)
    ends = log.filter(F.col("status") == "Delivered").select("order_id").distinct()
    starts = log.filter(F.col("status") == "New").select("order_id").distinct()
    assert out.join(ends, "order_id", "left_anti").count() == 0
    assert out.join(starts, "order_id", "left_anti").count() == 0


def test_stage_and_intake_streams(spark, sf0001, split_orders, scratch):
    ready = sq.stream_advance_ready(spark, sf0001, source=split_orders, max_files_per_trigger=1,
                                    target=f"{scratch}/r", checkpoint=f"{scratch}/rc")
    assert rows(ready) == rows(records.advance_ready(spark, sf0001))
    delivered = sq.stream_advance_delivered(spark, sf0001, target=f"{scratch}/d", checkpoint=f"{scratch}/dc")
    assert rows(delivered) == rows(records.advance_delivered(spark, sf0001))
    intake = sq.stream_intake_new_orders(spark, sf0001, target=f"{scratch}/i", checkpoint=f"{scratch}/ic")
    assert rows(intake) == rows(records.intake_new_orders(spark, sf0001))


def test_decode_stream(spark, odd, scratch):
    out = sq.stream_decode_orders(spark, odd, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(records.decode_orders(spark, odd))
    assert rows(sq.quarantined(spark, f"{scratch}/t")) == rows(records.decode_order_rejects(spark, odd))


def test_decode_stream_copies_across_batches(spark, odd, tmp_path_factory, scratch):
    folder = str(tmp_path_factory.mktemp("raw"))
    raw = tables.raw_records(spark, odd)
    split_log(raw, folder, 3, order=["log_partition", "log_offset"])
    # A later file repeats records already seen, as a re-sending writer would.
    raw.filter(F.col("log_offset") % 4 == 0).coalesce(1).write.parquet(os.path.join(folder, "part999"))
    out = sq.stream_decode_orders(spark, odd, source=folder + "/*", max_files_per_trigger=1,
                                  target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(records.decode_orders(spark, odd))
    assert rows(sq.quarantined(spark, f"{scratch}/t")) == rows(records.decode_order_rejects(spark, odd))


def test_restart_midway(spark, sf0001, tmp_path_factory, scratch):
    """Stop after half the files, add the rest, restart on the same checkpoint."""
    folder = str(tmp_path_factory.mktemp("restart"))
    log = tables.order_log(spark, sf0001)
    median = log.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = log.filter(F.col("seq") <= median), log.filter(F.col("seq") > median)
    split_log(first, os.path.join(folder, "a"), 2)
    kwargs = dict(source=folder + "/*/*", max_files_per_trigger=1, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    sq.stream_fulfilment(spark, sf0001, **kwargs)
    split_log(second, os.path.join(folder, "b"), 2)
    out = sq.stream_fulfilment(spark, sf0001, **kwargs)
    assert rows(out, ["event_timestamp"]) == rows(reports.fulfilment_report(spark, sf0001), ["event_timestamp"])


def test_current_routes_stream_across_batches(spark, odd, tmp_path_factory, scratch):
    """Deletions and re-additions of routes spread over several micro-batches."""
    folder = str(tmp_path_factory.mktemp("routes"))
    split_log(tables.route_log(spark, odd), folder, 3)
    out = sq.stream_current_routes(spark, odd, source=folder + "/*", max_files_per_trigger=1,
                                   target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert rows(out) == rows(state.current_routes(spark, odd))


def test_durations_wait_for_the_watermark(spark, scratch):
    # Orders made up for the test.  A match shows once the watermark has passed it, across stops, and nothing old stays buffered.
    start = dt.datetime(2024, 1, 1)
    files = [
        [("a", 0, "New"), ("b", 10, "New"), ("a", 60, "Delivered")],
        [("b", 20, "Delivered"), ("c", 100, "New"), ("c", 5, "New")],  # c's second row is late
        [("d", 4000, "New"), ("c", 130, "Delivered")],
        [("d", 4030, "Delivered")],
    ]
    shown, seq = [], 0
    for i, part in enumerate(files):
        log = []
        for order, second, status in part:
            seq += 1
            log.append((seq, order, "x", start + dt.timedelta(seconds=second), status, None, None, start))
        spark.createDataFrame(log, schemas.ORDER_LOG).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
        kwargs = dict(source=f"{scratch}/in/*", target=f"{scratch}/t", checkpoint=f"{scratch}/c", lateness="50 seconds")
        report = sq.stream_delivery_duration(spark, "", last=i == len(files) - 1, **kwargs)
        shown.append({r["order_id"]: r["duration_seconds"] for r in report.collect()})
    assert shown == [{}, {"b": 10}, {"a": 60, "b": 10, "c": 30}, {"a": 60, "b": 10, "c": 30, "d": 30}]
    assert sq.late_rows(spark, f"{scratch}/t").agg(F.sum("late_rows")).first()[0] == 1
    last = spark.read.schema(jobs.BUFFERED + ", batch int").parquet(f"{scratch}/t_buffer").where("batch > 1")
    assert {r["order_id"] for r in last.collect()} <= {"d"}
