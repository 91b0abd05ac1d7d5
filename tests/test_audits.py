"""Audits of the logs equal plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.plans import audits, records
from hatchery.sources import tables
from hatchery.streaming import queries as sq
from tests.oracle import assert_same
from tests.test_streaming import rows, split_log


def test_double_bookings_equal_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(audits.double_booked_deliveries(spark, base), base, audits.DOUBLE_BOOKED_DELIVERIES_SQL)


def test_double_bookings_of_a_busy_courier(spark, scratch):
    # Deliveries made up for the test: one courier has most of them, and many begin or end at the same second.
    rng, start, trips, log = random.Random(1), dt.datetime(2024, 1, 1), [], []
    for i in range(300):
        begin = rng.randrange(400)
        trips.append((f"o{i}", rng.choice(["busy", "busy", "other"]), begin, begin + rng.randrange(0, 9)))
        for status, at in (("Shipped", trips[-1][2]), ("Delivered", trips[-1][3])):
            log.append((len(log), f"o{i}", "x", start + dt.timedelta(seconds=at), status, [trips[-1][1]], 1, start))
    spark.createDataFrame(log, schemas.ORDER_LOG).write.parquet(f"{scratch}/order_events.parquet")
    trips = [t for t in trips if t[2] < t[3]]
    wanted = {a[0]: sum(a[0] != b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in trips) for a in trips}
    found = {r["order_id"]: r["overlaps"] for r in audits.double_booked_deliveries(spark, scratch).collect()}
    assert found == {k: n for k, n in wanted.items() if n}


def test_topic_audit_agrees_with_the_decoders(spark, odd, scratch):
    raw = tables.raw_records(spark, odd)
    # Records made up for the test: a topic that nobody knows.
    strange = raw.limit(3).withColumn("topic", F.lit("other"))
    raw.union(raw.where("log_offset % 3 = 0")).union(strange).write.parquet(f"{scratch}/raw_records.parquet")
    audit = {(r["topic"], r["log_partition"]): r for r in audits.raw_topic_audit(spark, scratch, f"{scratch}/bad").collect()}
    assert sum(r["stored_rows"] for r in audit.values()) == tables.raw_records(spark, scratch).count()
    assert all(r["records"] == r["deletions"] + r["decoded"] + r["rejected"] for r in audit.values())
    for topic, job in (("orders", records.decode_orders), ("courier_locations", records.decode_couriers), ("location_routes", records.decode_routes)):
        decoded = job(spark, odd)
        if topic == "location_routes":
            decoded = decoded.where("route is not null")
        counts = dict(decoded.groupBy("log_partition").count().collect())
        assert {p: r["decoded"] for (t, p), r in audit.items() if t == topic and r["decoded"]} == counts
    assert sum(r["decoded"] for (t, _), r in audit.items() if t == "other") == 0
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() == sum(r["rejected"] for r in audit.values())
    assert rows(bad.where("topic = 'orders'").select("log_partition", "log_offset", "record_value")) == rows(records.decode_order_rejects(spark, odd))


def test_late_rows_equal_sql(spark, sf001):
    assert_same(sq.late_rows_per_batch(spark, sf001), sf001, sq.LATE_ROWS_PER_BATCH_SQL)


@pytest.mark.parametrize("lateness", ["2 hours"])
def test_late_rows_across_a_restart(spark, sf0001, tmp_path_factory, scratch, lateness):
    folder, log = str(tmp_path_factory.mktemp("late")), tables.order_log(spark, sf0001)
    middle = log.approxQuantile("seq", [0.4], 0.0)[0]
    split_log(log.where(F.col("seq") <= middle), f"{folder}/a", 2)
    kwargs = dict(batch_seconds=7 * 3600, lateness=lateness)
    split = dict(source=folder + "/*/*", max_files_per_trigger=1, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    sq.late_rows_per_batch(spark, sf0001, last=False, **split, **kwargs)
    split_log(log.where(F.col("seq") > middle), f"{folder}/b", 2)
    found = rows(sq.late_rows_per_batch(spark, sf0001, **split, **kwargs))
    assert found == rows(sq.late_rows_per_batch(spark, sf0001, **kwargs))
    assert sum(r[1] for r in found) == log.count()
