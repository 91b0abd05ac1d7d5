"""Couriers are released on time alone, once each, for any split of the log and across a restart."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.sources import logs, tables
from hatchery.streaming import clock, jobs
from hatchery.streaming import queries as sq
from hatchery.streaming.sources import stream_files
from tests.oracle import duckdb_rows, norm
from tests.test_streaming import split_log


def plain_releases(rows, hold):
    """rows: seq, courier, location, event_time, ingest_time in seq order."""
    after, out = {}, set()
    for seq, courier, location, event_time, at in reversed(rows):
        due = at + dt.timedelta(seconds=hold)
        if location is not None and location.strip() and not (courier in after and after[courier] <= due):
            out.add((seq, courier, "", event_time, due))
        after[courier] = at
    return out


def test_releases_equal_a_plain_loop(spark, sf0001, tmp_path_factory, scratch):
    rows = [norm(r) for r in duckdb_rows(sf0001, "SELECT seq, courier, location, event_time, ingest_time FROM courier_updates ORDER BY seq")[1]]
    folder = str(tmp_path_factory.mktemp("couriers"))
    log = tables.courier_log(spark, sf0001)
    middle = log.approxQuantile("seq", [0.5], 0.0)[0]
    split_log(log.where(F.col("seq") <= middle), os.path.join(folder, "a"), 2)
    kwargs = dict(source=folder + "/*/*", max_files_per_trigger=1, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    sq.stream_release_couriers(spark, sf0001, last=False, **kwargs)
    split_log(log.where(F.col("seq") > middle), os.path.join(folder, "b"), 2)
    found = [tuple(r) for r in sq.stream_release_couriers(spark, sf0001, **kwargs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_releases(rows, 8)
    assert logs.read_records(spark, f"{scratch}/t_log").count() == len(found)


def test_release_at_the_exact_moment(spark, scratch):
    # Couriers made up for the test: the next record comes just before, at, and just after the hold's end.
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i, micros in enumerate((7_999_999, 8_000_000, 8_000_001)):
        rows += [(2 * i, f"c{i}", "x", None, start), (2 * i + 1, f"c{i}", "y", start, start + dt.timedelta(microseconds=micros))]
    rows.sort(key=lambda r: (r[4], r[0]))
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, schemas.COURIER_LOG).coalesce(1).write.parquet(f"{scratch}/in")
    found = sq.stream_release_couriers(spark, "", source=f"{scratch}/in", target=f"{scratch}/t", checkpoint=f"{scratch}/c")
    assert {tuple(r) for r in found.collect()} == plain_releases(rows, 8)


def test_live_clock_releases_without_a_new_record(spark, scratch):
    now = dt.datetime.now()
    spark.createDataFrame([(1, "held", "x", now, now)], schemas.COURIER_LOG).coalesce(1).write.parquet(f"{scratch}/in")
    stream = stream_files(spark, f"{scratch}/in", schemas.COURIER_LOG)
    query = jobs.start_release_couriers(stream, clock.live_ticks(spark), f"{scratch}/t", f"{scratch}/log", f"{scratch}/c", 1, {"processingTime": "1 second"})
    try:
        for _ in range(120):
            found = jobs.read_batches(spark, f"{scratch}/t", jobs.RELEASE).collect()
            if found:
                break
            time.sleep(1)
    finally:
        query.stop()
    assert [(r["allocation_seq"], r["courier"]) for r in found] == [(1, "held")]
