"""The live dispatcher ships what the batch replay ships, and writes each record to its log once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.functions import is_blank
from hatchery.plans import dispatch, rounds
from hatchery.sources import codecs, logs, tables
from hatchery.streaming import clock, dispatcher
from hatchery.streaming import queries as sq
from hatchery.streaming.sources import stream_files
from tests.test_streaming import rows, split_log

FORTNIGHT = 14 * 86400


@pytest.fixture(scope="module")
def replayed(spark, sf0001):
    return rows(rounds.dispatch_replay(spark, sf0001, FORTNIGHT))


def records(spark, root, topic):
    return logs.read_committed(spark, f"{root}/logs", topic)


def test_equals_the_replay_after_a_failure(spark, sf0001, replayed, tmp_path_factory, scratch, monkeypatch):
    folder = str(tmp_path_factory.mktemp("orders"))
    orders = tables.order_log(spark, sf0001)
    split_log(orders, os.path.join(folder, "a"), 3)
    # Some orders are sent again at the end, as new records.
    again = orders.where((F.col("status") == "EggIsReady") & (F.col("seq") % 5 == 0))
    newest = orders.agg(F.max("seq"), F.max("ingest_time")).first()
    again.withColumn("seq", F.col("seq") % 1000 + newest[0] + 1).withColumn("ingest_time", F.lit(newest[1])).write.parquet(f"{folder}/b/part1")
    kwargs = dict(target=f"{scratch}/t", checkpoint=f"{scratch}/c", round_seconds=FORTNIGHT, max_files_per_trigger=1, sources={"order_events": folder + "/*/*"})

    def fail(*args):
        raise RuntimeError("stopped between a round and its records")

    with monkeypatch.context() as patch:
        patch.setattr(dispatcher, "courier_moves", fail)
        with pytest.raises(Exception, match="stopped between"):
            sq.stream_dispatch_rounds(spark, sf0001, **kwargs)
    found = rows(sq.stream_dispatch_rounds(spark, sf0001, **kwargs))
    assert found == replayed
    written = records(spark, f"{scratch}/t", codecs.ORDERS_TOPIC)
    assert written.count() == written.select("record_key").distinct().count() == len(found)
    moves = records(spark, f"{scratch}/t", codecs.COURIERS_TOPIC).select(F.from_json("record_value", "location string").location.alias("location"))
    assert moves.count() == 2 * len(found) == 2 * moves.where(is_blank("location")).count()


def test_round_records_survive_a_retry(spark, sf0001, scratch, monkeypatch):
    written = dispatch.dispatch_round_records(spark, sf0001, scratch, "r1")
    assert rows(dispatch.dispatch_round_records(spark, sf0001, scratch, "r1")) == rows(written)
    orders, couriers = (written.where(F.col("topic") == t) for t in (codecs.ORDERS_TOPIC, codecs.COURIERS_TOPIC))
    value = F.from_json("record_value", codecs.ORDER_VALUE_SCHEMA)
    shipped = dispatch.dispatch_shipped(spark, sf0001)
    assert rows(orders.select("entity", value.alias("v")).select("entity", "v.deliveryLocation", "v.status", "v.bunny", "v.distance")) == rows(
        shipped.select("order_id", "location", "status", "courier", "distance"))
    assert rows(couriers.select("entity")) == rows(dispatch.dispatch_allocations(spark, sf0001).select("courier"))

    # A failure after the first of two logs shows nothing of that run in either.
    append = logs.append_records
    monkeypatch.setattr(logs, "append_records", lambda df, path, run: append(df, path, run) if path.endswith(codecs.ORDERS_TOPIC) else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dispatch.dispatch_round_records(spark, sf0001, scratch, "r2")
    assert logs.read_committed(spark, scratch, codecs.ORDERS_TOPIC).count() == orders.count()


def test_orders_need_no_streaming_state(spark, scratch):
    """An order that is sent again after its round ships once, although the stream itself remembers no order."""
    day = dt.datetime(2024, 1, 1)

    def orders(part, rows):
        full = [(seq, name, "L", at, "EggIsReady", None, None, at) for seq, name, at in rows]
        spark.createDataFrame(full, schemas.ORDER_LOG).coalesce(1).write.parquet(f"{scratch}/orders/{part}")

    def start():
        logs_ = [stream_files(spark, f"{scratch}/{name}/*", schema) for name, schema in (
            ("orders", schemas.ORDER_LOG), ("couriers", schemas.COURIER_LOG), ("routes", schemas.ROUTE_LOG))]
        query = dispatcher.start_dispatcher(*logs_, clock.replayed_ticks(spark, f"{scratch}/ticks"), f"{scratch}/t", f"{scratch}/c", rounds.RoundSettings())
        query.awaitTermination()
        assert query.exception() is None and not any(p["stateOperators"] for p in query.recentProgress)

    spark.createDataFrame([(1, "c1", None, day, day)], schemas.COURIER_LOG).write.parquet(f"{scratch}/couriers/0")
    spark.createDataFrame([(1, "L", ["x"], day)], schemas.ROUTE_LOG).write.parquet(f"{scratch}/routes/0")
    later = day + dt.timedelta(days=1)
    for part, (rows, end) in enumerate([([(1, "a", day)], later), ([(2, "a", later), (3, "b", later)], later + dt.timedelta(days=1))]):
        orders(part, rows)
        clock.tick(spark, f"{scratch}/ticks", int(end.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
        start()
    shipped = rounds.shipments(rounds.read_outcomes(spark, f"{scratch}/t", 86400))
    assert sorted((r.order_id, r.round_end) for r in shipped.collect()) == [("a", later), ("b", later + dt.timedelta(days=1))]
