"""Codecs, round trip, topic reads and stage jobs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hatchery.functions import format_event_time, parse_event_time
from hatchery.plans import records
from hatchery.sources import codecs, tables, topics
from hatchery.sources.codecs import ORDERS_TOPIC
from tests.oracle import assert_same, canonical, spark_rows

SQL_CASES = {
    "decode_order_rejects": (records.decode_order_rejects, records.DECODE_ORDER_REJECTS_SQL),
    "control_events": (records.control_events, records.CONTROL_EVENTS_SQL),
    "intake_new_orders": (records.intake_new_orders, records.INTAKE_NEW_ORDERS_SQL),
    "fulfilment_changelog": (records.fulfilment_changelog, records.FULFILMENT_CHANGELOG_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    fn, sql = SQL_CASES[name]
    assert_same(fn(spark, base), base, sql)


def test_time_text(spark):
    texts = [
        ("2026-03-02 10:00:00", dt.datetime(2026, 3, 2, 10, 0, 0)),
        ("2026-03-02 10:00:00.5", dt.datetime(2026, 3, 2, 10, 0, 0, 500000)),
        ("2026-03-02 10:00:00.12", dt.datetime(2026, 3, 2, 10, 0, 0, 120000)),
        ("2026-03-02 10:00:00.123", dt.datetime(2026, 3, 2, 10, 0, 0, 123000)),
        ("2026-03-02 10:00:00.123456", None),
        ("2026-03-02T10:00:00.123", None),
        ("2026-03-02 10:00:00.123Z", None),
        ("2026-02-30 10:00:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in texts]
    back = df.select(format_event_time(parse_event_time("t"))).collect()
    assert back[1][0] == "2026-03-02 10:00:00.500"


def test_time_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00.250",)], "t string")
        row = df.select(format_event_time(parse_event_time("t")).alias("s")).first()
        assert row.s == "2026-03-08 02:30:00.250"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_splits_records(spark, request, which):
    base = request.getfixturevalue(which)
    rows = records.decode_orders(spark, base)
    rejects = records.decode_order_rejects(spark, base)
    live = records.read_topic(spark, base).filter(F.col("record_value").isNotNull())
    assert rows.count() + rejects.count() == live.count()
    keys = rows.select("log_partition", "log_offset").union(rejects.select("log_partition", "log_offset"))
    assert keys.distinct().count() == live.count()
    assert rows.filter(F.col("event_time").isNull() | F.col("distance").isNull()).count() == 0


def test_decode_edge_cases(spark):
    # Made-up records for the test: valid, defaults, and each kind of reject.
    values = [
        ('{"id":"a","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00","status":"New"}', "ok"),
        ('{"id":"b","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00.5","status":"Shipped","bunny":["c1","c2"],"distance":3}', "ok"),
        ('{"id":"c","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00","status":"New","bunny":[]}', "ok"),
        ('{"id":"d","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00","status":"New","bunny":[null,"x"]}', "ok"),
        ("{'id':'e','deliveryLocation':'L','eventTime':'2024-01-01 00:00:00','status':'New'}", "bad"),
        ('{"id":"f","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00","status":"new"}', "bad"),
        ('{"id":"g","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00.123456","status":"New"}', "bad"),
        ('{"id":"h","deliveryLocation":"L","eventTime":"2024-01-01 00:00:00"}', "bad"),
        ('{"id":7,"deliveryLocation":"L","eventTime":"2024-01-01 00:00:00","status":"New"}', "bad"),
        ('{"id":"i","deliveryLocation":"L","eventTime":"2024-01-01 00:00', "bad"),
        ('["x"]', "bad"),
    ]
    raw = spark.createDataFrame(
        [("orders", 0, i, '{"id":"k"}', v, None) for i, (v, _) in enumerate(values)],
        "topic string, log_partition int, log_offset long, record_key string, record_value string, record_time timestamp",
    )
    from hatchery.sources.codecs import decode_orders

    out = decode_orders(raw)
    ok = {r.log_offset: r for r in out.rows.collect()}
    bad = {r.log_offset for r in out.rejects.collect()}
    assert set(ok) == {i for i, (_, k) in enumerate(values) if k == "ok"}
    assert bad == {i for i, (_, k) in enumerate(values) if k == "bad"}
    assert ok[0].courier is None and ok[0].distance == 0
    assert ok[1].courier == "c1" and ok[1].distance == 3
    assert ok[1].event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert ok[2].courier is None and ok[3].courier is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_round_trip_is_exact(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    original = tables.order_log(spark, base)
    target = f"{scratch}/log"
    back = records.log_round_trip(spark, base, target)
    assert back.schema == original.schema
    assert canonical(spark_rows(back)[1]) == canonical(spark_rows(original)[1])
    again = records.log_round_trip(spark, base, target)
    assert again.count() == original.count()


def test_encoded_records_parse_back(spark, odd):
    enc = records.encode_order_records(spark, odd).collect()
    log = {r.seq: r for r in tables.order_log(spark, odd).collect()}
    assert len(enc) == len(log)
    for r in enc:
        key, value = json.loads(r.record_key), json.loads(r.record_value)
        src = log[r.seq]
        assert key == {"id": src.order_id}
        assert set(value) == {"id", "deliveryLocation", "eventTime", "status", "bunny", "distance"}
        assert value["deliveryLocation"] == src.location and value["status"] == src.status
        assert value["bunny"] == (list(src.courier) if src.courier is not None else None)
        assert value["distance"] == src.distance
        if src.event_time is None:
            assert value["eventTime"] is None
        else:
            assert value["eventTime"] == src.event_time.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def test_read_topic_resumes(spark, sf001, scratch):
    raw = tables.raw_records(spark, sf001)
    everything = records.read_topic(spark, sf001).count()
    consumer = topics.TopicConsumer(spark, ORDERS_TOPIC, f"{scratch}/offsets")
    first = consumer.poll(raw).filter(F.col("log_offset") < 1000)
    n1 = first.count()
    consumer.commit(first)
    # A new consumer over the same offsets table resumes after the commit.
    rest = topics.TopicConsumer(spark, ORDERS_TOPIC, f"{scratch}/offsets").poll(raw)
    assert n1 + rest.count() == everything
    started = topics.read_topic(raw, ORDERS_TOPIC, {0: 10})
    assert started.filter((F.col("log_partition") == 0) & (F.col("log_offset") < 10)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_delays(spark, request, which):
    base = request.getfixturevalue(which)
    log = tables.order_log(spark, base)
    ready = records.advance_ready(spark, base)
    assert ready.count() == log.filter(F.col("status") == "New").count()
    new = log.filter(F.col("status") == "New")
    # Every New row maps to one EggIsReady row of the same order.
    per_order_out = ready.groupBy("order_id").count()
    per_order_in = new.groupBy("order_id").count()
    assert per_order_out.exceptAll(per_order_in).count() == 0
    assert per_order_in.exceptAll(per_order_out).count() == 0
    delivered = records.advance_delivered(spark, base)
    assert delivered.count() == log.filter(F.col("status") == "Shipped").count()
    assert ready.filter(F.col("status") != "EggIsReady").count() == 0
    assert ready.filter(F.col("distance").isNull()).count() == 0


def test_stage_delay_ranges(spark):
    rows = [
        (1, "o1", "L", dt.datetime(2024, 1, 1), "New", [None], None, dt.datetime(2024, 1, 1)),
        (2, "o1", "L", dt.datetime(2024, 1, 1, 0, 0, 10), "Shipped", ["c"], 3, dt.datetime(2024, 1, 1)),
        (3, "o2", "L", None, "Shipped", ["c"], None, dt.datetime(2024, 1, 1)),
        (4, "o3", "L", dt.datetime(2024, 1, 1), "Shipped", ["c"], 0, dt.datetime(2024, 1, 1)),
    ]
    from hatchery import schemas
    from hatchery.operators import stages

    log = spark.createDataFrame(rows, schemas.ORDER_LOG)
    r = stages.advance_ready(log).first()
    assert 5 <= (r.event_time - dt.datetime(2024, 1, 1)).total_seconds() <= 9 and r.distance == 0
    d = {x.order_id: x for x in stages.advance_delivered(log).collect()}
    assert 3 <= (d["o1"].event_time - dt.datetime(2024, 1, 1, 0, 0, 10)).total_seconds() <= 5
    assert d["o2"].event_time is None
    assert d["o3"].event_time == dt.datetime(2024, 1, 1)


def test_upsert_durations_is_idempotent(spark, sf001):
    merged = records.upsert_delivery_durations(spark, sf001)
    stored = tables.stored_duration_report(spark, sf001)
    ids = merged.select("order_id")
    assert ids.distinct().count() == merged.count()
    assert stored.join(ids, "order_id", "left_anti").count() == 0


def test_only_whole_json_objects_decode(spark):
    """Order records made up for the test; only the first and the last are valid."""
    good = '{"id":"a","deliveryLocation":"x","eventTime":"2024-01-01 00:00:00","status":"New"}'
    values = [good, good + " " + good, good + " junk }", good + ',"q":{}', good + ",1] }", good.replace("00:00:00", "00:00:00\\n"), " " + good]
    records = spark.createDataFrame([(0, i, '{"id":"a"}', v) for i, v in enumerate(values)], "log_partition int, log_offset long, record_key string, record_value string")
    assert sorted(r.log_offset for r in codecs.decode_orders(records).rows.collect()) == [0, 6]


def test_routes_need_street_names(spark):
    routes = ["[]", '["a"]', "[null]", '["a",null]', '"a"']
    rows = [(0, i, '{"location":"x"}', f'{{"location":"x","route":{r}}}') for i, r in enumerate(routes)]
    records = spark.createDataFrame(rows, "log_partition int, log_offset long, record_key string, record_value string")
    assert sorted(r.log_offset for r in codecs.decode_routes(records).rows.collect()) == [0, 1]
