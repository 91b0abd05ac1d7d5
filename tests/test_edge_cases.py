"""Small hand-made inputs with stated answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.operators import dispatch, patterns, reports
from hatchery.plans import rounds

T0 = dt.datetime(2024, 1, 1)
CODES = {"N": "New", "R": "EggIsReady", "S": "Shipped", "D": "Delivered", "X": "Lost"}


def order_rows(spec, order_id="o1", location="L1", start_seq=0):
    """'N0 R5 S5.001 D8.001' -> order log rows: status code and seconds."""
    rows = []
    for i, token in enumerate(spec.split()):
        secs = float(token[1:])
        rows.append((start_seq + i, order_id, location, T0 + dt.timedelta(seconds=secs), CODES[token[0]],
                     [None], 0, T0))
    return rows


PATTERNS = [
    ("N0 R5 S5.001 D8.001", [8]),
    ("N0 D3", [3]),
    ("N0 N2 D7", [5]),
    ("N0 S1", []),
    ("N0 D299.999", [299]),
    ("N0 D300", []),
    ("N0 D4 D6", [4]),
    ("N0.9 D2.1", [1]),
    ("N0 X1 D2", []),
    ("N0 D4 N10 D19", [4, 9]),
]


@pytest.mark.parametrize("spec,durations", PATTERNS)
def test_duration_pattern(spark, spec, durations):
    log = spark.createDataFrame(order_rows(spec), schemas.ORDER_LOG)
    got = sorted(r.duration_seconds for r in patterns.delivery_matches(log, "5 minutes").collect())
    assert got == durations
    report = patterns.delivery_duration(log).collect()
    assert [r.duration_seconds for r in report] == ([durations[-1]] if durations else [])


def test_unordered_arrival_and_ties(spark):
    # Records arrive out of event-time order; the match follows event time.
    rows = order_rows("D8 N0 R5", start_seq=0)
    log = spark.createDataFrame(rows, schemas.ORDER_LOG)
    assert [r.duration_seconds for r in patterns.delivery_duration(log).collect()] == [8]


def ready(spark, rows):
    return spark.createDataFrame(rows, "order_id string, location string, event_time timestamp, seq long")


def routes(spark, locations):
    return spark.createDataFrame([(l, ["r1", "r2"], 2) for l in locations], "location string, route array<string>, route_length int")


def couriers(spark, rows):
    return spark.createDataFrame(rows, "courier string, location string, event_time timestamp")


def load(spark, rows):
    return spark.createDataFrame(rows, "location string, load long")


def test_cap_admits_oldest(spark):
    orders = ready(spark, [("a", "L", T0, 1), ("b", "L", T0, 2), ("c", "L", T0, 3)])
    free = couriers(spark, [("c1", None, T0), ("c2", "", T0), ("c3", " ", T0)])
    rnd = dispatch.dispatch_round(orders, routes(spark, ["L"]), free, load(spark, []), max_load=2)
    assert sorted(r.order_id for r in rnd.shipped.collect()) == ["a", "b"]
    assert [(r.order_id, r.reason) for r in rnd.pending.collect()] == [("c", "at_capacity")]
    assert [(r.location, r.load) for r in rnd.load.collect()] == [("L", 2)]


def test_no_route_then_route(spark, scratch):
    mk = lambda rows: spark.createDataFrame(rows, "order_id string, seq long, location string, event_time timestamp, status string")
    none_c = spark.createDataFrame([], schemas.COURIER_LOG)
    courier = spark.createDataFrame([(1, "c1", None, T0, T0)], schemas.COURIER_LOG)
    no_routes = spark.createDataFrame([], schemas.ROUTE_LOG)
    state = rounds.Rounds(spark, scratch, rounds.RoundSettings())

    def dispatch_step(number, orders, couriers, routes):
        records = rounds.first_records(rounds.tagged_logs(orders.withColumns({"ingest_time": F.lit(T0), "distance": F.lit(0)}), couriers, routes))
        return state.run(number, records, {r.kind for r in records.collect()})

    out = dispatch_step(0, mk([("a", 1, "L", T0, "EggIsReady")]), courier, no_routes)
    pend = out.where(F.col("outcome") != rounds.SHIPPED_OUTCOME).collect()
    assert [r.order_id for r in pend] == ["a"]
    route = spark.createDataFrame([(5, "L", ["x"], T0)], schemas.ROUTE_LOG)
    shipped = rounds.shipments(dispatch_step(1, mk([]), none_c, route)).collect()
    assert [(r.order_id, r.courier, r.distance) for r in shipped] == [("a", ["c1"], 1)]


def test_one_courier_two_locations(spark):
    orders = ready(spark, [("young", "A", T0, 9), ("old", "B", T0, 3)])
    rnd = dispatch.dispatch_round(orders, routes(spark, ["A", "B"]), couriers(spark, [("c1", None, T0)]), load(spark, []), 2)
    assert [r.order_id for r in rnd.shipped.collect()] == ["old"]
    assert [(r.order_id, r.reason) for r in rnd.pending.collect()] == [("young", "no_courier")]
    assert [r.courier for r in rnd.allocations.collect()] == ["c1"]


def test_shipped_record_shape(spark):
    orders = ready(spark, [("a", "L", T0, 1)])
    rnd = dispatch.dispatch_round(orders, routes(spark, ["L"]), couriers(spark, [("c1", "\t", None)]), load(spark, [("L", 1)]), 2)
    r = rnd.shipped.first()
    assert (r.status, r.courier, r.distance, r.event_time) == ("Shipped", ["c1"], 2, T0 + dt.timedelta(milliseconds=1))
    assert rnd.allocations.first().event_time is None


def test_release_due_separately(spark):
    rows = [(1, "c1", "L", T0, T0 - dt.timedelta(seconds=6)), (2, "c2", "L", T0, T0 - dt.timedelta(seconds=2))]
    current = spark.createDataFrame(rows, schemas.COURIER_LOG)
    # Holds of 8 s: c1 is due at +2 s, c2 at +6 s; at +3 s only c1 is released.
    out = dispatch.release_due(current, F.lit(T0 + dt.timedelta(seconds=3)), 8).collect()
    assert [(r.courier, r.location) for r in out] == [("c1", "")]


def test_blank_locations(spark):
    rows = [(1, "a", None, T0, T0), (2, "b", "", T0, T0), (3, "c", " ", T0, T0), (4, "d", "L", T0, T0)]
    current = spark.createDataFrame(rows, schemas.COURIER_LOG)
    assignment = {r.current_location: r.bunnies_count for r in reports.courier_assignment(current).collect()}
    assert assignment == {"Egg Factory": 2, " ": 1, "L": 1}
    assert sorted(r.courier for r in dispatch.free_couriers(current).collect()) == ["a", "b", "c"]


def test_load_never_below_zero(spark):
    log = spark.createDataFrame(
        [(i, f"o{i}", "L", T0, s, None, 0, T0) for i, s in enumerate(["Delivered", "Shipped", "Shipped", "Delivered"])],
        schemas.ORDER_LOG,
    )
    got = [r.load for r in dispatch.location_load_history(log).orderBy("seq").collect()]
    assert got == [0, 1, 2, 1]
