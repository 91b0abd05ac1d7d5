"""The order table at a past moment equals the latest record per order among
records ingested by then."""

import datetime as dt

from pyspark.sql import functions as F

from hatchery.plans import state
from hatchery.sources import tables
from tests.oracle import assert_same


def test_orders_as_of_mid_log(spark, sf001):
    log = tables.order_log(spark, sf001)
    micros = log.select(F.unix_micros("ingest_time").alias("u")).approxQuantile("u", [0.5], 0.0)[0]
    moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))
    sql = f"""
    SELECT * FROM order_events WHERE ingest_time <= TIMESTAMPTZ '{moment.isoformat()}'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
    """
    got = state.orders_as_of(spark, sf001, moment)
    assert_same(got, sf001, sql)
    assert got.count() < state.current_orders(spark, sf001).count()

