"""SQL views, status filters, typed inserts."""

from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.operators.stages import insert_rows, intake_orders, with_status
from hatchery.plans import reports
from hatchery.sources import tables
from hatchery.sources.views import literal_table, register_views


def shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_register_views_serves_sql(spark, sf0001):
    names = register_views(spark, sf0001)
    assert "current_orders" in names
    via_sql = spark.sql(
        "SELECT CASE WHEN status = 'New' THEN 'Open' WHEN status IN ('EggIsReady', 'Shipped') "
        "THEN 'In Progress' ELSE 'Delivered' END AS status, count(*) AS cnt FROM current_orders GROUP BY 1"
    )
    assert sorted(via_sql.collect()) == sorted(reports.fulfilment(spark, sf0001).collect())


def test_with_status(spark, odd):
    log = tables.order_log(spark, odd)
    kept = with_status(log, "EggIsReady", "Delivered").count()
    rest = with_status(log, "EggIsReady", "Delivered", negate=True).count()
    assert kept + rest == log.count()
    assert with_status(log, "Delivered", negate=True).filter(F.col("status") == "Delivered").count() == 0


def test_insert_rows_fills_typed_nulls(spark):
    seeds = literal_table(spark, [("c1",), ("c2",)], "courier string")
    shaped = insert_rows(seeds, schemas.COURIER_LOG)
    assert shape(shaped.schema) == shape(schemas.COURIER_LOG)
    assert shaped.filter(F.col("location").isNotNull()).count() == 0


def test_intake_matches_insert_shape(spark, odd):
    rows = intake_orders(tables.order_intake(spark, odd))
    assert shape(insert_rows(rows, schemas.ORDER_RECORD).schema) == shape(schemas.ORDER_RECORD)
    assert rows.count() == tables.order_intake(spark, odd).count()
