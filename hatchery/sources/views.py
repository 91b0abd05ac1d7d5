"""Named views for SQL users: the logs and their current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hatchery.operators.latest import latest_by_key
from hatchery.plans.state import routes_now
from hatchery.sources import tables


def literal_table(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small inline table, such as seed dimension rows, with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the logs and their current views as temporary views.

    Views: order_events, courier_updates, route_updates, raw_records,
    order_intake, current_orders, current_couriers, current_routes.  Returns
    the registered names.
    """
    orders = tables.order_log(spark, base_dir)
    couriers = tables.courier_log(spark, base_dir)
    routes = tables.route_log(spark, base_dir)
    views = {
        "order_events": orders,
        "courier_updates": couriers,
        "route_updates": routes,
        "raw_records": tables.raw_records(spark, base_dir),
        "order_intake": tables.order_intake(spark, base_dir),
        "current_orders": latest_by_key(orders, ["order_id"]),
        "current_couriers": latest_by_key(couriers, ["courier"]),
        "current_routes": routes_now(routes),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
