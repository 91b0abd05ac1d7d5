"""The dispatcher as a stream: the rounds of ``plans.rounds``, run as the logs arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hatchery.plans.rounds import LOGS, OUTCOME, Rounds, RoundSettings, first_records, kinds_by_round, shipments, store_records, tagged_logs
from hatchery.sources import logs
from hatchery.sources.codecs import COURIERS_TOPIC, ORDERS_TOPIC
from hatchery.streaming.windows import TICK, start_windows


def courier_moves(outcomes: DataFrame, couriers: DataFrame) -> DataFrame:
    """For each shipment, the courier's allocation to the location and the release after it."""
    served = outcomes.where("courier is not null").select("courier", "location").join(couriers, "courier")
    places = F.explode(F.array("location", F.lit(""))).alias("location")
    return served.select("courier", "event_time", places)


def start_dispatcher(
    orders: DataFrame, couriers: DataFrame, routes: DataFrame, ticks: DataFrame,
    root: str, checkpoint: str, settings: RoundSettings, trigger: dict | None = None,
) -> StreamingQuery:
    """Run a round once all three logs, or the clock, have moved past its end.

    The first ready record of each order is stored under ``records`` in ``root``, so one that is
    sent again ships nothing more.  The state between rounds, with the orders that wait, is
    written under the round's number there.  The Shipped records and courier moves of all rounds
    that run together reach the two logs in ``<root>/logs`` in one commit.
    """
    spark = orders.sparkSession
    clock = ticks.select(F.lit(TICK).alias("kind"), "ingest_time")
    rows = tagged_logs(orders, couriers, routes).unionByName(clock, allowMissingColumns=True)

    def run(windows: list[int], read: Callable[[list[int]], DataFrame], done: int | None) -> None:
        firsts = first_records(read(windows))
        if done is not None:
            earlier = spark.read.schema("kind string, entity string, until bigint").parquet(f"{root}/records").where(F.col("until") <= done)
            known = earlier.select(F.col("kind").alias("k"), F.col("entity").alias("e"))
            firsts = firsts.join(known, (F.col("kind") == F.col("k")) & F.col("entity").eqNullSafe(F.col("e")), "left_anti")
        stored = store_records(firsts, f"{root}/records/until={windows[-1]}", settings.seconds)
        state, kinds = Rounds(spark, root, settings, done), kinds_by_round(stored)
        for w in windows:
            state.run(w, stored.where(F.col("round") == w), kinds.get(w, set()))
        outcomes = spark.read.schema(OUTCOME).parquet(*[f"{root}/outcomes/round={w}" for w in windows])
        records = {
            ORDERS_TOPIC: logs.new_order_records(shipments(outcomes)),
            COURIERS_TOPIC: logs.new_courier_records(courier_moves(outcomes, state.couriers)),
        }
        logs.append_together(spark, f"{root}/logs", records, windows[-1])

    return start_windows(rows, LOGS, settings.seconds, root, checkpoint, run, trigger, "ready")
