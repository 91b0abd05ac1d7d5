"""Dispatch over the whole log: rounds of equal length that carry the waiting orders.

A round is a window of arrival time.  Within it a courier serves one order per
hold period, so ``round_seconds // hold_seconds`` orders, and a location takes
``max_load`` orders in that time.  Waiting orders ship oldest first; the others
wait for the next round, so every order ships once at most.  The number of rounds
follows the time that the logs span, not a setting.

Each round's outcome is written under its number and the next round reads it back,
so lineage never grows.  The stream of ``streaming.dispatcher`` runs the same rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatchery.functions import EGG_IS_READY, SHIPPED, plus_millis
from hatchery.operators.dispatch import AT_CAPACITY, NO_COURIER, NO_ROUTE
from hatchery.operators.latest import latest_by_key
from hatchery.operators.ordering import global_position
from hatchery.session import materialize, run_dir
from hatchery.sources import tables

WAITING = "order_id string, location string, event_time timestamp, seq long"
OUTCOME = WAITING + ", outcome string, courier string, distance int"
SHIPPED_OUTCOME = "shipped"
ORDER, COURIER, ROUTE = "order", "courier", "route"
LOGS = [ORDER, COURIER, ROUTE]


def _round_of(moment: str, seconds: int) -> Column:
    us, width = F.unix_micros(moment), F.lit(seconds * 1_000_000)
    return ((us - F.pmod(us, width)) / width).cast("long")


def tagged_logs(orders: DataFrame, couriers: DataFrame, routes: DataFrame) -> DataFrame:
    """The three logs as one, with what rounds need of them.

    entity is what counts once: a ready order, a courier, or one version of a route.  Records that
    are not ``ready`` only show which rounds their log has, so that none is skipped.
    """
    columns = ["kind", "entity", "ready", "seq", "ingest_time", "location", "event_time", "distance"]
    length = F.when(F.col("route").isNotNull(), F.size("route")).alias("distance")
    is_ready = F.coalesce(F.col("status") == EGG_IS_READY, F.lit(False)).alias("ready")
    logs = [
        orders.drop("distance").select("*", F.lit(ORDER).alias("kind"), F.col("order_id").alias("entity"), is_ready),
        couriers.drop("location").select("*", F.lit(COURIER).alias("kind"), F.col("courier").alias("entity"), F.col("courier").isNotNull().alias("ready")),
        routes.select("*", F.lit(ROUTE).alias("kind"), F.col("seq").cast("string").alias("entity"), F.lit(True).alias("ready"), length),
    ]
    first, *others = [log.select(*[c for c in columns if c in log.columns]) for log in logs]
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def first_records(tagged: DataFrame) -> DataFrame:
    """Each entity's first ready record; one that arrives again counts for nothing."""
    ready = tagged.where("ready")
    times = ["ingest_time", "event_time"]
    # Couriers have many records each and need only numbers of them, which Spark groups without sorting.
    couriers = ready.where(F.col("kind") == COURIER).groupBy("kind", "entity").agg(F.min("seq").alias("seq"), *[F.min_by(c, "seq").alias(c) for c in times])
    row = F.struct("seq", *times, "location", "distance")
    others = ready.where(F.col("kind") != COURIER).groupBy("kind", "entity").agg(F.min_by(row, "seq").alias("r")).select("kind", "entity", "r.*")
    return others.unionByName(couriers, allowMissingColumns=True)


def store_records(firsts: DataFrame, target: str, seconds: int) -> DataFrame:
    """Write first records by round, and return them as stored."""
    rounds = firsts.withColumn("round", _round_of("ingest_time", seconds)).where("round is not null")
    rounds.write.mode("overwrite").partitionBy("round").parquet(target)
    return firsts.sparkSession.read.schema(rounds.schema).parquet(target)


@dataclass
class RoundSettings:
    seconds: int = 86400
    max_load: int = 2
    hold_seconds: int = 8

    @property
    def turns(self) -> int:
        """Orders that one courier can serve in a round."""
        return self.seconds // self.hold_seconds


def _outcomes(waiting: DataFrame, routes: DataFrame, couriers: DataFrame, n: int, settings: RoundSettings) -> DataFrame:
    """What one round does with each waiting order.  couriers: n rows of courier and its position k, from 1."""
    cap = settings.max_load * settings.turns
    age = ["seq", "order_id"]
    # Spark keeps a location's oldest orders in each task before the shuffle, however long its queue is.
    by_age = Window.partitionBy("location").orderBy(*age)
    admitted = waiting.join(routes, "location").withColumn("place", F.row_number().over(by_age)).where(F.col("place") <= cap).drop("place")
    paired = global_position(admitted, age, "k").where(F.col("k") <= n * settings.turns)
    paired = paired.withColumn("k", (F.col("k") - 1) % max(n, 1) + 1).join(couriers, "k")
    shipped = paired.select("order_id", "location", "event_time", "seq", F.lit(SHIPPED_OUTCOME).alias("outcome"), "courier", "distance")
    # A location ships its oldest orders, so the newest of those tells which ones still wait, without a look-up of each order.
    full = paired.groupBy(F.col("location").alias("place")).agg(F.count("*").alias("taken"), F.max(F.struct(*age)).alias("newest"))
    known = routes.select("location", F.lit(True).alias("known")).join(full, F.col("location") == F.col("place"), "left").drop("place")
    reason = (
        F.when(F.col("known").isNull(), NO_ROUTE)
        .when(F.coalesce("taken", F.lit(0)) >= cap, AT_CAPACITY)
        .otherwise(NO_COURIER)
    )
    left = waiting.join(known, "location", "left").where(F.col("newest").isNull() | (F.struct(*age) > F.col("newest")))
    nothing = [F.lit(None).cast("string").alias("courier"), F.lit(None).cast("int").alias("distance")]
    return shipped.union(left.select("order_id", "location", "event_time", "seq", reason.alias("outcome"), *nothing))


class Rounds:
    """Runs rounds in order.  Their state lies under ``target``, so a later run can go on after round ``previous``."""

    COURIERS, ROUTES = "courier string, event_time timestamp", "location string, seq long, distance int"

    def __init__(self, spark: SparkSession, target: str, settings: RoundSettings, previous: int | None = None):
        self.spark, self.target, self.settings, self.previous = spark, target, settings, previous
        self.couriers, self.routes = self._last("couriers", self.COURIERS), self._last("routes", self.ROUTES)
        self.places: DataFrame | None = None

    def _last(self, name: str, schema: str) -> DataFrame:
        """A table as the last round that changed it has left it.  No table loses rows, so an empty version is no loss."""
        newest = None
        if self.previous is not None:
            versions = self.spark.read.schema(schema + ", round long").parquet(f"{self.target}/{name}")
            newest = versions.where(F.col("round") <= self.previous).agg(F.max("round")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.target}/{name}/round={newest}")

    def _waiting(self) -> DataFrame:
        if self.previous is None:
            return self.spark.createDataFrame([], WAITING)
        before = self.spark.read.schema(OUTCOME).parquet(f"{self.target}/outcomes/round={self.previous}")
        return before.where(F.col("outcome") != SHIPPED_OUTCOME).select("order_id", "location", "event_time", "seq")

    def run(self, r: int, rows: DataFrame, kinds: set[str]) -> DataFrame:
        """Run round r on its first records, which hold ``kinds`` of rows, and return its outcomes."""

        def write(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{self.target}/{name}/round={r}")
            return self.spark.read.schema(df.schema).parquet(f"{self.target}/{name}/round={r}")

        def of(kind: str, *columns: str | Column) -> DataFrame:
            return rows.where(F.col("kind") == kind).select(*columns)

        first = self.previous is None  # writes every table, so that a later run finds it
        if COURIER in kinds or first:
            self.couriers, self.places = write(self.couriers.union(of(COURIER, "entity", "event_time")), "couriers"), None
        if ROUTE in kinds or first:
            self.routes = write(latest_by_key(self.routes.union(of(ROUTE, "location", "seq", "distance")), ["location"]), "routes")
        if self.places is None:
            self.places = materialize(global_position(self.couriers.select("courier"), ["courier"], "k"))
            self.free = self.places.count()
        waiting = self._waiting()
        if ORDER in kinds:
            waiting = waiting.union(of(ORDER, "entity", "location", "event_time", "seq"))
        live = self.routes.where("distance is not null").select("location", "distance")
        outcomes = write(_outcomes(waiting, live, self.places, self.free, self.settings), "outcomes")
        self.previous = r
        return outcomes


def read_outcomes(spark: SparkSession, target: str, seconds: int) -> DataFrame:
    """Every round's waiting orders with their outcome, courier and distance, and the round's end."""
    out = spark.read.schema(OUTCOME + ", round long").parquet(f"{target}/outcomes")
    return out.select(F.timestamp_micros((F.col("round") + 1) * seconds * 1_000_000).alias("round_end"), *[c.split()[0] for c in OUTCOME.split(", ")])


def shipments(outcomes: DataFrame) -> DataFrame:
    """The Shipped record of every order that a round ships, with the end of its round if that is given."""
    kept = [c for c in ("round_end",) if c in outcomes.columns]
    return outcomes.where(F.col("outcome") == SHIPPED_OUTCOME).select(
        *kept, "order_id", "location", plus_millis("event_time", 1).alias("event_time"),
        F.lit(SHIPPED).alias("status"), F.array("courier").alias("courier"), "distance",
    )


def kinds_by_round(records: DataFrame) -> dict[int, set[str]]:
    """Which logs add first records to each round; at most one row for each log and round, so bounded by the time the logs span."""
    found: dict[int, set[str]] = {}
    for r, kind in records.select("round", "kind").distinct().collect():
        found.setdefault(r, set()).add(kind)
    return found


def run_rounds(
    spark: SparkSession, orders: DataFrame, couriers: DataFrame, routes: DataFrame,
    round_seconds: int = 86400, max_load: int = 2, hold_seconds: int = 8, target: str | None = None,
) -> DataFrame:
    """Every round's waiting orders with their outcome, courier and distance, and the round's end.

    An order waits from the arrival of its first ready record; later ready records of it
    count for nothing.  A round sees all route and courier records that arrived before its end.
    """
    target = target or run_dir(spark, "dispatch_rounds")
    tagged = tagged_logs(orders, couriers, routes)
    spanned = [r for r, in tagged.select(_round_of("ingest_time", round_seconds)).distinct().collect() if r is not None]
    if not spanned:
        return spark.createDataFrame([], "round_end timestamp, " + OUTCOME)
    stored = store_records(first_records(tagged), f"{target}/records", round_seconds)
    kinds = kinds_by_round(stored)
    state = Rounds(spark, target, RoundSettings(round_seconds, max_load, hold_seconds))
    for r in sorted(spanned):
        state.run(r, stored.where(F.col("round") == r), kinds.get(r, set()))
    return read_outcomes(spark, target, round_seconds)


def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.order_log(spark, base_dir), tables.courier_log(spark, base_dir), tables.route_log(spark, base_dir)


def dispatch_replay_rounds(
    spark: SparkSession, base_dir: str, round_seconds: int = 86400, max_load: int = 2, hold_seconds: int = 8
) -> DataFrame:
    """Per round and waiting order: whether it ships and with which courier, or why it waits."""
    rounds = run_rounds(spark, *_logs(spark, base_dir), round_seconds, max_load, hold_seconds)
    return rounds.select("round_end", "order_id", "location", "outcome", "courier")


def dispatch_replay(
    spark: SparkSession, base_dir: str, round_seconds: int = 86400, max_load: int = 2, hold_seconds: int = 8
) -> DataFrame:
    """The Shipped record of every order that the rounds ship, with the end of its round."""
    return shipments(run_rounds(spark, *_logs(spark, base_dir), round_seconds, max_load, hold_seconds))
