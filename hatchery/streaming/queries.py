"""Streaming jobs over a folder of tables, as callable queries.

Each function starts its stream over ``<base>/<table>.parquet`` (or a given
source folder), runs until the available input is consumed unless another
trigger is given, and returns the target table as it stands afterwards.
Targets and checkpoints default to a new folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery import schemas
from hatchery.functions import DELIVERED, HOME_LABEL, first_element, location_label, parse_interval, status_bucket
from hatchery.operators import stages
from hatchery.plans import rounds
from hatchery.session import default_partitions, run_dir
from hatchery.sources import logs
from hatchery.sources.codecs import COURIERS_TOPIC, ORDERS_TOPIC
from hatchery.sources.sinks import KeyedTable
from hatchery.streaming import clock, dispatcher, jobs, windows
from hatchery.streaming import lateness as lateness_jobs
from hatchery.streaming.sources import stream_files, table_glob

def _source(base_dir: str, name: str, source: str | None) -> str:
    return source or table_glob(base_dir, name)


def _run(query, timeout: float | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def _folders(spark, name, target, checkpoint):
    root = run_dir(spark, name)
    return target or f"{root}/target", checkpoint or f"{root}/checkpoint"


def stream_current_orders(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live current order table (latest record per order by seq)."""
    target, checkpoint = _folders(spark, "stream_current_orders", target, checkpoint)
    stream = stream_files(spark, _source(base_dir, "order_events", source), schemas.ORDER_LOG, max_files_per_trigger)
    table = KeyedTable(spark, target, schemas.ORDER_LOG, ["order_id"], default_partitions(spark))
    _run(jobs.start_latest_table(stream, ["order_id"], "seq", table, checkpoint, trigger=trigger))
    return table.read()


def stream_current_couriers(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live courier dimension (latest record per courier by seq)."""
    target, checkpoint = _folders(spark, "stream_current_couriers", target, checkpoint)
    stream = stream_files(spark, _source(base_dir, "courier_updates", source), schemas.COURIER_LOG, max_files_per_trigger)
    table = KeyedTable(spark, target, schemas.COURIER_LOG, ["courier"], default_partitions(spark))
    _run(jobs.start_latest_table(stream, ["courier"], "seq", table, checkpoint, trigger=trigger))
    return table.read()


def stream_current_routes(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live route dimension: latest route per location, deletions applied."""
    target, checkpoint = _folders(spark, "stream_current_routes", target, checkpoint)
    stream = stream_files(spark, _source(base_dir, "route_updates", source), schemas.ROUTE_LOG, max_files_per_trigger)
    table = KeyedTable(spark, target, schemas.CURRENT_ROUTE, ["location"])

    def shape(rows: DataFrame) -> DataFrame:
        return rows.withColumn("route_length", F.size("route").cast("int"))

    query = jobs.start_latest_table(
        stream.select("location", "seq", "route"), ["location"], "seq", table, checkpoint,
        deleted=F.col("route").isNull(), shape=shape, trigger=trigger,
    )
    _run(query)
    return table.read()


def _label_report(spark, base_dir, name, target, checkpoint, source, max_files, trigger, log, schema, entity, label, counted,
                  label_column, count_column, stamp_column, report_schema):
    target, checkpoint = _folders(spark, name, target, checkpoint)
    stream = stream_files(spark, _source(base_dir, log, source), schema, max_files)
    report = KeyedTable(spark, target, report_schema, [label_column])
    query = jobs.start_label_counts(
        stream, entity, label, counted, report, label_column, count_column, checkpoint, stamp_column, trigger
    )
    _run(query)
    return report.read()


def stream_fulfilment(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live fulfilment report: current orders per bucket, with retraction."""
    return _label_report(
        spark, base_dir, "stream_fulfilment", target, checkpoint, source, max_files_per_trigger, trigger,
        "order_events", schemas.ORDER_LOG, "order_id", status_bucket("status"), F.lit(True),
        "order_status", "order_count", "event_timestamp", schemas.FULFILMENT_REPORT,
    )


def stream_undelivered(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live undelivered report: current orders not Delivered, per location."""
    return _label_report(
        spark, base_dir, "stream_undelivered", target, checkpoint, source, max_files_per_trigger, trigger,
        "order_events", schemas.ORDER_LOG, "order_id", F.col("location"),
        ~F.col("status").eqNullSafe(F.lit(DELIVERED)),
        "deliveryLocation", "order_count", "measurement_date", schemas.UNDELIVERED_REPORT,
    )


def stream_courier_assignment(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live courier assignment report: couriers per location label."""
    return _label_report(
        spark, base_dir, "stream_courier_assignment", target, checkpoint, source, max_files_per_trigger, trigger,
        "courier_updates", schemas.COURIER_LOG, "courier", location_label("location", HOME_LABEL), F.lit(True),
        "current_location", "bunnies_count", None, schemas.ASSIGNMENT_REPORT,
    )


def stream_delivered_per_courier(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Live count of Delivered records per courier name."""
    target, checkpoint = _folders(spark, "stream_delivered_per_courier", target, checkpoint)
    stream = stream_files(spark, _source(base_dir, "order_events", source), schemas.ORDER_LOG, max_files_per_trigger)
    report = KeyedTable(spark, target, schemas.PER_COURIER_REPORT, ["bunnyName"])
    delivered = stream.filter(F.col("status") == DELIVERED)
    _run(jobs.start_key_counts(delivered, first_element("courier"), report, "bunnyName", "deliveredOrders", checkpoint, trigger))
    return report.read()


def stream_delivery_duration(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
    lateness: str = "1 second", last: bool = True,
) -> DataFrame:
    """Live delivery duration report in event-time order with a lateness bound.

    The number of rows dropped as late is written to ``<target>_late_rows``.  With
    ``last`` no more records are expected, so the watermark then passes all that is
    left.  Pass ``last=False`` to stop and resume later.
    """
    target, checkpoint = _folders(spark, "stream_delivery_duration", target, checkpoint)
    report = KeyedTable(spark, target, schemas.DURATION_REPORT, ["order_id"], default_partitions(spark))
    ticks = f"{target}_ticks"
    clock.tick(spark, ticks)

    def run() -> None:
        stream = stream_files(spark, _source(base_dir, "order_events", source), schemas.ORDER_LOG, max_files_per_trigger)
        _run(jobs.start_delivery_durations(stream, clock.replayed_ticks(spark, ticks), report, checkpoint, lateness, trigger=trigger))

    run()
    if last:
        newest = spark.read.schema("newest bigint").parquet(f"{target}_clock").agg(F.max("newest")).first()[0]
        if newest is not None:
            clock.tick(spark, ticks, newest + parse_interval(lateness) + 1)
            run()
    return report.read()


def late_rows(spark: SparkSession, target: str) -> DataFrame:
    """Rows dropped as late per batch by ``stream_delivery_duration``."""
    return jobs.read_batches(spark, f"{target}_late_rows", "batch_id long, late_rows long")


def _append_job(spark, base_dir, name, log, schema, transform, target, checkpoint, source, max_files, trigger):
    target, checkpoint = _folders(spark, name, target, checkpoint)
    stream = stream_files(spark, _source(base_dir, log, source), schema, max_files)
    _run(jobs.start_append_rows(transform(stream), target, checkpoint, trigger))
    return spark.read.schema(schemas.ORDER_RECORD).parquet(target)


def stream_advance_ready(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Egg-factory stream: EggIsReady records for arriving New records.

    Run continuously with ``trigger={"processingTime": "5 seconds"}``.
    """
    return _append_job(spark, base_dir, "stream_advance_ready", "order_events", schemas.ORDER_LOG,
                       stages.advance_ready, target, checkpoint, source, max_files_per_trigger, trigger)


def stream_advance_delivered(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Delivery stream: Delivered records for arriving Shipped records."""
    return _append_job(spark, base_dir, "stream_advance_delivered", "order_events", schemas.ORDER_LOG,
                       stages.advance_delivered, target, checkpoint, source, max_files_per_trigger, trigger)


def stream_intake_new_orders(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Intake stream: shop-front orders appended as New records."""
    return _append_job(spark, base_dir, "stream_intake_new_orders", "order_intake", schemas.ORDER_INTAKE,
                       stages.intake_orders, target, checkpoint, source, max_files_per_trigger, trigger)


DECODED_ORDER = "log_partition int, log_offset long, order_id string, location string, event_time timestamp, status string, courier string, distance int"
REJECT = "log_partition int, log_offset long, record_value string"


def stream_decode_orders(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Decoder stream over the raw order topic; rejects to a quarantine folder
    beside the target (``<target>_quarantine``)."""
    target, checkpoint = _folders(spark, "stream_decode_orders", target, checkpoint)
    stream = stream_files(spark, _source(base_dir, "raw_records", source), schemas.RAW_RECORDS, max_files_per_trigger)
    _run(jobs.start_decode_orders(stream, target, f"{target}_quarantine", checkpoint, trigger))
    return jobs.read_batches(spark, target, DECODED_ORDER)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rejected records written by ``stream_decode_orders``."""
    return jobs.read_batches(spark, f"{target}_quarantine", REJECT)


def written_records(spark: SparkSession, target: str) -> DataFrame:
    """Keyed records written by an append job."""
    return logs.read_records(spark, target)


def stream_release_couriers(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
    hold_seconds: int = 8, last: bool = True,
) -> DataFrame:
    """Releases of couriers whose hold ran out, also appended to ``<target>_log``.

    The clock is that of the courier log.  With ``last`` no more records are expected:
    the clock then runs on until nobody is held.  Pass ``last=False`` to stop and resume later.
    """
    target, checkpoint = _folders(spark, "stream_release_couriers", target, checkpoint)
    ticks = f"{target}_ticks"
    clock.tick(spark, ticks)

    def run() -> None:
        stream = stream_files(spark, _source(base_dir, "courier_updates", source), schemas.COURIER_LOG, max_files_per_trigger)
        _run(jobs.start_release_couriers(stream, clock.replayed_ticks(spark, ticks), target, f"{target}_log", checkpoint, hold_seconds, trigger))

    run()
    if last:
        log = spark.read.schema(schemas.COURIER_LOG).parquet(_source(base_dir, "courier_updates", source))
        newest = log.agg(F.max(F.unix_micros("ingest_time"))).first()[0]
        if newest is not None:
            clock.tick(spark, ticks, newest + (hold_seconds + 1) * 1_000_000)
            run()
    return jobs.read_batches(spark, target, jobs.RELEASE)


def late_rows_per_batch(
    spark: SparkSession, base_dir: str, batch_seconds: int = 3600, lateness: str = "1 second", target: str | None = None,
    checkpoint: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None,
    trigger: dict | None = None, last: bool = True,
) -> DataFrame:
    """For each batch of arrival time: its order records, its watermark, and how many records come too late for it.

    With ``last`` no more records are expected, so the last batch is counted too.
    Pass ``last=False`` to stop and resume later.
    """
    target, checkpoint = _folders(spark, "late_rows_per_batch", target, checkpoint)
    ticks = f"{target}/ticks"
    clock.tick(spark, ticks)

    def run() -> None:
        stream = stream_files(spark, _source(base_dir, "order_events", source), schemas.ORDER_LOG, max_files_per_trigger)
        _run(lateness_jobs.start_late_rows(stream, clock.replayed_ticks(spark, ticks), target, checkpoint, batch_seconds, lateness, trigger))

    run()
    if last and windows.finish(spark, target, ticks, batch_seconds):
        run()
    return jobs.read_batches(spark, f"{target}/counts", lateness_jobs.LATE_ROWS).select("batch_start", "row_count", "watermark", "late_rows")


def _run_dispatcher(spark, base_dir, target, checkpoint, settings, max_files, trigger, sources, last):
    paths = {name: table_glob(base_dir, name) for name in ("order_events", "courier_updates", "route_updates")} | (sources or {})
    ticks = f"{target}/ticks"
    clock.tick(spark, ticks)

    def run() -> None:
        schema = {"order_events": schemas.ORDER_LOG, "courier_updates": schemas.COURIER_LOG, "route_updates": schemas.ROUTE_LOG}
        streams = [stream_files(spark, paths[name], schema[name], max_files) for name in schema]
        _run(dispatcher.start_dispatcher(*streams, clock.replayed_ticks(spark, ticks), target, checkpoint, settings, trigger))

    run()
    if last and windows.finish(spark, target, ticks, settings.seconds):
        run()


def stream_dispatch_rounds(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    round_seconds: int = 86400, max_load: int = 2, hold_seconds: int = 8, max_files_per_trigger: int | None = None,
    trigger: dict | None = None, sources: dict[str, str] | None = None, last: bool = True,
) -> DataFrame:
    """The orders that the dispatcher ships as the three logs stream in, with the end of their round.

    Equals ``plans.rounds.dispatch_replay`` for any split of the logs into files.
    ``target`` holds the state, and under ``logs`` the order and courier records written.
    With ``last`` no more records are expected, so the last round runs too.  Pass
    ``last=False`` to stop and resume later.
    """
    target, checkpoint = _folders(spark, "stream_dispatch_rounds", target, checkpoint)
    settings = rounds.RoundSettings(round_seconds, max_load, hold_seconds)
    _run_dispatcher(spark, base_dir, target, checkpoint, settings, max_files_per_trigger, trigger, sources, last)
    return rounds.shipments(rounds.read_outcomes(spark, target, round_seconds))


def order_dispatcher_stream(
    spark: SparkSession, base_dir: str, target: str | None = None, checkpoint: str | None = None,
    round_seconds: int = 86400, max_load: int = 2, hold_seconds: int = 8, max_files_per_trigger: int | None = None,
    trigger: dict | None = None, sources: dict[str, str] | None = None, last: bool = True,
) -> DataFrame:
    """The records that the dispatcher writes as the three logs stream in: shipments, allocations and releases.

    topic names the log that a record went to.  See ``stream_dispatch_rounds`` for the arguments.
    """
    target, checkpoint = _folders(spark, "order_dispatcher_stream", target, checkpoint)
    settings = rounds.RoundSettings(round_seconds, max_load, hold_seconds)
    _run_dispatcher(spark, base_dir, target, checkpoint, settings, max_files_per_trigger, trigger, sources, last)
    written = [
        logs.read_committed(spark, f"{target}/logs", topic).select(F.lit(topic).alias("topic"), "record_key", "record_value")
        for topic in (ORDERS_TOPIC, COURIERS_TOPIC)
    ]
    return written[0].union(written[1])


# Reference SQL (DuckDB dialect) over views named like the tables.
LATE_ROWS_PER_BATCH_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL 1 HOUR, ingest_time, TIMESTAMP '1970-01-01') AS batch_start, event_time FROM order_events),
m AS (SELECT batch_start, count(*) AS row_count, max(event_time) AS newest FROM b GROUP BY 1),
w AS (SELECT batch_start, row_count, max(newest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark FROM m)
SELECT batch_start, row_count, watermark, count(*) FILTER (event_time < watermark) AS late_rows FROM w JOIN b USING (batch_start) GROUP BY ALL
"""
