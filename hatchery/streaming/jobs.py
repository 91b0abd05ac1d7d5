"""Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink and returns
the running ``StreamingQuery``; the caller picks the trigger.  Sinks are
``KeyedTable`` snapshots versioned by micro-batch id, or the file sink with
its own commit log, so output is exactly once across failures and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from hatchery.functions import EGG_IS_READY, NEW, SHIPPED, is_blank, parse_interval, plus_seconds
from hatchery.session import default_partitions, materialize
from hatchery.sources import codecs, logs
from hatchery.sources.sinks import KeyedTable
from hatchery.operators import patterns
from hatchery.operators.latest import latest_by_key


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_latest_table(
    stream: DataFrame,
    keys: list[str],
    position: str,
    table: KeyedTable,
    checkpoint: str,
    deleted: object | None = None,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``table`` equal to the latest record per key seen so far.

    A streaming ``max_by`` aggregation keeps each key's highest position in
    the state store and emits only keys that changed in the batch; a lower
    position (a replay) changes nothing.  Each batch's changed rows are
    upserted into their buckets of the table, and keys whose latest row ``deleted`` (a Column)
    marks are removed.  ``shape`` maps latest rows to table rows.
    """
    others = [c for c in stream.columns if c not in keys]
    latest = stream.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(position)).alias("__row"))
    rows = latest.select(*keys, *[F.col("__row." + c).alias(c) for c in others])

    columns = [f.name for f in table.schema.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        if deleted is None:
            table.upsert((shape(batch) if shape else batch).select(*columns), version=batch_id + 1)
            return
        marked = materialize(batch.withColumn("__deleted", F.coalesce(deleted, F.lit(False))))
        live = marked.filter(~F.col("__deleted")).drop("__deleted")
        upserts = (shape(live) if shape else live).select(*columns)
        removals = marked.filter(F.col("__deleted")).select(*keys)
        table.upsert(upserts, removals, batch_id + 1)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


ENTITY_STATE = StructType(
    [
        StructField("entity", StringType()),
        StructField("seq", LongType()),
        StructField("label", StringType()),
        StructField("counted", BooleanType()),
    ]
)


def start_label_counts(
    stream: DataFrame,
    entity: str,
    label: object,
    counted: object,
    report: KeyedTable,
    label_column: str,
    count_column: str,
    checkpoint: str,
    stamp_column: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live counts of entities per label, correct as entities change label.

    Each entity's current (seq, label, counted) lives in a keyed state table
    next to the report (``<report>_entities``), versioned with it by batch
    id.  A batch takes each entity's latest record, joins it with the stored
    one and turns every change into -1 for the old label and +1 for the new;
    records at or below the stored seq (replays) change nothing.  Sums per
    label are added to the report; labels that reach zero are deleted.
    ``stamp_column``, when given, records the time of each row's last change.
    """
    spark = stream.sparkSession
    entities = KeyedTable(spark, f"{report.path}_entities", ENTITY_STATE, ["entity"], default_partitions(spark))
    rows = stream.select(F.col(entity).alias("entity"), "seq", label.alias("label"), counted.alias("counted"))

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = materialize(latest_by_key(batch, ["entity"]))
        before = entities.read_near(latest, batch_id)
        old = before.select(
            "entity", F.col("seq").alias("__old_seq"), F.col("label").alias("__old_label"), F.col("counted").alias("__old_counted")
        )
        pairs = materialize(latest.join(old, "entity", "left").filter(F.col("__old_seq").isNull() | (F.col("seq") > F.col("__old_seq"))))
        was = F.coalesce(F.col("__old_counted"), F.lit(False))
        now = F.coalesce(F.col("counted"), F.lit(False))
        moved = (was != now) | (now & ~F.col("label").eqNullSafe(F.col("__old_label")))
        leave = F.struct(F.col("__old_label").alias("label"), F.lit(-1).alias("delta"))
        enter = F.struct(F.col("label").alias("label"), F.lit(1).alias("delta"))
        changes = F.concat(
            F.when(moved & was, F.array(leave)).otherwise(F.array().cast("array<struct<label:string,delta:int>>")),
            F.when(moved & now, F.array(enter)).otherwise(F.array().cast("array<struct<label:string,delta:int>>")),
        )
        deltas = (
            pairs.select(F.explode(changes).alias("c"))
            .groupBy(F.col("c.label").alias("label"))
            .agg(F.sum("c.delta").alias("__d"))
        )
        base = report.read(batch_id)
        joined = base.join(deltas, base[label_column].eqNullSafe(deltas["label"]), "full")
        key = F.when(base[label_column].isNotNull() | deltas["label"].isNull(), base[label_column]).otherwise(deltas["label"])
        count = F.coalesce(base[count_column], F.lit(0)) + F.coalesce(deltas["__d"], F.lit(0))
        cols = [key.alias(label_column), count.cast("long").alias(count_column)]
        if stamp_column:
            stamp = F.when(deltas["__d"].isNotNull(), F.current_timestamp()).otherwise(base[stamp_column])
            cols.append(stamp.alias(stamp_column))
        merged = joined.select(*cols).filter(F.col(count_column) > 0)
        report.replace(merged.select(*[f.name for f in report.schema.fields]), batch_id + 1)
        entities.upsert(pairs.select("entity", "seq", "label", "counted"), version=batch_id + 1)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def start_key_counts(
    stream: DataFrame,
    key: object,
    report: KeyedTable,
    key_column: str,
    count_column: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live count of records per key (no retraction): a streaming grouped
    count in update mode, each batch's changed keys upserted."""
    counts = stream.groupBy(key.alias(key_column)).agg(F.count(F.lit(1)).alias(count_column))

    def write(batch: DataFrame, batch_id: int) -> None:
        report.upsert(batch.select(key_column, count_column), version=batch_id + 1)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


BUFFERED = "order_id string, seq bigint, event_time timestamp, status string, location string"


def start_delivery_durations(
    orders: DataFrame,
    ticks: DataFrame,
    report: KeyedTable,
    checkpoint: str,
    lateness: str = "1 second",
    within: str = "5 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live duration report: per order, the latest New-to-Delivered match.

    The watermark is the largest event time so far less ``lateness``.  A micro-batch drops
    the rows behind the watermark of those before it, and writes their number to
    ``<report>_late_rows``.  Other rows wait in ``<report>_buffer`` until the watermark has
    passed them: nothing can come before them then, so their matches are final and go to
    the report.  After that only an order's last New row stays, for as long as a delivery
    may still follow ``within`` its bound, so the buffer spans that much time and no more.
    Ticks carry an event time only and move the watermark.
    """
    spark, delay, bound = orders.sparkSession, parse_interval(lateness), parse_interval(within)
    buffer = f"{report.path}_buffer"
    rows = orders.select("order_id", "seq", "event_time", "status", "location", F.lit(False).alias("tick"))
    rows = rows.unionByName(ticks.select(F.col("ingest_time").alias("event_time"), F.lit(True).alias("tick")), allowMissingColumns=True)
    at, status = F.unix_micros("event_time"), F.col("status")

    def write(batch: DataFrame, batch_id: int) -> None:
        newest, waiting = None, spark.createDataFrame([], BUFFERED)
        if batch_id > 0:
            newest = spark.read.schema("newest bigint").parquet(f"{report.path}_clock/batch={batch_id - 1}").first()[0]
            waiting = spark.read.schema(BUFFERED).parquet(f"{buffer}/batch={batch_id - 1}")
        batch = batch.where("event_time is not null").persist()
        late = F.lit(False) if newest is None else at < newest - delay
        counts = batch.agg(F.count_if(late & ~F.col("tick")).alias("late_rows"), F.max(at).alias("newest")).first()
        newest = max((x for x in (newest, counts["newest"]) if x is not None), default=None)
        count = spark.createDataFrame([(batch_id, counts["late_rows"])], "batch_id bigint, late_rows bigint")
        count.coalesce(1).write.mode("overwrite").parquet(f"{report.path}_late_rows/batch={batch_id}")
        # Rows between start and end take no part in a match.
        used = ~late & ~F.col("tick") & ~F.coalesce(status.isin(EGG_IS_READY, SHIPPED), F.lit(False))
        waiting = materialize(waiting.union(batch.where(used).select(*waiting.columns)))
        batch.unpersist()
        passed = F.lit(False) if newest is None else at < newest - delay
        decided = waiting.where(passed)
        report.upsert(patterns.delivery_duration(decided, within), version=batch_id + 1)
        last = latest_by_key(decided.withColumn("place", F.struct("event_time", "seq")), ["order_id"], "place").select(*waiting.columns)
        open_starts = last.where((status == NEW) & (at + bound > (newest or 0) - delay))
        waiting.where(~passed).union(open_starts).write.mode("overwrite").parquet(f"{buffer}/batch={batch_id}")
        spark.createDataFrame([(newest,)], "newest bigint").coalesce(1).write.mode("overwrite").parquet(f"{report.path}_clock/batch={batch_id}")

    return _trigger(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


RELEASE = "allocation_seq bigint, courier string, location string, event_time timestamp, due_time timestamp"


def start_release_couriers(
    couriers: DataFrame, ticks: DataFrame, target: str, courier_log: str, checkpoint: str, hold_seconds: int = 8, trigger: dict | None = None
) -> StreamingQuery:
    """Release each courier ``hold_seconds`` after its allocation, unless a later record came first.

    Records of a courier that follow each other within the hold form a session, so only
    its last record can be an allocation whose hold ran out.  Spark closes the session
    once the clock (ingest_time of the records, or a tick) has passed that time, forgets it, and
    the release goes to ``target`` and, as a keyed record, to ``courier_log``.
    Both are written under the number of the micro-batch, which a retry overwrites.
    """
    names = ["courier", "seq", "event_time", "ingest_time"]
    records = couriers.select(*names, (~is_blank("location")).alias("held"))
    # Ticks have no courier, which no record lacks.  A filter on them would drop them before they move the watermark.
    rows = records.unionByName(ticks, allowMissingColumns=True).withWatermark("ingest_time", "1 millisecond")
    session = F.session_window("ingest_time", f"{hold_seconds} seconds")  # a record at the very end still belongs to it
    last = F.max_by(F.struct("seq", "event_time", F.unix_micros("ingest_time").alias("arrived"), "held"), "seq")
    ended = rows.groupBy(session, "courier").agg(last.alias("last")).where("last.held")
    due = ended.select(
        F.col("last.seq").alias("allocation_seq"), "courier", F.lit("").alias("location"), "last.event_time",
        plus_seconds(F.timestamp_micros("last.arrived"), hold_seconds).alias("due_time"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        done = batch.sparkSession.read.schema(RELEASE).parquet(f"{target}/batch={batch_id}")
        logs.append_records(logs.new_courier_records(done), courier_log, batch_id)

    return _trigger(due.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def start_append_records(
    rows: DataFrame, target_log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append order rows to a keyed record log with the file sink, whose
    commit log makes each micro-batch's output appear exactly once."""
    records = logs.new_order_records(rows).select(*[F.col(f.name).cast(f.dataType) for f in logs.RECORD_FILE.fields])
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target_log)
    return _trigger(writer, trigger).start()


def start_append_rows(rows: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append typed rows to a Parquet folder with the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    return _trigger(writer, trigger).start()


def start_decode_orders(
    raw: DataFrame, target: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode the raw order topic; valid rows to ``target``, rejects to
    ``quarantine``, both written per batch id so a replayed batch overwrites
    its own files.

    Stored copies of a record are dropped without streaming state: copies in
    one batch collapse in the batch, and copies of records written by earlier
    batches are found by reading, per log partition, only the batch's offset
    range from the earlier outputs; offsets grow within a partition, so the
    Parquet statistics skip all other files and row groups.
    """
    records = raw.filter(F.col("topic") == codecs.ORDERS_TOPIC)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["log_partition", "log_offset"])
        # One row per log partition: a bounded list.
        ranges = fresh.groupBy("log_partition").agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")).collect()
        if ranges and batch_id > 0 and _has_output(spark, target, quarantine):
            window = None
            for r in ranges:
                cond = (F.col("log_partition") == r["log_partition"]) & F.col("log_offset").between(r["lo"], r["hi"])
                window = cond if window is None else window | cond
            earlier = F.col("batch") < batch_id
            keys = "log_partition int, log_offset long, batch long"
            seen = (
                spark.read.schema(keys).parquet(target).filter(earlier).select("log_partition", "log_offset")
                .unionByName(
                    spark.read.schema(keys).parquet(quarantine).filter(earlier).select("log_partition", "log_offset")
                )
                .filter(window)
            )
            fresh = fresh.join(seen, ["log_partition", "log_offset"], "left_anti")
        decoded = codecs.decode_orders(fresh)
        decoded.rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        decoded.rejects.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def _has_output(spark: SparkSession, *paths: str) -> bool:
    for path in paths:
        try:
            spark.read.parquet(path).limit(0).collect()
        except Exception as exc:  # nothing written there yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise
    return True


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written by a per-batch-id sink, without the batch column."""
    try:
        df = spark.read.schema(schema).parquet(path)
        return df.select(*[c for c in df.columns if c != "batch"])
    except Exception as exc:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
