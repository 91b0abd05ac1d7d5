"""How many records a stream drops as late, batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hatchery.functions import parse_interval
from hatchery.streaming.windows import TICK, start_windows

LATE_ROWS = "batch_start timestamp, row_count bigint, watermark timestamp, late_rows bigint, newest bigint"


def start_late_rows(
    log: DataFrame, ticks: DataFrame, root: str, checkpoint: str, seconds: int = 3600, lateness: str = "1 second", trigger: dict | None = None
) -> StreamingQuery:
    """Count late records in batches of ``seconds`` of arrival time, under ``<root>/counts``.

    A batch's watermark is the largest event time of all batches before it, less
    ``lateness``.  The largest event time so far is stored with each batch, and the next one starts from it.
    """
    spark, delay = log.sparkSession, parse_interval(lateness)
    rows = log.select(F.lit("log").alias("kind"), "ingest_time", F.unix_micros("event_time").alias("at"))
    rows = rows.unionByName(ticks.select(F.lit(TICK).alias("kind"), "ingest_time"), allowMissingColumns=True)

    def run(windows: list[int], read: Callable[[list[int]], DataFrame], done: int | None) -> None:
        newest = None
        if done is not None:
            newest = spark.read.schema(LATE_ROWS).parquet(f"{root}/counts/through={done}").agg(F.max("newest")).first()[0]
        batch = read(windows)
        # One row for each window of time.
        found = {r["window"]: (r["n"], r["top"]) for r in batch.groupBy("window").agg(F.count("*").alias("n"), F.max("at").alias("top")).collect()}
        bounds = []
        for w in windows:
            n, top = found[w]
            bounds.append((w, n, None if newest is None else newest - delay))
            newest = max((x for x in (newest, top) if x is not None), default=None)
        table = spark.createDataFrame(bounds, "window bigint, row_count bigint, mark bigint")
        late = batch.join(F.broadcast(table), "window").where(F.col("at") < F.col("mark")).groupBy("window").agg(F.count("*").alias("late_rows"))
        start = F.timestamp_micros(F.col("window") * seconds * 1_000_000).alias("batch_start")
        counts = table.join(late, "window", "left").select(
            start, "row_count", F.timestamp_micros("mark").alias("watermark"), F.coalesce("late_rows", F.lit(0)).alias("late_rows"), F.lit(newest).cast("bigint").alias("newest"),
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/counts/through={windows[-1]}")

    return start_windows(rows, ["log"], seconds, root, checkpoint, run, trigger)
