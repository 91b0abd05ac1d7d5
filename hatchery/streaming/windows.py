"""Micro-batches of a stated length of log time, whatever files the stream delivers.

Spark's micro-batches follow the files that happen to be there.  A job whose result
depends on what it sees together needs a split that does not.  ``start_windows`` holds
rows back until every log has moved past the end of their window of arrival time, or a
tick of the clock has, and then hands over the finished windows in time order.

Rows wait in the job's folder, by window.  How far each log is, and which windows wait,
is written under the number of the micro-batch, so a repeated micro-batch starts from
the same place, runs the same windows and overwrites its own files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hatchery.streaming.clock import tick

TICK = "tick"
_PROGRESS = "kind string, seen bigint, open array<bigint>, done bigint"


def _progress(spark, root: str, batch_id: int) -> tuple[dict[str, int], set[int], int | None]:
    """Latest arrival of each log, windows that wait, and the last window handed over."""
    if batch_id < 0:
        return {}, set(), None
    rows = spark.read.schema(_PROGRESS).parquet(f"{root}/progress/batch={batch_id}").collect()
    seen = {r["kind"]: r["seen"] for r in rows if r["kind"] is not None}
    state = next(r for r in rows if r["kind"] is None)
    return seen, set(state["open"]), state["done"]


def start_windows(
    stream: DataFrame,
    logs: list[str],
    seconds: int,
    root: str,
    checkpoint: str,
    run: Callable[[list[int], Callable[[list[int]], DataFrame], int | None], None],
    trigger: dict | None = None,
    kept: str = "true",
) -> StreamingQuery:
    """Call ``run`` with windows that are complete.

    ``stream`` has a column kind, which names the row's log (one of ``logs``) or is
    ``TICK``, and ingest_time.  Each log arrives in the order of ingest_time.  Rows that
    do not meet the condition ``kept`` only show which windows their log has reached; each of
    those has a row with nothing but its kind instead.  ``run`` gets the numbers of the
    windows (ingest_time in units of ``seconds``), a function that reads the rows of
    some of them, and the last window handed over before (None at first).  It may be
    called again with the same windows after a failure.
    """
    spark, width = stream.sparkSession, seconds * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        seen, waiting, done = _progress(spark, root, batch_id - 1)
        batch = batch.withColumn("window", F.expr(f"unix_micros(ingest_time) div {width} - if(unix_micros(ingest_time) % {width} < 0, 1, 0)"))
        # One row for each log and window: bounded by the time that the batch spans.
        found = batch.groupBy("kind", "window").agg(F.max(F.unix_micros("ingest_time")).alias("seen")).collect()
        rows = batch.where((F.col("kind") != TICK) & F.expr(kept))
        if kept != "true":
            reached = [(r["kind"], r["window"]) for r in found if r["kind"] != TICK]
            rows = rows.unionByName(spark.createDataFrame(reached, "kind string, window bigint").coalesce(1), allowMissingColumns=True)
        rows = rows.where("window is not null" if done is None else f"window > {done}")
        rows.write.mode("overwrite").partitionBy("window").parquet(f"{root}/held/batch={batch_id}")
        for r in found:
            if r["seen"] is not None:
                seen[r["kind"]] = max(r["seen"], seen.get(r["kind"], r["seen"]))
            if r["kind"] != TICK and r["window"] is not None and (done is None or r["window"] > done):
                waiting.add(r["window"])
        reached = min(seen[x] for x in logs) if all(x in seen for x in logs) else None
        reached = max((x for x in (reached, seen.get(TICK)) if x is not None), default=None)
        complete = sorted(w for w in waiting if reached is not None and (w + 1) * width <= reached)

        def read(windows: list[int]) -> DataFrame:
            held = spark.read.option("basePath", f"{root}/held").schema(f"{schema}, batch bigint, window bigint")
            return held.parquet(*[f"{root}/held/batch=*/window={w}" for w in windows]).where(F.col("batch") <= batch_id).drop("batch")

        if complete:
            run(complete, read, done)
            done = complete[-1]
        state = [(None, None, sorted(waiting.difference(complete)), done), *[(k, v, None, None) for k, v in seen.items()]]
        spark.createDataFrame(state, _PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{root}/progress/batch={batch_id}")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def finish(spark: SparkSession, root: str, ticks: str, seconds: int) -> bool:
    """After the last record: add a tick that completes the windows still waiting.  False if none waits."""
    last = spark.read.schema(_PROGRESS + ", batch bigint").parquet(f"{root}/progress").agg(F.max("batch")).first()[0]
    waiting = _progress(spark, root, last)[1]
    if waiting:
        tick(spark, ticks, (max(waiting) + 1) * seconds * 1_000_000)
    return bool(waiting)
