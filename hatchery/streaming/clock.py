"""A clock for streams: records that carry only a time.

A stream that waits for time to pass stands still when no record arrives.  Ticks move it
on: each says that everything that arrived before its time has been delivered.  A live
job takes them from the system's clock, a replay from a folder, so that its clock is
that of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hatchery.streaming.sources import stream_files

_TICKS = StructType([StructField("micros", LongType())])


def tick(spark: SparkSession, folder: str, micros: int | None = None) -> None:
    """Add a tick (microseconds since 1970, UTC) to ``folder``; without a time, only create the folder."""
    rows = [] if micros is None else [(micros,)]
    spark.createDataFrame(rows, _TICKS).coalesce(1).write.mode("append").parquet(folder)


def replayed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The ticks in ``folder`` as a stream of ingest_time."""
    return stream_files(spark, folder, _TICKS).select(F.timestamp_micros("micros").alias("ingest_time"))


def live_ticks(spark: SparkSession) -> DataFrame:
    """A tick every second, from the system's clock."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ingest_time"))
