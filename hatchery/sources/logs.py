"""Keyed record files: a log written to a folder and read back.

A record file holds (log_offset, record_key, record_value, record_time), the
shape a broker hands out, so the same readers serve a captured topic and our
own output.  Writes overwrite a named folder through Spark's commit protocol:
a retried job replaces its own output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hatchery import schemas
from hatchery.sources.codecs import encode_couriers, encode_orders, order_key, order_value, read_order_values

RECORD_FILE = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("record_key", StringType()),
        StructField("record_value", StringType()),
        StructField("record_time", TimestampType()),
    ]
)


def order_records(log: DataFrame) -> DataFrame:
    """Order log rows as keyed records: seq is the offset, ingest_time the
    record time."""
    return log.select(
        F.col("seq").alias("log_offset"),
        order_key().alias("record_key"),
        order_value().alias("record_value"),
        F.col("ingest_time").alias("record_time"),
    )


def _as_records(encoded: DataFrame) -> DataFrame:
    """Encoded rows as records without an offset, which the log assigns."""
    return encoded.select(F.lit(None).cast("long").alias("log_offset"), "record_key", "record_value", F.current_timestamp().alias("record_time"))


def new_order_records(rows: DataFrame) -> DataFrame:
    """Order rows that are not in the log yet, as keyed records."""
    return _as_records(encode_orders(rows.withColumn("seq", F.lit(None).cast("long"))))


def new_courier_records(rows: DataFrame) -> DataFrame:
    """Courier rows that are not in the log yet, as keyed records."""
    return _as_records(encode_couriers(rows.withColumn("seq", F.lit(None).cast("long"))))


def write_records(records: DataFrame, target: str) -> None:
    """Write keyed records to ``target``, replacing an earlier attempt."""
    records.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_FILE.fields]).write.mode("overwrite").parquet(
        target
    )


def append_records(records: DataFrame, target: str, batch_id: int | str) -> str:
    """Append a batch of keyed records under ``target/batch=<id>``; rerunning
    the same batch id overwrites it."""
    path = f"{target.rstrip('/')}/batch={batch_id}"
    write_records(records, path)
    return path


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the runs that are committed."""
    try:
        return spark.read.schema("batch string").parquet(f"{root}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch string")


def append_together(spark: SparkSession, root: str, records: dict[str, DataFrame], run_id: int | str) -> None:
    """Append keyed records to several logs under ``root`` in one commit.

    Every log gets its records first; then one entry in ``<root>/_commits`` makes them
    all visible to ``read_committed``.  A failure before that entry shows no record of
    the run in any log, and a retry under the same id overwrites what was left.  A run
    that is committed already is left as it is.
    """
    if _commits(spark, root).where(F.col("batch") == str(run_id)).count():
        return
    for name, rows in records.items():
        append_records(rows, f"{root}/{name}", run_id)
    spark.createDataFrame([(str(run_id),)], "batch string").coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Records of one log that ``append_together`` has committed."""
    rows = spark.read.schema(StructType([*RECORD_FILE.fields, StructField("batch", StringType())])).parquet(f"{root}/{name}")
    return rows.join(_commits(spark, root), "batch", "left_semi").drop("batch")


def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Keyed records from a folder, with the record file's explicit schema."""
    return spark.read.schema(RECORD_FILE).parquet(source)


def read_order_log(spark: SparkSession, source: str) -> DataFrame:
    """An order log written by ``write_records(order_records(...))``, typed by
    the order log schema."""
    rows = read_order_values(read_records(spark, source))
    typed = rows.select(
        F.col("log_offset").alias("seq"),
        "order_id",
        "location",
        "event_time",
        "status",
        "courier",
        "distance",
        F.col("record_time").alias("ingest_time"),
    )
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ORDER_LOG.fields])
