"""Typed readers for the logs, each with its explicit schema.

A log lives in a folder of tables as ``<base>/<name>.parquet`` (a file or a
folder of files).  Readers select only what they are given, so the scan reads
only the columns a job uses and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hatchery import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def order_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events", schemas.ORDER_LOG)


def courier_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "courier_updates", schemas.COURIER_LOG)


def route_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "route_updates", schemas.ROUTE_LOG)


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_records", schemas.RAW_RECORDS)


def order_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_intake", schemas.ORDER_INTAKE)


def stored_duration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "duration_report_prior", schemas.DURATION_REPORT_STORED)


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generic user event table (user_id, ts, event_id, event_type, ...)."""
    return read_table(spark, base_dir, "events")
