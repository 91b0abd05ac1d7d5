"""Streaming readers for tables stored as Parquet files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_glob(base_dir: str, name: str) -> str:
    """A path pattern matching ``<base>/<name>.parquet`` whether it is one file
    or a folder; the file stream source needs a pattern to accept a file."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path`` (a folder or pattern), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``<base>/<name>.parquet``."""
    return stream_files(spark, table_glob(base_dir, name), schema, max_files_per_trigger)
