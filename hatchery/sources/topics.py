"""Reading one topic of a raw record log from given offsets, and resuming.

``read_topic`` is the pure read.  ``TopicConsumer`` adds committed offsets
kept as a small table beside the job: ``poll`` returns records after the
committed (or given starting) offsets, ``commit`` records how far a batch
went.  A stopped run resumes after its last commit, so successive runs see
each record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatchery.sources.codecs import topic_records


def read_topic(raw: DataFrame, topic: str, start: dict[int, int] | None = None) -> DataFrame:
    """Records of ``topic`` at or after each partition's start offset.

    Partitions missing from ``start`` start at their earliest offset; stored
    copies of one (partition, offset) appear once.
    """
    records = topic_records(raw, topic)
    if start:
        pairs = []
        for partition, offset in start.items():
            pairs += [F.lit(int(partition)), F.lit(int(offset)).cast("long")]
        first = F.try_element_at(F.create_map(*pairs), F.col("log_partition"))
        records = records.filter(first.isNull() | (F.col("log_offset") >= first))
    return records


class TopicConsumer:
    """Offsets of one topic committed under ``offsets_path``."""

    def __init__(self, spark: SparkSession, topic: str, offsets_path: str, start: dict[int, int] | None = None):
        self.spark = spark
        self.topic = topic
        self.path = offsets_path.rstrip("/")
        self.start = dict(start or {})

    def committed(self) -> dict[int, int]:
        """Next offset per partition after the last commit (empty if none).

        The offsets table has one row per log partition, a bounded size.
        """
        try:
            table = self.spark.read.schema("log_partition int, next_offset long").parquet(self.path)
            rows = table.groupBy("log_partition").agg(F.max("next_offset").alias("n")).collect()
        except Exception as exc:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return {int(r["log_partition"]): int(r["n"]) for r in rows}

    def poll(self, raw: DataFrame) -> DataFrame:
        """Records after the committed offsets, else after ``start``, else all."""
        positions = {**self.start, **self.committed()}
        return read_topic(raw, self.topic, positions)

    def commit(self, batch: DataFrame) -> None:
        """Record that every record of ``batch`` has been consumed."""
        nxt = batch.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("next_offset"))
        nxt.coalesce(1).write.mode("append").parquet(self.path)
