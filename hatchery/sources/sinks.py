"""Keyed report tables on plain Parquet: upsert, delete, reset.

Plain files have no MERGE.  A table is therefore cut into hash buckets of its keys, and
each version has a manifest, ``<path>/_versions/version=<n>``, that names for every
bucket the version whose files hold it.  A write makes version n + 1: it reads and
rewrites only the buckets that its keys fall in, under ``<path>/files/version=<n + 1>``,
and then writes the manifest.  A failure before that leaves the table at n, and a
retry of the same version overwrites the same files, so it never duplicates rows.
Streaming jobs use the micro-batch id as the version.

Earlier versions stay readable.  ``unused_files`` lists what is needed by none of the latest
versions; nothing is deleted here.

On a table format with MERGE the same ``upsert`` contract maps onto one MERGE
statement; the jobs only call the methods below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hatchery.session import materialize

# One row per bucket that holds rows, and one without a bucket for the table itself.
_MANIFEST = "buckets int, bucket int, files bigint"


def merge_by_key(base: DataFrame, changes: DataFrame, keys: Sequence[str], deletes: DataFrame | None = None) -> DataFrame:
    """``base`` with rows of the same keys replaced by ``changes`` and keys in
    ``deletes`` removed.  Keys compare null-safely as exact values."""
    changed = changes.select(*keys)
    if deletes is not None:
        changed = changed.unionByName(deletes.select(*keys))
    changed = changed.select(*[F.col(k).alias("__key_" + k) for k in keys])
    cond = None
    for k in keys:
        c = base[k].eqNullSafe(changed["__key_" + k])
        cond = c if cond is None else cond & c
    kept = base.join(changed, cond, "left_anti")
    return kept.unionByName(changes.select(*base.columns))


class KeyedTable:
    """A table keyed by ``keys`` with the given schema, stored under ``path``.

    ``buckets`` should grow with the table, so that a bucket fits one task.  It is fixed
    by the first write; 1 suits a report with few rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def _manifests(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST + ", version bigint").parquet(f"{self.path}/_versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST + ", version bigint")

    def _files(self, version: int) -> dict[int, int]:
        """The version whose files hold each bucket that is not empty; one entry per bucket."""
        if version <= 0:
            return {}
        rows = self._manifests().where(F.col("version") == version).collect()
        self.buckets = max((r["buckets"] for r in rows), default=self.buckets)
        return {r["bucket"]: r["files"] for r in rows if r["bucket"] is not None}

    def _read(self, files: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/files/version={v}/bucket={b}" for b, v in sorted(files.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k).cast(self.schema[k].dataType) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _touched(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def latest_version(self) -> int:
        """The highest committed version, or 0 for a table never written."""
        return self._manifests().agg(F.max("version")).first()[0] or 0

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (default: the latest); empty before the first write."""
        return self._read(self._files(self.latest_version() if version is None else version))

    def read_near(self, rows: DataFrame, version: int) -> DataFrame:
        """The buckets of a version that may hold the keys of ``rows``."""
        files = self._files(version)
        touched = self._touched(rows) if files else set()
        return self._read({b: v for b, v in files.items() if b in touched})

    def _commit(self, rows: DataFrame, version: int, kept: dict[int, int]) -> None:
        """Write ``rows`` as ``version``, with the buckets in ``kept`` as they are."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn("bucket", self._bucket())
        folder = f"{self.path}/files/version={version}"
        typed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(folder)
        files = kept | {r[0]: version for r in written.select("bucket").distinct().collect()}
        manifest = [(self.buckets, None, None), *[(self.buckets, b, v) for b, v in sorted(files.items())]]
        self.spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_versions/version={version}")

    def upsert(self, changes: DataFrame, deletes: DataFrame | None = None, version: int | None = None) -> int:
        """Replace rows by key with ``changes``, delete keys in ``deletes``.

        ``version`` is the version written; by default the next one.  It builds on ``version - 1``.
        """
        target = self.latest_version() + 1 if version is None else version
        files = self._files(target - 1)
        changes = materialize(changes)
        deletes = materialize(deletes.select(*self.keys)) if deletes is not None else None
        touched = self._touched(changes) | (self._touched(deletes) if deletes is not None else set())
        base = self._read({b: v for b, v in files.items() if b in touched})
        self._commit(merge_by_key(base, changes, self.keys, deletes), target, {b: v for b, v in files.items() if b not in touched})
        return target

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Replace the whole table: keys missing from ``rows`` are deleted."""
        target = self.latest_version() + 1 if version is None else version
        self._files(target - 1)
        self._commit(rows, target, {})
        return target

    def reset(self) -> int:
        """Empty the table (a new, empty version)."""
        return self.replace(self.spark.createDataFrame([], self.schema))

    def unused_files(self, keep: int = 10) -> list[str]:
        """Folders that none of the latest ``keep`` versions needs, so an operator may delete them."""
        manifests = self._manifests()
        first = self.latest_version() - keep + 1
        named = manifests.where("bucket is not null").groupBy("files", "bucket").agg(F.max("version").alias("last"))
        return [f"{self.path}/files/version={r['files']}/bucket={r['bucket']}" for r in named.where(F.col("last") < first).orderBy("files", "bucket").collect()]
