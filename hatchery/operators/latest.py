"""Reading a keyed log as current state.

A log is a sequence of records ordered by a position column (``seq`` or a
broker offset).  The current row of a key is its record at the highest
position; event time never decides, since updates of one key often tie on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    log: DataFrame,
    keys: Sequence[str],
    position: str = "seq",
    deleted: Column | None = None,
) -> DataFrame:
    """One row per key: the record with the highest ``position``.

    Implemented as a grouped ``max_by`` over a struct of the other columns, so
    Spark combines map-side before the shuffle: a key holding a third of the
    log leaves each map task as a single row.  ``deleted``, when given, marks
    tombstones; a key whose latest record is one has no row.
    """
    keys = list(keys)
    others = [c for c in log.columns if c not in keys]
    payload = others + (["__deleted"] if deleted is not None else [])
    src = log.withColumn("__deleted", deleted) if deleted is not None else log
    latest = src.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(position)).alias("__row")
    )
    out = latest.select(*[F.col(k) for k in keys], *[F.col("__row." + c).alias(c) for c in payload])
    if deleted is not None:
        out = out.filter(~F.coalesce(F.col("__deleted"), F.lit(False))).drop("__deleted")
    return out.select(*log.columns)


def as_of(log: DataFrame, arrival: str, moment: Column) -> DataFrame:
    """The log as it stood at ``moment``: records that had arrived by then."""
    return log.filter(F.col(arrival) <= moment)


def first_copies(log: DataFrame, identity: Sequence[str], position: str = "seq") -> DataFrame:
    """Drop repeats appended by an at-least-once writer.

    Rows equal in ``identity`` (nulls equal, arrays element by element) are
    copies; the one at the lowest ``position`` is kept with all its columns.
    Grouping combines map-side, so a heavily repeated record stays cheap.
    """
    identity = list(identity)
    others = [c for c in log.columns if c not in identity]
    firsts = log.groupBy(*identity).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(position)).alias("__row")
    )
    return firsts.select(*identity, *[F.col("__row." + c).alias(c) for c in others]).select(*log.columns)
