"""Time-bounded sequence matching: a start row, any number of middle rows,
then an end row, all within a time bound.

The three predicates are disjoint, so after dropping the middle rows a start
row matches exactly when the next remaining row of its key is an end row
inside the bound.  The next row is found with ``attach_next``, which stays
parallel even when one key holds a large share of the rows.  Any row that is
neither start, middle nor end stays in and breaks a match; a null predicate
counts as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatchery.functions import DELIVERED, EGG_IS_READY, NEW, SHIPPED, seconds_between
from hatchery.operators.latest import latest_by_key
from hatchery.operators.ordering import attach_next


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    start: Column,
    middle: Column,
    end: Column,
    within: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per matching start row.

    ``time`` orders the rows of a key, ``tiebreak`` breaks ties; rows with a
    null key or time are left out.  The bound is strict: end time < start time
    + ``within`` (an interval literal such as '5 minutes').  The result holds
    the start row's columns and ``end_<c>`` for ``time``, ``tiebreak`` and
    ``carry`` columns of the end row.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([time, *tiebreak, *carry]))
    rows = df.filter(F.col(time).isNotNull())
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.withColumn("__start", F.coalesce(start, F.lit(False))).withColumn(
        "__end", F.coalesce(end, F.lit(False))
    )
    rows = rows.filter(~F.coalesce(middle, F.lit(False)))
    paired = attach_next(rows, keys, [time, *tiebreak], [*cols, "__end"], prefix="end_")
    bound = F.col(time) + F.expr(f"INTERVAL {within}")
    matched = paired.filter(
        F.col("__start") & F.coalesce(F.col("end___end"), F.lit(False)) & (F.col("end_" + time) < bound)
    )
    return matched.drop("__start", "__end", "end___end")


def _order_statuses(log: DataFrame) -> dict:
    status = F.col("status")
    return {
        "start": status == NEW,
        "middle": status.isin(EGG_IS_READY, SHIPPED),
        "end": status == DELIVERED,
    }


def delivery_matches(log: DataFrame, within: str) -> DataFrame:
    """Every New-to-Delivered match per order, through EggIsReady or Shipped
    rows only, ordered by event time then seq.

    Columns: order_id, start_status, location (of the end row), start_time,
    end_status, end_time, end_seq, duration_seconds.
    """
    rows = log.select("order_id", "seq", "event_time", "status", "location")
    m = match_sequence(rows, ["order_id"], "event_time", ["seq"], within=within, carry=["status", "location"], **_order_statuses(rows))
    return m.select(
        "order_id",
        F.col("status").alias("start_status"),
        F.col("end_location").alias("location"),
        F.col("event_time").alias("start_time"),
        F.col("end_status").alias("end_status"),
        F.col("end_event_time").alias("end_time"),
        F.col("end_seq").alias("end_seq"),
        seconds_between("event_time", "end_event_time").cast("long").alias("duration_seconds"),
    )


def delivery_duration(log: DataFrame, within: str = "5 minutes") -> DataFrame:
    """The duration report: per order, the match whose end row comes last."""
    m = delivery_matches(log, within)
    last = latest_by_key(
        m.select(
            "order_id",
            F.struct("end_time", "end_seq").alias("__end"),
            "location",
            "duration_seconds",
            F.col("end_time").alias("deliveryTimestamp"),
        ),
        ["order_id"],
        position="__end",
    )
    return last.select("order_id", "location", "duration_seconds", "deliveryTimestamp")
