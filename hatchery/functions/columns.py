"""Scalar column expressions: status buckets, labels, blank tests, times.

Every function takes and returns a ``Column`` built from ``pyspark.sql.functions``,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses, in lifecycle order.
NEW = "New"
EGG_IS_READY = "EggIsReady"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
ORDER_STATUSES = (NEW, EGG_IS_READY, SHIPPED, DELIVERED)

# Fulfilment buckets of the status report.
BUCKET_OPEN = "Open"
BUCKET_IN_PROGRESS = "In Progress"
BUCKET_DELIVERED = "Delivered"

# Label of couriers without a location in the assignment report.
HOME_LABEL = "Egg Factory"

# Event times travel as text 'yyyy-MM-dd HH:mm:ss.SSS', always UTC.
_EVENT_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,3})?\z"

# White space as Java sees it plus Unicode's White_Space property, so that tabs,
# line breaks, no-break spaces and the ideographic space all count as blank.
_BLANK = r"^[\s\p{javaWhitespace}\p{IsWhite_Space}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_bucket(status: Column | str) -> Column:
    """Open for exactly 'New', In Progress for 'EggIsReady' or 'Shipped',
    Delivered for anything else, null and unknown values included."""
    s = _col(status)
    return (
        F.when(s == NEW, F.lit(BUCKET_OPEN))
        .when(s.isin(EGG_IS_READY, SHIPPED), F.lit(BUCKET_IN_PROGRESS))
        .otherwise(F.lit(BUCKET_DELIVERED))
    )


def location_label(location: Column | str, home: str = HOME_LABEL) -> Column:
    """The location as stored, or ``home`` when it is null or the empty string."""
    loc = _col(location)
    return F.when(loc.isNull() | (loc == ""), F.lit(home)).otherwise(loc)


def is_blank(text: Column | str) -> Column:
    """True when the value is null or consists only of white space."""
    t = _col(text)
    return t.isNull() | t.rlike(_BLANK)


def first_element(arr: Column | str) -> Column:
    """One-based first element; null for a null or empty array."""
    return F.try_element_at(_col(arr), F.lit(1))


def parse_event_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' with an optional 1-3 digit fraction as UTC.

    One to three fraction digits are the leading millisecond digits, so '.5'
    is 500 ms.  Anything else, including impossible dates, gives null.  The
    result does not depend on the session time zone.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _EVENT_TIME_TEXT, i)

    frac = F.regexp_extract(t, _EVENT_TIME_TEXT, 7)
    millis = F.when(frac == "", F.lit("000")).otherwise(F.rpad(F.substring(frac, 2, 3), 3, "0"))
    seconds = F.concat(part(6), F.lit("."), millis).cast("decimal(5,3)")
    ts = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    valid = t.rlike(_EVENT_TIME_TEXT) & (part(6).cast("int") < 60)
    return F.when(valid, ts)


def format_event_time(ts: Column | str) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC, whatever the
    session time zone.

    Built from microseconds since the epoch: the date from whole days, the
    clock from remainders, so no time zone (and no daylight-saving gap) is
    ever consulted.
    """
    us = F.unix_micros(_col(ts))
    day_us = F.lit(86_400_000_000)
    day = F.date_from_unix_date(F.floor(us / day_us).cast("int"))
    of_day = F.pmod(us, day_us)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hour = F.floor(of_day / F.lit(3_600_000_000))
    minute = F.pmod(F.floor(of_day / F.lit(60_000_000)), F.lit(60))
    second = F.pmod(F.floor(of_day / F.lit(1_000_000)), F.lit(60))
    milli = F.floor(F.pmod(of_day, F.lit(1_000_000)) / F.lit(1000))
    return F.concat(
        day.cast("string"), F.lit(" "), two(hour), F.lit(":"), two(minute), F.lit(":"), two(second),
        F.lit("."), F.lpad(milli.cast("string"), 3, "0"),
    )


def plus_millis(ts: Column | str, millis: Column | int) -> Column:
    """Timestamp plus a number of milliseconds (null stays null)."""
    m = F.lit(millis) if isinstance(millis, int) else millis
    return F.timestamp_add("MILLISECOND", m, _col(ts))


def plus_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Timestamp plus a whole number of seconds (null stays null)."""
    s = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", s, _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def parse_interval(text: str) -> int:
    """Microseconds in an interval such as '1 second' or '2 days'."""
    units = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
    number, unit = text.split()
    return round(float(number) * units[unit.lower().removesuffix("s")])
