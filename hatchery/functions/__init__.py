"""Column expressions shared by the jobs; all run inside the JVM."""

from hatchery.functions.columns import (
    BUCKET_DELIVERED,
    BUCKET_IN_PROGRESS,
    BUCKET_OPEN,
    DELIVERED,
    EGG_IS_READY,
    HOME_LABEL,
    NEW,
    ORDER_STATUSES,
    SHIPPED,
    first_element,
    format_event_time,
    is_blank,
    location_label,
    parse_event_time,
    parse_interval,
    plus_millis,
    plus_seconds,
    seconds_between,
    status_bucket,
)
