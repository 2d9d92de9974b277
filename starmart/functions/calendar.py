"""Time expressions that do not depend on the session time zone.

Event times arrive as epoch milliseconds.  They become zone-free timestamps
(``TIMESTAMP_NTZ``) by adding whole seconds to the epoch, so a play's
``start_time`` and hashed id are the same whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ms_to_start_time(ts_ms: Column | str) -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds, as TIMESTAMP_NTZ."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    seconds = ((ts - ts % 1000) / 1000).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_days_to_date(days: Column | str, epoch: str = "1960-01-01") -> Column:
    """A day count after ``epoch`` (SAS dates count from 1960-01-01) as a DATE."""
    d = F.col(days) if isinstance(days, str) else days
    return F.date_add(F.lit(epoch).cast("date"), d.cast("int"))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(ts)


def weekday_sunday_zero(ts: Column) -> Column:
    """Day of week as 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def calendar_parts(start_time: Column | str) -> list[Column]:
    """The time dimension's columns for one zone-free timestamp."""
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return [
        t.alias("start_time"),
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"),
        weekday_sunday_zero(t).cast("string").alias("weekday"),
    ]
