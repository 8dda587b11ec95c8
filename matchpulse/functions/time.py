"""Time arithmetic that does not depend on the session time zone.

All bucketing works on epoch microseconds, so UTC days, hours and window ends come out
the same whatever ``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Layout of a post's created_at after the weekday, e.g. "Sun Mar 15 21:04:09 +0000 2026".  Spark's parser doesn't accept
# day names, so these are checked apart.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the fixed-length bucket holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(m / F.lit(micros)) * F.lit(micros))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour, truncated."""
    return floor_to(ts, MICROS_PER_HOUR)


def ceil_to(ts: Column | str, micros: int) -> Column:
    """End of the left-open bucket ``(end - length, end]`` holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros((F.floor((m - F.lit(1)) / F.lit(micros)) + F.lit(1)) * F.lit(micros))


def window_end(ts: Column | str, seconds: int = 300) -> Column:
    """End of the tumbling window ``(end - size, end]`` that holds ``ts``."""
    return ceil_to(ts, seconds * MICROS_PER_SECOND)


def parse_created_at(text: Column | str) -> Column:
    """Instant of a ``EEE MMM dd HH:mm:ss Z yyyy`` string in UTC; null when unreadable."""
    c = _col(text)
    shaped = c.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")
    return F.when(shaped, F.try_to_timestamp(F.substring(c, 5, 1000), F.lit(CREATED_AT_PATTERN)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
