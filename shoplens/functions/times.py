"""Time parsing and report time keys.

The action log writes times as ``yyyy-MM-dd H:mm:ss`` with a one- or two-digit hour. Anything
unreadable (hour 24, missing seconds, impossible dates) parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log time format: one- or two-digit hour, two-digit minute and second.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# Report key formats.
DATE_KEY_FORMAT = "yyyyMMdd"
DATE_HOUR_FORMAT = "yyyy-MM-dd_HH"
MINUTE_KEY_FORMAT = "yyyyMMddHHmm"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_action_time(col: Column | str) -> Column:
    """Parse a logged action time; null when null or unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(ACTION_TIME_FORMAT))


def parse_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; null when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(DATE_FORMAT)).cast("date")


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp (floor)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("bigint")


def add_time_keys(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add the report keys of a timestamp: day key, day-hour key, minute key and formatted time."""
    t = F.col(ts)
    return df.withColumns(
        {
            "date_key": F.date_format(t, DATE_KEY_FORMAT),
            "date_hour": F.date_format(t, DATE_HOUR_FORMAT),
            "minute_key": F.date_format(t, MINUTE_KEY_FORMAT),
            "time_text": F.date_format(t, TIME_TEXT_FORMAT),
        }
    )


def add_recency(df: DataFrame, ts: str, as_of: str) -> DataFrame:
    """Compare each row's time with the instant ``as_of`` (UTC text).

    Adds is_before / is_after (strict), seconds_before (whole seconds from the time to as_of,
    negative when later), is_today and is_yesterday (by UTC date). A null time gives false flags
    and 0 seconds.
    """
    t = F.col(ts)
    ref = F.to_timestamp(F.lit(as_of))
    known = t.isNotNull()
    seconds = F.floor((F.unix_micros(ref) - F.unix_micros(t)) / F.lit(1_000_000)).cast("bigint")
    return df.withColumns(
        {
            "is_before": F.coalesce(t < ref, F.lit(False)),
            "is_after": F.coalesce(t > ref, F.lit(False)),
            "seconds_before": F.when(known, seconds).otherwise(F.lit(0).cast("bigint")),
            "is_today": F.coalesce(F.to_date(t) == F.to_date(ref), F.lit(False)),
            "is_yesterday": F.coalesce(F.to_date(t) == F.date_sub(F.to_date(ref), 1), F.lit(False)),
        }
    )
