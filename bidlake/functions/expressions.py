"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.

Batch tags name the run that wrote a row.  They are fixed-width text,
``yyyy-MM-ddTHH:00:00`` for hourly runs and ``yyyy-MM-dd`` for daily runs,
so string order equals time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of an hourly batch tag, as a Spark datetime pattern and as a Python one.
TAG_PATTERN = "yyyy-MM-dd'T'HH:00:00"
TAG_FORMAT = "%Y-%m-%dT%H:00:00"
DAY_TAG_FORMAT = "%Y-%m-%d"

# A payload timestamp is accepted when it reads yyyy-MM-ddTHH:mm:ss, with an
# optional fraction of a second, or with a blank in place of the T.
WALL_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date (midnight) or ISO text for a wall-clock time."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", "")).replace(tzinfo=None)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (constant-folded by Catalyst)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def hour_tag(value) -> str:
    """The hourly batch tag of a run time, as text."""
    return as_datetime(value).strftime(TAG_FORMAT)


def day_tag(value) -> str:
    """The daily batch tag of a day, as text."""
    return as_date(value).strftime(DAY_TAG_FORMAT)


def batch_tag(ts: Column) -> Column:
    """Hourly batch tag of a timestamp column."""
    return F.date_format(ts, TAG_PATTERN)


def tag_time(tag: Column) -> Column:
    """A batch tag read back as a timestamp; text that is no time gives NULL."""
    return tag.try_cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate to the hour, keeping the zone-less type."""
    return F.date_trunc("HOUR", ts).cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day, as a timestamp."""
    return F.date_trunc("DAY", ts).cast("timestamp_ntz")


def parse_wall_timestamp(text: Column) -> Column:
    """Strict parse of a zone-less timestamp text.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds or a
    blank instead of ``T``.  Anything else, an impossible date and NULL give
    NULL.
    """
    return F.when(text.rlike(WALL_TIMESTAMP_REGEX),
                  F.regexp_replace(text, " ", "T").try_cast("timestamp_ntz"))


def day_is_closed(day, now=None, hours: int = 24) -> Column:
    """True once ``hours`` hours have passed since ``day``'s midnight (UTC)."""
    now_col = ts_lit(now) if now is not None else F.current_timestamp().cast("timestamp_ntz")
    return now_col >= ts_lit(as_datetime(as_date(day)) + dt.timedelta(hours=hours))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def tag_add_hours(tag: Column, hours: int) -> Column:
    """Shift an hourly batch tag by ``hours``, giving a tag."""
    return batch_tag(tag_time(tag) + F.make_dt_interval(hours=F.lit(int(hours))))


def tag_add_days(day: Column, days: int) -> Column:
    """Midnight tag of ``day`` shifted by ``days``."""
    return F.date_format(F.date_add(day.cast("date"), int(days)), "yyyy-MM-dd'T'00:00:00")


def date_add_days(day: Column, days: int) -> Column:
    """``day`` shifted by ``days``, as a date."""
    return F.date_add(day.cast("date"), int(days))
