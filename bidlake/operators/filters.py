"""Row filters and projections used by every job.

Time filters compare the hour column.  A caller may add the day column's
bound (``day_col``) where the table guarantees that the day is the date of
the hour, so that a day-partitioned table is pruned; Catalyst cannot derive
that bound by itself.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions.expressions import as_datetime, date_lit, ts_lit

# Sentinels for impression dimensions that are NULL or have no impression row.
UNKNOWN_DIMENSIONS = {
    "placement_domain_key": "[unknown_placement_domain]",
    "country_code": "unknown_country",
    "user_agent_device_category": "[unknown_user_agent_device_category]",
    "user_agent_browser": "[unknown_user_agent_browser]",
}


def hour_range(col: str, start, end, day_col: str | None = None) -> Column:
    """Predicate: ``col`` in [start, end], both ends inclusive, plus the day bound."""
    start, end = as_datetime(start), as_datetime(end)
    pred = F.col(col).between(ts_lit(start), ts_lit(end))
    if day_col:
        pred = F.col(day_col).between(date_lit(start), date_lit(end)) & pred
    return pred


def for_hours(df: DataFrame, col: str, start, end, day_col: str | None = None) -> DataFrame:
    return df.where(hour_range(col, start, end, day_col))


def fill_unknown(df: DataFrame, defaults: dict[str, str] = UNKNOWN_DIMENSIONS) -> DataFrame:
    """Replace NULL dimensions by their sentinel text."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
