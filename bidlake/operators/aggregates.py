"""Exact aggregations.

Spark splits each into a map-side partial and a final aggregation, so hot
keys (the open-auction deal, the largest supply source) are summed within
each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions.expressions import count_where, tag_time, ts_lit


def collapse_flags(df: DataFrame, keys: list[str], flags: list[str]) -> DataFrame:
    """One row per key; each flag is 1 if any row has it true (NULL if all NULL)."""
    return df.groupBy(*keys).agg(*[F.max(F.col(f).cast("int")).alias(f) for f in flags])


def scaled_counts(df: DataFrame, keys: list[str], flags: dict[str, str], rate: int,
                  count_name: str) -> DataFrame:
    """Row count and flag counts per key, each times the inverse sample rate.

    ``flags`` maps a 0/1 flag column to the name of its count.
    """
    r = F.lit(int(rate)).cast("bigint")
    return df.groupBy(*keys).agg(
        (F.count(F.lit(1)) * r).alias(count_name),
        *[(count_where(F.col(f) == 1) * r).alias(name) for f, name in flags.items()])


def sorted_set(values: Column) -> Column:
    """Aggregate: ascending array of the distinct non-NULL values (empty if none)."""
    return F.array_sort(F.collect_set(values))


def hours_with_enough_rows(df: DataFrame, hour_col: str, min_rows: int) -> DataFrame:
    """One row: the number of ``hour_col`` values holding at least ``min_rows`` rows."""
    per_hour = df.groupBy(hour_col).agg(F.count(F.lit(1)).alias("rows_per_hour"))
    return per_hour.where(F.col("rows_per_hour") >= F.lit(min_rows)).agg(
        F.count(F.lit(1)).alias("hours_with_enough_rows"))


def high_water_mark(target: DataFrame, tag_col: str = "etl_batch_tag") -> DataFrame:
    """One row: the greatest batch tag read as a timestamp (NULL for an empty table)."""
    return target.agg(F.max(tag_time(F.col(tag_col))).alias("high_water_mark"))


def rate_in_force(rates: DataFrame, hour, from_col: str = "effective_from",
                  rate_col: str = "inverse_sample_rate") -> DataFrame:
    """One row: the inverse sample rate whose effective start is the latest at or before ``hour``."""
    return rates.where(F.col(from_col) <= ts_lit(hour)).agg(
        F.max_by(F.col(rate_col), F.col(from_col)).alias(rate_col))
