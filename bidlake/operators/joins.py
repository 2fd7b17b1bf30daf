"""Joins, flattening and fact alignment.

Spark chooses the join algorithm; nothing here forces a broadcast.  Both
sides of the request/impression join are large and are hash-partitioned on
the request id, whose values are uniformly spread; adaptive execution splits
a skewed partition if one appears.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions.json import NO_DEAL_ID, deal_ids


def flatten_deal_ids(pmp_json: Column) -> Column:
    """One row per deal of the marketplace object; imps without a deal keep one row."""
    return F.explode_outer(deal_ids(pmp_json))


def with_no_deal(deal: Column) -> Column:
    """A missing or NULL deal id becomes the open-auction id."""
    return F.coalesce(deal, F.lit(NO_DEAL_ID))


def align(frames: list[DataFrame], keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Line up several aggregates on shared keys and re-aggregate them.

    Equivalent to chained full outer joins on ``keys`` (NULL matching NULL)
    followed by a regroup, but written as one union and one aggregation, so
    it costs a single shuffle with map-side partial sums; a hot key is
    combined before it is shuffled.  ``measures`` maps each measure to its
    output type; a measure with no non-NULL value on any side is 0.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.groupBy(*keys).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])


def drop_seen(rows: DataFrame, previous: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys do not occur in ``previous``; NULL keys never match."""
    return rows.join(previous.select(*keys), keys, "left_anti")


def restrict_to_days(df: DataFrame, stage: DataFrame, day_col: str = "event_day") -> DataFrame:
    """Rows of ``df`` on the days present in ``stage`` (a semi join on distinct days)."""
    return df.join(stage.select(day_col).distinct(), day_col, "left_semi")
