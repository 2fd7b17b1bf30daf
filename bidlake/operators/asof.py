"""As-of joins: each row with the latest earlier row of another table.

Both sides are stacked and sorted once per key and period, so no pair of rows is ever built.
What is latest at the start of a period is carried in from the periods before it, which takes
one row per key and period.  A key with very many rows is thus spread over its periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, tie: str,
                match: str = "match", period: str = "DAY") -> DataFrame:
    """``left`` with a struct column ``match``: the row of ``right`` with the same key and the latest earlier time.

    Earlier means strictly before; of equal times the greatest ``tie`` wins.  ``match`` holds the columns of ``right``
    and is NULL where there is no such row, or where the left key or time is NULL.  Every left row comes back once.
    Rows of ``right`` with a NULL key or time match nothing.  ``period`` is a unit of ``date_trunc``: choose it so that a
    task can sort what one key has in it.
    """
    timed = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    asked = left.where(timed).select(
        F.col(key).alias("_key"), F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left"))
    given = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_at"), F.col(tie).alias("_tie"), F.struct(*right.columns).alias("_right"))
    rows = asked.unionByName(given, allowMissingColumns=True).withColumn("_period", F.date_trunc(period, "_at"))

    latest = F.max(F.when(F.col("_right").isNotNull(), F.struct("_at", "_tie", "_right")))
    past = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_key", "_period").agg(latest.alias("_latest"), F.count("_left").alias("_asked"))
               .withColumn("_right", F.max("_latest").over(past)["_right"])
               .where((F.col("_asked") > 0) & F.col("_right").isNotNull()).select("_key", "_period", "_right"))
    # At equal times left rows come first, so that they only see what is strictly before them.
    so_far = (Window.partitionBy("_key", "_period").orderBy(F.asc_nulls_first("_at"), F.col("_right").isNotNull(), "_tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.unionByName(carried, allowMissingColumns=True)
             .withColumn(match, F.last("_right", ignorenulls=True).over(so_far)).where("_left is not null"))
    none = left.where(~timed).withColumn(match, F.lit(None).cast(found.schema[match].dataType))
    return found.select("_left.*", match).unionByName(none)
