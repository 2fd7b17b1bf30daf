"""Differences between two versions of a table.

Versions that agree mostly are compared from coarse to fine: checksums per partition, then per
partition and part, and only parts whose checksums differ are compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checksums(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows and the sum of their hashes per key; the sum does not depend on row order and counts repeats.

    A hash passes over NULLs, so which columns are NULL is hashed too.
    """
    hashed = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return rows.groupBy(*keys).agg(F.count("*").alias("_n"), F.sum(hashed).alias("_sum"))


def unequal_parts(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys under which the two versions do not hold the same rows; NULL is a key like any other."""
    sums = _checksums(before, keys, columns).unionByName(_checksums(after, keys, columns))
    same = sums.groupBy(*keys).agg(F.count("*").alias("_sides"), F.count_distinct("_n", "_sum").alias("_kinds"))
    return same.where("_sides < 2 or _kinds > 1").select(*keys)


def _within(rows: DataFrame, parts: DataFrame) -> DataFrame:
    match = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(parts[k]) for k in parts.columns])
    return rows.join(parts, match, "left_semi")


def table_differences(before: DataFrame, after: DataFrame, partition: str, part: str, grain: list[str],
                      measures: list[str]) -> DataFrame:
    """One row per grain whose rows, taken with their repeats, differ between the two versions.

    ``change`` is added, removed or changed; ``before_row_count`` and ``after_row_count`` count the grain's rows;
    ``changed_measures`` names the measures whose sum differs, NULL and a missing side counting 0.  Other columns are
    ignored.  ``partition`` and ``part`` are columns of the grain; rows of equal parts are read for their checksums alone.
    The few unequal partitions are collected, so that the second step reads no others.
    """
    columns = [*grain, *measures]
    before, after = before.select(*columns), after.select(*columns)
    changed = [r[0] for r in unequal_parts(before, after, [partition], columns).collect()]
    touched = F.col(partition).isin([v for v in changed if v is not None])
    touched = (touched | F.col(partition).isNull()) if None in changed else touched
    before, after = before.where(touched), after.where(touched)
    parts = unequal_parts(before, after, [partition, part], columns)
    sides = _within(before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1))), parts)

    # Dealt out by grain, the rows serve both groupings without another shuffle.
    kinds = sides.repartition(*grain).groupBy(*columns).agg(
        F.sum("_side").alias("_net"), F.count_if(F.col("_side") < 0).alias("_old"), F.count_if(F.col("_side") > 0).alias("_new"))

    def moved(measure: str) -> Column:
        return F.when(F.sum(F.coalesce(measure, F.lit(0)) * F.col("_net")) != 0, F.lit(measure))
    found = kinds.groupBy(*grain).agg(
        F.max(F.abs("_net")).alias("_differs"), F.sum("_old").alias("before_row_count"), F.sum("_new").alias("after_row_count"),
        F.array_compact(F.array(*[moved(m) for m in measures])).alias("changed_measures")).where("_differs > 0")
    change = F.when(F.col("before_row_count") == 0, "added").when(F.col("after_row_count") == 0, "removed").otherwise("changed")
    return found.select(*grain, change.alias("change"), "before_row_count", "after_row_count", "changed_measures")
