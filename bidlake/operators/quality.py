"""Data-quality operators: referential integrity, key uniqueness, reconciliation,
readiness and the summary report.

A check returns the offending rows; it passes when it returns none.  Fact
sides are aggregated to one row per key before they meet a dimension, so the
anti-join that finds orphans handles distinct keys, not raw rows; the join
algorithm is left to Spark, which broadcasts the dimension only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import align


def orphan_keys(counts: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``counts`` whose non-NULL keys have no exact match in ``dim``."""
    present = counts.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return present.join(dim.select(*keys).distinct(), keys, "left_anti").select(*counts.columns)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values (NULL equal to NULL) held by two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def reconcile(fact: DataFrame, aggregate: DataFrame, keys: list[str], measures: dict[str, str],
              fact_prefix: str = "fact_", aggregate_prefix: str = "aggregate_") -> DataFrame:
    """Keys whose measure totals differ between a fact and an aggregate built from it.

    Both sides are summed per key (NULLs ignored, a missing side or an
    all-NULL sum counting 0) and aligned in one union and grouping.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, *[F.col(m).alias(prefix + m) for m in measures])
    out_measures = {p + m: t for p in (fact_prefix, aggregate_prefix) for m, t in measures.items()}
    both = align([side(fact, fact_prefix), side(aggregate, aggregate_prefix)], keys, out_measures)
    differs = reduce(lambda a, b: a | b, [F.col(fact_prefix + m) != F.col(aggregate_prefix + m)
                                          for m in measures])
    cols = [c for m in measures for c in (fact_prefix + m, aggregate_prefix + m)]
    return both.where(differs).select(*keys, *cols)


def quality_report(checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per check: name, severity, violation count and pass flag.

    All counts are computed in one Spark job (a union of single-row counts).
    """
    rows = [df.agg(F.count(F.lit(1)).alias("violation_count"))
            .select(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violation_count")
            for name, severity, df in checks]
    report = reduce(lambda a, b: a.unionByName(b), rows)
    return report.withColumn("passed", F.col("violation_count") == 0)
