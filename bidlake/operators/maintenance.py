"""Table maintenance: load windows, additive merges, conformance and retention.

Each mutation is a function from the old rows of the touched partitions to
their new rows; ``sources.sinks.PartitionedTable`` swaps the result in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.functions.expressions import TAG_PATTERN, as_date, as_datetime, ts_lit
from bidlake.operators.aggregates import high_water_mark

LOAD_WINDOW_COLUMNS = ["high_water_mark", "mode", "start_hour", "end_hour", "output_tag"]


def load_window(target: DataFrame, batch_hour, tag_col: str = "etl_batch_tag") -> DataFrame:
    """Decide how an hourly batch enters a daily aggregate; one row.

    The mark ``m`` is the target's greatest tag, or the batch hour ``b`` for
    an empty target.  ``b > m`` is a forward load of hour ``b`` tagged ``b``.
    Otherwise the day of ``b`` is rebuilt from midnight up to ``m`` when
    ``m`` is on that day (tag ``m``), else up to 23:00 (tag 23:00).
    """
    b = as_datetime(batch_hour)
    midnight = dt.datetime(b.year, b.month, b.day)
    b_lit = f"TIMESTAMP_NTZ'{b.isoformat(sep=' ')}'"
    day0 = f"TIMESTAMP_NTZ'{midnight.isoformat(sep=' ')}'"
    last = f"TIMESTAMP_NTZ'{(midnight + dt.timedelta(hours=23)).isoformat(sep=' ')}'"
    m = f"coalesce(high_water_mark, {b_lit})"
    end = (f"CASE WHEN {b_lit} > {m} THEN {b_lit} "
           f"WHEN to_date({m}) = DATE'{midnight.date().isoformat()}' THEN {m} ELSE {last} END")
    return high_water_mark(target, tag_col).selectExpr(
        f"{m} AS high_water_mark",
        f"CASE WHEN {b_lit} > {m} THEN 'forward' ELSE 'rebuild' END AS mode",
        f"CASE WHEN {b_lit} > {m} THEN {b_lit} ELSE {day0} END AS start_hour",
        f"{end} AS end_hour",
        f"date_format({end}, \"{TAG_PATTERN}\") AS output_tag")


def _q(name: str) -> str:
    return f"`{name}`"


def _sum_or_null(measure: str, kind: str) -> str:
    """SQL text of a measure's sum, which is NULL if any of its values is."""
    return f"CAST(CASE WHEN max(CAST({_q(measure)} IS NULL AS INT)) = 1 THEN NULL ELSE sum({_q(measure)}) END AS {kind})"


def add_up(deltas: DataFrame, keys: list[str], measures: list[str], tags: list[str], tag_col: str = "etl_batch_tag") -> DataFrame:
    """``merge_additive`` of ``deltas`` into nothing; ``tags`` lists all their tags.

    A tag counts by its place in the sorted list.  With numbers alone to aggregate, Spark needs no sorting.
    """
    types = {f.name: f.dataType.simpleString() for f in deltas.schema.fields}
    ordered = F.array(*[F.lit(t) for t in sorted(tags)])
    summed = deltas.groupBy(*keys).agg(F.max(F.array_position(ordered, F.col(tag_col))).cast("int").alias("_place"),
                                       *[F.expr(_sum_or_null(m, types[m])).alias(m) for m in measures])
    return summed.withColumn(tag_col, F.element_at(ordered, F.col("_place"))).select(*deltas.columns)


def merge_additive(old: DataFrame, delta: DataFrame, keys: list[str], measures: list[str],
                   tag: str | None = None, tag_col: str = "etl_batch_tag") -> DataFrame:
    """Upsert ``delta`` into ``old`` by adding measures.

    Keys compare NULL-safely.  Every delta row and all old rows of its key
    become one row tagged ``tag`` (without one: the greatest tag of its delta
    rows) whose measures are the sums, except that a measure NULL in any old
    row of the key stays NULL.  Old rows of keys the
    delta does not touch are kept as they are, repeats and tags included.
    One shuffle on the keys serves both the touched test and the regroup.
    Expressions are given as SQL text, parsed once on the JVM side.
    """
    types = {f.name: f.dataType.simpleString() for f in old.schema.fields}
    cols = [_q(c) for c in old.columns]
    both = (old.selectExpr(*cols, "false AS _from_delta")
            .unionByName(delta.selectExpr(*cols, "true AS _from_delta")))
    # Untouched rows get a group of their own, so one aggregation (on the
    # window's partitioning, without another shuffle) passes them through
    # unchanged and merges the touched ones.
    both = both.selectExpr(
        "*", f"max(_from_delta) OVER (PARTITION BY {', '.join(map(_q, keys))}) AS _touched").selectExpr(
        "*", "CASE WHEN _touched THEN NULL ELSE monotonically_increasing_id() END AS _own_group")
    if tag is None:
        new_tag = f"max(CASE WHEN _from_delta THEN {_q(tag_col)} END)"
    else:
        new_tag = "'" + tag.replace("\\", "\\\\").replace("'", "\\'") + "'"
    aggs = {m: _sum_or_null(m, types[m]) for m in measures}
    aggs[tag_col] = f"CASE WHEN max(_touched) THEN {new_tag} ELSE max({_q(tag_col)}) END"
    merged = both.groupBy(*keys, "_own_group").agg(*[F.expr(f"{e} AS {_q(c)}") for c, e in aggs.items()])
    return merged.selectExpr(*cols)


def conform(df: DataFrame, schema: T.StructType, required: list[str], table: str) -> DataFrame:
    """Cast to the declared schema and fail the load on NULL in a required column."""
    exprs = []
    for f in schema.fields:
        value = f"CAST({_q(f.name)} AS {f.dataType.simpleString()})"
        if f.name in required:
            value = (f"CASE WHEN {_q(f.name)} IS NULL THEN "
                     f"raise_error('NULL in required column {table}.{f.name}') ELSE {value} END")
        exprs.append(f"{value} AS {_q(f.name)}")
    return df.selectExpr(*exprs)


def retention_cutoff(run_day, days: int = 3) -> dt.date:
    """First day kept: the run day and the ``days - 1`` days before it survive."""
    return as_date(run_day) - dt.timedelta(days=days - 1)


def doomed_by_time(time_col: str, run_day, today, days: int = 3,
                   only_if: Column | None = None) -> Column:
    """Rows a time-based purge deletes; NULL times are never deleted.

    Nothing is deleted unless the cutoff day lies before ``today``.
    """
    cutoff = retention_cutoff(run_day, days)
    if not cutoff < as_date(today):
        return F.lit(False)
    doomed = F.col(time_col) < ts_lit(cutoff)
    if only_if is not None:
        doomed = doomed & only_if
    return F.coalesce(doomed, F.lit(False))


def doomed_by_tag(tag_col: str, run_day, today, days: int = 3) -> Column:
    """Rows whose batch tag sorts before the cutoff tag ``yyyy-MM-ddT00:00:00``."""
    cutoff = retention_cutoff(run_day, days)
    if not cutoff < as_date(today):
        return F.lit(False)
    return F.coalesce(F.col(tag_col) < F.lit(f"{cutoff.isoformat()}T00:00:00"), F.lit(False))


def retain(df: DataFrame, doomed: Column) -> DataFrame:
    """The rows a purge keeps."""
    return df.where(~doomed)
