"""Incremental hourly maintenance of the daily deal aggregate.

Each batch hour ``b`` either adds one new hour to its day (forward load) or
rebuilds the day when the hour was already loaded or arrives late (rebuild),
as decided by ``operators.maintenance.load_window`` from the target's own
high-water mark.  Only ``b``'s day is written:

* forward -- the new hour is added to the day as a batch of its own, in one step.
  Readers merge it with the day's other rows grain by grain (NULL-safe).  So a load
  costs what its hour holds, however much the day holds already.  The load of the
  day's last hour then stores the merged day;
* rebuild -- the range from midnight is recomputed, staged, and swapped in
  for the day (an empty result clears the day).

A load holds the table's writer lock, so two loads never interleave.  A load
stopped before its commit leaves the table as it was; rerunning the batch
hour afterwards gives the same table as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import as_datetime, batch_tag, date_lit
from bidlake.operators.aggregates import high_water_mark
from bidlake.operators.maintenance import conform, load_window, merge_additive
from bidlake.plans.deal_performance import FLAGS, deal_performance_window, hourly_deltas, rates_by_hour
from bidlake.session import new_work_dir
from bidlake.sources.batches import AdditiveTable
from bidlake.sources.schemas import DEAL_GRAIN, DEAL_MEASURES, DEAL_REQUIRED, SCHEMAS
from bidlake.sources.tables import DealSources, read_table

# Measures that one logged request stands for many of.
REQUEST_COUNTS = ["bid_request_count", *FLAGS.values()]
LAST_HOUR = 23


def hourly_load(target: AdditiveTable, src: DealSources, batch_hour, rate: int,
                before_commit: Callable[[], None] | None = None, prepared: str | None = None) -> Row:
    """Apply batch hour ``batch_hour`` to the aggregate; returns the load window row.

    Rows of the new range that fall on another day than the batch hour's are
    not written: a load changes only its own day.  ``prepared`` may name the
    folder of ``prepare_hours``, from which a forward load then takes its
    batch instead of computing its hour.
    """
    b = as_datetime(batch_hour)
    day = b.date()
    with target.writer_lock():
        window = load_window(target.tags(), b).first()
        if window.mode == "forward" and prepared is not None:
            if before_commit is not None:
                before_commit()
            target.publish(prepared, day, window.output_tag)
        else:
            delta = deal_performance_window(src, window.start_hour, window.end_hour, rate, window.output_tag)
            delta = conform(delta.where(F.col("event_day") == date_lit(day)), SCHEMAS["deal_performance"],
                            DEAL_REQUIRED, "deal_performance")
            if window.mode == "forward":
                target.add_batch(delta, day, before_commit)
            else:
                target.replace_partitions(delta, [day], before_commit)
        if window.mode == "forward" and b.hour == LAST_HOUR:
            target.fold(day)
    return window


def run_hours(target: AdditiveTable, src: DealSources, hours: Iterable, rate: int,
              prepared: str | None = None) -> list[Row]:
    """Load batch hours one after the other, each committed before the next."""
    return [hourly_load(target, src, h, rate, prepared=prepared) for h in hours]


def run_rated_hours(target: AdditiveTable, src: DealSources, hours: list, rates: DataFrame) -> list[Row]:
    """Load batch hours one after the other, each scaled by the sample rate in force at it.

    ``rates`` holds one row per change of the inverse sample rate.  A load that rebuilds its day scales
    the whole day with the rate of its own hour.
    """
    calendar = target.spark.createDataFrame([(h,) for h in hours], "event_hour timestamp_ntz")
    by_hour = rates_by_hour(calendar, rates)
    in_force = {r.event_hour: r.rate for r in by_hour.collect()}
    deltas = hourly_deltas(src, hours[0], hours[-1], 1).join(F.broadcast(by_hour), "event_hour", "left") \
        .withColumns({c: F.col(c) * F.col("rate") for c in REQUEST_COUNTS})
    prepared = target.prepare_batches(_own_day_batches(deltas))
    return [hourly_load(target, src, h, in_force[h], prepared=prepared) for h in hours]


def prepare_hours(target: AdditiveTable, src: DealSources, first, last, rate: int) -> str:
    """Compute the batches of the hours [first, last] in one pass; each forward load then only publishes its own."""
    return target.prepare_batches(_own_day_batches(hourly_deltas(src, first, last, rate)))


def _own_day_batches(deltas: DataFrame) -> DataFrame:
    """Rows of one-hour results that fall on the day of their hour, each tagged with its hour."""
    own_day = deltas.where(F.col("event_day") == F.to_date("event_hour"))
    return conform(own_day.withColumn("etl_batch_tag", batch_tag(F.col("event_hour"))), SCHEMAS["deal_performance"],
                   DEAL_REQUIRED, "deal_performance")


def stage_hourly_deltas(spark: SparkSession, src: DealSources, first, last, rate: int) -> DataFrame:
    """Compute the one-hour deltas of [first, last] once and store them by hour.

    The stored table lives in the shared work folder and cuts the lineage:
    each later load reads one hour partition of it.
    """
    path = new_work_dir(spark, "hourly_deltas")
    hourly_deltas(src, first, last, rate).write.partitionBy("event_hour").parquet(path)
    return spark.read.parquet(path)


def catch_up(target: AdditiveTable, src: DealSources, first, last, rate: int) -> list[dt.date]:
    """Apply the missed forward hours [first, last] in one pass; returns the days written.

    The result equals ``hourly_load`` for each of these hours in order, but every
    touched day is merged and swapped in once instead of once per hour, the
    earliest first; after a stop, go on from the hour behind the mark.  All
    hours must lie after the aggregate's high-water mark, since an older hour
    needs a rebuild of its day.
    """
    first, last = as_datetime(first), as_datetime(last)
    with target.writer_lock():
        current = target.read()
        mark = high_water_mark(target.tags()).first()[0]
        if mark is None or first <= mark:
            raise ValueError(f"a catch-up from {first} needs an aggregate loaded up to an earlier hour, not {mark}")
        deltas = stage_hourly_deltas(target.spark, src, first, last, rate)
        days = sorted(r[0] for r in deltas.where(F.col("event_day") == F.to_date("event_hour")).select("event_day").distinct().collect())
        for day in days:
            delta = _own_day_batches(deltas.where(F.to_date("event_hour") == date_lit(day)))
            old = current.where(F.col("event_day") == date_lit(day))
            target.replace_partitions(merge_additive(old, delta, DEAL_GRAIN, DEAL_MEASURES), [day])
    return days


def hours_between(first, last) -> list[dt.datetime]:
    """Every hour from ``first`` to ``last``, both included."""
    first, last = as_datetime(first), as_datetime(last)
    n = int((last - first).total_seconds() // 3600)
    return [first + dt.timedelta(hours=i) for i in range(n + 1)]


def run_deal_load_window(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Load window of ``settings.batch_hour`` against the stored aggregate."""
    return load_window(read_table(spark, root, "deal_performance"), settings.batch_hour)


def load_window_sql(batch_hour) -> str:
    """Reference SQL of ``load_window`` over the stored aggregate."""
    b = as_datetime(batch_hour)
    day0 = dt.datetime(b.year, b.month, b.day)
    return f"""
    WITH m AS (SELECT coalesce(max(try_cast(etl_batch_tag AS TIMESTAMP)), TIMESTAMP '{b}') AS m
               FROM deal_performance),
    w AS (SELECT m AS high_water_mark,
                 CASE WHEN TIMESTAMP '{b}' > m THEN 'forward' ELSE 'rebuild' END AS mode,
                 CASE WHEN TIMESTAMP '{b}' > m THEN TIMESTAMP '{b}' ELSE TIMESTAMP '{day0}' END AS start_hour,
                 CASE WHEN TIMESTAMP '{b}' > m THEN TIMESTAMP '{b}'
                      WHEN CAST(m AS DATE) = DATE '{day0.date()}' THEN m
                      ELSE TIMESTAMP '{day0 + dt.timedelta(hours=23)}' END AS end_hour
          FROM m)
    SELECT *, strftime(end_hour, '%Y-%m-%dT%H:00:00') AS output_tag FROM w"""


LOAD_WINDOW_SQL = load_window_sql(DEFAULTS.batch_hour)
