"""Readiness gates and reports: do the inputs of a load hold enough rows?

A day gate returns one row, ``'24'``, when all 24 hours of the day reach the
hourly minimum (and, for closed-day gates, once the day has ended), and no
row otherwise, so a scheduler can poll it.  The reports give the same facts
per table and hour or day, including hours without rows.

Each table is reduced to one count per hour before anything else happens;
only those counts (at most one row per hour) meet the calendar.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import as_date, as_datetime, date_lit, day_is_closed, hour_start, ts_lit
from bidlake.operators.aggregates import hours_with_enough_rows
from bidlake.plans.facts import bid_request_fact
from bidlake.refsql import reference_sql
from bidlake.sources.tables import read_table

# Hour column of each watched table.
HOUR_OF = {
    "impression_requests": lambda: F.col("impression_request_hour"),
    "bid_request_imps": lambda: F.col("bid_request_hour"),
    "bid_facts": lambda: F.col("event_hour"),
    "beacon_facts": lambda: F.col("event_hour"),
    "adserver_ingest": lambda: F.col("event_hour"),
    "beacon_ingest": lambda: hour_start(F.col("event_timestamp")),
    "audience_segments": lambda: F.col("segment_hour"),
}


def day_complete(df: DataFrame, hour_col: str, day_col: str, day, min_rows: int,
                 now=None, require_closed: bool = True) -> DataFrame:
    """One row ``'24'`` when every hour of ``day`` holds ``min_rows`` rows, else none.

    Hours outside the day do not count, even on rows that carry the day.
    With ``require_closed`` the gate stays shut until 00:00 UTC of the next
    day; ``now`` defaults to the current time.
    """
    midnight = as_datetime(as_date(day))
    in_day = F.col(hour_col).between(ts_lit(midnight), ts_lit(midnight + dt.timedelta(hours=23)))
    rows = df.where((F.col(day_col) == date_lit(day)) & in_day & (F.col(hour_col) == hour_start(F.col(hour_col))))
    if require_closed:
        rows = rows.where(day_is_closed(day, now))
    n = hours_with_enough_rows(rows, hour_col, min_rows)
    return n.where(F.col("hours_with_enough_rows") == 24).select(
        F.col("hours_with_enough_rows").cast("string").alias("count_of_hours_with_enough_data"))


# Raw time of the tables whose hour is computed; a filter on it reaches the scan.
RAW_TIME_OF = {"beacon_ingest": "event_timestamp"}


def hourly_counts(df: DataFrame, table: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows per hour in [start, end] (hours with rows only)."""
    if table in RAW_TIME_OF:
        time = F.col(RAW_TIME_OF[table])
        df = df.where((time >= ts_lit(start)) & (time < ts_lit(end + dt.timedelta(hours=1))))
    return (df.select(HOUR_OF[table]().alias("period_start"))
            .where(F.col("period_start").between(ts_lit(start), ts_lit(end)))
            .groupBy("period_start").agg(F.count(F.lit(1)).alias("row_count")))


def _calendar(spark: SparkSession, start: dt.datetime, n: int, unit: str, col: str) -> DataFrame:
    if unit == "HOUR":
        values = F.timestamp_add("HOUR", F.col("id"), ts_lit(start))
    else:
        values = F.date_add(date_lit(start), F.col("id").cast("int"))
    return spark.range(n).select(values.alias(col))


def hourly_readiness_report(spark: SparkSession, tables: dict[str, DataFrame], start, hours: int,
                            min_rows: dict[str, int]) -> DataFrame:
    """Row count and ready flag per table and hour, hours without rows included."""
    start = as_datetime(start)
    end = start + dt.timedelta(hours=hours - 1)
    calendar = _calendar(spark, start, hours, "HOUR", "period_start")
    parts = []
    for name, df in tables.items():
        counts = hourly_counts(df, name, start, end)
        parts.append(calendar.join(counts, "period_start", "left").select(
            F.lit(name).alias("table_name"), "period_start",
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
            F.lit(int(min_rows[name])).cast("bigint").alias("min_rows")))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("ready", F.col("row_count") >= F.col("min_rows"))


def daily_readiness_report(spark: SparkSession, tables: dict[str, DataFrame], start, days: int,
                           min_rows: dict[str, int]) -> DataFrame:
    """Rows and hours reaching the hourly minimum per table and day."""
    start = as_datetime(start)
    end = start + dt.timedelta(days=days) - dt.timedelta(hours=1)
    calendar = _calendar(spark, start, days, "DAY", "event_day")
    parts = []
    for name, df in tables.items():
        per_day = (hourly_counts(df, name, start, end)
                   .groupBy(F.to_date("period_start").alias("event_day"))
                   .agg(F.sum("row_count").alias("row_count"),
                        F.count(F.when(F.col("row_count") >= F.lit(int(min_rows[name])), 1))
                        .cast("int").alias("hours_with_enough_rows")))
        parts.append(calendar.join(per_day, "event_day", "left").select(
            F.lit(name).alias("table_name"), "event_day",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.col("hours_with_enough_rows"), F.lit(0)).alias("hours_with_enough_rows")))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("ready", F.col("hours_with_enough_rows") == 24)


def hourly_volume_alarm(report: DataFrame, spreads: float, share: float) -> DataFrame:
    """Hours of a readiness report whose row count is unusual for their time of day.

    The usual volume is the median over the same hour of all days, and the spread is the median distance from it;
    neither moves much when a few hours are broken.  An hour is unusual when it is off by more than ``spreads``
    spreads and by more than ``share`` of the usual volume.
    """
    same_hour = Window.partitionBy("table_name", F.hour("period_start"))
    with_usual = report.withColumn("baseline", F.median("row_count").over(same_hour)) \
        .withColumn("_off", F.abs(F.col("row_count") - F.col("baseline")))
    return with_usual.withColumn("spread", F.median("_off").over(same_hour)).select(
        "table_name", "period_start", "row_count", "baseline", "spread",
        ((F.col("_off") > F.col("spread") * spreads) & (F.col("_off") > F.col("baseline") * share)).alias("unusual"))


# -- packaged runs -----------------------------------------------------------

# Gate settings: table, hour column, day column, and whether the day must be over.
GATES = {
    "bid_fact_day_complete": ("bid_facts", "event_hour", "event_day", True),
    "beacon_fact_day_complete": ("beacon_facts", "event_hour", "event_day", True),
    "bid_request_imp_day_complete": ("bid_request_imps", "bid_request_hour", "bid_request_day", True),
    "impression_request_day_complete": ("impression_requests", "impression_request_hour",
                                        "impression_request_day", False),
}
# Sample-scale minimum rows per hour of each gate.
GATE_MIN_ROWS = {"bid_fact_day_complete": 1, "beacon_fact_day_complete": 1,
                 "bid_request_imp_day_complete": 5, "impression_request_day_complete": 5,
                 "bid_request_fact_day_complete": 1}


def run_gate(name: str):
    table, hour_col, day_col, closed = GATES[name]

    def run(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
        return day_complete(read_table(spark, root, table), hour_col, day_col, settings.day,
                            GATE_MIN_ROWS[name], settings.now, closed)
    run.__name__ = f"run_{name}"
    run.__doc__ = f"Readiness gate {name} for ``settings.day`` over the tables under ``root``."
    return run


run_bid_fact_day_complete = run_gate("bid_fact_day_complete")
run_beacon_fact_day_complete = run_gate("beacon_fact_day_complete")
run_bid_request_imp_day_complete = run_gate("bid_request_imp_day_complete")
run_impression_request_day_complete = run_gate("impression_request_day_complete")


def run_bid_request_fact_day_complete(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    """Gate on the bid-request fact: every hour of the closed day has enough fact rows."""
    fact = bid_request_fact(read_table(spark, root, "bid_request_imps"),
                            read_table(spark, root, "impression_requests"), settings.rate)
    return day_complete(fact, "bid_request_hour", "bid_request_day", settings.day,
                        GATE_MIN_ROWS["bid_request_fact_day_complete"], settings.now, True)


def _watched(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in HOUR_OF}


def run_hourly_readiness_report(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return hourly_readiness_report(spark, _watched(spark, root), settings.week_start,
                                   24 * settings.week_days, settings.min_rows)


def run_daily_readiness_report(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return daily_readiness_report(spark, _watched(spark, root), settings.week_start,
                                  settings.week_days, settings.min_rows)


def run_hourly_volume_alarm(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return hourly_volume_alarm(run_hourly_readiness_report(spark, root, settings), settings.alarm_spreads, settings.alarm_share)


# -- reference SQL -----------------------------------------------------------

_HOUR_SQL = {"impression_requests": "impression_request_hour", "bid_request_imps": "bid_request_hour",
             "bid_facts": "event_hour", "beacon_facts": "event_hour", "adserver_ingest": "event_hour",
             "beacon_ingest": "date_trunc('hour', event_timestamp)", "audience_segments": "segment_hour"}


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    day = as_datetime(settings.day)
    now = as_datetime(settings.now)
    out = {}
    for name, (table, hour_col, day_col, closed) in GATES.items():
        open_ = "TRUE" if not closed or now >= day + dt.timedelta(days=1) else "FALSE"
        out[name] = reference_sql(__file__, "day_complete", table=table, hour_col=hour_col, day_col=day_col,
                                  day=day.date(), min_rows=GATE_MIN_ROWS[name], is_open=open_)
    week = as_datetime(settings.week_start)
    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {h} AS period_start FROM {t}" for t, h in _HOUR_SQL.items())
    mins = " UNION ALL ".join(f"SELECT '{t}' AS table_name, {settings.min_rows[t]} AS min_rows"
                              for t in _HOUR_SQL)
    params = dict(rows=counts, mins=mins, start=week, hours=24 * settings.week_days - 1,
                  days=settings.week_days - 1)
    out["hourly_readiness_report"] = reference_sql(__file__, "hourly_readiness_report", **params)
    out["daily_readiness_report"] = reference_sql(__file__, "daily_readiness_report", **params)
    out["hourly_volume_alarm"] = reference_sql(__file__, "hourly_volume_alarm", report=out["hourly_readiness_report"],
                                               spreads=settings.alarm_spreads, share=settings.alarm_share)
    return out
