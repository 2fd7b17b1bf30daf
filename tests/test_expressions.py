"""Column expressions and small operators on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from bidlake.functions.expressions import (
    date_add_days, parse_wall_timestamp, tag_add_days, tag_add_hours, tag_time,
)
from bidlake.operators.aggregates import rate_in_force, sorted_set
from bidlake.operators.joins import restrict_to_days
from bidlake.sources.tables import read_events


def test_payload_timestamps_parse_strictly(spark):
    texts = ["2026-03-02T10:11:12", "2026-03-02 10:11:12", "2026-03-02T10:11:12.345", "2026-02-30T10:00:00",
             "2026-03-02T10:11", "1772445600", "2026-03-02T10:11:12+00:00", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wall_timestamp(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2026, 3, 2, 10, 11, 12), dt.datetime(2026, 3, 2, 10, 11, 12),
                       dt.datetime(2026, 3, 2, 10, 11, 12, 345000)]
    assert got[3:] == [None] * 6


def test_tag_arithmetic(spark):
    df = spark.createDataFrame([("2026-03-02T00:00:00", dt.date(2026, 3, 6))], "tag string, d date")
    row = df.select(tag_add_hours(F.col("tag"), -1), tag_add_days(F.col("d"), -2), date_add_days(F.col("d"), -2),
                    tag_time(F.lit("2026-03-02T05:00:00+00:00")), tag_time(F.lit("junk"))).first()
    assert tuple(row)[:3] == ("2026-03-01T23:00:00", "2026-03-04T00:00:00", dt.date(2026, 3, 4))
    assert row[4] is None


def test_sorted_set_drops_null_pairs(spark):
    df = spark.createDataFrame([("r", "B", "floor"), ("r", "A", "floor"), ("r", None, "x"), ("q", None, "y")],
                               "rid string, g string, l string")
    got = {r[0]: list(r[1]) for r in df.groupBy("rid").agg(
        sorted_set(F.concat(F.col("g"), F.lit(":"), F.col("l")))).collect()}
    assert got == {"r": ["A:floor", "B:floor"], "q": []}


def test_read_events_exact_type_and_hour(spark):
    h = dt.datetime(2026, 3, 2, 1)
    df = spark.createDataFrame([("{}", "experimental-group", h, h), ("{}", "Experimental-Group", h, h),
                                ("{}", "experimental-group", h + dt.timedelta(hours=1), h)],
                               "src string, event_type string, event_hour timestamp_ntz, event_timestamp timestamp_ntz")
    assert read_events(df, "experimental-group", h).count() == 1


def test_restrict_and_rate(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    df = spark.createDataFrame([(d1, 1), (d2, 2), (d2, 3)], "event_day date, v int")
    stage = spark.createDataFrame([(d2,)], "event_day date")
    assert sorted(r.v for r in restrict_to_days(df, stage).collect()) == [2, 3]
    rates = spark.createDataFrame([(dt.datetime(2026, 1, 1), 10), (dt.datetime(2026, 3, 2, 5), 20)],
                                  "effective_from timestamp_ntz, inverse_sample_rate int")
    assert rate_in_force(rates, "2026-03-02T04:00:00").first()[0] == 10
    assert rate_in_force(rates, "2026-03-02T05:00:00").first()[0] == 20
