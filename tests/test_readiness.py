"""Readiness gates and reports against reference SQL, and the gate rules."""

import datetime as dt

import pytest

from bidlake.plans import readiness as rd
from tests.util import assert_same_rows, duck

SQL = rd.reference_sql_for()
NAMES = [*rd.GATES, "hourly_readiness_report", "daily_readiness_report"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    got = getattr(rd, f"run_{name}")(spark, root).collect()
    assert_same_rows(got, duck(root, SQL[name]), name)


def _two_rows_per_hour(spark, drop_one=False):
    day = dt.date(2024, 4, 1)
    rows = [(dt.datetime(2024, 4, 1, h), day) for h in range(24) for _ in range(2)]
    if drop_one:
        rows = rows[1:]
    return spark.createDataFrame(rows, "event_hour timestamp_ntz, event_day date")


def test_gate_opens_only_for_a_full_closed_day(spark):
    full = _two_rows_per_hour(spark)
    midnight = dt.datetime(2024, 4, 2)
    assert [r[0] for r in rd.day_complete(full, "event_hour", "event_day", "2024-04-01", 2, midnight).collect()] == ["24"]
    assert rd.day_complete(_two_rows_per_hour(spark, True), "event_hour", "event_day", "2024-04-01", 2,
                           midnight).count() == 0
    before = dt.datetime(2024, 4, 1, 23, 59)
    assert rd.day_complete(full, "event_hour", "event_day", "2024-04-01", 2, before).count() == 0
    assert rd.day_complete(full, "event_hour", "event_day", "2024-04-01", 2, before, False).count() == 1


def test_hours_of_another_day_do_not_count(spark):
    # Made up for the test: 23 good hours, and one of the day before on rows that carry the day.
    day = dt.date(2024, 4, 1)
    hours = [dt.datetime(2024, 4, 1, h) for h in range(1, 24)] + [dt.datetime(2024, 3, 31, 23)]
    df = spark.createDataFrame([(h, day) for h in hours for _ in range(2)], "event_hour timestamp_ntz, event_day date")
    gate = lambda rows: rd.day_complete(rows, "event_hour", "event_day", day, 2, dt.datetime(2024, 4, 2)).count()
    assert gate(df) == 0
    midnight = spark.createDataFrame([(dt.datetime(2024, 4, 1), day)] * 2, df.schema)
    assert gate(df.union(midnight)) == 1
