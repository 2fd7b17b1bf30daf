"""Period measures and volume alarms against reference SQL and hand-worked rows."""

import datetime as dt

import pytest

from bidlake.plans import periods, readiness
from tests.util import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("module, name", [(periods, "deal_segments_by_period"), (periods, "publisher_survival"),
                                          (readiness, "hourly_volume_alarm")])
def test_matches_reference_sql(spark, module, name, scale, request):
    root = request.getfixturevalue(scale)
    got = getattr(module, f"run_{name}")(spark, root).collect()
    assert got
    assert_same_rows(got, duck(root, module.reference_sql_for()[name]), name)


def test_survival_by_hand(spark):
    def day(n):
        return dt.date(2026, 3, n)
    rows = [(1, day(2)), (2, day(1)), (2, day(3)), (3, day(6)), (3, day(8)), (3, day(8)), (None, day(8))]
    seen = spark.createDataFrame(rows, "publisher_id long, impression_request_day date")
    got = [tuple(r) for r in periods.publisher_survival(seen, 2).orderBy("duration_days").collect()]
    assert [r[:3] for r in got] == [(1, 3, 1), (3, 2, 1)]
    assert [round(r[3], 12) for r in got] == [round(2 / 3, 12), round(1 / 3, 12)]
    with pytest.raises(ValueError):
        periods.publisher_survival(seen, 0)


def test_half_an_hour_missing_is_reported(spark):
    counts = {9: [100, 104, 98, 50, 101, 97, 102], 10: [7] * 7, 11: [0, 0, 0, 0, 0, 0, 3]}
    rows = [("log", dt.datetime(2026, 3, 2 + d, h), n) for h, per_day in counts.items() for d, n in enumerate(per_day)]
    report = spark.createDataFrame(rows, "table_name string, period_start timestamp_ntz, row_count long")
    got = {(r.period_start.hour, r.row_count): r for r in readiness.hourly_volume_alarm(report, 5, 0.3).collect()}
    assert {k for k, r in got.items() if r.unusual} == {(9, 50), (11, 3)}
    assert (got[9, 50].baseline, got[9, 50].spread) == (100, 2)
