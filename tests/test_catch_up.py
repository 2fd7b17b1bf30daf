"""Catch-up loads, restated days and reruns against the jobs that they shorten."""

import datetime as dt
import json

import pytest

from bidlake.plans import deal_performance as deals
from bidlake.plans import experiments, facts
from bidlake.plans.hourly_load import catch_up, hours_between, run_hours, run_rated_hours
from bidlake.session import new_work_dir
from bidlake.sources.tables import DealSources, read_table
from tests.util import assert_same_rows, duck


def stored_deals(spark, root):
    table = deals.deal_table(spark, new_work_dir(spark, "deals"))
    return table.create(read_table(spark, root, "deal_performance"))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_catch_up_equals_hourly_loads(spark, scale, request):
    root = request.getfixturevalue(scale)
    src = DealSources.read(spark, root)
    first, last = dt.datetime(2026, 3, 2, 22), dt.datetime(2026, 3, 3, 1)
    once, hourly = stored_deals(spark, root), stored_deals(spark, root)
    assert catch_up(once, src, first, last, 10) == [first.date(), last.date()]
    run_hours(hourly, src, hours_between(first, last), 10)
    assert_same_rows(once.read().collect(), hourly.read().collect())
    with pytest.raises(ValueError):
        catch_up(once, src, last, last, 10)


def test_hourly_loads_at_changing_rates(spark, sf001):
    src = DealSources.read(spark, sf001)
    hours = hours_between(dt.datetime(2026, 3, 2, 4), dt.datetime(2026, 3, 2, 8))  # two rebuilds, then three new hours
    rates = [(dt.datetime(2026, 3, 2, 5), 3), (dt.datetime(2026, 3, 2, 7), 20)]
    rated, plain = stored_deals(spark, sf001), stored_deals(spark, sf001)
    run_rated_hours(rated, src, hours, spark.createDataFrame(rates, "effective_from timestamp_ntz, inverse_sample_rate long"))
    for hour, rate in zip(hours, [3, 3, 3, 20, 20], strict=True):
        run_hours(plain, src, [hour], rate)
    assert_same_rows(rated.read().collect(), plain.read().collect())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_restated_days(spark, scale, request):
    root = request.getfixturevalue(scale)
    src = DealSources.read(spark, root)
    day = dt.datetime(2026, 3, 4)
    # With one rate, a restated day is the daily build.
    one_rate = spark.createDataFrame([(dt.datetime(2026, 3, 9), 10)], "effective_from timestamp_ntz, inverse_sample_rate long")
    restated = deals.deal_performance_all_days(src, one_rate).where("event_day = DATE'2026-03-04'")
    assert_same_rows(restated.collect(), deals.deal_performance_daily(src, day, 10).collect())
    # The rate changes at 13:00 of this day.
    counts = deals.request_counts_sql(day, day + dt.timedelta(hours=23), 1, 1)
    expected = duck(root, f"""SELECT sum(bid_request_count * inverse_sample_rate), sum(video_bid_request_count * inverse_sample_rate)
        FROM ({counts}) c ASOF JOIN bid_request_sample_rates r ON c.event_hour >= r.effective_from""")
    got = deals.run_deal_performance_rate_history(spark, root).where("event_day = DATE'2026-03-04'").selectExpr(
        "sum(bid_request_count)", "sum(video_bid_request_count)").collect()
    assert_same_rows(got, expected)


def landing(spark, events):
    """Made-up experiment events: (hour, request, label, group)."""
    rows = [(json.dumps({"timestamp": "2026-03-02T00:00:00Z", "data": {
        "adserverRequestId": request, "experiments": [{"label": label, "group": group}]}}),
        experiments.EXPERIMENT_EVENT, dt.datetime(2026, 3, 2, hour)) for hour, request, label, group in events]
    return spark.createDataFrame(rows, "src string, event_type string, event_hour timestamp_ntz")


def test_rerun_moves_a_key_to_its_first_hour(spark):
    raw = landing(spark, [(h, "r1", "a", "x") for h in (3, 4, 5)] + [(9, "r2", "a", "x")])
    log = experiments.assignment_log(spark, new_work_dir(spark, "log"))
    experiments.backfill_assignments(log, raw.where("hour(event_hour) <> 3"), dt.datetime(2026, 3, 2, 3), dt.datetime(2026, 3, 2, 9))

    def held():
        return sorted((r.adserver_request_id, r.etl_batch_tag[11:13]) for r in log.read().collect())
    assert held() == [("r1", "04"), ("r2", "09")]
    for _ in range(2):
        experiments.rerun_assignment_hour(log, raw, dt.datetime(2026, 3, 2, 3))
        assert held() == [("r1", "03"), ("r2", "09")]


def test_group_lift(spark):
    # Four control requests with one click, four others with three; r0 is in both groups of label a.
    raw = landing(spark, [(1, f"c{i}", "a", "control") for i in range(4)] + [(1, f"t{i}", "a", "new") for i in range(4)]
                  + [(1, "r0", "a", "new"), (1, "r0", "a", "control"), (1, "r0", "b", "new")])
    beacons = spark.createDataFrame([(r, "click") for r in ("c0", "t0", "t0", "t1", "t2", "r0")] + [("zz", "view")],
                                    "adserver_request_id string, beacon_type string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in facts.experiment_group_lift(beacons, raw).collect()}
    assert got.pop(("a", "new", "click")) == (4, 3, 0.75, 0.25, pytest.approx(2 ** 0.5))
    assert got == {
        ("a", "control", "click"): (4, 1, 0.25, 0.25, None), ("a", "control", "view"): (4, 0, 0.0, 0.0, None),
        ("a", "new", "view"): (4, 0, 0.0, 0.0, None), ("b", "new", "click"): (1, 1, 1.0, None, None),
        ("b", "new", "view"): (1, 0, 0.0, None, None)}
