"""Small hand-built cases with worked-out results.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bidlake.operators.maintenance import load_window, merge_additive
from bidlake.plans.deal_performance import deal_performance_daily, deal_table, deal_request_counts
from bidlake.plans.hourly_load import hourly_load
from bidlake.session import new_work_dir
from bidlake.sources.schemas import DEAL_GRAIN, DEAL_MEASURES, SCHEMAS
from bidlake.sources.tables import DealSources

D = dt.date(2024, 4, 1)
H0, H1, H2 = (dt.datetime(2024, 4, 1, h) for h in (0, 1, 2))
P = ("p.example", "US", "desktop", "Chrome")
U = ("[unknown_placement_domain]", "unknown_country", "[unknown_user_agent_device_category]",
     "[unknown_user_agent_browser]")


def sources(spark):
    imp = SCHEMAS["impression_requests"]
    impressions = spark.createDataFrame(
        [("r1", H1, H1, D, 1, *P, False, None), ("r2", H0, H0, D, 1, *P, False, None)], imp)
    brq = SCHEMAS["bid_request_imps"]
    imps = spark.createDataFrame([
        (H1, H1, D, "r1", "1", "s1", '{"deals":[{"id":"d1"},{"id":"d1"},{"id":"d2"}]}', True, False, False),
        (H1, H1, D, "r1", "2", "s1", '{"deals":[{"id":"d1"}]}', False, True, False),
        (H1, H1, D, "r2", "1", "s1", '{"deals":[]}', False, False, True),
        (H1, H1, D, "r3", "1", "s1", None, False, False, True),
    ], brq)
    bids = spark.createDataFrame([
        (H1, D, "s1", "d1", *P, 7, "seat", 3, Decimal("1.5")),
        (H1, D, "s1", "d9", *P, 7, "seat", 1, Decimal("0.25")),
    ], SCHEMAS["bid_facts"])
    beacons = spark.createDataFrame([
        (H1, D, "s1", "d1", *P, 7, "seat", 2, 2, Decimal("0.004")),
        (H1, D, "s1", "d9", *P, 7, "seat", 1, 1, Decimal("0.001")),
    ], SCHEMAS["beacon_facts"])
    return DealSources(imps, impressions, bids, beacons)


def measures(row):
    return (row.bid_request_count, row.native_bid_request_count, row.video_bid_request_count,
            row.banner_bid_request_count, row.bid_count, float(row.bid_amount_usd),
            row.impression_rendered_count, row.server_impression_count, float(row.exchange_gross_revenue_usd))


def test_daily_deal_example(spark):
    rows = deal_performance_daily(sources(spark), D, 10).collect()
    got = {(r.deal_id, (r.placement_domain_key, r.country_code, r.user_agent_device_category,
                        r.user_agent_browser)): measures(r) for r in rows}
    assert got == {
        ("d1", P): (10, 10, 10, 0, 3, 1.5, 2, 2, 0.004),
        ("d2", P): (10, 10, 0, 0, 0, 0.0, 0, 0, 0.0),
        ("d9", P): (0, 0, 0, 0, 1, 0.25, 1, 1, 0.001),
        ("[no_deal_id]", P): (10, 0, 0, 10, 0, 0.0, 0, 0, 0.0),
        ("[no_deal_id]", U): (10, 0, 0, 10, 0, 0.0, 0, 0, 0.0),
    }
    assert {r.etl_batch_tag for r in rows} == {"2024-04-01"}


def test_single_hour_misses_impressions_of_earlier_hours(spark):
    src = sources(spark)
    rows = deal_request_counts(src.imps, src.impressions, H1, H1, 0, 10).collect()
    unknown = [r for r in rows if r.placement_domain_key == U[0]]
    assert [(r.bid_request_count, r.banner_bid_request_count) for r in unknown] == [(20, 20)]


@pytest.mark.parametrize("mark, mode, start, end, tag", [
    (None, "rebuild", H0, H2, "2024-04-01T02:00:00"),
    ("2024-03-30T23:00:00", "forward", H2, H2, "2024-04-01T02:00:00"),
    ("2024-04-01T01:00:00", "forward", H2, H2, "2024-04-01T02:00:00"),
    ("2024-04-01T02:00:00", "rebuild", H0, H2, "2024-04-01T02:00:00"),
    ("2024-04-01T07:00:00", "rebuild", H0, dt.datetime(2024, 4, 1, 7), "2024-04-01T07:00:00"),
    ("2024-04-03T05:00:00", "rebuild", H0, dt.datetime(2024, 4, 1, 23), "2024-04-01T23:00:00"),
])
def test_load_window(spark, mark, mode, start, end, tag):
    target = spark.createDataFrame([] if mark is None else [(mark,)], "etl_batch_tag string")
    w = load_window(target, H2).first()
    assert (w.mode, w.start_hour, w.end_hour, w.output_tag) == (mode, start, end, tag)


def test_merge_keeps_null_measures_and_matches_null_keys(spark):
    cols = [f.name for f in SCHEMAS["deal_performance"].fields]
    base = {c: 1 for c in DEAL_MEASURES}
    old = [dict(base, etl_batch_tag="t0", event_day=D, source_id="s", deal_id="d", placement_domain_key="p",
                country_code=None, user_agent_device_category="x", user_agent_browser="y",
                bid_amount_usd=None, exchange_gross_revenue_usd=Decimal("1"))]
    new = [dict(old[0], etl_batch_tag="t1", bid_amount_usd=Decimal("2"))]
    schema = SCHEMAS["deal_performance"]
    o = spark.createDataFrame([[r[c] for c in cols] for r in old], schema)
    n = spark.createDataFrame([[r[c] for c in cols] for r in new], schema)
    (row,) = merge_additive(o, n, DEAL_GRAIN, DEAL_MEASURES, "t1").collect()
    assert row.etl_batch_tag == "t1" and row.bid_count == 2 and row.bid_amount_usd is None
    assert row.exchange_gross_revenue_usd == Decimal("2")


def test_replayed_hour_changes_nothing_and_stop_leaves_table(spark):
    src = sources(spark)
    target = deal_table(spark, new_work_dir(spark, "t_golden"))
    hourly_load(target, src, H0, 10)
    hourly_load(target, src, H1, 10)
    first = sorted(tuple(r) for r in target.read().collect())

    class Stop(Exception):
        pass

    def stop():
        raise Stop()
    with pytest.raises(Stop):
        hourly_load(target, src, H1, 10, before_commit=stop)
    assert sorted(tuple(r) for r in target.read().collect()) == first
    hourly_load(target, src, H1, 10)
    assert sorted(tuple(r)[1:] for r in target.read().collect()) == sorted(r[1:] for r in first)


def test_daily_replace_deletes_only_its_tag(spark):
    from bidlake.plans.deal_performance import load_daily
    src = sources(spark)
    target = deal_table(spark, new_work_dir(spark, "t_daily"))
    hourly_load(target, src, H1, 10)
    hourly_rows = target.read().count()
    first = sorted(tuple(r) for r in load_daily(target, src, D, 10).collect())
    again = sorted(tuple(r) for r in load_daily(target, src, D, 10).collect())
    assert first == again and len(first) == 5
    assert target.read().count() == hourly_rows + 5
