"""Properties of the hourly loads on a made-up day where every impression
lies in its request's hour: arrival order does not matter, a replay changes
nothing, and 24 hourly loads equal the daily build."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from bidlake.plans.deal_performance import deal_performance_daily, deal_table
from bidlake.plans.hourly_load import hourly_load
from bidlake.session import new_work_dir
from bidlake.sources.schemas import DEAL_GRAIN, DEAL_MEASURES, SCHEMAS
from bidlake.sources.tables import DealSources

DAY = dt.date(2024, 4, 1)
HOURS = [dt.datetime(2024, 4, 1, h) for h in range(24)]


def day_sources(spark):
    imps, impressions, bids, beacons = [], [], [], []
    for h, hour in enumerate(HOURS):
        for i in range(3):
            rid = f"r{h}-{i}"
            dims = (f"site{i % 2}.example", ["US", None, "de"][i], "mobile", None if i == 2 else "Safari")
            impressions.append((rid, hour, hour, DAY, 1, *dims, False, None))
            deals = ['{"deals":[{"id":"d1"},{"id":"d2"}]}', '{"deals":[]}', None][(h + i) % 3]
            imps.append((hour, hour, DAY, rid, "1", f"s{i % 2}", deals, i == 0, i == 1, None))
        bids.append((hour, DAY, "s0", "d1", "site0.example", "US", "mobile", "Safari", 7, "seat", h, Decimal(h) / 4))
        beacons.append((hour, DAY, "s1", "d9", "site9.example", None, None, None, 8, "seat", 1, 1, None))
    imps.append((HOURS[5], HOURS[5], DAY, "r-orphan", "1", "s0", "{bad json", None, None, True))
    return DealSources(spark.createDataFrame(imps, SCHEMAS["bid_request_imps"]),
                       spark.createDataFrame(impressions, SCHEMAS["impression_requests"]),
                       spark.createDataFrame(bids, SCHEMAS["bid_facts"]),
                       spark.createDataFrame(beacons, SCHEMAS["beacon_facts"]))


def grain_measures(df):
    return sorted(tuple(r[c] for c in [*DEAL_GRAIN, *DEAL_MEASURES]) for r in df.collect())


@pytest.fixture(scope="module")
def daily(spark):
    return grain_measures(deal_performance_daily(day_sources(spark), DAY, 10))


def load(spark, order):
    src = day_sources(spark)
    target = deal_table(spark, new_work_dir(spark, "t_props"))
    for h in order:
        hourly_load(target, src, h, 10)
    return target


def test_hourly_loads_equal_daily_build(spark, daily):
    target = load(spark, HOURS)
    assert grain_measures(target.read()) == daily
    tags = {r.etl_batch_tag for r in target.read().collect()}
    assert max(tags) == "2024-04-01T23:00:00"


def test_arrival_order_does_not_matter(spark, daily):
    # Hours out of order rebuild the day from midnight up to the mark, so
    # once every hour of the day has arrived the day equals the daily build.
    order = HOURS[:]
    random.Random(7).shuffle(order)
    assert grain_measures(load(spark, order).read()) == daily


def test_replayed_hour_changes_nothing(spark, daily):
    target = load(spark, HOURS[:6] + [HOURS[3]])
    assert grain_measures(target.read()) == grain_measures(load(spark, HOURS[:6]).read())
