"""Bounds from a sample of users against the numbers over all users."""

import random

import pytest

from bidlake.plans import sample_bounds
from bidlake.plans.derived import sampled_user_beacons
from bidlake.sources.tables import read_table


def covered(whole, bounds, name):
    inside = [r[f"{name}_low"] <= whole[tuple(r)[:3]][name] <= r[f"{name}_high"] for r in bounds]
    return sum(inside) / len(inside)


@pytest.mark.parametrize("confidence", [0.8, 0.95])
def test_made_up_groups_of_all_sizes(spark, confidence):
    rng = random.Random(1)
    whole, rows = {}, []
    for g in range(3000):
        users = [min(300, int(rng.paretovariate(2))) for _ in range(rng.choice([10, 30, 100, 300]))]
        key = (None, g, "rendered")
        whole[key] = {"beacons": sum(users), "users": len(users)}
        rows += [(*key, n) for n in users if rng.random() < 0.2]
    sample = spark.createDataFrame(rows, "event_day date, dsp_id long, beacon_type string, n long")
    bounds = sample_bounds.uid_sampled_metric_bounds(sample, 20, confidence).collect()
    for name in ("beacons", "users"):
        assert covered(whole, bounds, name) >= confidence - 0.02
    wide = [(r.users_high - r.users_low) / whole[tuple(r)[:3]]["users"] for r in bounds if whole[tuple(r)[:3]]["users"] == 300]
    assert sum(wide) / len(wide) < 0.6  # bounds that say something


def test_given_tables(spark, sf001):
    beacons, wins = read_table(spark, sf001, "beacon_ingest"), read_table(spark, sf001, "auction_wins")
    keys = ["event_day", "dsp_id", "beacon_type"]
    everyone = sampled_user_beacons(beacons, wins, 100).groupBy(*keys).agg({"n": "sum", "*": "count"}).collect()
    whole = {tuple(r)[:3]: {"beacons": r["sum(n)"], "users": r["count(1)"]} for r in everyone}
    bounds = sample_bounds.run_uid_sampled_metric_bounds(spark, sf001).collect()
    assert bounds and min(covered(whole, bounds, name) for name in ("beacons", "users")) >= 0.93
