"""As-of joins and click attribution against hand-worked rows and reference SQL."""

import datetime as dt
import random

import pytest

from bidlake.operators.asof import last_before
from bidlake.plans import attribution
from tests.util import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_clicks_match_reference_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = attribution.run_click_attribution(spark, root).collect()
    assert sum(r.render_beacon_id is not None for r in got) > 0
    assert_same_rows(got, duck(root, attribution.reference_sql_for()["click_attribution"]), "click_attribution")


def test_hand_worked_attribution(spark):
    def at(hour, minute=0):
        return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour, minutes=minute)
    wins = spark.createDataFrame([("r1", 7, 1, "s1"), ("r2", 7, 2, "s2"), ("r3", None, 3, "s3"), ("r1", 7, 1, "s1")],
                                 "adserver_request_id string, user_id long, dsp_id long, seat_id string")
    beacons = spark.createDataFrame([
        (1, at(1), "r1", "rendered"), (2, at(1), "r2", "rendered"),  # equal times: the greater id
        (3, at(1), "r1", "click"),  # nothing strictly before it
        (4, at(1, 1), "r1", "click"), (4, at(1, 1), "r1", "click"),  # a copy
        (5, at(90), "r1", "click"),  # days later
        (6, at(80), "r1", "rendered"), (7, None, "r1", "rendered"),
        (8, at(95), "r3", "click"), (9, at(95), "unknown", "click"), (10, None, "r1", "click"), (11, at(96), "r2", "Click"),
    ], "beacon_id long, event_timestamp timestamp_ntz, adserver_request_id string, beacon_type string")
    got = {r.click_beacon_id: (r.user_id, r.render_beacon_id, r.render_dsp_id) for r in
           attribution.click_attribution(beacons, wins).collect()}
    assert got == {3: (7, None, None), 4: (7, 2, 2), 5: (7, 6, 1), 8: (None, None, None), 9: (None, None, None), 10: (7, None, None)}


def test_last_before_over_many_periods(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1)
    rows = [[(i, rng.choice([None, 1, 1, 2]), start + dt.timedelta(hours=rng.randrange(200))) for i in range(300)] for _ in "lr"]
    left, right = (spark.createDataFrame(r, "id long, k long, t timestamp_ntz") for r in rows)
    for period in ("HOUR", "DAY", "YEAR"):
        got = last_before(left, right, "k", "t", "t", "id", period=period).collect()
        assert len(got) == 300
        for r in got:
            earlier = [(t, i) for i, k, t in rows[1] if k is not None and k == r.k and t < r.t]
            assert (r.match and (r.match.t, r.match.id)) == max(earlier, default=None)
