"""Jobs defined by this package, checked against brute-force pandas versions."""

import datetime as dt

import pytest

from bidlake.plans import derived
from bidlake.sources.tables import read_table
from tests.util import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name", derived.REFERENCE_QUERIES)
def test_equals_reference_sql(spark, scale, name, request):
    root = request.getfixturevalue(scale)
    got = getattr(derived, f"run_{name}")(spark, root).collect()
    assert got
    assert_same_rows(got, duck(root, derived.reference_sql_for()[name]), name)


def pdf(spark, root, name):
    return read_table(spark, root, name).toPandas()


def as_sorted(df, keys):
    return df.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_throttled_requests(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = derived.run_throttled_bid_request_fact(spark, root).toPandas()
    imp = pdf(spark, root, "impression_requests")
    imp = imp[imp.adserver_request_id.notna()]
    imp["thr"] = imp.filter_reason.eq("rate_limited")
    keys = ["impression_request_hour", "publisher_id"]
    per = imp.groupby(keys + ["adserver_request_id"], dropna=False).thr.max().reset_index()
    exp = per.groupby(keys, dropna=False).agg(request_count=("thr", "size"), throttled=("thr", "sum")).reset_index()
    got = as_sorted(got, keys)
    exp = as_sorted(exp, keys)
    assert len(got) == len(exp)
    assert got.request_count.tolist() == exp.request_count.tolist()
    assert got.throttled_request_count.tolist() == exp.throttled.astype(int).tolist()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_beacon_fact_build_counts_each_beacon_once(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = derived.run_beacon_metric_fact_build(spark, root).toPandas()
    b = pdf(spark, root, "beacon_ingest")
    b = b[b.event_timestamp.notna()].drop_duplicates("beacon_id")
    for t in derived.BEACON_TYPES:
        assert int(got[f"{t}_count"].sum()) == int((b.beacon_type == t).sum())
    b["hour"] = b.event_timestamp.dt.floor("h")
    per_hour = b.groupby("hour").adserver_request_id.nunique()
    assert got.groupby("event_hour").request_count.sum().to_dict() == per_hour.to_dict()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_joined_beacons_one_row_per_beacon(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = derived.run_beacon_adserver_joined(spark, root).toPandas()
    b = pdf(spark, root, "beacon_ingest")
    b = b[b.event_timestamp.notna()].drop_duplicates("beacon_id")
    assert len(got) == len(b) and got.beacon_id.is_unique
    seg = pdf(spark, root, "audience_segments").groupby("adserver_request_id").segment_id.nunique()
    merged = got.set_index("adserver_request_id").segment_count
    for rid, n in merged.items():
        assert n == seg.get(rid, 0)


def test_retention_status_classes(spark):
    # Made-up revenue rows for the test: seat s1 earns on days 1, 2 and 4.
    day = dt.date(2026, 3, 1)
    rows = [("s1", day + dt.timedelta(days=d), 1) for d in (0, 1, 3)] + [("s2", day, 0)]
    df = spark.createDataFrame(rows, "seat_id string, event_day date, r int").selectExpr(
        "seat_id", "event_day", "CAST(r AS decimal(16,5)) AS exchange_gross_revenue_usd")
    got = {(r.seat_id, r.event_day.day): r.retention_status
           for r in derived.trader_seat_retention_status(df).collect()}
    assert got == {("s1", 1): "new", ("s1", 2): "retained", ("s1", 3): "churned",
                   ("s1", 4): "reactivated"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_uid_sample_is_deterministic_and_whole_per_request(spark, scale, request):
    root = request.getfixturevalue(scale)
    b = read_table(spark, root, "beacon_ingest")
    a = derived.uid_sample(b, "adserver_request_id", 10).toPandas()
    c = derived.uid_sample(b, "adserver_request_id", 10).toPandas()
    assert a.equals(c)
    kept = set(a.adserver_request_id)
    full = b.toPandas()
    assert len(full[full.adserver_request_id.isin(kept)]) == len(a)
    assert 0 < len(kept) < full.adserver_request_id.nunique()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sampled_users_and_targeting_rates(spark, scale, request):
    root = request.getfixturevalue(scale)
    wins = pdf(spark, root, "auction_wins").drop_duplicates("adserver_request_id")
    sampled = derived.uid_sample(read_table(spark, root, "auction_wins"), "user_id", 10).toPandas().user_id.dropna()
    b = pdf(spark, root, "beacon_ingest")
    b = b[b.event_timestamp.notna()].drop_duplicates("beacon_id").merge(
        wins[wins.user_id.isin(set(sampled))], on="adserver_request_id")
    b["event_day"] = b.event_timestamp.dt.date
    exp = b.groupby(["event_day", "dsp_id", "beacon_type"]).agg(n=("beacon_id", "size"), u=("user_id", "nunique"))
    got = derived.uid_sampled_metrics(read_table(spark, root, "beacon_ingest"), read_table(spark, root, "auction_wins"), 10)
    rows = {(r.event_day, r.dsp_id, r.beacon_type): (r.sampled_beacons, r.sampled_users, r.estimated_beacons)
            for r in got.collect()}
    assert rows and rows == {k: (r.n, r.u, 10 * r.n) for k, r in exp.iterrows()}
    for r in derived.dsp_targeting_performance(got).collect():
        n = {t: rows.get((r.event_day, r.dsp_id, t), (0,))[0] for t in derived.BEACON_TYPES}
        assert {t: r[f"sampled_{t}"] for t in n} == n
        for rate, a, b in [("click_through_rate", "click", "rendered"), ("viewability_rate", "viewable", "rendered"),
                           ("video_completion_rate", "video_complete", "video_start")]:
            assert r[rate] is None if n[b] == 0 else abs(float(r[rate]) - n[a] / n[b]) < 1e-6


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_supply_levels_add_up(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = derived.run_multi_level_impression_request_supply(spark, root).toPandas()
    funnel = derived.run_supply_funnel_by_placement(spark, root).toPandas()
    owner = pdf(spark, root, "placement_domains").set_index("placement_domain_key").publisher_id
    funnel["publisher_id"] = funnel.placement_domain_key.map(owner)
    for level, keys in [("placement_domain", ["event_day", "placement_domain_key"]),
                        ("publisher", ["event_day", "publisher_id"]), ("all", ["event_day"])]:
        rows = got[got.supply_level == level]
        for m in ["impression_request_count", "bid_request_count", "bid_count", "server_impression_count"]:
            exp = funnel.groupby(keys, dropna=False)[m].sum()
            assert len(rows) == len(exp)
            assert sorted(rows[m].tolist()) == sorted(exp.tolist())
