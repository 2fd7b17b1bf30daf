"""Quality checks against their reference SQL, plus made-up edge rows."""

import datetime as dt

import pytest

from bidlake.plans import checks
from tests.util import assert_same_rows, duck

SQL = checks.reference_sql_for()
NAMES = [*checks.CHECKS, "quality_report", "reconcile_request_facts"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    got = getattr(checks, f"run_{name}")(spark, root).collect()
    assert_same_rows(got, duck(root, SQL[name]), name)


def test_duplicate_impressions_count_null_dimensions_as_one_set(spark):
    rows = [("r1", None, "US"), ("r1", None, "US"), ("r2", "a", None), ("r2", "a", "us"), ("r3", "x", "DE")]
    df = spark.createDataFrame(rows, "adserver_request_id string, placement_domain_key string, country_code string")
    df = df.selectExpr("*", "CAST(NULL AS string) AS user_agent_device_category",
                       "CAST(NULL AS string) AS user_agent_browser")
    got = {r[0]: (r[1], r[2]) for r in checks.duplicate_impression_requests(df).collect()}
    assert got == {"r1": (2, 1), "r2": (2, 2)}


def test_orphan_country_codes_are_exact_text(spark):
    day = dt.date(2026, 3, 2)
    imps = spark.createDataFrame([("US",), ("us",), ("GB ",), ("",), (None,)], "country_code string")
    empty = spark.createDataFrame([], "country_code string")
    dim = spark.createDataFrame([("US", "United States", 1), ("GB", "Britain", 1)],
                                "country_code string, market_name string, market_tier int")
    got = sorted(r[1] for r in checks.orphan_country_codes(imps, empty, empty, dim).collect())
    assert got == ["", "GB ", "us"] and day


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_auction_facts_agree_with_their_logs(spark, scale, request):
    root = request.getfixturevalue(scale)
    rows = checks.run_reconcile_auction_facts(spark, root).collect()
    logs = {(r[0], r[1]): r[2] for r in duck(root, """
        WITH b AS (SELECT DISTINCT ON (beacon_id) * FROM beacon_ingest WHERE event_timestamp IS NOT NULL)
        SELECT 'bid_fact_build', bid_hour, count(DISTINCT seat_bid_id) FROM seat_bids GROUP BY ALL
        UNION ALL SELECT 'bid_error_fact', error_hour, count(DISTINCT bid_error_id) FROM bid_errors GROUP BY ALL
        UNION ALL SELECT 'beacon_metric_fact_build', date_trunc('hour', event_timestamp), count(*) FROM b
                  WHERE beacon_type = 'rendered' GROUP BY ALL
        UNION ALL SELECT 'uid_sampled_metrics', date_trunc('day', event_timestamp), count(*) FROM b WHERE adserver_request_id IN
                  (SELECT adserver_request_id FROM auction_wins WHERE user_id IS NOT NULL) GROUP BY ALL""")}
    assert {(r.check_name, r.event_hour): r.log_count for r in rows} == logs
    assert all(r.difference == r.fact_count - r.log_count for r in rows)
    assert all(r.passed and r.difference == 0 for r in rows if r.check_name != "uid_sampled_metrics")
    assert all(r.passed == (abs(r.difference) <= 0.25 * r.log_count) for r in rows if r.check_name == "uid_sampled_metrics")
