"""Physical-plan properties of the batch jobs: no Cartesian products or
nested-loop joins, no Python evaluation, and time filters pushed to the
Parquet scans."""

import pytest

from bidlake.plans import checks, deal_performance, derived, facts, readiness

JOBS = {
    "deal_request_counts": deal_performance.run_deal_request_counts,
    "deal_performance_hour_range": deal_performance.run_deal_performance_hour_range,
    "hourly_readiness_report": readiness.run_hourly_readiness_report,
    "quality_report": checks.run_quality_report,
    "audience_deal_bid_performance": facts.run_audience_deal_bid_performance,
    "approx_distinct_requests_per_deal_day": facts.run_approx_distinct_requests_per_deal_day,
    "beacon_metric_experiment": facts.run_beacon_metric_experiment,
    "beacon_adserver_joined": derived.run_beacon_adserver_joined,
    "trader_seat_retention_status": derived.run_trader_seat_retention_status,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(spark, sf001, name):
    plan = plan_text(JOBS[name](spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_hour_filters_reach_the_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(deal_performance.run_deal_performance_hour_range(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for col in ["bid_request_hour", "impression_request_hour", "event_hour"]:
        assert f"GreaterThanOrEqual({col}," in plan and f"LessThanOrEqual({col}," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(facts.run_day_hour_bounds(spark, sf001))
    assert "ReadSchema: struct<event_hour:timestamp_ntz,event_day:date>" in plan
