"""Fatal and warning data-quality checks on the facts and the deal aggregate.

Fatal checks (referential integrity, duplicate impression lookups) gate the
loads; warning checks (reconciliations, duplicate grains) follow them.
``quality_report`` summarises all seven in one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import hour_start
from bidlake.operators.joins import align
from bidlake.operators.quality import duplicate_keys, orphan_keys, quality_report, reconcile
from bidlake.plans.derived import (
    beacon_adserver_joined, beacon_metric_fact_build, bid_error_fact, bid_fact_build, uid_sampled_metrics,
)
from bidlake.plans.facts import audience_segment_sets, bid_request_fact, impression_request_fact
from bidlake.refsql import reference_sql
from bidlake.sources.schemas import DEAL_GRAIN, DIMENSIONS, SCHEMAS
from bidlake.sources.tables import read_table


def orphan_dsp_ids(bids: DataFrame, beacons: DataFrame, dsp_dim: DataFrame) -> DataFrame:
    """DSP ids of the bid and delivery facts unknown to the DSP dimension."""
    counts = align([bids.select("dsp_id", F.lit(1).alias("bid_fact_rows")),
                    beacons.select("dsp_id", F.lit(1).alias("beacon_fact_rows"))],
                   ["dsp_id"], {"bid_fact_rows": "bigint", "beacon_fact_rows": "bigint"})
    return orphan_keys(counts, dsp_dim, ["dsp_id"])


def orphan_country_codes(impressions: DataFrame, bids: DataFrame, beacons: DataFrame,
                         country_dim: DataFrame) -> DataFrame:
    """Country codes of impressions and facts that the country dimension does not hold exactly."""
    per_table = [df.groupBy("country_code").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("source_table"), "country_code", "row_count")
                 for name, df in [("impression_requests", impressions), ("bid_facts", bids),
                                  ("beacon_facts", beacons)]]
    counts = per_table[0].unionByName(per_table[1]).unionByName(per_table[2])
    return orphan_keys(counts, country_dim, ["country_code"])


def orphan_placement_domains(impressions: DataFrame, placement_domains: DataFrame) -> DataFrame:
    """Placement domains of impression requests missing from the placement-domain table."""
    per_key = impressions.groupBy("placement_domain_key").agg(
        F.count_distinct("adserver_request_id").alias("request_count"),
        F.min("impression_request_hour").alias("first_seen_hour"))
    return orphan_keys(per_key, placement_domains, ["placement_domain_key"])


def duplicate_impression_requests(impressions: DataFrame) -> DataFrame:
    """Request ids logged more than once, with the number of distinct dimension sets."""
    per_set = impressions.groupBy("adserver_request_id", *DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    per_request = per_set.groupBy("adserver_request_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("dimension_sets"))
    return per_request.where(F.col("row_count") > 1)


def duplicate_deal_grains(deals: DataFrame) -> DataFrame:
    """Grains held by more than one row of the deal aggregate."""
    return duplicate_keys(deals, DEAL_GRAIN)


def reconcile_bid_totals(bids: DataFrame, deals: DataFrame) -> DataFrame:
    return reconcile(bids, deals, ["event_day", "source_id"],
                     {"bid_count": "bigint", "bid_amount_usd": "decimal(30,10)"})


def reconcile_beacon_totals(beacons: DataFrame, deals: DataFrame) -> DataFrame:
    return reconcile(beacons, deals, ["event_day", "source_id"],
                     {"server_impression_count": "bigint", "exchange_gross_revenue_usd": "decimal(26,5)"})


def reconcile_request_facts(impressions: DataFrame, imps: DataFrame, segments: DataFrame, rate: int) -> DataFrame:
    """Hourly totals of three facts against the logs that they are built from.

    One row per check and hour of its log, agreeing hours included.  A request that a
    fact counts in two groups of one hour shows as a positive difference.
    """
    r = F.lit(int(rate)).cast("bigint")

    def side(name: str, rows: DataFrame, hour: str, column: str, total) -> DataFrame:
        return rows.groupBy(F.col(hour).alias("event_hour")).agg(total.alias(column)).withColumn("check_name", F.lit(name))

    requests = F.count_distinct("adserver_request_id")
    sides = [
        side("impression_request_fact", impressions, "impression_request_hour", "log_count", requests),
        side("impression_request_fact", impression_request_fact(impressions), "impression_request_hour", "fact_count",
             F.sum("impression_request_count")),
        side("bid_request_fact", imps, "bid_request_hour", "log_count", requests * r),
        side("bid_request_fact", bid_request_fact(imps, impressions, rate), "bid_request_hour", "fact_count",
             F.sum("bid_request_count")),
        side("audience_segment_sets", segments, "segment_hour", "log_count",
             F.count_distinct("adserver_request_id", "segment_id")),
        side("audience_segment_sets", audience_segment_sets(segments), "segment_hour", "fact_count",
             F.sum("segment_count")),
    ]
    both = align(sides, ["check_name", "event_hour"], {"log_count": "bigint", "fact_count": "bigint"})
    difference = F.col("fact_count") - F.col("log_count")
    return both.select("*", difference.alias("difference"), (difference == 0).alias("passed"))


def reconcile_auction_facts(bids: DataFrame, errors: DataFrame, beacons: DataFrame, wins: DataFrame, imps: DataFrame,
                            impressions: DataFrame, sample_percent: int, tolerance: float) -> DataFrame:
    """Totals of the bid, bid-error, beacon and sampled-user facts against the logs that they are built from.

    One row per check and hour of its log (00:00 of the day for the sampled users), agreeing hours included.  Only the
    estimate from sampled users may differ, by ``tolerance`` times the log's count.  Copies in a log count once.
    """
    def total(name: str, rows: DataFrame, hour, column: str, count) -> DataFrame:
        return rows.groupBy(hour.cast("timestamp_ntz").alias("event_hour")).agg(count.alias(column)).withColumn("check_name", F.lit(name))

    seen = beacons.where("event_timestamp is not null").dropDuplicates(["beacon_id"])
    known = seen.join(wins.where("user_id is not null").select("adserver_request_id"), "adserver_request_id", "left_semi")
    beacon_fact = beacon_metric_fact_build(beacon_adserver_joined(
        beacons, impressions, imps, wins.sparkSession.createDataFrame([], SCHEMAS["audience_segments"]), wins, bids))
    rows, hour, day = F.count("*"), hour_start(F.col("event_timestamp")), F.to_date("event_timestamp")
    sides = [
        total("bid_fact_build", bids.dropDuplicates(["seat_bid_id"]), F.col("bid_hour"), "log_count", rows),
        total("bid_fact_build", bid_fact_build(bids, imps, impressions), F.col("event_hour"), "fact_count", F.sum("bid_count")),
        total("bid_error_fact", errors.dropDuplicates(["bid_error_id"]), F.col("error_hour"), "log_count", rows),
        total("bid_error_fact", bid_error_fact(errors), F.col("error_hour"), "fact_count", F.sum("error_count")),
        total("beacon_metric_fact_build", seen.where("beacon_type = 'rendered'"), hour, "log_count", rows),
        total("beacon_metric_fact_build", beacon_fact.where("rendered_count > 0"), F.col("event_hour"), "fact_count", F.sum("rendered_count")),
        total("uid_sampled_metrics", known, day, "log_count", rows),
        total("uid_sampled_metrics", uid_sampled_metrics(beacons, wins, sample_percent), F.col("event_day"), "fact_count",
              F.sum("estimated_beacons")),
    ]
    both = align(sides, ["check_name", "event_hour"], {"log_count": "bigint", "fact_count": "bigint"})
    allowed = F.when(F.col("check_name") == "uid_sampled_metrics", F.col("log_count") * tolerance).otherwise(0)
    difference = F.col("fact_count") - F.col("log_count")
    return both.select("check_name", "event_hour", "log_count", "fact_count", difference.alias("difference"),
                       (F.abs(difference) <= allowed).alias("passed"))


# Every check: its severity and how it is built from the tables.
CHECKS = {
    "orphan_dsp_ids": ("fatal", lambda t: orphan_dsp_ids(t["bid_facts"], t["beacon_facts"], t["dsp_dim"])),
    "orphan_country_codes": ("fatal", lambda t: orphan_country_codes(
        t["impression_requests"], t["bid_facts"], t["beacon_facts"], t["country_dim"])),
    "orphan_placement_domains": ("fatal", lambda t: orphan_placement_domains(
        t["impression_requests"], t["placement_domains"])),
    "duplicate_impression_requests": ("fatal", lambda t: duplicate_impression_requests(t["impression_requests"])),
    "reconcile_bid_totals": ("warning", lambda t: reconcile_bid_totals(t["bid_facts"], t["deal_performance"])),
    "reconcile_beacon_totals": ("warning", lambda t: reconcile_beacon_totals(
        t["beacon_facts"], t["deal_performance"])),
    "duplicate_deal_grains": ("warning", lambda t: duplicate_deal_grains(t["deal_performance"])),
}

CHECK_TABLES = ["impression_requests", "bid_facts", "beacon_facts", "deal_performance",
                "dsp_dim", "country_dim", "placement_domains"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in CHECK_TABLES}


def run_check(name: str):
    """Packaged run of one check over a folder of tables."""
    def run(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
        return CHECKS[name][1](_tables(spark, root))
    run.__name__ = f"run_{name}"
    run.__doc__ = f"Rows violating {name} over the tables under ``root``."
    return run


run_orphan_dsp_ids = run_check("orphan_dsp_ids")
run_orphan_country_codes = run_check("orphan_country_codes")
run_orphan_placement_domains = run_check("orphan_placement_domains")
run_duplicate_impression_requests = run_check("duplicate_impression_requests")
run_duplicate_deal_grains = run_check("duplicate_deal_grains")
run_reconcile_bid_totals = run_check("reconcile_bid_totals")
run_reconcile_beacon_totals = run_check("reconcile_beacon_totals")


def run_reconcile_request_facts(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return reconcile_request_facts(*[read_table(spark, root, n) for n in (
        "impression_requests", "bid_request_imps", "audience_segments")], settings.rate)


def run_reconcile_auction_facts(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return reconcile_auction_facts(*[read_table(spark, root, n) for n in (
        "seat_bids", "bid_errors", "beacon_ingest", "auction_wins", "bid_request_imps", "impression_requests")],
        settings.uid_sample_percent, settings.sample_tolerance)


def run_quality_report(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    t = _tables(spark, root)
    return quality_report([(name, sev, build(t)) for name, (sev, build) in CHECKS.items()])


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    out = {n: reference_sql(__file__, n) for n in CHECKS}
    out["quality_report"] = " UNION ALL ".join(
        f"SELECT '{n}' AS check_name, '{sev}' AS severity, "
        f"(SELECT count(*) FROM ({out[n]}) q) AS violation_count, "
        f"(SELECT count(*) FROM ({out[n]}) q) = 0 AS passed" for n, (sev, _) in CHECKS.items())
    out["reconcile_request_facts"] = reference_sql(__file__, "reconcile_request_facts", rate=settings.rate)
    return out
