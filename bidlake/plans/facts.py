"""Hourly and daily facts derived from the raw logs and the hourly facts.

Counts of distinct requests are computed in two steps: first one row per
group and request (a shuffle keyed by the request id, whose values spread
evenly), then a partially aggregated count per group, so a hot group never
lands whole in one task and no multi-distinct expansion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import count_where
from bidlake.functions.json import NO_DEAL_ID, deal_ids, payload_experiments, payload_request_id, payload_fields
from bidlake.operators.joins import align
from bidlake.refsql import reference_sql
from bidlake.sources.schemas import DIMENSIONS
from bidlake.sources.tables import read_table

# Request-filter reason that marks traffic withheld from bidders by throttling.
THROTTLE_REASON = "rate_limited"
UNKNOWN_DOMAIN = "[unknown_placement_domain]"


def _rate(rate: int):
    return F.lit(int(rate)).cast("bigint")


def impression_request_fact(impressions: DataFrame) -> DataFrame:
    """Hourly impression requests per publisher and logged dimensions."""
    keys = ["impression_request_hour", "impression_request_day", "publisher_id", *DIMENSIONS]
    per_request = impressions.groupBy(*keys, "adserver_request_id").agg(
        F.max(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud"),
        F.max(F.col("filter_reason").isNotNull()).alias("filtered"))
    return per_request.groupBy(*keys).agg(
        F.count(F.col("adserver_request_id")).alias("impression_request_count"),
        count_where(F.col("fraud") & F.col("adserver_request_id").isNotNull()).alias("fraud_request_count"),
        count_where(F.col("filtered") & F.col("adserver_request_id").isNotNull()).alias("filtered_request_count"))


def bid_request_fact(imps: DataFrame, impressions: DataFrame, rate: int) -> DataFrame:
    """Hourly sampled requests, imps and requests without an impression row, per source."""
    keys = ["bid_request_hour", "bid_request_day", "endpoint_source_id"]
    per_request = imps.groupBy(*keys, "adserver_request_id").agg(
        F.count_distinct("imp_id").alias("imps"))
    known = impressions.select("adserver_request_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_request.join(known, "adserver_request_id", "left")
    r = _rate(rate)
    return flagged.groupBy(*keys).agg(
        (F.count(F.col("adserver_request_id")) * r).alias("bid_request_count"),
        (F.sum("imps") * r).alias("imp_count"),
        (count_where(F.col("_known").isNull() & F.col("adserver_request_id").isNotNull()) * r)
        .alias("unmatched_request_count"))


def bid_response_seat_fact(bids: DataFrame) -> DataFrame:
    """Hourly bids per DSP seat and supply source."""
    keys = ["event_hour", "event_day", "dsp_id", "seat_id", "source_id"]
    return bids.groupBy(*keys).agg(
        F.sum("bid_count").alias("bid_count"),
        F.sum("bid_amount_usd").alias("bid_amount_usd"),
        F.count_distinct(F.when(F.col("deal_id") != F.lit(NO_DEAL_ID), F.col("deal_id"))).alias("deal_count"),
        F.count(F.lit(1)).alias("fact_rows"))


def beacon_metric_fact_lite(beacons: DataFrame) -> DataFrame:
    """Hourly delivery per source, DSP and seat, without user-agent and geography."""
    keys = ["event_hour", "event_day", "source_id", "dsp_id", "seat_id"]
    return beacons.groupBy(*keys).agg(
        F.sum("impression_rendered_count").alias("impression_rendered_count"),
        F.sum("server_impression_count").alias("server_impression_count"),
        F.sum("exchange_gross_revenue_usd").alias("exchange_gross_revenue_usd"))


def all_domains_metrics(impressions: DataFrame, beacons: DataFrame) -> DataFrame:
    """Daily impression requests aligned with delivery per placement domain."""
    key = F.coalesce(F.col("placement_domain_key"), F.lit(UNKNOWN_DOMAIN)).alias("placement_domain_key")
    supply = (impressions.select(F.col("impression_request_day").alias("event_day"), key, "adserver_request_id")
              .where(F.col("adserver_request_id").isNotNull()).distinct()
              .groupBy("event_day", "placement_domain_key").agg(F.count(F.lit(1)).alias("impression_request_count")))
    delivery = beacons.select("event_day", key, "impression_rendered_count", "server_impression_count",
                              "exchange_gross_revenue_usd")
    return align([supply, delivery], ["event_day", "placement_domain_key"], {
        "impression_request_count": "bigint", "impression_rendered_count": "bigint",
        "server_impression_count": "bigint", "exchange_gross_revenue_usd": "decimal(26,5)"})


def supply_funnel_by_placement(impressions: DataFrame, imps: DataFrame, bids: DataFrame, beacons: DataFrame,
                               rate: int) -> DataFrame:
    """Daily supply per placement domain, from impression requests to bids, delivery and revenue.

    A bid request belongs to every domain of its impression rows, of any day, or to the
    unknown domain if it has none.  Each side is aggregated before they meet.
    """
    keys, r = ["event_day", "placement_domain_key"], _rate(rate)
    domain = F.coalesce(F.col("placement_domain_key"), F.lit(UNKNOWN_DOMAIN)).alias("placement_domain_key")
    requests = (impressions.where("adserver_request_id is not null")
                .groupBy(F.col("impression_request_day").alias("event_day"), domain, "adserver_request_id")
                .agg(F.max(F.coalesce("is_fraud", F.lit(False))).alias("fraud"),
                     F.max(F.coalesce(F.col("filter_reason") == THROTTLE_REASON, F.lit(False))).alias("throttled"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("impression_request_count"),
                                    count_where(F.col("fraud")).alias("fraud_request_count"),
                                    count_where(F.col("throttled")).alias("throttled_request_count")))
    per_request = imps.where("adserver_request_id is not null").groupBy(
        F.col("bid_request_day").alias("event_day"), "adserver_request_id").agg(F.count_distinct("imp_id").alias("imps"))
    offered = (per_request.join(impressions.select("adserver_request_id", domain).distinct(), "adserver_request_id", "left")
               .groupBy("event_day", domain).agg((F.count(F.lit(1)) * r).alias("bid_request_count"),
                                                 (F.sum("imps") * r).alias("imp_count")))
    per_seat = bids.groupBy("event_day", domain, "dsp_id", "seat_id").agg(
        F.sum("bid_count").alias("bid_count"), F.sum("bid_amount_usd").alias("bid_amount_usd"))
    demand = per_seat.groupBy(*keys).agg(F.count(F.lit(1)).alias("responding_seat_count"),
                                         F.sum("bid_count").alias("bid_count"),
                                         F.sum("bid_amount_usd").alias("bid_amount_usd"))
    delivery = beacons.select("event_day", domain, "impression_rendered_count", "server_impression_count",
                              "exchange_gross_revenue_usd")
    counts = ["impression_request_count", "fraud_request_count", "throttled_request_count", "bid_request_count",
              "imp_count", "responding_seat_count", "bid_count"]
    return align([requests, offered, demand, delivery], keys, {
        **dict.fromkeys(counts, "bigint"), "bid_amount_usd": "decimal(30,10)", "impression_rendered_count": "bigint",
        "server_impression_count": "bigint", "exchange_gross_revenue_usd": "decimal(26,5)"})


def multi_level_bid_demand(bids: DataFrame, beacons: DataFrame) -> DataFrame:
    """Daily bids aligned with delivery per DSP and seat."""
    keys = ["event_day", "dsp_id", "seat_id"]
    return align([bids.select(*keys, "bid_count", "bid_amount_usd"),
                  beacons.select(*keys, "impression_rendered_count", "server_impression_count",
                                 "exchange_gross_revenue_usd")], keys, {
        "bid_count": "bigint", "bid_amount_usd": "decimal(30,10)",
        "impression_rendered_count": "bigint", "server_impression_count": "bigint",
        "exchange_gross_revenue_usd": "decimal(26,5)"})


def seat_daily_publisher_earnings(beacons: DataFrame) -> DataFrame:
    """Daily gross revenue and served impressions per DSP and seat."""
    return beacons.groupBy("event_day", "dsp_id", "seat_id").agg(
        F.coalesce(F.sum("exchange_gross_revenue_usd"), F.lit(0)).cast("decimal(26,5)")
        .alias("exchange_gross_revenue_usd"),
        F.sum("server_impression_count").alias("server_impression_count"))


def primary_publisher_retention(impressions: DataFrame) -> DataFrame:
    """Publisher activity per day with retention against the previous day."""
    active = (impressions.where(F.col("publisher_id").isNotNull())
              .groupBy("publisher_id", F.col("impression_request_day").alias("activity_day"))
              .agg(F.count_distinct("adserver_request_id").alias("request_count")))
    w = Window.partitionBy("publisher_id").orderBy("activity_day")
    return active.select(
        "publisher_id", "activity_day",
        F.coalesce(F.lag("activity_day").over(w) == F.date_sub("activity_day", 1), F.lit(False))
        .alias("active_previous_day"),
        F.row_number().over(w).cast("bigint").alias("active_days_to_date"),
        "request_count")


def trader_seat_retention(beacons: DataFrame) -> DataFrame:
    """Earning seats per day with retention against the previous day."""
    earning = (beacons.groupBy("seat_id", "event_day")
               .agg(F.sum("exchange_gross_revenue_usd").alias("revenue"))
               .where(F.col("revenue") > 0))
    w = Window.partitionBy("seat_id").orderBy("event_day")
    return earning.select(
        "seat_id", "event_day", F.col("revenue").cast("decimal(26,5)").alias("revenue"),
        F.coalesce(F.lag("event_day").over(w) == F.date_sub("event_day", 1), F.lit(False))
        .alias("earned_previous_day"),
        F.min("event_day").over(Window.partitionBy("seat_id")).alias("first_earning_day"))


def audience_segment_sets(segments: DataFrame) -> DataFrame:
    """Sorted distinct segment ids per request and hour."""
    return (segments.groupBy("adserver_request_id", "segment_hour")
            .agg(F.array_sort(F.collect_set("segment_id")).alias("segment_ids"))
            .withColumn("segment_count", F.size("segment_ids")))


def imp_deals(imps: DataFrame) -> DataFrame:
    """One row per imp and deal id, ``[no_deal_id]`` for imps without one."""
    return imps.select("*", F.explode_outer(deal_ids(F.col("imp_pmp_json"))).alias("_deal")) \
        .withColumn("deal_id", F.coalesce(F.col("_deal"), F.lit(NO_DEAL_ID))).drop("_deal")


def audience_deal_bid_performance(imps: DataFrame, segments: DataFrame, rate: int) -> DataFrame:
    """Daily sampled requests per deal and audience segment."""
    deals = imp_deals(imps).select("bid_request_day", "deal_id", "adserver_request_id").distinct()
    segs = segments.select("adserver_request_id", "segment_id").distinct()
    pairs = deals.join(segs, "adserver_request_id")
    return pairs.groupBy("bid_request_day", "deal_id", "segment_id").agg(
        (F.count(F.lit(1)) * _rate(rate)).alias("bid_request_count"))


# Log2 of the sketch size. A group with fewer distinct requests than the sketch has
# places is counted exactly; the standard error of a larger one is below 1%.
SKETCH_SIZE = 14


def approx_distinct_requests_per_deal_day(imps: DataFrame) -> DataFrame:
    """Estimated distinct requests per day and deal, from one theta sketch per group.

    Sketches are merged map-side, so a hot deal costs one sketch per task and
    its requests are never shuffled.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(adserver_request_id, {SKETCH_SIZE}))")
    return imp_deals(imps).groupBy("bid_request_day", "deal_id").agg(sketch.cast("bigint").alias("approx_requests"))


def experiment_memberships(raw: DataFrame) -> DataFrame:
    """Distinct (request, label, group) of experiment events, no NULL member."""
    v = raw.where(F.col("event_type") == F.lit("experimental-group")) \
        .withColumn("_v", payload_fields(F.col("src")))
    rows = v.select(payload_request_id(F.col("_v")).alias("adserver_request_id"),
                    F.explode(payload_experiments(F.col("_v"))).alias("_e"))
    return rows.select("adserver_request_id", F.col("_e.label").alias("experiment_label"),
                       F.col("_e.group").alias("experiment_group")).dropna().distinct()


def beacon_metric_experiment(beacons: DataFrame, raw: DataFrame) -> DataFrame:
    """Daily beacons per experiment label, group and beacon type."""
    b = (beacons.where(F.col("event_timestamp").isNotNull())
         .dropDuplicates(["beacon_id"])
         .select("beacon_id", "adserver_request_id", "beacon_type",
                 F.to_date("event_timestamp").alias("event_day")))
    joined = b.join(experiment_memberships(raw), "adserver_request_id")
    return joined.groupBy("event_day", "experiment_label", "experiment_group", "beacon_type").agg(
        F.count(F.lit(1)).alias("beacon_count"),
        F.count_distinct("adserver_request_id").alias("request_count"))


CONTROL_GROUP = "control"


def experiment_group_lift(beacons: DataFrame, raw: DataFrame) -> DataFrame:
    """Share of requests that led to each beacon type, per experiment group, against its control.

    Requests with several groups under one label are left out of that label.  ``z_score`` is
    that of two proportions with a joint rate.  Groups without a response get rows too: the
    cross join pairs groups with beacon types, which is the result's own size.
    """
    assigned = (experiment_memberships(raw).groupBy("adserver_request_id", "experiment_label")
                .agg(F.count(F.lit(1)).alias("groups"), F.min("experiment_group").alias("experiment_group"))
                .where("groups = 1").drop("groups"))
    keys = ["experiment_label", "experiment_group"]
    sizes = assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("request_count"))
    types = beacons.select("beacon_type").where("beacon_type is not null").distinct()
    responses = (beacons.select("adserver_request_id", "beacon_type").distinct().join(assigned, "adserver_request_id")
                 .groupBy(*keys, "beacon_type").agg(F.count(F.lit(1)).alias("responses")))
    n, k = F.col("request_count"), F.col("response_count")
    rows = sizes.crossJoin(types).join(responses, [*keys, "beacon_type"], "left").select(
        *keys, "beacon_type", "request_count", F.coalesce("responses", F.lit(0).cast("bigint")).alias("response_count"))
    is_control = F.col("experiment_group") == CONTROL_GROUP
    same_test = Window.partitionBy("experiment_label", "beacon_type")
    m, c = (F.max(F.when(is_control, x)).over(same_test) for x in (n, k))
    joint = (F.col("_k") + k) / (F.col("_n") + n)
    error = F.sqrt(joint * (1 - joint) * (1 / n + 1 / F.col("_n")))
    return rows.withColumns({"_n": m, "_k": c}).select(
        *keys, "beacon_type", "request_count", "response_count", (k / n).alias("response_rate"),
        (F.col("_k") / F.col("_n")).alias("control_rate"),
        F.when(~is_control & (joint > 0) & (joint < 1), (k / n - F.col("_k") / F.col("_n")) / error).alias("z_score"))


def ortb_health_metrics(impressions: DataFrame) -> DataFrame:
    """Daily health counts of raw impression requests."""
    return impressions.groupBy("impression_request_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[count_where(F.col(c).isNull()).alias(f"null_{n}_rows") for c, n in zip(
            DIMENSIONS, ["placement", "country", "device", "browser"])],
        count_where(F.col("is_fraud")).alias("fraud_rows"),
        count_where(F.col("filter_reason").isNotNull()).alias("filtered_rows"),
        F.count_distinct("adserver_request_id").alias("request_count"))


def daily_revenue_totals(deals: DataFrame) -> DataFrame:
    return deals.groupBy("event_day").agg(
        F.sum("exchange_gross_revenue_usd").cast("decimal(26,5)").alias("total_exchange_gross_revenue_usd"),
        F.count(F.lit(1)).alias("row_count"))


def day_hour_bounds(beacons: DataFrame) -> DataFrame:
    return beacons.groupBy("event_day").agg(
        F.min("event_hour").alias("first_hour"), F.max("event_hour").alias("last_hour"),
        F.count_distinct("event_hour").alias("hours_present"))


# -- packaged runs -----------------------------------------------------------

def _t(spark, root, name):
    return read_table(spark, root, name)


def run_impression_request_fact(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return impression_request_fact(_t(spark, root, "impression_requests"))


def run_bid_request_fact(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return bid_request_fact(_t(spark, root, "bid_request_imps"), _t(spark, root, "impression_requests"),
                            settings.rate)


def run_bid_response_seat_fact(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return bid_response_seat_fact(_t(spark, root, "bid_facts"))


def run_beacon_metric_fact_lite(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return beacon_metric_fact_lite(_t(spark, root, "beacon_facts"))


def run_all_domains_metrics(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return all_domains_metrics(_t(spark, root, "impression_requests"), _t(spark, root, "beacon_facts"))


def run_multi_level_bid_demand(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return multi_level_bid_demand(_t(spark, root, "bid_facts"), _t(spark, root, "beacon_facts"))


def run_seat_daily_publisher_earnings(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return seat_daily_publisher_earnings(_t(spark, root, "beacon_facts"))


def run_primary_publisher_retention(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return primary_publisher_retention(_t(spark, root, "impression_requests"))


def run_trader_seat_retention(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return trader_seat_retention(_t(spark, root, "beacon_facts"))


def run_audience_segment_sets(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return audience_segment_sets(_t(spark, root, "audience_segments"))


def run_audience_deal_bid_performance(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return audience_deal_bid_performance(_t(spark, root, "bid_request_imps"),
                                         _t(spark, root, "audience_segments"), settings.rate)


def run_approx_distinct_requests_per_deal_day(spark: SparkSession, root: str,
                                              settings: JobSettings = DEFAULTS):
    return approx_distinct_requests_per_deal_day(_t(spark, root, "bid_request_imps"))


def run_beacon_metric_experiment(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return beacon_metric_experiment(_t(spark, root, "beacon_ingest"), _t(spark, root, "adserver_ingest"))


def run_experiment_group_lift(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return experiment_group_lift(_t(spark, root, "beacon_ingest"), _t(spark, root, "adserver_ingest"))


def run_supply_funnel_by_placement(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return supply_funnel_by_placement(*[_t(spark, root, n) for n in (
        "impression_requests", "bid_request_imps", "bid_facts", "beacon_facts")], settings.rate)


def run_ortb_health_metrics(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return ortb_health_metrics(_t(spark, root, "impression_requests"))


def run_daily_revenue_totals(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return daily_revenue_totals(_t(spark, root, "deal_performance"))


def run_day_hour_bounds(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS):
    return day_hour_bounds(_t(spark, root, "beacon_facts"))


FACT_QUERIES = ["impression_request_fact", "bid_request_fact", "bid_response_seat_fact", "beacon_metric_fact_lite",
                "all_domains_metrics", "multi_level_bid_demand", "seat_daily_publisher_earnings",
                "primary_publisher_retention", "trader_seat_retention", "audience_segment_sets",
                "audience_deal_bid_performance", "beacon_metric_experiment", "ortb_health_metrics",
                "daily_revenue_totals", "day_hour_bounds", "supply_funnel_by_placement"]


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    return {name: reference_sql(__file__, name, rate=settings.rate) for name in FACT_QUERIES}
