"""Derived facts whose exact shape is this package's own definition.

Each function states what it computes.  They follow the same rules as the
other jobs: pre-aggregate per key before joining, count distinct requests in
two steps, no cross joins, no driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import count_where, hour_start
from bidlake.functions.json import NO_DEAL_ID
from bidlake.operators.joins import align, with_no_deal
from bidlake.plans.facts import THROTTLE_REASON, imp_deals, run_supply_funnel_by_placement
from bidlake.refsql import reference_sql
from bidlake.sources.schemas import DIMENSIONS
from bidlake.sources.tables import read_table


def throttled_bid_request_fact(impressions: DataFrame) -> DataFrame:
    """Per hour and publisher: requests, throttled requests and their share.

    A request is throttled when any of its rows carries the throttling
    filter reason; requests are counted once per hour and publisher.
    """
    keys = ["impression_request_hour", "impression_request_day", "publisher_id"]
    per_request = impressions.where(F.col("adserver_request_id").isNotNull()).groupBy(
        *keys, "adserver_request_id").agg(
        F.max(F.coalesce(F.col("filter_reason") == F.lit(THROTTLE_REASON), F.lit(False))).alias("throttled"))
    out = per_request.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("request_count"),
        count_where(F.col("throttled")).alias("throttled_request_count"))
    return out.withColumn("throttled_share",
                          (F.col("throttled_request_count") / F.col("request_count")).cast("decimal(9,6)"))


def bid_error_fact(errors: DataFrame) -> DataFrame:
    """Per hour, DSP and error kind (in lower case): errors, distinct requests, and errors that named no seat."""
    keys = ["error_hour", "error_day", "dsp_id", "error_kind"]
    per_request = (errors.dropDuplicates(["bid_error_id"]).withColumn("error_kind", F.lower("error_kind"))
                   .groupBy(*keys, "adserver_request_id")
                   .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("seat_id").isNull()).alias("no_seat")))
    return per_request.groupBy(*keys).agg(
        F.sum("n").alias("error_count"), F.count("adserver_request_id").alias("request_count"),
        F.sum("no_seat").alias("without_seat_count"))


def _first_impressions(impressions: DataFrame) -> DataFrame:
    """Publisher and dimensions of each request's earliest impression row, the least of equally early ones."""
    first = impressions.groupBy("adserver_request_id").agg(
        F.min(F.struct("impression_request_timestamp", "publisher_id", *DIMENSIONS)).alias("_i"))
    return first.select("adserver_request_id", *[F.col(f"_i.{c}").alias(c) for c in ["publisher_id", *DIMENSIONS]])


def bid_fact_build(bids: DataFrame, imps: DataFrame, impressions: DataFrame) -> DataFrame:
    """The hourly bid fact from single bids: count and value per source, deal, dimensions, DSP and seat.

    A bid takes the source of its bid request and the dimensions of the
    request's earliest impression row, so it counts once however often its
    request was logged.  Without such a row the dimensions are NULL.  Repeated
    deliveries of a bid count once.
    """
    sources = imps.groupBy("adserver_request_id").agg(F.min("endpoint_source_id").alias("source_id"))
    keys = ["event_hour", "event_day", "source_id", "deal_id", *DIMENSIONS, "dsp_id", "seat_id"]
    single = bids.dropDuplicates(["seat_bid_id"]).select(
        F.col("bid_hour").alias("event_hour"), F.col("bid_day").alias("event_day"), "adserver_request_id",
        with_no_deal(F.col("deal_id")).alias("deal_id"), "dsp_id", "seat_id", "bid_amount_usd")
    return (single.join(sources, "adserver_request_id", "left")
            .join(_first_impressions(impressions), "adserver_request_id", "left")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("bid_count"),
                                F.sum("bid_amount_usd").cast("decimal(30,10)").alias("bid_amount_usd")))


def _beacons(beacons: DataFrame) -> DataFrame:
    """One row per beacon id with a time, with its hour and day."""
    return (beacons.where(F.col("event_timestamp").isNotNull()).dropDuplicates(["beacon_id"])
            .withColumn("event_hour", hour_start(F.col("event_timestamp")))
            .withColumn("event_day", F.to_date("event_timestamp")))


BEACON_TYPES = ["rendered", "viewable", "click", "video_start", "video_complete", "qr_scan"]


def winning_bids(wins: DataFrame, bids: DataFrame) -> DataFrame:
    """One row per won request: DSP, seat and user, with the deal and amount of the seat's highest bid on the imp."""
    on = ["adserver_request_id", "imp_id", "dsp_id", "seat_id"]
    best = bids.groupBy(*on).agg(F.max(F.struct("bid_amount_usd", "deal_id")).alias("_b"))
    return wins.dropDuplicates(["adserver_request_id"]).join(best, on, "left").select(
        "adserver_request_id", "dsp_id", "seat_id", "user_id", with_no_deal(F.col("_b.deal_id")).alias("deal_id"),
        F.col("_b.bid_amount_usd").alias("bid_amount_usd"))


def beacon_metric_fact_build(joined: DataFrame) -> DataFrame:
    """Hourly delivery fact from the joined beacons (``beacon_adserver_joined``).

    Per source, deal, dimensions, DSP and seat: beacons of each type, distinct
    requests, and the winning bids of the rendered impressions as revenue.
    Types outside ``BEACON_TYPES`` are counted together.
    """
    keys = ["event_hour", "event_day", "source_id", "deal_id", *DIMENSIONS, "dsp_id", "seat_id"]
    kind = F.col("beacon_type")
    types = {f"{t}_count": count_where(kind == F.lit(t)) for t in BEACON_TYPES}
    types["other_count"] = count_where(~F.coalesce(kind.isin(BEACON_TYPES), F.lit(False)))
    per_request = joined.withColumnRenamed("endpoint_source_id", "source_id").groupBy(*keys, "adserver_request_id").agg(
        *[n.alias(c) for c, n in types.items()],
        F.sum(F.when(kind == F.lit("rendered"), F.col("bid_amount_usd"))).alias("revenue"))
    return per_request.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in types], F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,10)").alias("exchange_gross_revenue_usd"))


def beacon_adserver_joined(beacons: DataFrame, impressions: DataFrame, imps: DataFrame, segments: DataFrame,
                           wins: DataFrame, bids: DataFrame) -> DataFrame:
    """One wide row per beacon with its request's impression, bid request, winning bid and audience data.

    Each side is first reduced to one row per request id (the earliest
    impression row's dimensions, the bid request's source, imp and deal counts,
    the winning bid, the number of distinct segments) and then joined on the
    request id, so a request with many rows never multiplies beacons.
    """
    per_request_imps = imp_deals(imps).groupBy("adserver_request_id").agg(
        F.min("endpoint_source_id").alias("endpoint_source_id"),
        F.count_distinct("imp_id").alias("imp_count"),
        F.count_distinct(F.when(F.col("deal_id") != F.lit(NO_DEAL_ID), F.col("deal_id"))).alias("deal_count"))
    seg = segments.groupBy("adserver_request_id").agg(F.count_distinct("segment_id").alias("segment_count"))
    joined = _beacons(beacons)
    for side in (_first_impressions(impressions), per_request_imps, winning_bids(wins, bids), seg):
        joined = joined.join(side, "adserver_request_id", "left")
    counts = ["imp_count", "deal_count", "segment_count"]
    return joined.select(
        "beacon_id", "event_timestamp", "event_hour", "event_day", "adserver_request_id", "beacon_type",
        "source_bucket", "publisher_id", *DIMENSIONS, "endpoint_source_id", "dsp_id", "seat_id", "user_id", "deal_id",
        "bid_amount_usd", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def ortb_health_beacon_metrics(beacons: DataFrame, segments: DataFrame, wins: DataFrame) -> DataFrame:
    """Hourly beacon health: beacons, copies, replays, payload mismatches, lost auctions, audience coverage.

    ``payload_mismatch_count`` counts beacons whose payload type differs from
    the logged type or is missing; ``without_win_count`` those whose request
    has no won auction; ``with_segments_count`` those whose request has
    audience segments.
    """
    copies = (beacons.where(F.col("event_timestamp").isNotNull()).groupBy("beacon_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*beacons.columns)).alias("_b"))
        .select("_copies", "_b.*").withColumn("event_hour", hour_start(F.col("event_timestamp")))
        .withColumn("event_day", F.to_date("event_timestamp")))

    def known(df: DataFrame, flag: str) -> DataFrame:
        return df.select("adserver_request_id").distinct().withColumn(flag, F.lit(True))
    b = copies.join(known(segments, "_seg"), "adserver_request_id", "left").join(
        known(wins, "_won"), "adserver_request_id", "left")
    t = F.get_json_object("payload", "$.t")
    return b.groupBy("event_hour", "event_day").agg(
        F.count(F.lit(1)).alias("beacon_count"),
        F.sum(F.col("_copies") - 1).alias("repeated_delivery_count"),
        count_where(F.col("source_bucket").isNotNull()).alias("replayed_count"),
        count_where(~F.coalesce(t == F.col("beacon_type"), F.lit(False))).alias("payload_mismatch_count"),
        count_where(F.col("_won").isNull()).alias("without_win_count"),
        count_where(F.col("_seg").isNotNull()).alias("with_segments_count"))


def daily_qrcode_metrics(beacons: DataFrame, beacon_facts: DataFrame) -> DataFrame:
    """Daily QR scans aligned with served impressions: scans per thousand impressions."""
    scans = (_beacons(beacons).where(F.col("beacon_type") == F.lit("qr_scan"))
             .groupBy("event_day").agg(F.count(F.lit(1)).alias("qr_scan_count"),
                                       F.count_distinct("adserver_request_id").alias("scanned_request_count")))
    served = beacon_facts.select("event_day", "server_impression_count")
    out = align([scans, served], ["event_day"], {"qr_scan_count": "bigint", "scanned_request_count": "bigint",
                                                 "server_impression_count": "bigint"})
    return out.withColumn("scans_per_mille", F.when(
        F.col("server_impression_count") > 0,
        (F.col("qr_scan_count") * 1000 / F.col("server_impression_count")).cast("decimal(18,6)")))


def dsp_discrepancy_adjustment(dsp_dim: DataFrame, beacon_facts: DataFrame) -> DataFrame:
    """Daily factor per DSP: rendered impressions over server-counted impressions.

    Multiply exchange-counted impressions by the factor to match what the
    DSP's renders report.  DSPs missing from the dimension are kept with a
    NULL name.
    """
    per = beacon_facts.groupBy("event_day", "dsp_id").agg(
        F.sum("impression_rendered_count").alias("impression_rendered_count"),
        F.sum("server_impression_count").alias("server_impression_count"))
    out = per.join(dsp_dim.select("dsp_id", "dsp_name", "is_active"), "dsp_id", "left")
    return out.select(
        "event_day", "dsp_id", "dsp_name", "is_active", "impression_rendered_count", "server_impression_count",
        F.when(F.col("server_impression_count") > 0,
               (F.col("impression_rendered_count") / F.col("server_impression_count")).cast("decimal(12,6)"))
        .alias("adjustment_factor"))


def uid_sample(df: DataFrame, id_col: str, percent: int) -> DataFrame:
    """Deterministic hash sample: rows whose id hashes into the first ``percent`` of 100 buckets."""
    return df.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < F.lit(int(percent)))


def sampled_user_beacons(beacons: DataFrame, wins: DataFrame, percent: int) -> DataFrame:
    """Beacons per day, DSP, beacon type and user over a hash sample of user ids.

    A beacon's user and DSP are those of its request's won auction.  All
    beacons of a sampled user are kept; users who gave no consent have no id
    and are in no sample.
    """
    users = uid_sample(wins.where(F.col("user_id").isNotNull()), "user_id", percent) \
        .dropDuplicates(["adserver_request_id"]).select("adserver_request_id", "dsp_id", "user_id")
    return _beacons(beacons).join(users, "adserver_request_id").groupBy("event_day", "dsp_id", "beacon_type", "user_id").agg(
        F.count(F.lit(1)).alias("n"))


def uid_sampled_metrics(beacons: DataFrame, wins: DataFrame, percent: int) -> DataFrame:
    """Daily beacons and users per DSP and beacon type over a hash sample of user ids, scaled to the whole."""
    return sampled_user_beacons(beacons, wins, percent).groupBy("event_day", "dsp_id", "beacon_type").agg(
        F.sum("n").alias("sampled_beacons"), F.count(F.lit(1)).alias("sampled_users"),
        F.round(F.sum("n") * F.lit(100) / F.lit(int(percent))).cast("bigint").alias("estimated_beacons"))


def dsp_targeting_performance(sampled: DataFrame) -> DataFrame:
    """Daily engagement rates per DSP from the user-sampled metrics (``uid_sampled_metrics``).

    Click-through (clicks per render), viewability (viewables per render)
    and video completion (completes per start).
    """
    known = F.when(F.col("beacon_type").isin(BEACON_TYPES), F.col("beacon_type")).otherwise(F.lit("other"))
    types = [*BEACON_TYPES, "other"]
    m = sampled.withColumn("beacon_type", known).groupBy("event_day", "dsp_id") \
        .pivot("beacon_type", types).agg(F.sum("sampled_beacons")).fillna(0, subset=types)

    def ratio(a: str, b: str):
        return F.when(F.col(b) > 0, (F.col(a) / F.col(b)).cast("decimal(12,6)"))
    return m.select("event_day", "dsp_id", *[F.col(t).cast("bigint").alias(f"sampled_{t}") for t in types],
                    ratio("click", "rendered").alias("click_through_rate"),
                    ratio("viewable", "rendered").alias("viewability_rate"),
                    ratio("video_complete", "video_start").alias("video_completion_rate"))


def multi_level_impression_request_supply(funnel: DataFrame, domains: DataFrame) -> DataFrame:
    """Daily supply at three levels: placement domain, its publisher, and all together.

    ``funnel`` holds the supply facts aligned per day and placement domain
    (``supply_funnel_by_placement``).  The upper levels sum the domains below
    them, so a request logged under two domains counts in both.  Domains
    missing from the domain table belong to the NULL publisher.
    """
    measures = [c for c in funnel.columns if c not in ("event_day", "placement_domain_key", "responding_seat_count")]
    types = dict(funnel.dtypes)
    owned = funnel.join(domains.select("placement_domain_key", "publisher_id"), "placement_domain_key", "left")
    level = (F.when(F.grouping("placement_domain_key") == 0, F.lit("placement_domain"))
             .when(F.grouping("publisher_id") == 0, F.lit("publisher")).otherwise(F.lit("all")))
    sets = [["event_day", "publisher_id", "placement_domain_key"], ["event_day", "publisher_id"], ["event_day"]]
    return owned.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in sets[0]]).agg(
        level.alias("supply_level"), *[F.sum(m).cast(types[m]).alias(m) for m in measures]).select(
        "event_day", "supply_level", "publisher_id", "placement_domain_key", *measures)


def trader_seat_retention_status(beacon_facts: DataFrame) -> DataFrame:
    """Retention status of each seat per day.

    A seat earns on a day when its revenue (all DSPs) is above 0.  Status:
    ``new`` on its first earning day, ``retained`` when it earned on the
    day and the day before, ``reactivated`` when it earned after a gap, and
    ``churned`` on the day after its last earning day of a streak, unless
    that day is later than any loaded one and so not known yet.  Rows are
    derived from earning days and their next days only, so no seat-by-day
    grid is built.
    """
    earning = (beacon_facts.groupBy("seat_id", "event_day")
               .agg(F.sum("exchange_gross_revenue_usd").alias("revenue")).where(F.col("revenue") > 0))
    last_loaded = beacon_facts.agg(F.max("event_day")).first()[0]
    first = earning.groupBy("seat_id").agg(F.min("event_day").alias("first_earning_day"))
    marks = earning.select("seat_id", F.explode(F.array(
        F.struct(F.col("event_day").alias("d"), F.lit(True).alias("today"), F.lit(False).alias("yesterday")),
        F.struct(F.date_add("event_day", 1).alias("d"), F.lit(False).alias("today"),
                 F.lit(True).alias("yesterday")))).alias("m"))
    per_day = marks.groupBy("seat_id", F.col("m.d").alias("event_day")).agg(
        F.max("m.today").alias("earned"), F.max("m.yesterday").alias("earned_previous_day"))
    out = per_day.where(F.col("event_day") <= F.lit(last_loaded)).join(first, "seat_id")
    status = (F.when(F.col("earned") & (F.col("event_day") == F.col("first_earning_day")), F.lit("new"))
              .when(F.col("earned") & F.col("earned_previous_day"), F.lit("retained"))
              .when(F.col("earned"), F.lit("reactivated"))
              .otherwise(F.lit("churned")))
    return out.select("seat_id", "event_day", "earned", "earned_previous_day", "first_earning_day",
                      status.alias("retention_status"))


# -- packaged runs -----------------------------------------------------------

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def run_throttled_bid_request_fact(spark, root, settings: JobSettings = DEFAULTS):
    return throttled_bid_request_fact(*_t(spark, root, "impression_requests"))


def run_bid_error_fact(spark, root, settings: JobSettings = DEFAULTS):
    return bid_error_fact(*_t(spark, root, "bid_errors"))


def run_bid_fact_build(spark, root, settings: JobSettings = DEFAULTS):
    return bid_fact_build(*_t(spark, root, "seat_bids", "bid_request_imps", "impression_requests"))


def run_beacon_metric_fact_build(spark, root, settings: JobSettings = DEFAULTS):
    return beacon_metric_fact_build(run_beacon_adserver_joined(spark, root, settings))


def run_beacon_adserver_joined(spark, root, settings: JobSettings = DEFAULTS):
    return beacon_adserver_joined(*_t(spark, root, "beacon_ingest", "impression_requests", "bid_request_imps",
                                      "audience_segments", "auction_wins", "seat_bids"))


def run_ortb_health_beacon_metrics(spark, root, settings: JobSettings = DEFAULTS):
    return ortb_health_beacon_metrics(*_t(spark, root, "beacon_ingest", "audience_segments", "auction_wins"))


def run_daily_qrcode_metrics(spark, root, settings: JobSettings = DEFAULTS):
    return daily_qrcode_metrics(*_t(spark, root, "beacon_ingest", "beacon_facts"))


def run_dsp_discrepancy_adjustment(spark, root, settings: JobSettings = DEFAULTS):
    return dsp_discrepancy_adjustment(*_t(spark, root, "dsp_dim", "beacon_facts"))


def run_uid_sampled_metrics(spark, root, settings: JobSettings = DEFAULTS):
    return uid_sampled_metrics(*_t(spark, root, "beacon_ingest", "auction_wins"), settings.uid_sample_percent)


def run_dsp_targeting_performance(spark, root, settings: JobSettings = DEFAULTS):
    return dsp_targeting_performance(run_uid_sampled_metrics(spark, root, settings))


def run_multi_level_impression_request_supply(spark, root, settings: JobSettings = DEFAULTS):
    return multi_level_impression_request_supply(run_supply_funnel_by_placement(spark, root, settings),
                                                 *_t(spark, root, "placement_domains"))


def run_trader_seat_retention_status(spark, root, settings: JobSettings = DEFAULTS):
    return trader_seat_retention_status(*_t(spark, root, "beacon_facts"))


DERIVED_QUERIES = ["throttled_bid_request_fact", "bid_error_fact", "bid_fact_build", "beacon_metric_fact_build",
                   "beacon_adserver_joined", "ortb_health_beacon_metrics", "daily_qrcode_metrics",
                   "dsp_discrepancy_adjustment", "uid_sampled_metrics", "dsp_targeting_performance",
                   "multi_level_impression_request_supply", "trader_seat_retention_status"]

REFERENCE_QUERIES = ["bid_error_fact", "bid_fact_build", "beacon_metric_fact_build", "ortb_health_beacon_metrics",
                     "daily_qrcode_metrics", "dsp_discrepancy_adjustment"]


def reference_sql_for() -> dict[str, str]:
    return {name: reference_sql(__file__, name) for name in REFERENCE_QUERIES}
