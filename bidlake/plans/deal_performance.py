"""Deal performance: request, bid and delivery measures per day and grain.

The aggregate's grain is day, supply source, deal and the four impression
dimensions.  Its nine measures come from three sides:

* requests -- bid-request imps joined to their impression dimensions,
  flattened to one row per deal, counted once per request and scaled by the
  inverse sample rate;
* bids -- sums over the hourly bid fact;
* delivery -- sums over the hourly delivery fact.

The sides are aggregated before they meet and are aligned with one union and
one grouping (a single shuffle with map-side partial sums) instead of chained
full outer joins.

Time filters are on the hour columns only: nothing ties a row's day column
to its hour, so a day bound could drop rows.  Store the raw tables
partitioned (or at least sorted) by their hour column so the hour predicate
prunes partitions and row groups.

Plan shape of the request side: the imps and the impressions are each
filtered to their hours (pushed to the scan) and hash-partitioned on the
request id for the join; the per-request de-duplication groups by keys that
include the request id, so it reuses that partitioning without another
shuffle; the final count per grain is partially aggregated before its
shuffle, which absorbs the hot open-auction deal and the largest source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import as_date, as_datetime, date_lit, day_tag
from bidlake.operators.filters import UNKNOWN_DIMENSIONS, fill_unknown, hour_range
from bidlake.operators.joins import align, flatten_deal_ids, with_no_deal
from bidlake.operators.aggregates import collapse_flags, scaled_counts
from bidlake.operators.maintenance import conform
from bidlake.refsql import reference_sql
from bidlake.session import new_work_dir
from bidlake.sources.batches import AdditiveTable
from bidlake.sources.schemas import (
    BID_AMOUNT, DEAL_GRAIN, DEAL_REQUIRED, DIMENSIONS, REVENUE, SCHEMAS,
)
from bidlake.sources.sinks import PartitionedTable, remove_own_path
from bidlake.sources.tables import DealSources, read_table

FLAGS = {"has_native_bid_request": "native_bid_request_count",
         "has_video_bid_request": "video_bid_request_count",
         "has_banner_bid_request": "banner_bid_request_count"}

MEASURE_TYPES = {
    "bid_request_count": "bigint", "native_bid_request_count": "bigint",
    "video_bid_request_count": "bigint", "banner_bid_request_count": "bigint",
    "bid_count": "bigint", "bid_amount_usd": BID_AMOUNT.simpleString(),
    "impression_rendered_count": "bigint", "server_impression_count": "bigint",
    "exchange_gross_revenue_usd": REVENUE.simpleString(),
}
OUTPUT_COLUMNS = ["etl_batch_tag", *DEAL_GRAIN, *MEASURE_TYPES]


def deal_request_counts(imps: DataFrame, impressions: DataFrame, start, end,
                        lookback_hours: int = 0, rate: int = 1, each_hour: bool = False, summed: bool = True) -> DataFrame:
    """Sampled bid-request counts per hour, source, deal and dimensions.

    Imps of hours [start, end] pair with every impression row of their
    request whose hour lies in [start - lookback_hours, end]; unpaired imps
    keep one row with unknown dimensions.  Each pair yields one row per deal
    (``[no_deal_id]`` when there is none).  Rows equal in hour, request,
    source, deal and dimensions count once, a flag being set when any of them
    has it.  Counts are multiplied by ``rate``.

    With ``each_hour`` every hour of the range is counted as a one-hour
    range of its own: imps pair only with impressions of their own hour (the
    join key is the request id and the hour), in one pass over the range.

    Without ``summed`` each request keeps a row of its own, for a caller that adds them up with other measures.
    """
    start, end = as_datetime(start), as_datetime(end)
    requests = imps.where(hour_range("bid_request_hour", start, end)).select(
        "bid_request_hour", "bid_request_day", "adserver_request_id", "endpoint_source_id",
        "imp_pmp_json", *FLAGS)
    lookup = impressions.where(hour_range(
        "impression_request_hour", start - dt.timedelta(hours=lookback_hours), end))
    if each_hour:
        lookup = lookup.select("adserver_request_id", F.col("impression_request_hour").alias("bid_request_hour"),
                               *DIMENSIONS)
        pairs = requests.join(lookup, ["adserver_request_id", "bid_request_hour"], "left")
    else:
        pairs = requests.join(lookup.select("adserver_request_id", *DIMENSIONS), "adserver_request_id", "left")
    return _count_pairs(pairs, rate, summed)


def _count_pairs(pairs: DataFrame, rate: int, summed: bool = True) -> DataFrame:
    """Request counts of imps that have been paired with their impression dimensions."""
    rows = pairs.select(
        F.col("bid_request_hour").alias("event_hour"),
        F.col("bid_request_day").alias("event_day"),
        "adserver_request_id",
        F.col("endpoint_source_id").alias("source_id"),
        flatten_deal_ids(F.col("imp_pmp_json")).alias("deal_id"),
        *DIMENSIONS, *FLAGS)
    rows = fill_unknown(rows.withColumn("deal_id", with_no_deal(F.col("deal_id"))), UNKNOWN_DIMENSIONS)
    grain = ["event_hour", "event_day", "source_id", "deal_id", *DIMENSIONS]
    per_request = collapse_flags(rows, [*grain[:2], "adserver_request_id", *grain[2:]], list(FLAGS))
    if summed:
        return scaled_counts(per_request, grain, FLAGS, rate, "bid_request_count")
    r = F.lit(int(rate)).cast("bigint")
    return per_request.select(*grain, r.alias("bid_request_count"), *[F.when(F.col(f) == 1, r).alias(n) for f, n in FLAGS.items()])


def _finish(aligned: DataFrame, tag: str) -> DataFrame:
    return aligned.select(F.lit(tag).alias("etl_batch_tag"), *DEAL_GRAIN, *MEASURE_TYPES)


def deal_performance_window(src: DealSources, start, end, rate: int, tag: str,
                            lookback_hours: int = 0) -> DataFrame:
    """Deal performance for the inclusive hour range [start, end], per day.

    Request measures come from ``deal_request_counts`` over the range; bid
    and delivery measures from fact rows whose hour is in the range.  Each
    row's day is the day of its inputs, so a range crossing midnight gives
    rows for both days.  Fact dimensions are used as they are (NULL groups
    with NULL).  Every row carries ``tag``; absent measures are 0.
    """
    requests = deal_request_counts(src.imps, src.impressions, start, end, lookback_hours, rate, summed=False)
    bids = src.bids.where(hour_range("event_hour", start, end)).select(
        *DEAL_GRAIN, "bid_count", "bid_amount_usd")
    beacons = src.beacons.where(hour_range("event_hour", start, end)).select(
        *DEAL_GRAIN, "impression_rendered_count", "server_impression_count", "exchange_gross_revenue_usd")
    return _finish(align([requests.drop("event_hour"), bids, beacons], DEAL_GRAIN, MEASURE_TYPES), tag)


def hourly_deltas(src: DealSources, first, last, rate: int) -> DataFrame:
    """Every hour of [first, last] as its own one-hour deal performance, in one pass.

    One row per hour, day and grain, with ``event_hour``; the slice of hour
    ``h`` equals ``deal_performance_window(src, h, h, rate, tag)`` without the
    tag.  A catch-up of many forward hours computes its inputs once this way
    instead of once per hour.
    """
    requests = deal_request_counts(src.imps, src.impressions, first, last, 0, rate, each_hour=True, summed=False)
    bids = src.bids.where(hour_range("event_hour", first, last)).select(
        "event_hour", *DEAL_GRAIN, "bid_count", "bid_amount_usd")
    beacons = src.beacons.where(hour_range("event_hour", first, last)).select(
        "event_hour", *DEAL_GRAIN, "impression_rendered_count", "server_impression_count",
        "exchange_gross_revenue_usd")
    return align([requests, bids, beacons], ["event_hour", *DEAL_GRAIN], MEASURE_TYPES)


def deal_performance_daily(src: DealSources, day, rate: int) -> DataFrame:
    """Daily deal performance of ``day``, tagged with the day (``yyyy-MM-dd``).

    Request measures look back one hour before midnight for impression
    dimensions; bid and delivery measures take the fact rows of the day.
    """
    d = as_date(day)
    midnight = as_datetime(d)
    requests = deal_request_counts(src.imps, src.impressions, midnight,
                                   midnight + dt.timedelta(hours=23), 1, rate, summed=False)
    bids = src.bids.where(F.col("event_day") == date_lit(d)).select(*DEAL_GRAIN, "bid_count", "bid_amount_usd")
    beacons = src.beacons.where(F.col("event_day") == date_lit(d)).select(
        *DEAL_GRAIN, "impression_rendered_count", "server_impression_count", "exchange_gross_revenue_usd")
    return _finish(align([requests.drop("event_hour"), bids, beacons], DEAL_GRAIN, MEASURE_TYPES), day_tag(d))


def rates_by_hour(hours: DataFrame, rates: DataFrame) -> DataFrame:
    """The inverse sample rate in force at each hour (event_hour, rate).

    ``rates`` holds one row per change (effective_from, inverse_sample_rate).  Hours
    before the first change take the first rate.  The window runs over one row per
    hour and change, so it stays small however large the logs are.
    """
    changes = rates.select(F.col("effective_from").alias("event_hour"), F.col("inverse_sample_rate").alias("rate"))
    marks = hours.select("event_hour").distinct().unionByName(changes, allowMissingColumns=True) \
        .groupBy("event_hour").agg(F.max("rate").alias("rate"))
    past = Window.orderBy("event_hour")
    always = past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return marks.select("event_hour", F.coalesce(
        F.last("rate", ignorenulls=True).over(past), F.first("rate", ignorenulls=True).over(always)).alias("rate"))


def deal_performance_all_days(src: DealSources, rates: DataFrame) -> DataFrame:
    """``deal_performance_daily`` of every day in one pass, each hour scaled by its own rate.

    An impression row serves the requests of its day, and one of the last hour
    before midnight also those of the next day.
    """
    hour = F.col("impression_request_hour")
    lookup = src.impressions.select("adserver_request_id", *DIMENSIONS, F.explode(F.array_distinct(F.array(
        F.to_date(hour), F.to_date(hour + F.expr("INTERVAL 1 HOUR"))))).alias("_day"))
    imps = src.imps.where(F.col("bid_request_hour").isNotNull()).withColumn("_day", F.to_date("bid_request_hour"))
    counts = _count_pairs(imps.join(lookup, ["adserver_request_id", "_day"], "left"), 1)
    hours = src.imps.select(F.col("bid_request_hour").alias("event_hour")).where("event_hour is not null")
    scaled = counts.join(rates_by_hour(hours, rates), "event_hour").select(
        F.to_date("event_hour").alias("event_day"), *DEAL_GRAIN[1:],
        *[(F.col(c) * F.col("rate")).alias(c) for c in ["bid_request_count", *FLAGS.values()]])
    bids = src.bids.where("event_day is not null").select(*DEAL_GRAIN, "bid_count", "bid_amount_usd")
    beacons = src.beacons.where("event_day is not null").select(
        *DEAL_GRAIN, "impression_rendered_count", "server_impression_count", "exchange_gross_revenue_usd")
    return align([scaled, bids, beacons], DEAL_GRAIN, MEASURE_TYPES).select(
        F.col("event_day").cast("string").alias("etl_batch_tag"), *DEAL_GRAIN, *MEASURE_TYPES)


def deal_table(spark: SparkSession, path: str) -> AdditiveTable:
    """The deal aggregate stored at ``path``, partitioned by day; hourly loads add batches to it."""
    return AdditiveTable(spark, path, "event_day", SCHEMAS["deal_performance"], DEAL_GRAIN, list(MEASURE_TYPES))


def replace_batch(target: PartitionedTable, rows: DataFrame, tag: str) -> int | None:
    """Delete the rows tagged ``tag`` and insert ``rows``, one swap per touched day.

    The touched days are those of ``rows`` and those holding rows of the tag;
    each is rewritten as its old rows without the tag plus the new rows.  A
    target that does not exist yet is simply written.
    """
    if not target.exists():
        target.append(rows)
        return None
    folder, new = target.stage(rows)
    try:
        existing = target.read()
        is_tagged = F.coalesce(F.col("etl_batch_tag") == F.lit(tag), F.lit(False))
        days = {r[0] for r in new.select("event_day").distinct().collect()}
        days |= {r[0] for r in existing.where(is_tagged).select("event_day").distinct().collect()}
        touched = sorted(days)
        keep = existing.where(F.col("event_day").isin(touched) & ~is_tagged)
        return target.replace_partitions(keep.unionByName(new), touched)
    finally:
        remove_own_path(target.spark, folder)


def load_daily(target: PartitionedTable, src: DealSources, day, rate: int) -> DataFrame:
    """Build ``day`` and replace its batch in the target; returns the day's new rows."""
    d = as_date(day)
    rows = conform(deal_performance_daily(src, d, rate), SCHEMAS["deal_performance"],
                   DEAL_REQUIRED, "deal_performance")
    with target.writer_lock():
        replace_batch(target, rows, day_tag(d))
    return target.read().where(F.col("etl_batch_tag") == F.lit(day_tag(d)))


def restate_days(target: PartitionedTable, src: DealSources, rates: DataFrame) -> None:
    """Replace every day that the sources hold by its restated rows."""
    rows = conform(deal_performance_all_days(src, rates), SCHEMAS["deal_performance"], DEAL_REQUIRED, "deal_performance")
    found = src.imps.select(F.to_date("bid_request_hour").alias("event_day")).distinct() \
        .union(src.bids.select("event_day").distinct()).union(src.beacons.select("event_day").distinct())
    days = sorted(r[0] for r in found.distinct().collect() if r[0] is not None)
    with target.writer_lock():
        target.replace_partitions(rows, days)


# -- packaged runs over a folder of tables ----------------------------------

def run_deal_request_counts(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    src = DealSources.read(spark, root)
    week = as_datetime(settings.week_start)
    last = week + dt.timedelta(days=settings.week_days, hours=-1)
    return deal_request_counts(src.imps, src.impressions, week, last, 0, settings.rate)


def run_deal_performance_daily(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Daily build of ``settings.day`` into a new aggregate table in the work folder."""
    target = deal_table(spark, new_work_dir(spark, "deal_performance_daily"))
    return load_daily(target, DealSources.read(spark, root), settings.day, settings.rate)


def run_deal_performance_hour_range(spark: SparkSession, root: str,
                                    settings: JobSettings = DEFAULTS) -> DataFrame:
    tag = as_datetime(settings.range_end).strftime("%Y-%m-%dT%H:00:00")
    return deal_performance_window(DealSources.read(spark, root), settings.range_start,
                                   settings.range_end, settings.rate, tag)


def run_deal_performance_rate_history(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """All days, restated with the sample rates of their hours, in a new aggregate table."""
    target = deal_table(spark, new_work_dir(spark, "deal_performance_rate_history"))
    restate_days(target, DealSources.read(spark, root), read_table(spark, root, "bid_request_sample_rates"))
    return target.read()


# -- reference SQL of the runs above -----------------------------------------

def request_counts_sql(start, end, lookback_hours: int, rate: int, same_hour: bool = False) -> str:
    """Request counts over [start, end]; ``same_hour`` pairs each imp only with
    impressions of its own hour (every hour a separate one-hour range)."""
    start, end = as_datetime(start), as_datetime(end)
    pair = "i.impression_request_hour = r.bid_request_hour" if same_hour else "TRUE"
    return reference_sql(__file__, "deal_request_counts", start=start, end=end, rate=rate,
                         lookback_start=start - dt.timedelta(hours=lookback_hours), pair_condition=pair)


def deal_performance_sql(start, end, lookback_hours: int, rate: int, tag: str, fact_filter: str) -> str:
    return reference_sql(__file__, "deal_performance", tag=tag, fact_filter=fact_filter,
                         request_counts=request_counts_sql(start, end, lookback_hours, rate))


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    week = as_datetime(settings.week_start)
    day0 = as_datetime(settings.day)
    s, e = as_datetime(settings.range_start), as_datetime(settings.range_end)
    return {
        "deal_request_counts": request_counts_sql(
            week, week + dt.timedelta(days=settings.week_days, hours=-1), 0, settings.rate),
        "deal_performance_daily": deal_performance_sql(
            day0, day0 + dt.timedelta(hours=23), 1, settings.rate, day_tag(day0),
            f"event_day = DATE '{day0.date()}'"),
        "deal_performance_hour_range": deal_performance_sql(
            s, e, 0, settings.rate, e.strftime("%Y-%m-%dT%H:00:00"),
            f"event_hour BETWEEN TIMESTAMP '{s}' AND TIMESTAMP '{e}'"),
    }
