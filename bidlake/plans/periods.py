"""Measures over any period, which daily numbers cannot give by adding up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.plans.facts import imp_deals
from bidlake.refsql import reference_sql
from bidlake.sources.tables import read_table


def deal_segments_by_period(imps: DataFrame, segments: DataFrame) -> DataFrame:
    """Exact number of different audience segments per deal, for every period between two days with bid requests.

    A segment counts once in a period, on the first day it appears there.  That is day d for all periods that begin
    after its previous day and end on d or later.  So its days are compared once, and periods only add up counts.
    Periods in which a deal has no segment have no row.
    """
    days = imps.select(F.col("bid_request_day").alias("day")).distinct()
    deals = imp_deals(imps).select("deal_id", F.col("bid_request_day").alias("day"), "adserver_request_id").distinct()
    found = deals.join(segments.select("adserver_request_id", "segment_id").distinct(), "adserver_request_id") \
        .select("deal_id", "segment_id", "day").distinct()
    earlier = F.lag("day").over(Window.partitionBy("deal_id", "segment_id").orderBy("day"))
    fresh = found.withColumn("previous", earlier).groupBy("deal_id", "previous", "day").agg(F.count("*").alias("n"))

    # From here on sizes depend on the number of deals and days alone.
    begins = days.withColumnRenamed("day", "first_day")
    starts = fresh.join(begins, (F.col("first_day") <= F.col("day")) & (F.coalesce(F.col("first_day") > F.col("previous"), F.lit(True)))) \
        .groupBy("deal_id", "first_day", "day").agg(F.sum("n").alias("n"))
    ends = starts.select("deal_id", "first_day").distinct().join(days, F.col("day") >= F.col("first_day")).withColumn("n", F.lit(0))
    so_far = Window.partitionBy("deal_id", "first_day").orderBy("day")
    return starts.unionByName(ends).groupBy("deal_id", "first_day", "day").agg(F.sum("n").alias("n")) \
        .select("deal_id", "first_day", F.col("day").alias("last_day"), F.sum("n").over(so_far).alias("segment_count")) \
        .where("segment_count > 0")


def publisher_survival(impressions: DataFrame, quiet_days: int) -> DataFrame:
    """Share of publishers that stay active for longer than so many days (a Kaplan-Meier curve).

    A publisher's duration runs from its first to its last active day.  It has lapsed if it was quiet for
    ``quiet_days`` up to the last day of the data; one still active counts as at risk up to its duration, but not as lapsed.
    """
    if quiet_days < 1:
        raise ValueError(f"a publisher is quiet for at least 1 day, not {quiet_days}")
    spans = impressions.groupBy("publisher_id").agg(
        F.min("impression_request_day").alias("first"), F.max("impression_request_day").alias("last"))
    ended = spans.agg(F.max("last").alias("data_end"))  # one row
    durations = (spans.where("publisher_id is not null").join(F.broadcast(ended)).groupBy(
        (F.date_diff("last", "first") + 1).alias("duration_days")).agg(
        F.count("*").alias("n"), F.count_if(F.date_diff("data_end", "last") >= quiet_days).alias("lapsed_count")))
    # One row per duration, so one task can hold them all.
    longer, shorter = Window.orderBy(F.desc("duration_days")), Window.orderBy("duration_days")
    at_risk = durations.withColumn("at_risk_count", F.sum("n").over(longer))
    return at_risk.select("duration_days", "at_risk_count", "lapsed_count",
                          F.product(1 - F.col("lapsed_count") / F.col("at_risk_count")).over(shorter).alias("survival_share"))


def run_deal_segments_by_period(spark: SparkSession, root: str) -> DataFrame:
    return deal_segments_by_period(read_table(spark, root, "bid_request_imps"), read_table(spark, root, "audience_segments"))


def run_publisher_survival(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return publisher_survival(read_table(spark, root, "impression_requests"), settings.quiet_days)


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    return {"deal_segments_by_period": reference_sql(__file__, "deal_segments_by_period"),
            "publisher_survival": reference_sql(__file__, "publisher_survival", quiet_days=settings.quiet_days)}
