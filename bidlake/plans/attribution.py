"""Attribution: which ad gets the credit for what a user did later.

Repeated deliveries of a beacon or a win count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators.asof import last_before
from bidlake.refsql import reference_sql
from bidlake.sources.tables import read_table

CLICK, RENDERED = "click", "rendered"


def click_attribution(beacons: DataFrame, wins: DataFrame) -> DataFrame:
    """Each click with the ad that the same user saw last before it.

    A beacon's user, DSP and seat are those of its request's win.  The credited ad may come from any
    request, however long ago; it is NULL for clicks without a known user or time.
    """
    won = wins.dropDuplicates(["adserver_request_id"]).select("adserver_request_id", "user_id", "dsp_id", "seat_id")
    seen = (beacons.where(F.col("beacon_type").isin(CLICK, RENDERED)).dropDuplicates(["beacon_id"])
            .select("beacon_id", "event_timestamp", "beacon_type", "adserver_request_id").join(won, "adserver_request_id", "left"))
    clicks = seen.where(F.col("beacon_type") == CLICK).select(
        F.col("beacon_id").alias("click_beacon_id"), F.col("event_timestamp").alias("click_timestamp"), "user_id")
    renders = seen.where(F.col("beacon_type") == RENDERED).select("beacon_id", "event_timestamp", "dsp_id", "seat_id", "user_id")
    credited = last_before(clicks, renders, "user_id", "click_timestamp", "event_timestamp", "beacon_id", "render")
    return credited.select(
        *clicks.columns, F.col("render.beacon_id").alias("render_beacon_id"), F.col("render.event_timestamp").alias("render_timestamp"),
        F.col("render.dsp_id").alias("render_dsp_id"), F.col("render.seat_id").alias("render_seat_id"))


def run_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    return click_attribution(read_table(spark, root, "beacon_ingest"), read_table(spark, root, "auction_wins"))


def reference_sql_for() -> dict[str, str]:
    return {"click_attribution": reference_sql(__file__, "click_attribution")}
