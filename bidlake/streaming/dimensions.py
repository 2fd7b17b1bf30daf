"""Bid-request imps joined to the dimensions of their impression requests, as both arrive.

An imp waits for impression requests of its own hour or the hour before.  Watermarks on both
streams bound how long either side is kept, and an imp without a match is emitted once none can come any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.filters import fill_unknown
from bidlake.sources.schemas import DIMENSIONS

LOOKBACK = "INTERVAL 1 HOUR"


def imp_dimensions(imps: DataFrame, impressions: DataFrame, delay_hours: int = 0) -> DataFrame:
    """Each imp with each set of dimensions that its request was logged with, once; a streaming DataFrame.

    Dimensions that are missing or were never logged take their sentinels.  Rows that come later than
    ``delay_hours`` after the newest hour of their stream may be left out.
    """
    delay = f"{int(delay_hours)} hours"
    asked = imps.select("adserver_request_id", "imp_id", "endpoint_source_id",
                        F.col("bid_request_hour").cast("timestamp").alias("_asked")).withWatermark("_asked", delay)
    logged = impressions.select(F.col("adserver_request_id").alias("_id"), *DIMENSIONS,
                                F.col("impression_request_hour").cast("timestamp").alias("_logged")).withWatermark("_logged", delay)
    match = ((F.col("adserver_request_id") == F.col("_id")) & (F.col("_logged") <= F.col("_asked"))
             & (F.col("_logged") >= F.col("_asked") - F.expr(LOOKBACK)))
    rows = fill_unknown(asked.join(logged, match, "left_outer").drop("_id", "_logged"))
    # The hour is part of the key, so that keys are forgotten once it has passed.
    return rows.dropDuplicates().select(F.col("_asked").cast("timestamp_ntz").alias("bid_request_hour"), "adserver_request_id",
                                        "imp_id", "endpoint_source_id", *DIMENSIONS)
