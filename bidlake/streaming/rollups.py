"""Watermarked hourly rollups over streams.

Windows are one hour long and aligned to the hour; a window is emitted once,
in append mode, when the watermark (latest event time seen minus the
lateness delay) passes its end.  State is checkpointed, so a restarted query
neither loses nor repeats a window.  ``withWatermark`` needs a zone-aware
timestamp, so the zone-less hour columns are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.sources.schemas import DIMENSIONS

PARTITIONS = "spark.sql.shuffle.partitions"


def _event_time(col: str):
    return F.col(col).cast("timestamp")


def hourly_bid_rollup(bids: DataFrame, delay_hours: int = 0) -> DataFrame:
    """Bid counts and amounts per hour window, source, deal and dimensions (NULL is a value)."""
    s = bids.withColumn("_t", _event_time("event_hour")).withWatermark("_t", f"{int(delay_hours)} hours")
    agg = s.groupBy(F.window("_t", "1 hour"), "source_id", "deal_id", *DIMENSIONS).agg(
        F.sum("bid_count").alias("bid_count"), F.sum("bid_amount_usd").alias("bid_amount_usd"))
    return agg.select(F.col("window.start").alias("window_start"), "source_id", "deal_id", *DIMENSIONS,
                      "bid_count", "bid_amount_usd")


def hour_volume(impressions: DataFrame, min_rows: int, delay_hours: int = 0) -> DataFrame:
    """Rows per impression-request hour and whether the hour reaches ``min_rows``."""
    s = impressions.withColumn("_t", _event_time("impression_request_hour")) \
        .withWatermark("_t", f"{int(delay_hours)} hours")
    agg = s.groupBy(F.window("_t", "1 hour")).agg(F.count(F.lit(1)).alias("row_count"))
    return agg.select(F.col("window.start").cast("timestamp_ntz").alias("impression_request_hour"),
                      "row_count", (F.col("row_count") >= F.lit(int(min_rows))).alias("ready"))


def run_to_parquet(result: DataFrame, output_path: str, checkpoint_path: str, mode: str = "append") -> None:
    """Process everything available now into a Parquet sink, then stop.

    The file sink commits each micro-batch in its metadata log, so readers
    of ``output_path`` see whole batches only, and a restart from
    ``checkpoint_path`` resumes after the last committed batch.

    A new checkpoint divides its state among the cores, even where batch jobs
    have more shuffle partitions: every partition writes state files of its
    own in each micro-batch, which soon takes longer than the rows.
    """
    spark = result.sparkSession
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(partitions), spark.sparkContext.defaultParallelism))
    try:  # a query keeps the settings that it was started with
        query = (result.writeStream.format("parquet").outputMode(mode)
                 .option("path", output_path).option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(PARTITIONS, partitions)
    query.awaitTermination()
