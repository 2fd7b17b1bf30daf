"""Keep the daily deal aggregate current from a stream of bid-request imps.

Each micro-batch is first stored under its batch id (overwriting any earlier
attempt of the same id) by day, then every day its imps touch is rebuilt from all
stored imps of that day and the fact tables, and the day partitions are
swapped in.  A rebuild is a function of stored data only, so a retried or
replayed micro-batch, or a restart from the checkpoint, never double counts;
an additive merge inside ``foreachBatch`` would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.expressions import as_datetime, date_lit
from bidlake.operators.maintenance import conform
from bidlake.plans.deal_performance import deal_performance_window
from bidlake.sources.schemas import DEAL_REQUIRED, SCHEMAS
from bidlake.sources.sinks import PartitionedTable
from bidlake.sources.tables import DealSources


def rebuild_days(target: PartitionedTable, src: DealSources, days: list, rate: int) -> None:
    """Replace each of ``days`` by its deal performance over hours 00:00-23:00.

    Rows are tagged with 23:00 of their day, as an hourly rebuild of a
    finished day is.
    """
    parts = []
    for day in sorted(days):
        start = as_datetime(day)
        end = start + dt.timedelta(hours=23)
        rows = deal_performance_window(src, start, end, rate, end.strftime("%Y-%m-%dT%H:00:00"))
        parts.append(rows.where(F.col("event_day") == date_lit(day)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = conform(rows, SCHEMAS["deal_performance"], DEAL_REQUIRED, "deal_performance")
    with target.writer_lock():
        target.replace_partitions(rows, sorted(days))


def repair_batch(spark: SparkSession, target: PartitionedTable, staged_root: str, facts: DealSources,
                 rate: int):
    """The ``foreachBatch`` function: store the batch, then rebuild its days."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("bid_request_day").parquet(f"{staged_root}/batch_id={batch_id}")
        stored = spark.read.schema(SCHEMAS["bid_request_imps"]).parquet(staged_root)
        days = [r[0] for r in spark.read.schema(SCHEMAS["bid_request_imps"])
                .parquet(f"{staged_root}/batch_id={batch_id}")
                .select("bid_request_day").distinct().collect() if r[0] is not None]
        if days:
            src = DealSources(stored.where(F.col("bid_request_day").isin(days)), facts.impressions, facts.bids, facts.beacons)
            rebuild_days(target, src, days, rate)
    return handle


def maintain_daily_stream(spark: SparkSession, imps_stream: DataFrame, target: PartitionedTable,
                          facts: DealSources, staged_root: str, checkpoint_path: str, rate: int) -> None:
    """Run the stream over everything available now, then stop."""
    query = (imps_stream.writeStream.foreachBatch(repair_batch(spark, target, staged_root, facts, rate))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
