"""Streaming de-duplication of experiment assignments within a delay.

The copies of a (request, label, group, payload time) that follow one another
within the delay form one session.  Its state is the least ingest hour, so a
hot key takes no more room than any other.  A key is emitted once, when the
watermark has passed the end of its session and no further copy can arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.functions.json import payload_experiments, payload_request_id, payload_timestamp, payload_fields

KEYS = ["adserver_request_id", "experiment_label", "experiment_group", "experiment_assignment_timestamp"]


def assignment_events(raw: DataFrame) -> DataFrame:
    """Experiment candidates of a landing stream (all hours), with the ingest hour."""
    v = raw.where(F.col("event_type") == F.lit("experimental-group")) \
        .withColumn("_v", payload_fields(F.col("src")))
    rows = v.select("event_hour", "event_timestamp",
                    payload_timestamp(F.col("_v")).alias("experiment_assignment_timestamp"),
                    payload_request_id(F.col("_v")).alias("adserver_request_id"),
                    F.explode(payload_experiments(F.col("_v"))).alias("_e"))
    return rows.select("event_hour", "event_timestamp", "adserver_request_id",
                       F.col("_e.label").alias("experiment_label"), F.col("_e.group").alias("experiment_group"),
                       "experiment_assignment_timestamp")


def dedup_assignments(events: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Each assignment key once, with the least ingest hour of its copies; a streaming DataFrame.

    Events without a time count at their ingest hour.
    """
    delay = f"{int(delay_hours)} hours"
    timed = events.withColumn("_t", F.coalesce("event_timestamp", "event_hour").cast("timestamp")).withWatermark("_t", delay)
    return (timed.groupBy(F.session_window("_t", delay), *KEYS)
            .agg(F.min("event_hour").alias("first_event_hour")).select(*KEYS, "first_event_hour"))
