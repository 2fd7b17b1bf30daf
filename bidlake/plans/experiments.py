"""Experiment assignments from the ad-server landing table.

Experiment events carry a payload ``{"timestamp", "data": {"adserverRequestId",
"experiments": [{"label", "group"}]}}``.  Each ingest hour ``H`` becomes one
batch tagged ``T(H)``:

1. candidates: the hour's experiment events, one row per experiment, with
   the payload time (strictly parsed), its hour and day, the request id,
   label and group, de-duplicated;
2. a candidate is dropped when its request id and label (group ignored)
   equal those of a row kept under ``T(H - 1 hour)``; NULLs never match;
3. the kept rows replace the log's batch ``T(H)``;
4. per request, the sorted set of ``group:label`` strings of the rows
   assigned to hour ``H`` (tags up to ``T(H)``) replaces that hour's labels.

Because step 2 compares only with the previous hour's *kept* rows, a key
sent in consecutive hours is kept in the 1st, 3rd, 5th ... hour of each run
of consecutive hours.  ``backfill_assignments`` uses that closed form to
load a whole span of hours in one distributed pass (a window over the
distinct (request, label, hour) keys, never over raw rows), with the same
result as running ``append_assignment_hour`` hour after hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.expressions import (
    as_datetime, batch_tag, day_start, hour_start, hour_tag, ts_lit,
)
from bidlake.functions.json import (
    is_invalid_json, payload_experiments, payload_request_id, payload_timestamp, payload_fields,
)
from bidlake.operators.aggregates import sorted_set
from bidlake.refsql import reference_sql
from bidlake.session import new_work_dir
from bidlake.sources.schemas import ASSIGNMENT_LOG, GROUP_LABELS
from bidlake.sources.sinks import PartitionedTable, remove_own_path
from bidlake.operators.joins import drop_seen
from bidlake.sources.tables import read_events, read_table

EXPERIMENT_EVENT = "experimental-group"
LOG_COLUMNS = [f.name for f in ASSIGNMENT_LOG.fields]


# -- parsing -----------------------------------------------------------------

def parse_adserver_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payload fields for every landing row, and the quarantine.

    Returns ``(parsed, quarantine)``: parsed keeps every row with
    ``payload_timestamp``, ``adserver_request_id`` and ``experiments`` (NULL
    when the payload is not valid JSON); quarantine holds the rows whose
    payload is not valid JSON, unchanged.  The payload is parsed once.
    """
    v = payload_fields(F.col("src"))
    parsed = raw.withColumn("_v", v).select(
        "src", "event_type", "event_hour", "event_timestamp",
        payload_timestamp(F.col("_v")).alias("payload_timestamp"),
        payload_request_id(F.col("_v")).alias("adserver_request_id"),
        payload_experiments(F.col("_v")).alias("experiments"))
    quarantine = raw.where(is_invalid_json(F.col("src")))
    return parsed, quarantine


def _candidate_rows(events: DataFrame, tag: Column) -> DataFrame:
    v = events.withColumn("_v", payload_fields(F.col("src")))
    rows = v.select(
        tag.alias("etl_batch_tag"),
        payload_timestamp(F.col("_v")).alias("experiment_assignment_timestamp"),
        payload_request_id(F.col("_v")).alias("adserver_request_id"),
        F.explode(payload_experiments(F.col("_v"))).alias("_e"))
    return rows.select(
        "experiment_assignment_timestamp",
        hour_start(F.col("experiment_assignment_timestamp")).alias("experiment_assignment_hour"),
        day_start(F.col("experiment_assignment_timestamp")).alias("experiment_assignment_day"),
        "etl_batch_tag", "adserver_request_id",
        F.col("_e.label").alias("experiment_label"),
        F.col("_e.group").alias("experiment_group")).distinct()


def assignment_candidates(raw: DataFrame, hour) -> DataFrame:
    """De-duplicated assignment rows of ingest hour ``hour``, tagged ``T(hour)``."""
    return _candidate_rows(read_events(raw, EXPERIMENT_EVENT, hour), F.lit(hour_tag(hour)))


# -- hourly job --------------------------------------------------------------

def assignment_log(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "etl_batch_tag", ASSIGNMENT_LOG)


def label_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "experiment_assignment_hour", GROUP_LABELS)


def append_assignment_hour(log: PartitionedTable, raw: DataFrame, hour) -> None:
    """Load ingest hour ``hour``: replace batch ``T(hour)`` with its kept rows."""
    h = as_datetime(hour)
    tag, previous = hour_tag(h), hour_tag(h - dt.timedelta(hours=1))
    seen = log.read().where(F.col("etl_batch_tag") == F.lit(previous)).select(
        "adserver_request_id", "experiment_label")
    kept = drop_seen(assignment_candidates(raw, h), seen, ["adserver_request_id", "experiment_label"])
    with log.writer_lock():
        if log.partition_exists(tag):
            log.replace_partitions(kept, [tag])
        else:
            log.overwrite_partitions(kept)


def rerun_assignment_hour(log: PartitionedTable, raw: DataFrame, hour) -> None:
    """Load a past ingest hour again, then the next one, whose repeats depend on it.

    Later batches stay as they are.  A second rerun changes nothing.
    """
    h = as_datetime(hour)
    append_assignment_hour(log, raw, h)
    append_assignment_hour(log, raw, h + dt.timedelta(hours=1))


def group_labels(log_rows: DataFrame, hour) -> DataFrame:
    """Label sets of assignment hour ``hour`` from rows tagged up to ``T(hour)``."""
    rows = log_rows.where((F.col("experiment_assignment_hour") == ts_lit(hour))
                          & (F.col("etl_batch_tag") <= F.lit(hour_tag(hour))))
    return rows.groupBy("adserver_request_id").agg(
        sorted_set(F.concat(F.col("experiment_group"), F.lit(":"), F.col("experiment_label")))
        .alias("experiment_group_labels")).select(
        ts_lit(hour).alias("experiment_assignment_hour"), "adserver_request_id", "experiment_group_labels")


def write_group_labels(labels: PartitionedTable, log: PartitionedTable, hour) -> None:
    """Replace the label rows of assignment hour ``hour``."""
    h = as_datetime(hour)
    with labels.writer_lock():
        labels.replace_partitions(group_labels(log.read(), h), [h])


# -- span of hours in one pass -----------------------------------------------

def kept_assignments(candidates: DataFrame, previous_kept: DataFrame | None = None) -> DataFrame:
    """Rows kept when the candidate batches are loaded hour after hour.

    ``candidates`` holds the de-duplicated rows of several ingest hours
    (their tags).  ``previous_kept`` are the log rows of the hour before the
    span.  A (request, label) key present in a run of consecutive hours is
    kept in the odd positions of the run; the run that starts right after
    a kept row of ``previous_kept`` is shifted by one.
    """
    keys = ["adserver_request_id", "experiment_label"]
    c = candidates.withColumn("_h", F.col("etl_batch_tag").try_cast("timestamp_ntz"))
    hours = c.where(F.col("adserver_request_id").isNotNull() & F.col("experiment_label").isNotNull()) \
        .select(*keys, "_h").distinct()
    if previous_kept is not None:
        prev = previous_kept.where(F.col("adserver_request_id").isNotNull()
                                   & F.col("experiment_label").isNotNull()).select(
            *keys, F.col("etl_batch_tag").try_cast("timestamp_ntz").alias("_h")).distinct() \
            .withColumn("_prev", F.lit(True))
        hours = hours.withColumn("_prev", F.lit(False)).unionByName(prev)
    else:
        hours = hours.withColumn("_prev", F.lit(False))
    w = Window.partitionBy(*keys).orderBy("_h")
    epoch_hours = (F.unix_micros(F.col("_h").cast("timestamp")) / F.lit(3_600_000_000)).cast("long")
    runs = hours.withColumn("_run", epoch_hours - F.row_number().over(w))
    wr = Window.partitionBy(*keys, "_run").orderBy("_h")
    runs = runs.withColumn("_pos", F.row_number().over(wr))
    # In a run led by an already-kept row of the previous hour, that row is position 1.
    keep = runs.where(~F.col("_prev") & (F.col("_pos") % 2 == 1)).select(*keys, "_h")
    nullkey = c.where(F.col("adserver_request_id").isNull() | F.col("experiment_label").isNull())
    matched = c.join(keep, [*keys, "_h"], "left_semi")
    return matched.unionByName(nullkey).select(*LOG_COLUMNS)


def backfill_assignments(log: PartitionedTable, raw: DataFrame, first_hour, last_hour) -> None:
    """Load every ingest hour of [first_hour, last_hour] present in ``raw``, in one pass.

    Equal to ``append_assignment_hour`` run for each of those hours in
    increasing order: each batch ``T(H)`` is replaced by its kept rows, and
    the batches of hours in the span with no kept rows are cleared.
    """
    first, last = as_datetime(first_hour), as_datetime(last_hour)
    events = raw.where((F.col("event_type") == F.lit(EXPERIMENT_EVENT))
                       & F.col("event_hour").between(ts_lit(first), ts_lit(last)))
    # The kept rows read the candidates three times (their keys, the rows
    # matched back, the rows with NULL keys); parse the payloads once into a
    # folder of this run and read that copy instead.
    folder = new_work_dir(log.spark, "assignment_candidates")
    _candidate_rows(events, batch_tag(F.col("event_hour"))).write.mode("errorifexists").parquet(folder)
    try:
        candidates = log.spark.read.parquet(folder)
        before = hour_tag(first - dt.timedelta(hours=1))
        previous = log.read().where(F.col("etl_batch_tag") == F.lit(before))
        kept = kept_assignments(candidates, previous)
        span = [hour_tag(first + dt.timedelta(hours=i))
                for i in range(int((last - first).total_seconds() // 3600) + 1)]
        with log.writer_lock():
            log.replace_partitions(kept, span)
    finally:
        remove_own_path(log.spark, folder)


def backfill_group_labels(labels: PartitionedTable, log: PartitionedTable, hours: list) -> None:
    """Write the label rows of each hour in ``hours`` as its hourly run would."""
    hs = [as_datetime(h) for h in hours]
    rows = log.read().where(F.col("experiment_assignment_hour").isin([ts_lit(h) for h in hs]))
    out = rows.where(F.col("etl_batch_tag") <= batch_tag(F.col("experiment_assignment_hour"))) \
        .groupBy("experiment_assignment_hour", "adserver_request_id").agg(
            sorted_set(F.concat(F.col("experiment_group"), F.lit(":"), F.col("experiment_label")))
            .alias("experiment_group_labels"))
    with labels.writer_lock():
        labels.replace_partitions(out, hs)


def ingest_hours(raw: DataFrame) -> list[dt.datetime]:
    """Distinct ingest hours of the landing table (one value per hour)."""
    return sorted(r[0] for r in raw.select("event_hour").distinct().collect() if r[0] is not None)


# -- packaged runs -----------------------------------------------------------

def run_parse_adserver_ingest(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Parsed landing rows; the quarantine is written to the work folder."""
    parsed, quarantine = parse_adserver_ingest(read_table(spark, root, "adserver_ingest"))
    quarantine.write.mode("errorifexists").parquet(new_work_dir(spark, "adserver_ingest_quarantine"))
    return parsed


def _load_week(spark: SparkSession, root: str) -> tuple[PartitionedTable, list]:
    raw = read_table(spark, root, "adserver_ingest")
    hours = ingest_hours(raw)
    log = assignment_log(spark, new_work_dir(spark, "experiment_assignments"))
    if hours:
        backfill_assignments(log, raw, hours[0], hours[-1])
    return log, hours


def run_experiment_assignments(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Assignment log after loading every ingest hour of the landing table."""
    log, _ = _load_week(spark, root)
    return log.read()


def run_experiment_group_labels(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Label sets as written by the hourly runs of every ingest hour."""
    log, hours = _load_week(spark, root)
    labels = label_table(spark, new_work_dir(spark, "experiment_group_labels"))
    backfill_group_labels(labels, log, hours)
    return labels.read()


def reference_sql_for(settings: JobSettings = DEFAULTS) -> dict[str, str]:
    assignments = reference_sql(__file__, "experiment_assignments")
    return {
        "experiment_assignments": assignments,
        "experiment_group_labels": reference_sql(__file__, "experiment_group_labels", assignments=assignments),
    }
