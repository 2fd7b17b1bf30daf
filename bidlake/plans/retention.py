"""Retention of the raw landing tables: keep the run day and the two days before.

A purge deletes rows whose time (or batch tag) lies before 00:00 of the
cutoff day, ``run day - (days - 1)``, and only when that cutoff lies before
today, so a run for a future or current day deletes nothing.  Rows with a
NULL time or tag are never deleted.  Raw beacons loaded from a source bucket
(replayed or audited loads) are spared.

Purges rewrite only the partitions that hold doomed rows; a table
partitioned by its hour or tag loses whole partitions without reading them
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators.maintenance import doomed_by_tag, doomed_by_time, retain
from bidlake.refsql import reference_sql
from bidlake.sources.sinks import PartitionedTable, path_exists, rewrite_table

RETENTION_REPORT = "table_name string, row_count_before long, deleted_row_count long"


def adserver_ingest_doomed(run_day, today, days: int = 3) -> Column:
    return doomed_by_time("event_timestamp", run_day, today, days)


def beacon_ingest_doomed(run_day, today, days: int = 3) -> Column:
    return doomed_by_time("event_timestamp", run_day, today, days, only_if=F.col("source_bucket").isNull())


def bid_request_imps_doomed(run_day, today, days: int = 3) -> Column:
    return doomed_by_time("bid_request_timestamp", run_day, today, days)


def seat_bids_doomed(run_day, today, days: int = 3) -> Column:
    return doomed_by_time("bid_hour", run_day, today, days)


def batch_src_types_doomed(run_day, today, days: int = 3) -> Column:
    return doomed_by_tag("etl_batch_tag", run_day, today, days)


def trim_partitioned(table: PartitionedTable, doomed: Column) -> DataFrame:
    """Purge a partitioned table in place; returns the table after the purge."""
    with table.writer_lock():
        table.purge(doomed)
    return table.read()


def trim_unpartitioned(spark: SparkSession, path: str, schema, doomed: Column) -> DataFrame:
    """Purge an unpartitioned table in place; returns the table after the purge."""
    current = spark.read.schema(schema).parquet(path)
    if current.where(doomed).limit(1).count() > 0:
        rewrite_table(spark, path, schema, retain(current, doomed))
    return spark.read.schema(schema).parquet(path)


def retention_run(purges: dict[str, tuple[PartitionedTable, Column]], report_path: str, take_over: bool = False) -> DataFrame:
    """Purge several tables in one run, which can be stopped anywhere and started again with the same arguments.

    ``purges`` gives each table and its doomed rows by name.  Before a table is purged its numbers are written to ``report_path``,
    a folder of this run's own.  A restart first completes a purge that stopped half-way, keeps the numbers already written and
    goes on.  ``take_over`` claims the locks of a process that died.  Returns one row per table: rows before, deleted and after.
    """
    for name, (table, doomed) in purges.items():
        part = f"{report_path}/table_name={name}"
        with table.writer_lock(take_over):
            if not path_exists(table.spark, f"{part}/_SUCCESS"):
                table.read().agg(F.count("*").alias("row_count_before"), F.count_if(doomed).alias("deleted_row_count")) \
                    .write.mode("overwrite").parquet(part)
            table.purge(doomed)
    report = table.spark.read.schema(RETENTION_REPORT).option("basePath", report_path).parquet(
        *[f"{report_path}/table_name={name}" for name in purges])
    return report.select("table_name", "row_count_before", "deleted_row_count",
                         (F.col("row_count_before") - F.col("deleted_row_count")).alias("row_count_after"))


def reference_sql_for(run_day, today, days: int = 3) -> dict[str, str]:
    from bidlake.operators.maintenance import retention_cutoff
    from bidlake.functions.expressions import as_date
    cutoff = retention_cutoff(run_day, days)
    active = "TRUE" if cutoff < as_date(today) else "FALSE"
    return {name: reference_sql(__file__, name, cutoff=cutoff, active=active)
            for name in ["trim_adserver_ingest", "trim_beacon_ingest", "trim_batch_src_types", "trim_bid_request_imps"]}
