"""Readers for the warehouse tables.

Every table is read with its declared schema (see ``schemas``).  Filters and
projections applied afterwards reach the Parquet scan as pushed filters and
a pruned read schema, so a job that needs two columns of one hour reads only
those row groups and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.expressions import ts_lit
from bidlake.sources.schemas import SCHEMAS


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under ``root``: a file or a partitioned folder."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Scan one table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name, suffix))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Scan several tables of the same folder; returns name -> DataFrame."""
    return {name: read_table(spark, root, name) for name in names}


class DealSources:
    """The four inputs of the deal aggregate, read lazily from one folder."""

    def __init__(self, imps: DataFrame, impressions: DataFrame, bids: DataFrame, beacons: DataFrame):
        self.imps = imps
        self.impressions = impressions
        self.bids = bids
        self.beacons = beacons

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "DealSources":
        t = read_tables(spark, root, "bid_request_imps", "impression_requests", "bid_facts", "beacon_facts")
        return cls(t["bid_request_imps"], t["impression_requests"], t["bid_facts"], t["beacon_facts"])


def read_events(landing: DataFrame, event_type: str, hour) -> DataFrame:
    """Rows of one event type and ingest hour of the shared landing table.

    The type compares exactly (case matters); both predicates reach the scan.
    """
    return landing.where((F.col("event_type") == F.lit(event_type)) & (F.col("event_hour") == ts_lit(hour)))
