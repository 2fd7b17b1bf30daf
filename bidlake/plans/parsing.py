"""Typed reads of the raw bid-request imps with their marketplace deals.

Rows whose marketplace JSON does not parse are quarantined unchanged in a
separate table; every other row keeps its columns and gains ``deal_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.functions.json import deal_ids, is_invalid_json
from bidlake.session import new_work_dir
from bidlake.sources.schemas import SCHEMAS
from bidlake.sources.tables import read_table

IMP_COLUMNS = [f.name for f in SCHEMAS["bid_request_imps"].fields]


def parse_bid_request_imps(imps: DataFrame) -> DataFrame:
    """Every row with its ``deal_ids`` and whether it ``is_valid``, which NULL text is."""
    text = F.col("imp_pmp_json")
    return imps.select(*IMP_COLUMNS, deal_ids(text).alias("deal_ids"), (~is_invalid_json(text)).alias("is_valid"))


def write_parsed_imps(parsed: DataFrame, path: str) -> tuple[str, str]:
    """Write valid and quarantined rows to tables of their own, by day, in one pass over the log; returns their folders."""
    parsed.write.mode("errorifexists").partitionBy("is_valid", "bid_request_day").parquet(path)
    return f"{path}/is_valid=true", f"{path}/is_valid=false"


def run_parse_bid_request_imps(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    parsed = parse_bid_request_imps(read_table(spark, root, "bid_request_imps"))
    path = new_work_dir(spark, "bid_request_imps_parsed")
    write_parsed_imps(parsed, path)
    return spark.read.schema(parsed.schema).parquet(path).where("is_valid").select(*IMP_COLUMNS, "deal_ids")


PARSE_IMPS_SQL = """
-- Parsed bid-request imps: rows with NULL or valid marketplace JSON and their deal ids.
SELECT *, CASE WHEN json_type(imp_pmp_json, '$.deals') = 'ARRAY' THEN
           list_transform(CAST(json_extract(imp_pmp_json, '$.deals') AS JSON[]),
                          lambda d: json_extract_string(d, '$.id')) END AS deal_ids
FROM bid_request_imps
WHERE imp_pmp_json IS NULL OR json_valid(imp_pmp_json)
"""

QUARANTINE_IMPS_SQL = """
SELECT * FROM bid_request_imps WHERE imp_pmp_json IS NOT NULL AND NOT json_valid(imp_pmp_json)
"""
