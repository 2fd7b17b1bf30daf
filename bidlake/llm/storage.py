"""Intermediate tables on the cluster's shared folder.

A table written there survives the loss of executors and cuts the lineage of
what follows. The folder's owner clears it, as with any checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidlake.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read back from the shared folder."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
