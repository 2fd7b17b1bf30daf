"""Spark session defaults and the shared work folder.

Jobs that must materialise intermediate results (staged partitions, stream
checkpoints, table copies) write them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost
executor never takes a job's intermediate state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, ANSI arithmetic, adaptive
# execution (partition coalescing and skew-join splitting at run time).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Additional settings for a large cluster (hundreds of executors, tens of
# terabytes per job): many initial shuffle partitions that adaptive
# execution coalesces to ~256 MB each, large scan splits, skew splitting for
# partitions over 1 GB, broadcast only of sides measured under 64 MB,
# speculative copies of stragglers and retries that outlast a lost executor,
# and a RocksDB state store so stream state is not bound by executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.speculation": "true",
    "spark.task.maxFailures": "8",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "bidlake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Return a session with the defaults above applied.

    ``master`` is left to the cluster manager when omitted; ``cluster``
    adds ``CLUSTER_SETTINGS``.  Size ``shuffle_partitions`` to the data: a
    few hundred megabytes per partition after compression at full scale,
    the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if cluster:
        settings.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, settings[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that stage data")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/bidlake/{purpose}/{uuid.uuid4().hex}"
