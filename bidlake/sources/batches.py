"""Partitioned tables whose measures add up, loaded batch by batch.

Rewriting a partition for every batch costs more with each batch that the partition already holds.  So a batch is
written beside the table, into a folder of its own that appears in one step, and readers add the open batches of a
partition to its stored rows.  Replacing or folding the partition takes its batches in.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators.maintenance import add_up, merge_additive
from bidlake.session import new_work_dir
from bidlake.sources.sinks import PartitionedTable, _fs, partition_folder, path_exists, remove_own_path


class AdditiveTable(PartitionedTable):
    """A partitioned table with one row per key, to whose measures each batch adds its own."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: T.StructType, keys: list[str],
                 measures: list[str], tag_col: str = "etl_batch_tag"):
        super().__init__(spark, path, partition_col, schema)
        self.keys, self.measures, self.tag_col = keys, measures, tag_col
        self._batch_root = f"{self.path}_batches"

    def _open_folders(self) -> dict[str, str]:
        """Folders that hold open batches, by the text of their partition's value."""
        fs, root = _fs(self.spark, self._batch_root)
        if not fs.exists(root):
            return {}
        names = [f.getPath().getName() for f in fs.listStatus(root)]
        pending = self._pending() or {"partitions": []}
        swapped = {str(v) for v in pending["partitions"]}
        found = {unquote(n.partition("=")[2]): f"{self._batch_root}/{n}" for n in names}
        return {v: folder for v, folder in found.items() if v not in swapped and any(
            f.isDirectory() and f.getPath().getName().startswith(f"{self.tag_col}=") for f in fs.listStatus(_fs(self.spark, folder)[1]))}

    def _batches(self, folders: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self._batch_root).parquet(*folders.values()) \
            .select(*[f.name for f in self.schema.fields])

    def has_batches(self, value=None) -> bool:
        folders = self._open_folders()
        return bool(folders) if value is None else str(value) in folders

    def partition_exists(self, value) -> bool:
        return super().partition_exists(value) or self.has_batches(value)

    def read(self) -> DataFrame:
        stored, folders = super().read(), self._open_folders()
        if not folders:
            return stored
        # Partitions that hold batches alone need no comparison with stored rows.
        held = {v: f for v, f in folders.items() if super(AdditiveTable, self).partition_exists(v)}
        fresh = {v: f for v, f in folders.items() if v not in held}
        found = stored
        if held:
            is_open = F.coalesce(F.col(self.partition_col).isin([F.lit(v).cast(self._pdtype) for v in held]), F.lit(False))
            found = stored.where(~is_open).unionByName(
                merge_additive(stored.where(is_open), self._batches(held), self.keys, self.measures, tag_col=self.tag_col))
        if fresh:
            found = found.unionByName(add_up(self._batches(fresh), self.keys, self.measures, self._batch_tags(fresh), self.tag_col))
        return found

    def _batch_tags(self, folders: dict[str, str]) -> list[str]:
        fs, _ = _fs(self.spark, self._batch_root)
        names = {f.getPath().getName() for folder in folders.values() for f in fs.listStatus(_fs(self.spark, folder)[1])}
        return sorted(unquote(n.partition("=")[2]) for n in names if n.startswith(f"{self.tag_col}="))

    def tags(self) -> DataFrame:
        """The tags of the table's rows; those of open batches are taken from the names of their folders."""
        stored, folders = super().read().select(self.tag_col).distinct(), self._open_folders()
        if not folders:
            return stored
        named = F.array(*[F.lit(t) for t in self._batch_tags(folders)])
        return stored.union(self.spark.range(1).select(F.explode(named)))

    def prepare_batches(self, rows: DataFrame) -> str:
        """Write the batches of many partitions and tags at once, unseen by readers; returns their folder for ``publish``."""
        folder = new_work_dir(self.spark, "prepared_batches")
        (rows.select(*[f.name for f in self.schema.fields]).hint("rebalance", self.partition_col, self.tag_col)
         .write.partitionBy(self.partition_col, self.tag_col).parquet(folder))
        return folder

    def publish(self, prepared: str, value, tag: str) -> None:
        """Make the prepared batch of ``value`` and ``tag`` part of the table by moving its folder, in one step.

        A tag without prepared rows adds nothing.  A batch of the same tag is replaced.
        """
        place = f"{partition_folder(self.partition_col, value)}/{partition_folder(self.tag_col, tag)}"
        fs, source = _fs(self.spark, f"{prepared}/{place}")
        if not fs.exists(source):
            return
        if path_exists(self.spark, f"{self._batch_root}/{place}"):
            rows = self.spark.read.schema(self.schema).option("basePath", prepared).parquet(str(source))
            self.add_batch(rows.select(*[f.name for f in self.schema.fields]), value)
            return
        goal = _fs(self.spark, f"{self._batch_root}/{place}")[1]
        fs.mkdirs(goal.getParent())
        if not fs.rename(source, goal):
            raise OSError(f"could not move {source} to {goal}")

    def add_batch(self, rows: DataFrame, value, before_commit=None) -> None:
        """Add ``rows``, which all lie in partition ``value`` and have one tag; a batch of the same tag is replaced.

        ``before_commit`` runs once the rows are staged; if it raises, the table is left as it was.
        """
        staged = None
        if before_commit is not None:
            staged, rows = self.stage(rows)
            before_commit()
        (rows.drop(self.partition_col).hint("rebalance", self.tag_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.tag_col)
         .parquet(f"{self._batch_root}/{partition_folder(self.partition_col, value)}"))
        if staged:
            remove_own_path(self.spark, staged)

    def fold(self, value) -> None:
        """Store the sums of partition ``value`` and its batches as the partition."""
        if self.has_batches(value):
            self.replace_partitions(self.read().where(F.col(self.partition_col) == F.lit(value)), [value])

    def _close_swap(self, partitions: list) -> None:
        """Clear the batches of swapped partitions while readers still take these from the staged copy."""
        fs, _ = _fs(self.spark, self.path)
        none = self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name != self.partition_col])
        for value in partitions:
            folder = f"{self._batch_root}/{partition_folder(self.partition_col, value)}"
            if fs.exists(_fs(self.spark, folder)[1]):
                none.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(self.tag_col).parquet(folder)
        super()._close_swap(partitions)
