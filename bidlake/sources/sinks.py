"""Partitioned Parquet tables with partition-level replace, append and a writer lock.

Parquet has no ``MERGE`` or ``DELETE``; a mutation is computed as the new
content of the partitions it touches, staged in the shared work folder, and
then swapped in:

* A small record beside the table names the staged copy and the partitions.
  While it is open, readers take these partitions from the staged copy.
* Non-empty partitions are written with dynamic partition overwrite, which
  removes the old folder before it moves the new one in.  A partition whose
  new content is empty is cleared with a static ``INSERT OVERWRITE`` of no rows.
* The record is closed.  If a load stops before that, the next writer repeats
  the swap from the staged copy, so no row is lost and none counts twice.

One writer per table is enforced with a lock file created atomically beside the
table; readers never take the lock.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.session import new_work_dir


class ConcurrentWriterError(RuntimeError):
    """Raised when another writer holds the table's lock."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run (staging only)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


# Characters Spark percent-encodes in partition folder names.
_PATH_SPECIAL = set('"#%\'*/:=?\\\x7f{[]^')


def _escape_path(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if c in _PATH_SPECIAL or ord(c) < 32 else c for c in text)


def partition_folder(column: str, value) -> str:
    """Name of the folder that holds partition ``value``."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return f"{column}={_escape_path(text)}"


def _sql_literal(value, dtype: T.DataType) -> str:
    if value is None:
        raise ValueError("a partition value cannot be NULL")
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat() if isinstance(value, dt.date) else value}'"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
        kind = "TIMESTAMP_NTZ" if isinstance(dtype, T.TimestampNTZType) else "TIMESTAMP"
        return f"{kind}'{text}'"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def rewrite_table(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame) -> None:
    """Replace an unpartitioned table's content by ``rows`` (which may read it).

    ``rows`` is staged first; the staged copy is removed only after the
    table has been rewritten from it, so a stop in between loses nothing.
    """
    cols = [f.name for f in schema.fields]
    stage = new_work_dir(spark, "staging")
    rows.select(*cols).write.mode("errorifexists").parquet(stage)
    spark.read.schema(schema).parquet(stage).write.mode("overwrite").parquet(path)
    remove_own_path(spark, stage)


class PartitionedTable:
    """A Parquet table folder partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.schema = schema
        self._pdtype = schema[partition_col].dataType

    # -- reading ---------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table's rows with the declared schema (empty if never written)."""
        cols = [f.name for f in self.schema.fields]
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(self.path).select(*cols)
        pending = self._pending()
        if not pending:
            return stored
        staged = self.spark.read.schema(self.schema).parquet(pending["staged"])
        swapped = F.coalesce(F.col(self.partition_col).isin(pending["partitions"]), F.lit(False))
        return stored.where(~swapped).unionByName(staged)

    # -- open swaps --------------------------------------------------------
    def _record(self, **content) -> None:
        fs, path = _fs(self.spark, f"{self.path}_swap.json")
        out = fs.create(path, True)
        try:
            out.writeBytes(json.dumps(content))
        finally:
            out.close()

    def _pending(self) -> dict | None:
        """The staged copy and the partitions of a swap that has not been completed."""
        fs, path = _fs(self.spark, f"{self.path}_swap.json")
        if not fs.exists(path) or fs.getFileStatus(path).getLen() <= len("{}"):
            return None
        text = "\n".join(r[0] for r in self.spark.read.text(str(path)).collect())
        found = json.loads(text or "{}")
        if not found.get("staged"):
            return None
        values = self.spark.createDataFrame([(v,) for v in found["partitions"]], "v string") \
            .select(F.col("v").cast(self._pdtype)).collect()
        return {"staged": found["staged"], "partitions": [r[0] for r in values]}

    def _swap(self, staged: DataFrame, partitions: list, filled: list) -> None:
        if filled:
            self.overwrite_partitions(staged, rebalance=len(filled) > 1)
        self.clear_partitions([v for v in partitions if v not in filled and self.partition_exists(v)])
        self._close_swap(partitions)

    def _close_swap(self, partitions: list) -> None:
        self._record()

    def recover(self) -> bool:
        """Complete the swap of a load that stopped; returns whether there was one."""
        pending = self._pending()
        if not pending:
            return False
        staged = self.spark.read.schema(self.schema).parquet(pending["staged"])
        filled = [r[0] for r in staged.select(self.partition_col).distinct().collect()]
        self._swap(staged, pending["partitions"], filled)
        return True

    def partition_exists(self, value) -> bool:
        return path_exists(self.spark, f"{self.path}/{partition_folder(self.partition_col, value)}")

    def has_batches(self) -> bool:
        """Whether rows of the table lie outside its folder, to be added by readers."""
        return False

    # -- writing ---------------------------------------------------------
    def _for_write(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Rows grouped by partition for writing.

        The rebalance hint lets adaptive execution give each table partition
        few tasks (so few files) while splitting a large partition over
        several tasks and merging small ones.  It costs a shuffle, which a
        write of one partition from already-shuffled rows does not need.
        """
        rows = rows.select(*[f.name for f in self.schema.fields])
        return rows.hint("rebalance", self.partition_col) if rebalance else rows

    def create(self, rows: DataFrame) -> "PartitionedTable":
        """First write of the table (fails if it exists)."""
        self._for_write(rows).write.mode("errorifexists").partitionBy(self.partition_col).parquet(self.path)
        return self

    def append(self, rows: DataFrame) -> None:
        self._for_write(rows).write.mode("append").partitionBy(self.partition_col).parquet(self.path)

    def overwrite_partitions(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Replace every partition ``rows`` holds; other partitions stay as they are.

        ``rows`` may read the very partitions it replaces.  Partitions with no
        rows in ``rows`` are not touched, so use this only where the new
        content is known to be non-empty (a merge keeps the old rows).
        """
        (self._for_write(rows, rebalance).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_col).parquet(self.path))

    def clear_partitions(self, values: list) -> None:
        """Empty partitions (static overwrites with no rows).

        The table is registered once; the overwrites run one after the
        other, since overwrites of one table share its commit folder.
        """
        if not values:
            return
        name = f"bidlake_clear_{uuid.uuid4().hex}"
        data_cols = [f for f in self.schema.fields if f.name != self.partition_col]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
        pdef = f"`{self.partition_col}` {self._pdtype.simpleString()}"
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        self.spark.sql(f"CREATE TABLE {name} ({ddl}, {pdef}) USING parquet "
                       f"PARTITIONED BY (`{self.partition_col}`) LOCATION '{self.path}'")

        def clear(value) -> None:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION "
                           f"(`{self.partition_col}` = {_sql_literal(value, self._pdtype)}) "
                           f"SELECT {nulls} WHERE false")
        try:
            for value in values:
                clear(value)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def clear_partition(self, value) -> None:
        """Empty one partition."""
        self.clear_partitions([value])

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Materialise ``rows`` in a fresh staging folder; returns (folder, staged rows)."""
        cols = [f.name for f in self.schema.fields]
        folder = new_work_dir(self.spark, "staging")
        rows.select(*cols).write.mode("errorifexists").parquet(folder)
        return folder, self.spark.read.schema(self.schema).parquet(folder)

    def replace_partitions(self, rows: DataFrame, values: list, before_commit=None) -> int | None:
        """Make the partitions in ``values`` and those ``rows`` holds equal ``rows``.

        ``rows`` is staged first, so it may be derived from this table and may
        be empty.  Staged partitions are swapped in with one dynamic
        overwrite; partitions of ``values`` with no staged rows are cleared.
        ``before_commit`` runs after staging, before anything visible
        changes; if it raises, the table is left as it was.  Returns the
        number of rows written (None when no partition had to be cleared and
        the rows were written directly).
        """
        present = [v for v in values if self.partition_exists(v)]
        if not present and before_commit is None and not self.has_batches():
            # Nothing to clear: one write, through the cheaper append
            # protocol when the table does not exist yet.
            if self.exists():
                self.overwrite_partitions(rows, rebalance=len(values) != 1)
            else:
                self.append(rows)
            return None
        folder, staged = self.stage(rows)
        counts = {r[0]: r[1] for r in staged.groupBy(self.partition_col).count().collect()}
        if before_commit is not None:
            before_commit()
        touched = list(dict.fromkeys([*present, *counts]))
        self._record(staged=folder, partitions=[str(v) for v in touched])
        self._swap(staged, touched, list(counts))
        remove_own_path(self.spark, folder)
        return int(sum(counts.values()))

    def purge(self, doomed, before_commit=None) -> list:
        """Delete the rows matching ``doomed`` by rewriting only the partitions holding them.

        Partitions are found from the doomed rows (one value per partition
        reaches the driver); each is rewritten with its surviving rows, and a
        partition left without rows is cleared.  Returns the rewritten values.
        """
        current = self.read()
        affected = [r[0] for r in current.where(doomed).select(self.partition_col).distinct().collect()]
        if not affected:
            return []
        survivors = current.where(F.col(self.partition_col).isin(affected) & ~doomed)
        self.replace_partitions(survivors, affected, before_commit)
        return affected

    # -- single writer ---------------------------------------------------
    @contextlib.contextmanager
    def writer_lock(self, take_over: bool = False):
        """Hold the table's writer lock for the duration of a load.

        First completes the swap of a load that stopped.  ``take_over`` claims the
        lock that a dead writer left behind; use it only when no writer runs.
        """
        lock = f"{self.path}_writer.lock"
        fs, jpath = _fs(self.spark, lock)
        if take_over:
            fs.create(jpath, True).close()
        elif not fs.createNewFile(jpath):
            raise ConcurrentWriterError(
                f"{lock} exists: another load is writing this table, or a stopped "
                "load left it behind (take it over once no writer runs)")
        try:
            self.recover()
            yield self
        finally:
            fs.delete(jpath, False)
