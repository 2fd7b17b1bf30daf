"""A load that stops in the middle of a swap loses and doubles nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidlake.session import new_work_dir
from bidlake.sources import sinks

DAYS = [dt.date(2024, 4, d) for d in (1, 2, 3)]


@pytest.fixture
def table(spark):
    rows = spark.createDataFrame([(d, n) for d in DAYS for n in range(3)], "day date, n long")
    return sinks.PartitionedTable(spark, new_work_dir(spark, "stopped"), "day", rows.schema).create(rows)


def rows_of(table):
    return sorted(tuple(r) for r in table.read().collect())


def stop(*_, **__):
    raise KeyboardInterrupt


@pytest.mark.parametrize("doomed", ["n = 1 and day < DATE'2024-04-03'", "day = DATE'2024-04-01' or n = 0"])
def test_purge_stopped_after_old_partitions_are_gone(spark, table, monkeypatch, doomed):
    expected = sorted(tuple(r) for r in table.read().where(f"not ({doomed})").collect())

    def lose_partitions(rows, rebalance=True):
        touched = [r[0] for r in rows.select("day").distinct().collect()]
        table.clear_partitions(touched)
        stop()

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt), table.writer_lock():
        m.setattr(table, "overwrite_partitions", lose_partitions)
        table.purge(F.expr(doomed))
    assert rows_of(table) == expected  # readers see the staged rows meanwhile
    with table.writer_lock():
        assert rows_of(table) == expected
    assert not table.recover() and rows_of(table) == expected


def test_dead_writers_lock_can_be_taken_over(spark, table):
    fs, path = sinks._fs(spark, f"{table.path}_writer.lock")
    assert fs.createNewFile(path)
    with pytest.raises(sinks.ConcurrentWriterError), table.writer_lock():
        pass
    with table.writer_lock(take_over=True):
        pass
    with table.writer_lock():
        pass
