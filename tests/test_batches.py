"""Hourly batches of the deal aggregate: what a load writes, and what readers see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidlake.plans.deal_performance import deal_table, hourly_deltas
from bidlake.plans.hourly_load import hourly_load, prepare_hours, run_hours, run_rated_hours
from bidlake.session import new_work_dir
from bidlake.sources.schemas import SCHEMAS
from bidlake.sources.tables import DealSources

DAY = dt.date(2024, 4, 1)


def sources(spark):
    """Made-up bids: one of deal d1 each hour, and one of deal d2 at 02:00."""
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("bid_request_imps", "impression_requests", "beacon_facts")}
    bids = [(dt.datetime(2024, 4, 1, h), DAY, "s0", deal, "site0.example", "US", "mobile", "Safari", 7, "seat", 1, None)
            for h, deal in [*[(h, "d1") for h in range(24)], (2, "d2")]]
    return DealSources(empty["bid_request_imps"], empty["impression_requests"],
                       spark.createDataFrame(bids, SCHEMAS["bid_facts"]), empty["beacon_facts"])


def held(table):
    return sorted((r.deal_id, r.bid_count, r.etl_batch_tag[11:13]) for r in table.read().collect())


@pytest.fixture
def table(spark):
    target = deal_table(spark, new_work_dir(spark, "t_batches"))
    for h in range(4):
        hourly_load(target, sources(spark), dt.datetime(2024, 4, 1, h), 1)
    return target


def test_a_new_hour_leaves_the_stored_day_alone(spark, table):
    files = set(spark.read.parquet(table.path).inputFiles())
    hourly_load(table, sources(spark), dt.datetime(2024, 4, 1, 4), 1)
    assert set(spark.read.parquet(table.path).inputFiles()) == files
    assert held(table) == [("d1", 5, "04"), ("d2", 1, "02")]


def test_the_last_hour_stores_the_day(spark, table):
    hourly_load(table, sources(spark), dt.datetime(2024, 4, 1, 23), 1)
    assert not table.has_batches() and held(table) == [("d1", 5, "23"), ("d2", 1, "02")]


def test_a_stopped_load_adds_nothing(spark, table):
    def stop():
        raise KeyboardInterrupt
    before = held(table)
    with pytest.raises(KeyboardInterrupt):
        hourly_load(table, sources(spark), dt.datetime(2024, 4, 1, 4), 1, before_commit=stop)
    assert held(table) == before


def test_a_swap_stopped_before_its_batches_are_cleared_counts_none_twice(spark, table, monkeypatch):
    def stop(_):
        raise KeyboardInterrupt
    before = held(table)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt), table.writer_lock():
        m.setattr(table, "_close_swap", stop)
        table.fold(DAY)
    assert held(table) == before
    with table.writer_lock():
        assert held(table) == before and not table.has_batches()


def test_replacing_a_day_takes_its_batches_away(spark, table):
    table.replace_partitions(table.read().where(F.lit(False)), [DAY])
    assert held(table) == [] and not table.has_batches()


def test_hours_at_changing_rates_leave_the_stored_day_alone(spark, table):
    files = set(spark.read.parquet(table.path).inputFiles())
    rates = spark.createDataFrame([(dt.datetime(2024, 4, 1, 5), 3)], "effective_from timestamp_ntz, inverse_sample_rate long")
    run_rated_hours(table, sources(spark), [dt.datetime(2024, 4, 1, h) for h in (4, 5)], rates)
    assert set(spark.read.parquet(table.path).inputFiles()) == files
    assert held(table) == [("d1", 6, "05"), ("d2", 1, "02")]


def test_hours_after_a_restart_leave_the_rebuilt_day_alone(spark, table):
    hourly_load(table, sources(spark), dt.datetime(2024, 4, 1, 3), 1)
    assert not table.has_batches()
    files = set(spark.read.parquet(table.path).inputFiles())
    hourly_load(table, sources(spark), dt.datetime(2024, 4, 1, 4), 1)
    assert set(spark.read.parquet(table.path).inputFiles()) == files
    assert held(table) == [("d1", 5, "04"), ("d2", 1, "03")]


def test_prepared_hours_are_published_as_they_were_written(spark, table):
    hours = [dt.datetime(2024, 4, 1, h) for h in (4, 5)]
    prepared = prepare_hours(table, sources(spark), hours[0], hours[-1], 1)
    names = {f.rpartition("/")[2] for f in spark.read.parquet(prepared).inputFiles()}
    run_hours(table, sources(spark), hours, 1, prepared)
    assert names and names <= {f.rpartition("/")[2] for f in table.read().inputFiles()}
    assert held(table) == [("d1", 6, "05"), ("d2", 1, "02")]


def test_a_prepared_hour_replaces_a_batch_of_its_tag(spark, table):
    prepared = prepare_hours(table, sources(spark), dt.datetime(2024, 4, 1, 3), dt.datetime(2024, 4, 1, 3), 1)
    before = held(table)
    table.publish(prepared, DAY, "2024-04-01T03:00:00")
    table.publish(prepared, DAY, "2024-04-01T09:00:00")
    assert held(table) == before


def test_a_stopped_load_publishes_nothing(spark, table):
    def stop():
        raise KeyboardInterrupt
    hour, before = dt.datetime(2024, 4, 1, 4), held(table)
    prepared = prepare_hours(table, sources(spark), hour, hour, 1)
    with pytest.raises(KeyboardInterrupt):
        hourly_load(table, sources(spark), hour, 1, before_commit=stop, prepared=prepared)
    assert held(table) == before
    hourly_load(table, sources(spark), hour, 1, prepared=prepared)
    assert held(table) == [("d1", 5, "04"), ("d2", 1, "02")]


def test_a_day_of_batches_alone_is_summed_without_a_window(spark):
    target = deal_table(spark, new_work_dir(spark, "t_batches"))
    hourly_load(target, sources(spark), dt.datetime(2024, 3, 31), 1)
    target.add_batch(target.read().where(F.lit(False)), DAY)
    for h in (1, 2):
        rows = [(f"2024-04-01T0{h}:00:00", DAY, "s", "d", "p", None, "m", "b", 1, None if h == 1 else 2, 0, 0, h, None, 0, 0, None)]
        target.add_batch(spark.createDataFrame(rows, SCHEMAS["deal_performance"]), DAY)
    row = target.read().where(F.col("event_day") == F.lit(DAY)).first()
    assert (row.etl_batch_tag, row.country_code, row.bid_count, row.native_bid_request_count) == ("2024-04-01T02:00:00", None, 3, None)
    assert "Window" not in target.read()._jdf.queryExecution().toString()


def test_the_mark_is_found_without_reading_batches(spark, table):
    assert {r[0][11:13] for r in table.tags().collect()} == {"00", "01", "02", "03"}
    assert not [f for f in table.tags().inputFiles() if f"{table.path}_batches" in f]


def test_hourly_results_are_dealt_out_by_grain_once(spark):
    src = sources(spark)
    plan = hourly_deltas(src, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 1, 23), 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(event_hour") == 1
