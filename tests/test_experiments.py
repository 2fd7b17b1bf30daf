"""Experiment assignment jobs: reference SQL, and the one-pass backfill
against the hour-by-hour job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidlake.plans import experiments as ex
from bidlake.session import new_work_dir
from bidlake.sources.tables import read_table
from tests.util import assert_same_rows, duck

SQL = ex.reference_sql_for()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_assignments_match_reference_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = ex.run_experiment_assignments(spark, root).select(*ex.LOG_COLUMNS).collect()
    assert_same_rows(got, duck(root, SQL["experiment_assignments"]), "assignments")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_group_labels_match_reference_sql(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = ex.run_experiment_group_labels(spark, root).collect()
    assert_same_rows(got, duck(root, SQL["experiment_group_labels"]), "labels")


def test_backfill_equals_hourly_runs(spark, odd):
    raw = read_table(spark, odd, "adserver_ingest")
    hours = ex.ingest_hours(raw)[20:32]
    one_by_one = ex.assignment_log(spark, new_work_dir(spark, "t_hourly"))
    for h in hours:
        ex.append_assignment_hour(one_by_one, raw, h)
    bulk = ex.assignment_log(spark, new_work_dir(spark, "t_bulk"))
    ex.backfill_assignments(bulk, raw, hours[0], hours[5])
    ex.backfill_assignments(bulk, raw, hours[6], hours[-1])
    assert_same_rows(bulk.read().collect(), one_by_one.read().collect(), "bulk vs hourly")
    # A rerun of one hour replaces its batch and changes nothing.
    ex.append_assignment_hour(bulk, raw, hours[3])
    assert_same_rows(bulk.read().collect(), one_by_one.read().collect(), "rerun")
    # Label sets written hour by hour equal the one-pass label backfill.
    hourly_labels = ex.label_table(spark, new_work_dir(spark, "t_labels_hourly"))
    for h in hours:
        ex.write_group_labels(hourly_labels, one_by_one, h)
    bulk_labels = ex.label_table(spark, new_work_dir(spark, "t_labels_bulk"))
    ex.backfill_group_labels(bulk_labels, bulk, hours)
    assert_same_rows(bulk_labels.read().collect(), hourly_labels.read().collect(), "labels")


def test_consecutive_hours_keep_odd_positions(spark):
    # Made-up payloads for the test: one key sent in hours 1, 2 and 3.
    rows = [(f'{{"timestamp":"2026-03-02T0{h}:10:00","data":{{"adserverRequestId":"r1",'
             f'"experiments":[{{"label":"floor","group":"{g}"}}]}}}}', "experimental-group",
             dt.datetime(2026, 3, 2, h), dt.datetime(2026, 3, 2, h, 10)) for h, g in [(1, "A"), (2, "B"), (3, "A")]]
    raw = spark.createDataFrame(rows, "src string, event_type string, event_hour timestamp_ntz, event_timestamp timestamp_ntz")
    log = ex.assignment_log(spark, new_work_dir(spark, "t_odd"))
    ex.backfill_assignments(log, raw, dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 3))
    tags = sorted(r[0] for r in log.read().select("etl_batch_tag").collect())
    assert tags == ["2026-03-02T01:00:00", "2026-03-02T03:00:00"]
    labels = ex.group_labels(log.read(), dt.datetime(2026, 3, 2, 1)).collect()
    assert [list(r.experiment_group_labels) for r in labels] == [["A:floor"]]
    assert log.read().where(F.col("experiment_assignment_hour").isNull()).count() == 0
