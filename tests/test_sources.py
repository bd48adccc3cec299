"""Lake layout, tolerant scans, registry CSV round trips, snapshots and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlake import schemas
from churnlake.config import EVENT_COLUMNS
from churnlake.sources import lake, registry, storage, tables
from churnlake.sources.storage import job_folder


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_tolerant_lake_read_skips_missing_days_and_stray_files(spark, sf001):
    events = tables.app_events(spark, sf001)
    root = f"{job_folder(spark, 'lake-test')}/lake"
    lake.write_event_lake(events.where(F.col("d").between("2024-04-01", "2024-04-10") & (F.col("d") != "2024-04-05")), root)
    day_dir = _local(f"{root}/d=2024-04-03")
    with open(os.path.join(day_dir, "notes.txt"), "w") as fh:  # made-up stray file for the test
        fh.write("not parquet")
    got = lake.read_event_lake(spark, root, "2024-04-02", "2024-04-06")
    want = events.where(F.col("d").between("2024-04-02", "2024-04-06") & (F.col("d") != "2024-04-05"))
    assert got.count() == want.count()
    assert got.columns == [*EVENT_COLUMNS, "d", "event_time_ts"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower() or "d#" in plan
    with open(os.path.join(day_dir, "broken.parquet"), "wb") as fh:  # made-up corrupt file for the test
        fh.write(b"PAR1 not really parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        lake.read_event_lake(spark, root, "2024-04-02", "2024-04-06").collect()


def test_missing_column_reads_as_null(spark):
    root = f"{job_folder(spark, 'lake-test')}/narrow"
    spark.createDataFrame([("u", "2024-01-01", dt.date(2024, 1, 1))], "user_id string, event_time string, d date").write.partitionBy("d").parquet(root)
    row = lake.read_event_lake(spark, root).first()
    assert row["user_id"] == "u" and row["paying"] is None and row["event_time_ts"] == dt.datetime(2024, 1, 1)


def test_scan_lookback_has_no_upper_bound_and_fails_when_empty(spark, sf001):
    events = tables.app_events(spark, sf001)
    rows = lake.scan_lookback_events(events, "2024-07-01", 20)
    days = rows.agg(F.min("d"), F.max("d")).first()
    assert days[0] == dt.date(2024, 6, 11) and days[1] == dt.date(2024, 7, 31)
    with pytest.raises(ValueError):
        lake.scan_lookback_events(events, "2030-01-01", 20)


def test_registry_csv_round_trip_keeps_microseconds_and_spaces(spark):
    root = f"{job_folder(spark, 'registry-test')}/registry"
    rows = [("a ", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)), ("A", dt.datetime(2017, 5, 1, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, "user_id string, estimated_install_time timestamp_ntz")
    back = registry.write_registry_snapshot(df, root, "2024-01-01_00-00-00")
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(registry.read_latest_registry(spark, root).collect()) == sorted(df.collect())


def test_latest_snapshot_ignores_incomplete_and_foreign_folders(spark):
    root = job_folder(spark, "snapshot-test")
    df = spark.createDataFrame([(1,)], "x int")
    storage.write_snapshot(df, root, "2024-01-01_00-00-00")
    storage.write_snapshot(spark.createDataFrame([(2,)], "x int"), root, "2024-01-02_00-00-00")
    os.makedirs(_local(f"{root}/2024-01-03_00-00-00"))  # made-up interrupted write: no completion marker
    os.makedirs(_local(f"{root}/latest"))
    assert storage.latest_run(spark, root) == "2024-01-02_00-00-00"
    assert storage.read_latest_snapshot(spark, root).first()["x"] == 2
    with pytest.raises(FileNotFoundError):
        storage.latest_run(spark, f"{root}/nothing-here")
    with pytest.raises(Exception):
        storage.write_snapshot(df, root, "2024-01-01_00-00-00")


def test_feature_plan_shape(spark, sf001):
    from churnlake.operators import cleaning, features

    plan = features.featurize(cleaning.clean_events(tables.app_events(spark, sf001)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    scan = plan._jdf.queryExecution().sparkPlan().toString()
    assert "app_version" not in scan and "event_properties" not in scan


def test_read_all_snapshots_tags_rows_with_their_run(spark):
    root = job_folder(spark, "all-snapshots-test")
    storage.write_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), root, "2024-01-01_00-00-00")
    storage.write_snapshot(spark.createDataFrame([(3,)], "x int"), root, "2024-01-02")
    os.makedirs(_local(f"{root}/tmp"))  # a folder not named by a run
    rows = sorted((r["run_id"], r["x"]) for r in storage.read_all_snapshots(spark, root).collect())
    assert rows == [("2024-01-01_00-00-00", 1), ("2024-01-01_00-00-00", 2), ("2024-01-02", 3)]


def test_registry_csv_keeps_every_id(spark):
    ids = ["", " ", "a b ", 'quo"te', '"', "com,ma", "back\\slash", "\\", "line\nbreak", "line\r\nbreak", "null", "é"]
    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, 0, k)) for k, i in enumerate(ids)]
    table = spark.createDataFrame(rows, schemas.INSTALL_REGISTRY)
    root = f"{job_folder(spark, 'registry-test')}/registry"
    assert sorted(map(tuple, registry.write_registry_snapshot(table, root).collect())) == sorted(rows)
    assert sorted(map(tuple, registry.read_latest_registry(spark, root).collect())) == sorted(rows)
