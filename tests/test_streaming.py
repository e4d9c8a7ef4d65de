"""Streaming jobs over files landing in pieces, stopped and restarted midway."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import history, staging
from cohortflow.plans.history import SnapshotStore
from cohortflow.schemas import ACQ_ORDER_EXTRACTS, RAW_ACTIVITY
from cohortflow.sources import new_run_dir
from cohortflow.streaming.active_counts import read_counts, start_monthly_active_counts_stream
from cohortflow.streaming.snapshot import HistoryStreamSink, start_history_stream
from cohortflow.streaming.staging import (
    StagingStreamPaths,
    read_quarantine,
    read_staged,
    start_stage_activity_stream,
)

# Periods made up for the test: repeats, reversed dates and missing bounds.
L = datetime(2024, 5, 1)
ROWS = [
    (1, 10, date(2024, 1, 31), date(2024, 2, 1), L),
    (1, 10, date(2024, 1, 31), date(2024, 2, 1), L),
    (2, 20, date(2024, 3, 1), date(2024, 2, 1), L),
    (3, 30, None, date(2024, 2, 1), L),
    (None, 40, date(2024, 2, 5), date(2024, 2, 5), L),
    (4, 50, date(2024, 2, 5), None, L),
    (5, 60, None, None, L),
    (2, 21, date(2024, 2, 10), date(2024, 4, 1), L),
]


def _land(spark, rows, path, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _await(queries):
    for q in queries:
        q.awaitTermination()


def test_stage_stream_splits_rows_and_survives_restart(spark):
    run = new_run_dir(spark, "test_stage_stream")
    paths = StagingStreamPaths(f"{run}/in", f"{run}/staged", f"{run}/quarantine", f"{run}/ck")
    _land(spark, ROWS[:4], paths.source, RAW_ACTIVITY)
    _await(start_stage_activity_stream(spark, paths))
    _land(spark, ROWS[4:], paths.source, RAW_ACTIVITY)
    _await(start_stage_activity_stream(spark, paths))
    _await(start_stage_activity_stream(spark, paths))
    raw = spark.createDataFrame(ROWS, RAW_ACTIVITY)
    want = sorted(map(repr, staging.stage_activity(raw, keep_loaded_at=True).collect()))
    assert sorted(map(repr, read_staged(spark, paths).collect())) == want
    reasons = sorted(r.reason for r in read_quarantine(spark, paths).collect())
    assert reasons == ["missing_both_dates", "missing_from_date", "missing_to_date", "reversed_dates"]


def test_counts_stream_updates_old_months(spark):
    run = new_run_dir(spark, "test_counts_stream")
    _land(spark, ROWS[:2], f"{run}/in", RAW_ACTIVITY)
    _await([start_monthly_active_counts_stream(spark, f"{run}/in", f"{run}/out", f"{run}/ck")])
    late = [(7, 70, date(2024, 1, 3), date(2024, 1, 3), datetime(2025, 6, 1))]
    _land(spark, ROWS[2:] + late, f"{run}/in", RAW_ACTIVITY)
    _await([start_monthly_active_counts_stream(spark, f"{run}/in", f"{run}/out", f"{run}/ck")])
    got = {r.activity_month: r.active_customers for r in read_counts(spark, f"{run}/out").collect()}
    assert got == {date(2024, 1, 1): 2, date(2024, 2, 1): 2, date(2024, 3, 1): 1, date(2024, 4, 1): 1}


@pytest.mark.parametrize("markers", ["true", "false"])
def test_history_stream_equals_batch_history(spark, markers):
    # Success markers of the file committer may be switched off.
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.sparkContext._jsc.hadoopConfiguration().set(setting, markers)
    try:
        _compare_history_stream(spark)
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset(setting)


def _compare_history_stream(spark):
    t1, t2, t3 = datetime(2025, 1, 5, 3), datetime(2025, 2, 5, 3), datetime(2025, 3, 5, 3)
    rows = [(1, "A", t1), (2, "B", t1), (1, "A", t2), (2, "C", t2), (3, None, t2), (2, "B", t3), (3, "A", t3)]
    run = new_run_dir(spark, "test_history_stream")
    sink = HistoryStreamSink(SnapshotStore(f"{run}/history"), f"{run}/pending")
    pieces = [rows[:1], rows[1:3], rows[3:5], rows[5:]]
    for i, piece in enumerate(pieces):
        _land(spark, piece, f"{run}/in", ACQ_ORDER_EXTRACTS)
        if i in (1, 3):
            _await([start_history_stream(spark, f"{run}/in", sink, f"{run}/ck", max_files_per_trigger=1)])
    streamed = sink.flush(spark)
    batch = history.apply_batches(history.empty_history(spark), spark.createDataFrame(rows, ACQ_ORDER_EXTRACTS))
    key = F.col("customer_id"), F.col("valid_from")
    assert sorted(map(repr, streamed.orderBy(*key).collect())) == sorted(map(repr, batch.orderBy(*key).collect()))
