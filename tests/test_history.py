"""Type-2 history: the three-batch example, idempotent replay, resume and derived views."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import history
from cohortflow.plans.history import SnapshotStore, advance_snapshot
from cohortflow.schemas import ACQ_ORDER_EXTRACTS
from cohortflow.sources import new_run_dir

T1, T2, T3 = datetime(2020, 1, 1), datetime(2020, 2, 1), datetime(2020, 3, 1)


@pytest.fixture(scope="module")
def extracts(spark):
    # Extract rows are made up for the test; customer 5 conflicts in the last extract.
    rows = [
        (1, "A", T1), (2, "B", T1), (3, None, T1),
        (1, "A", T2), (2, "C", T2), (3, "A", T2), (4, "B", T2), (4, "B", T2),
        (2, "B", T3), (3, "A", T3), (4, "B", T3),
        (5, "A", T3), (5, "B", T3),
    ]
    return spark.createDataFrame(rows, ACQ_ORDER_EXTRACTS)


def _rows(df):
    return sorted(
        ((r.customer_id, r.taxonomy_business_category_group, r.valid_from, r.valid_to, r.change_type) for r in df.collect()),
        key=lambda t: (t[0], t[2]),
    )


EXPECTED = [
    (1, "A", T1, None, "insert"),
    (2, "B", T1, T2, "insert"),
    (2, "C", T2, T3, "update"),
    (2, "B", T3, None, "update"),
    (3, None, T1, T2, "insert"),
    (3, "A", T2, None, "update"),
    (4, "B", T2, None, "insert"),
]


def test_bulk_replay(spark, extracts):
    h = history.apply_batches(history.empty_history(spark), extracts)
    assert _rows(h) == EXPECTED
    assert h.select("version_id").distinct().count() == len(EXPECTED)


def test_batch_by_batch_store_and_idempotent_replay(spark, extracts):
    store = SnapshotStore(new_run_dir(spark, "test_history"))
    h = advance_snapshot(spark, store, extracts)
    assert _rows(h) == EXPECTED
    again = advance_snapshot(spark, store, extracts)
    assert _rows(again) == EXPECTED
    assert len(store.applied(spark)) == 3
    skipped = store.skipped(spark).collect()
    assert [(r.extracted_at, r.customer_id) for r in skipped] == [(T3, 5)]


def test_resume_after_stop(spark, extracts):
    store = SnapshotStore(new_run_dir(spark, "test_history_resume"))
    advance_snapshot(spark, store, extracts.where(F.col("extracted_at") <= F.lit(T2)))
    assert len(store.applied(spark)) == 2
    resumed = advance_snapshot(spark, store, extracts)
    assert _rows(resumed) == EXPECTED


def test_replaying_an_old_batch_on_top_changes_nothing(spark, extracts):
    h = history.apply_batches(history.empty_history(spark), extracts)
    latest_batch = extracts.where(F.col("extracted_at") == F.lit(T3))
    same_again = history.apply_batches(h, latest_batch.withColumn("extracted_at", F.lit(datetime(2020, 4, 1))))
    assert _rows(same_again) == EXPECTED


def test_derived_views(spark, extracts):
    h = history.apply_batches(history.empty_history(spark), extracts)
    as_of = sorted((r.customer_id, r.taxonomy_business_category_group) for r in history.snapshot_as_of(h, "2020-02-15T00:00:00Z").collect())
    assert as_of == [(1, "A"), (2, "C"), (3, "A"), (4, "B")]
    changes = sorted(
        ((r.changed_at, r.previous_group, r.new_group, r.customers) for r in history.group_change_counts(h).collect()),
        key=repr,
    )
    assert changes == sorted([(T2, None, "A", 1), (T2, "B", "C", 1), (T3, "C", "B", 1)], key=repr)
    listing = history.snapshot_history(h).collect()
    assert [(r.customer_id, r.valid_from) for r in listing][:3] == [(1, T1), (2, T3), (2, T2)]
    assert all(r.is_closed == (r.valid_to is not None) for r in listing)


def test_observations_of_a_small_extract_take_few_tasks(spark, monkeypatch):
    used, apply = [], history.apply_observations

    def noting(stored, usable, partitions=None):
        used.append(usable.rdd.getNumPartitions())
        return apply(stored, usable, partitions)

    monkeypatch.setattr(history, "apply_observations", noting)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        extracts = spark.createDataFrame([(c, "a", T1) for c in range(200)], ACQ_ORDER_EXTRACTS)
        got = advance_snapshot(spark, SnapshotStore(new_run_dir(spark, "few_tasks")), extracts)
        assert got.count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(used) < 60
