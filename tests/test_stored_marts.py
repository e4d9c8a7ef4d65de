"""Jobs that read and replace named tables, over a small copy of the raw tables made for each test."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import monthly, retention
from cohortflow.plans import checks, history, marts, reports
from cohortflow.schemas import SOURCE_SCHEMAS
from cohortflow.sources import new_run_dir, read_source

COUNTS = ("active_customers", "new_customers", "retained_customers", "reactivated_customers")


def values(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of made-up raw tables: customer 2 has two countries, customer 4 no customer row."""
    t = datetime(2024, 1, 1)
    periods = [(1, 1, 5), (2, 2, 3), (2, 5, 5), (3, 3, 4), (4, 1, 2), (None, 2, 4), (5, 2, 5)]
    rows = {
        "raw_activity": [(c, i, date(2024, a, 3), date(2024, b, 3), datetime(2025, 2, 1) if c == 5 else t) for i, (c, a, b) in enumerate(periods)],
        "raw_customers": [(1, "Portugal"), (2, "Portugal"), (2, "Ireland"), (3, "ireland"), (5, None), (None, "Narnia")],
        "raw_acq_orders": [(1, "Vision Group"), (2, "Dental Group"), (3, "Odd"), (3, "Vision Group"), (6, "Odd")],
        "acq_order_extracts": [(1, "A", datetime(2024, 2, 5)), (2, "B", datetime(2024, 2, 5)), (2, "C", datetime(2024, 4, 5)), (3, None, datetime(2024, 4, 5))],
        "customer_country": [("Portugal",), ("Ireland",)],
        "taxonomy_business_category": [("Vision Group",), ("Dental Group",)],
    }
    folder = new_run_dir(spark, "test_tables")
    for name, data in rows.items():
        spark.createDataFrame(data, SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def scanned(df):
    return df._jdf.queryExecution().optimizedPlan().toString() + str(df.inputFiles())


def test_feeds_read_the_stored_mart(spark, tables):
    first = reports.retention_trend_total(spark, tables)
    again = reports.retention_trend_total(spark, tables)
    assert values(first) == values(again) and values(first)
    assert "raw_activity" not in scanned(again) and "fct_monthly_metrics" in scanned(again)
    assert set(again.inputFiles()) == set(first.inputFiles())


def test_marts_are_rebuilt_when_their_sources_change(spark, tables, sf0001):
    before = reports.retention_trend_total(spark, tables).count()
    assert reports.retention_trend_total(spark, sf0001).count() > before
    assert reports.retention_trend_total(spark, tables).count() == before


def test_cube_counts_each_customer_once_per_level(spark, tables):
    """By sets of customers; one with two countries is in both, but once in total."""
    cube = reports.dashboard_kpi_cube(spark, tables)
    fact = marts.build_fact(spark, tables).collect()
    for level, segment in monthly.CUBE_LEVELS.items():
        active, kinds = defaultdict(set), defaultdict(Counter)
        for r in fact:
            key = (r.activity_month, *[r[c] for c in segment])
            active[key] |= {r.customer_id} - {None}
        for flag in monthly.FLAGS:
            for key in active:
                mine = {r.customer_id for r in fact if (r.activity_month, *[r[c] for c in segment]) == key and r[flag] and r.customer_id is not None}
                kinds[key][flag] = len(mine)
        later = {k for k in active if any(o[1:] == k[1:] and o[0] < k[0] for o in active)}
        want = [(*k, len(active[k]), *[kinds[k][f] for f in monthly.FLAGS]) for k in later]
        assert values(cube.where(F.col("level") == level), "activity_month", *segment, *COUNTS) == sorted(want, key=repr)
    total = cube.where("level = 'total'")
    assert total.where("active_customers != new_customers + retained_customers + reactivated_customers").count() == 0
    assert values(total, "customer_country", "business_group")[0] == (None, None)


def test_finest_level_of_the_cube_equals_the_monthly_mart(spark, sf0001):
    cube = reports.dashboard_kpi_cube(spark, sf0001)
    columns = [c for c in cube.columns if c != "level"]
    assert values(cube.where("level = 'country_and_group'"), *columns) == values(marts.monthly_metrics(spark, sf0001), *columns)


def test_restatement_lists_exactly_what_late_loads_changed(spark, sf0001):
    cutoff = F.lit(reports.RESTATEMENT_CUTOFF).cast("timestamp")
    st = marts.stage_all(spark, sf0001)
    dim = marts.dimension.dim_customers(st.customers, st.acq_orders)
    raw = read_source(spark, sf0001, "raw_activity")
    keys, compared = monthly.MONTH_KEYS, (*COUNTS, "previous_month_active")
    old, new = (
        {tuple(r[k] for k in keys): r for r in monthly.monthly_metrics(retention.customer_retention_fact(marts.staging.stage_activity(rows), dim)).collect()}
        for rows in (raw.where(F.col("loaded_at") < cutoff), raw)
    )
    want = []
    for key, row in new.items():
        was = old.get(key)
        if key[0] < date(2025, 1, 1) and (was is None or any(was[c] != row[c] for c in compared)):
            want.append((*key, was and was.active_customers, row.active_customers, was and was.retention_rate, row.retention_rate))
    got = reports.monthly_metrics_restatement(spark, sf0001)
    shown = ("published_active_customers", "current_active_customers", "published_retention_rate", "current_retention_rate")
    assert want and values(got, *keys, *shown) == sorted(want, key=repr)


def test_worklist_and_fixed_failure_tables(spark, tables):
    for _ in range(2):
        got = [tuple(r) for r in checks.master_data_worklist(spark, tables).collect()]
        assert got == [
            ("unique", "dim_customers.customer_id", 2, 3),
            ("unique", "stg_customers.customer_id", 2, 3),
            ("accepted_values", "stg_customers.customer_country", 3, 2),
            ("one_group_per_customer", "raw_acq_orders", 3, 2),
            ("relationships", "stg_acq_orders.taxonomy_business_category_group", 3, 2),
            ("unique", "dim_customers.customer_id", 3, 2),
            ("relationships", "stg_acq_orders.taxonomy_business_category_group", 6, 0),
        ]
        assert values(spark.table("failed_accepted_values__stg_customers__customer_country")) == [("Narnia", 1), ("ireland", 1)]


def test_trend_by_group_as_recorded_and_as_of_today(spark, tables):
    got = {(r[0].month, r[1]): tuple(r)[2:] for r in history.group_trend_as_recorded(spark, tables).collect()}
    assert got == {
        (1, "A"): (1, 1), (1, None): (1, 1),
        (2, "A"): (1, 1), (2, "B"): (1, 0), (2, "C"): (0, 1), (2, None): (2, 2),
        (3, "A"): (1, 1), (3, "B"): (1, 0), (3, "C"): (0, 1), (3, None): (2, 2),
        (4, "A"): (1, 1), (4, None): (2, 2),
        (5, "A"): (1, 1), (5, "C"): (1, 1), (5, None): (1, 1),
    }
    assert "acq_order_extracts" not in scanned(history.snapshot_as_of(spark, tables))


def test_an_extract_leaves_closed_versions_untouched(spark, sf0001):
    def files(root):
        root = root.removeprefix("file:")
        found = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if "state=closed" in d]
        return {f: os.stat(f).st_mtime_ns for f in found}

    extracts = read_source(spark, sf0001, "acq_order_extracts")
    store = history.SnapshotStore(new_run_dir(spark, "test_closed"))
    early = extracts.where(F.col("extracted_at") < "2025-06-01")
    history.advance_snapshot(spark, store, early)
    before = files(store.versions_path)
    whole = history.advance_snapshot(spark, store, extracts)
    after = files(store.versions_path)
    assert before and before.items() < after.items()
    replayed = history.history.apply_batches(history.history.empty_history(spark), extracts)
    assert values(whole) == values(replayed)
