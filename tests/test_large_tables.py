"""Work on large tables is dealt into partitions that grow with them, with the same rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from cohortflow.operators import activity, cohorts, dimension, history, lifecycle, monthly, retention
from cohortflow.plans import checks, marts, reports
from cohortflow.plans import history as history_jobs
from cohortflow.schemas import ACQ_ORDER_EXTRACTS
from cohortflow.sources import new_run_dir, source_partitions, tables
from cohortflow.sources.sinks import layout


@pytest.fixture()
def small_partitions(monkeypatch):
    """Lets the test tables count as large ones."""
    monkeypatch.setattr(tables, "PARTITION_BYTES", 2048)


def rows(df):
    return sorted(map(repr, df.collect()))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_of_a_large_table_is_dealt_by_its_size(spark, sf0001, small_partitions):
    n = source_partitions(spark, sf0001, "raw_activity")
    assert n > spark.sparkContext.defaultParallelism
    st = marts.stage_all(spark, sf0001)
    segments = dimension.segment_copies(st.customers, st.acq_orders)
    plain, dealt = retention.customer_retention_fact(st.activity, segments), marts.build_fact(spark, sf0001)
    assert f"{n}), REPARTITION_BY_NUM" in plan(dealt)
    assert rows(plain) == rows(dealt)
    assert rows(monthly.monthly_metrics(plain)) == rows(monthly.monthly_metrics(dealt))
    assert rows(monthly.kpi_cube(plain)) == rows(monthly.kpi_cube(dealt, n))


def test_months_of_a_large_table_are_made_after_customers_are_dealt(spark):
    # A made-up busy account with many periods over the same two months.
    busy = [(1, date(2024, 1, 1 + d % 28), date(2024, 2, 1 + d % 20)) for d in range(500)]
    others = [(c, date(2024, 1, 5), date(2024, 1 + c % 12, 5)) for c in range(2, 40)] + [(None, date(2024, 3, 1), date(2024, 3, 2))]
    periods = spark.createDataFrame(busy + others, "customer_id bigint, from_date date, to_date date")
    assert activity.month_spans(periods, 13).where("customer_id = 1").count() == 1
    dealt = retention.customer_months(periods, 13)
    above_explode = plan(dealt).split("Generate explode")[0]
    assert "Exchange" not in above_explode
    assert rows(dealt) == rows(retention.customer_months(periods))
    assert rows(activity.customer_activity_monthly(periods, 13)) == rows(activity.customer_activity_monthly(periods))


def test_stored_fact_moves_no_columns_that_follow_from_others(spark, sf0001):
    fact = marts.build_fact(spark, sf0001)
    arranged = layout(fact, "activity_month", (), None, retention.cohort_columns())
    moved = arranged._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]
    assert "AS cohort_year" not in moved and "AS months_since_cohort" not in moved
    assert arranged.schema == fact.schema
    assert rows(marts.store_fact(spark, fact, new_run_dir(spark, "fact")).read(spark)) == rows(fact)


def test_reports_and_checks_of_large_tables_have_the_same_rows(spark, sf0001, monkeypatch):
    jobs = (reports.monthly_metrics_restatement, history_jobs.group_trend_as_recorded, checks.check_retained_bound, checks.check_active_components)
    plain = [rows(job(spark, sf0001)) for job in jobs]
    monkeypatch.setattr(tables, "PARTITION_BYTES", 2048)
    for job, expected in zip(jobs, plain):
        dealt = job(spark, sf0001)
        assert "REPARTITION_BY_NUM" in plan(dealt)
        assert rows(dealt) == expected


def test_small_tables_are_left_to_spark(spark, sf0001):
    assert source_partitions(spark, sf0001, "raw_activity") is None


def test_status_flow_reads_the_fact_once(spark, sf0001):
    flow = lifecycle.customer_status_flow(marts.build_fact(spark, sf0001), "2025-06-01")
    assert "Union" not in plan(flow)


def test_history_moves_no_version_ids(spark):
    at = [datetime(2025, m, 5, tzinfo=timezone.utc) for m in (1, 2)]
    first, second = (spark.createDataFrame([(c, g, t) for c in range(9)], ACQ_ORDER_EXTRACTS) for g, t in zip("AB", at))
    before = history.apply_batches(history.empty_history(spark), first)
    dealt = history.apply_observations(before, history.usable_observations(second), 13)
    assert "customer_id" in plan(dealt) and "13), REPARTITION_BY_NUM" in plan(dealt)
    assert rows(dealt) == rows(history.apply_batches(before, second))


def test_months_of_a_large_table_are_not_removed_again_once_made(spark):
    # Made-up periods that overlap, contain each other, touch and leave gaps.
    months = [(1, 1, 3), (1, 2, 2), (1, 2, 6), (1, 9, 9), (1, 10, 12), (2, 5, 5), (None, 3, 4), (None, 1, 3)]
    periods = spark.createDataFrame([(c, date(2024, a, 7), date(2024, b, 9)) for c, a, b in months], "customer_id bigint, from_date date, to_date date")
    dealt = retention.customer_months(periods, 13)
    assert "Aggregate" not in plan(dealt).split("Generate explode")[0]
    assert rows(dealt) == rows(retention.customer_months(periods))


def test_both_marts_come_from_one_count_of_customers(spark, sf0001):
    fact = marts.build_fact(spark, sf0001)
    counts = monthly.count_by_cohort(fact)
    assert "customer_id" not in counts.columns
    assert rows(monthly.monthly_metrics(counts)) == rows(monthly.monthly_metrics(fact))
    assert rows(cohorts.cohort_retention(counts)) == rows(cohorts.cohort_retention(fact))
