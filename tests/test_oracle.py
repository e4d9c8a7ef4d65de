"""Jobs compared with their DuckDB reference SQL on the small and the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from cohortflow.operators import (
    activity,
    cohorts,
    dimension,
    history,
    lifecycle,
    monthly,
    profiling,
    quality,
    reports,
    retention,
    staging,
)
from cohortflow.plans import checks, marts, profiling as profiling_jobs, reports as report_jobs
from cohortflow.plans import history as history_jobs

CASES = {
    "stage_customers": (marts.stage_customers, staging.STAGE_CUSTOMERS_SQL),
    "stage_acq_orders": (marts.stage_acq_orders, staging.STAGE_ACQ_ORDERS_SQL),
    "stage_activity": (marts.stage_activity, staging.STAGE_ACTIVITY_SQL),
    "dim_customers": (marts.dim_customers, dimension.DIM_CUSTOMERS_SQL),
    "customer_activity_first": (marts.customer_activity_first, activity.CUSTOMER_ACTIVITY_FIRST_SQL),
    "customer_activity_monthly": (marts.customer_activity_monthly, activity.CUSTOMER_ACTIVITY_MONTHLY_SQL),
    "check_activity_not_null": (checks.check_activity_not_null, quality.CHECK_ACTIVITY_NOT_NULL_SQL),
    "check_customers_unique": (checks.check_customers_unique, quality.CHECK_CUSTOMERS_UNIQUE_SQL),
    "check_country_accepted": (checks.check_country_accepted, quality.CHECK_COUNTRY_ACCEPTED_SQL),
    "check_group_in_taxonomy": (checks.check_group_in_taxonomy, quality.CHECK_GROUP_IN_TAXONOMY_SQL),
    "check_one_group_per_customer": (checks.check_one_group_per_customer, quality.CHECK_ONE_GROUP_PER_CUSTOMER_SQL),
    "check_activity_volume_spike": (checks.check_activity_volume_spike, quality.CHECK_VOLUME_SPIKE_SQL),
    "snapshot_history_listing": (history_jobs.snapshot_history_listing, history.SNAPSHOT_HISTORY_LISTING_SQL),
    "snapshot_as_of": (history_jobs.snapshot_as_of, history.SNAPSHOT_AS_OF_SQL),
    "group_change_counts": (history_jobs.group_change_counts, history.GROUP_CHANGE_COUNTS_SQL),
    "source_row_counts": (profiling_jobs.source_row_counts, profiling.SOURCE_ROW_COUNTS_SQL),
    "group_value_counts": (profiling_jobs.group_value_counts, profiling.GROUP_VALUE_COUNTS_SQL),
    "country_value_counts": (profiling_jobs.country_value_counts, profiling.COUNTRY_VALUE_COUNTS_SQL),
    "multi_valued_key_summary": (profiling_jobs.multi_valued_key_summary, profiling.MULTI_VALUED_KEY_SUMMARY_SQL),
    "median_periods_per_customer": (
        profiling_jobs.median_periods_per_customer,
        profiling.MEDIAN_PERIODS_PER_CUSTOMER_SQL,
    ),
    "invalid_period_count": (profiling_jobs.invalid_period_count, profiling.INVALID_PERIOD_COUNT_SQL),
    "subscription_id_uniqueness": (profiling_jobs.subscription_id_uniqueness, profiling.SUBSCRIPTION_ID_UNIQUENESS_SQL),
    "duplicate_subscription_rows": (
        profiling_jobs.duplicate_subscription_rows,
        profiling.DUPLICATE_SUBSCRIPTION_ROWS_SQL,
    ),
    "group_activity_by_month": (profiling_jobs.group_activity_by_month, profiling.GROUP_ACTIVITY_BY_MONTH_SQL),
    "monthly_group_pivot": (profiling_jobs.monthly_group_pivot, profiling.MONTHLY_GROUP_PIVOT_SQL),
    "daily_group_pivot": (profiling_jobs.daily_group_pivot, profiling.DAILY_GROUP_PIVOT_SQL),
    "same_day_share": (profiling_jobs.same_day_share, profiling.SAME_DAY_SHARE_SQL),
    "customer_timeline": (profiling_jobs.customer_timeline, profiling.CUSTOMER_TIMELINE_SQL),
    "activity_preview": (profiling_jobs.activity_preview, profiling.ACTIVITY_PREVIEW_SQL),
    "activity_with_group": (profiling_jobs.activity_with_group, profiling.ACTIVITY_WITH_GROUP_SQL),
    "late_arrival_profile": (profiling_jobs.late_arrival_profile, profiling.LATE_ARRIVAL_PROFILE_SQL),
    "quarantine_invalid_periods": (profiling_jobs.quarantine_invalid_periods, staging.QUARANTINE_INVALID_PERIODS_SQL),
    "load_seeds": (profiling_jobs.load_seeds, profiling.LOAD_SEEDS_SQL),
    "cohort_retention_matrix": (report_jobs.cohort_retention_matrix, lifecycle.LIFECYCLE_SQL["cohort_retention_matrix"]),
    "customer_lifetime_summary": (
        report_jobs.customer_lifetime_summary,
        lifecycle.LIFECYCLE_SQL["customer_lifetime_summary"],
    ),
    "reactivation_gap_distribution": (
        report_jobs.reactivation_gap_distribution,
        lifecycle.LIFECYCLE_SQL["reactivation_gap_distribution"],
    ),
    "cohort_restatement": (report_jobs.cohort_restatement, lifecycle.LIFECYCLE_SQL["cohort_restatement"]),
    "activity_customers_without_profile": (
        report_jobs.activity_customers_without_profile,
        lifecycle.LIFECYCLE_SQL["activity_customers_without_profile"],
    ),
    "subscription_length_by_group": (
        report_jobs.subscription_length_by_group,
        lifecycle.LIFECYCLE_SQL["subscription_length_by_group"],
    ),
}

def _dirs():
    root = data_root()
    return {"sf0.001": os.path.join(root, "sf0.001"), "odd": os.path.join(root, "odd")}


@pytest.fixture(scope="module")
def cons():
    return {k: duck(v) for k, v in _dirs().items() if os.path.isdir(v)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, cons, name, tables):
    if tables not in cons:
        pytest.skip(f"no {tables} tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, _dirs()[tables]), cons[tables], sql)
