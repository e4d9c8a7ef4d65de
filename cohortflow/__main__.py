"""Run one job from the command line: ``python -m cohortflow <job> <data_dir>``.

Prints the first rows of the result. ``--list`` names the
jobs. Spark settings come from the usual ``spark-submit`` / ``SPARK_CONF`` sources;
on a cluster set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse

from cohortflow.plans import checks, history, marts, models, profiling, publishing, reports

JOBS = {
    "stage_customers": marts.stage_customers,
    "stage_acq_orders": marts.stage_acq_orders,
    "stage_activity": marts.stage_activity,
    "dim_customers": marts.dim_customers,
    "customer_activity_first": marts.customer_activity_first,
    "customer_activity_monthly": marts.customer_activity_monthly,
    "customer_retention_fact": marts.customer_retention_fact,
    "cohort_retention": marts.cohort_retention,
    "monthly_metrics": marts.monthly_metrics,
    "retention_build_all": marts.retention_build_all,
    "data_tests_run": checks.data_tests_run,
    "master_data_worklist": checks.master_data_worklist,
    "check_customer_id_not_null": checks.check_customer_id_not_null,
    "check_activity_not_null": checks.check_activity_not_null,
    "check_customers_unique": checks.check_customers_unique,
    "check_country_accepted": checks.check_country_accepted,
    "check_group_in_taxonomy": checks.check_group_in_taxonomy,
    "check_one_group_per_customer": checks.check_one_group_per_customer,
    "check_active_components": checks.check_active_components,
    "check_retained_bound": checks.check_retained_bound,
    "check_activity_volume_spike": checks.check_activity_volume_spike,
    "acq_orders_snapshot": history.acq_orders_snapshot,
    "snapshot_history_listing": history.snapshot_history_listing,
    "snapshot_as_of": history.snapshot_as_of,
    "group_change_counts": history.group_change_counts,
    "source_row_counts": profiling.source_row_counts,
    "group_value_counts": profiling.group_value_counts,
    "country_value_counts": profiling.country_value_counts,
    "multi_valued_key_summary": profiling.multi_valued_key_summary,
    "median_periods_per_customer": profiling.median_periods_per_customer,
    "invalid_period_count": profiling.invalid_period_count,
    "subscription_id_uniqueness": profiling.subscription_id_uniqueness,
    "duplicate_subscription_rows": profiling.duplicate_subscription_rows,
    "group_activity_by_month": profiling.group_activity_by_month,
    "monthly_group_pivot": profiling.monthly_group_pivot,
    "daily_group_pivot": profiling.daily_group_pivot,
    "same_day_share": profiling.same_day_share,
    "customer_timeline": profiling.customer_timeline,
    "activity_preview": profiling.activity_preview,
    "activity_with_group": profiling.activity_with_group,
    "late_arrival_profile": profiling.late_arrival_profile,
    "quarantine_invalid_periods": profiling.quarantine_invalid_periods,
    "load_seeds": profiling.load_seeds,
    "table_catalog": profiling.table_catalog,
    "group_trend_as_recorded": history.group_trend_as_recorded,
    "dashboard_kpi_cube": reports.dashboard_kpi_cube,
    "monthly_metrics_restatement": reports.monthly_metrics_restatement,
    "subscription_spells": reports.subscription_spells,
    "daily_active_customers": reports.daily_active_customers,
    "first_lapse_survival": reports.first_lapse_survival,
    "cohort_revenue_free_ltv": reports.cohort_revenue_free_ltv,
    "activity_load_watermark": reports.activity_load_watermark,
    "retention_change_drivers": reports.retention_change_drivers,
    "subscription_end_outcomes": reports.subscription_end_outcomes,
    "active_customers_nowcast": reports.active_customers_nowcast,
    "conformed_customers": reports.conformed_customers,
    "retention_trend_total": reports.retention_trend_total,
    "retention_trend_by_country": reports.retention_trend_by_country,
    "retention_heatmap": reports.retention_heatmap,
    "metric_gap_months": reports.metric_gap_months,
    "cohort_retention_matrix": reports.cohort_retention_matrix,
    "customer_lifetime_summary": reports.customer_lifetime_summary,
    "reactivation_gap_distribution": reports.reactivation_gap_distribution,
    "cohort_restatement": reports.cohort_restatement,
    "activity_customers_without_profile": reports.activity_customers_without_profile,
    "approx_monthly_active_customers": reports.approx_monthly_active_customers,
    "approx_subscription_days_quantiles": reports.approx_subscription_days_quantiles,
    "subscription_length_by_group": reports.subscription_length_by_group,
    "customer_status_flow": reports.customer_status_flow,
    "expire_mart_partitions": publishing.expire_mart_partitions,
    "publish_documented_marts": publishing.publish_documented_marts,
    "churn_propensity_model": models.churn_propensity_model,
    "active_customers_forecast": models.active_customers_forecast,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortflow", description="Run one retention analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per source table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cohortflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
