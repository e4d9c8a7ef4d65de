"""Dashboard feeds and lifecycle analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.docs import COLUMN_DOCS, TABLE_DOCS
from cohortflow.functions import months_since, spread
from cohortflow.operators import dimension, lifecycle, master_data, monthly, nowcast, reports, retention, staging, tenure
from cohortflow.operators.activity import expand_months, month_spans
from cohortflow.plans.marts import FACT_SOURCES, fact_by_customer, stage_all, stored_mart
from cohortflow.schemas import KPI_CUBE
from cohortflow.sources import new_run_dir, read_source, source_partitions, source_version
from cohortflow.sources.sinks import publish_table, write_table
from cohortflow.sources.seeds import COUNTRY_DISPLAY_ORDER, seed_values

RESTATEMENT_CUTOFF = "2025-01-01T00:00:00Z"
NOWCAST_MONTH = date(2024, 12, 1)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "fct_monthly_metrics")


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_mart(spark, data_dir, "fct_customer_retention")


def retention_trend_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide monthly active customers, retention and churn from summed segment counts."""
    return reports.retention_trend(_metrics(spark, data_dir))


def retention_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month: active customers, retention and churn from summed segment counts."""
    return reports.retention_trend(_metrics(spark, data_dir), by=("customer_country",))


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention rate by month and accepted country."""
    trend = reports.retention_trend(_metrics(spark, data_dir), by=("customer_country",))
    countries = seed_values(read_source(spark, data_dir, "customer_country"), "customer_country", COUNTRY_DISPLAY_ORDER)
    return reports.retention_heatmap(trend, countries)


def metric_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metric rows whose previous segment row is not the month before."""
    m = monthly.drop_first_period(monthly.monthly_metrics_with_previous(fact_by_customer(spark, data_dir)))
    gap = months_since("activity_month", "previous_month") - 1
    return m.where(gap >= 1).select(
        "activity_month",
        "customer_country",
        "business_group",
        "previous_month",
        gap.alias("months_skipped"),
        "previous_month_active",
        "churned_customers",
    )


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_all(spark, data_dir).activity


def _with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_activity(read_source(spark, data_dir, "raw_activity"), keep_loaded_at=True)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort triangle across segments: share active 0 to 12 months after the first month."""
    return lifecycle.cohort_retention_matrix(_staged(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active month, active months, tenure and reactivations per customer."""
    return lifecycle.customer_lifetime_summary(_staged(spark, data_dir))


def reactivation_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactivations by the number of inactive months before them."""
    return lifecycle.reactivation_gap_distribution(_staged(spark, data_dir))


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose cohort moves once periods loaded from 2025-01-01 count."""
    return lifecycle.cohort_restatement(_with_load_time(spark, data_dir), RESTATEMENT_CUTOFF)


def activity_customers_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with valid activity but no customer row."""
    return lifecycle.customers_without_profile(
        _staged(spark, data_dir),
        read_source(spark, data_dir, "raw_customers"),
        read_source(spark, data_dir, "raw_acq_orders"),
    )


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per month and segment."""
    return lifecycle.approx_monthly_active_customers(_fact(spark, data_dir))


def approx_subscription_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of period length per start year."""
    return lifecycle.approx_subscription_days_quantiles(_staged(spark, data_dir))


def subscription_length_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of valid period lengths per business group."""
    st = stage_all(spark, data_dir)
    return lifecycle.subscription_length_by_group(st.activity, dimension.segment_copies(st.customers, st.acq_orders))


def customer_status_flow(spark: SparkSession, data_dir: str, observed_until: date | None = None) -> DataFrame:
    """New, retained, reactivated and churned customers per month and segment, churn dated when it happens."""
    until = observed_until or staging.observed_until(_with_load_time(spark, data_dir))
    return lifecycle.customer_status_flow(fact_by_customer(spark, data_dir), until)


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metrics at four levels from the stored fact, published as table ``dashboard_kpi_cube``."""
    run, version = new_run_dir(spark, "dashboard_kpi_cube"), source_version(spark, data_dir, *FACT_SOURCES)
    name = "dashboard_kpi_cube"
    publish_table(
        spark,
        monthly.kpi_cube(_fact(spark, data_dir), source_partitions(spark, data_dir, "raw_activity")),
        name,
        f"{run}/{name}",
        schema=KPI_CUBE,
        column_comments=COLUMN_DOCS[name],
        table_comment=TABLE_DOCS[name],
        built_from=version,
    )
    return spark.table(name)


def monthly_metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures published by 2025-01-01 that later loads changed, with old and new values.

    Periods are expanded into customer-months once, keeping the first start known by then
    beside the first of all; both versions of the metrics come from there.
    """
    loaded_in_time = F.col("loaded_at") < F.lit(RESTATEMENT_CUTOFF).cast("timestamp")
    st = stage_all(spark, data_dir)
    periods = _with_load_time(spark, data_dir).withColumn("known_from_date", F.when(loaded_in_time, F.col("from_date")))
    spans = month_spans(periods, st.partitions, "known_from_date")
    months = expand_months(spans, "from_date", "known_from_date").groupBy("customer_id", "activity_month")
    run = new_run_dir(spark, "monthly_metrics_restatement")
    stored = write_table(
        months.agg(F.min("from_date").alias("month_first_start"), F.min("known_from_date").alias("known_first_start")),
        f"{run}/customer_months",
    ).read(spark)
    segments = dimension.segment_copies(st.customers, st.acq_orders, st.partitions)
    stored = spread(stored, st.partitions, "customer_id")
    known = stored.where("known_first_start IS NOT NULL").withColumn("month_first_start", F.col("known_first_start"))
    over = F.col("activity_month") < F.to_date(F.lit(RESTATEMENT_CUTOFF[:10]))
    published, current = (monthly.monthly_metrics(retention.label_months(m, segments, st.partitions)).where(over) for m in (known, stored))
    return monthly.restated_metrics(published, current)


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninterrupted subscription spells of each customer, with the gap before each."""
    return tenure.subscription_spells(_staged(spark, data_dir))


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, starting and stopping customers per calendar day."""
    return tenure.daily_active_customers(subscription_spells(spark, data_dir))


def activity_load_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, the earliest month that its rows can change in the marts."""
    return tenure.activity_load_watermark(read_source(spark, data_dir, "raw_activity"))


def first_lapse_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new customers still active without a break, per business group and tenure."""
    st = stage_all(spark, data_dir)
    segments = dimension.segment_copies(st.customers, st.acq_orders)
    return tenure.first_lapse_survival(st.activity, segments, staging.data_month(st.activity))


def cohort_revenue_free_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected remaining active months per cohort, a lifetime value without prices."""
    periods = _staged(spark, data_dir)
    return tenure.remaining_months_by_cohort(periods, staging.data_month(periods))


def retention_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each segment adds to the monthly change in retention: its own rate, and its share of customers."""
    return reports.retention_change_drivers(_metrics(spark, data_dir))


def subscription_end_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended subscriptions per month and segment: switched to another, returned later or stayed away."""
    st, periods = stage_all(spark, data_dir), _with_load_time(spark, data_dir)
    segments = dimension.segment_copies(st.customers, st.acq_orders)
    return tenure.subscription_end_outcomes(periods, segments, staging.data_day(periods))


def active_customers_nowcast(spark: SparkSession, data_dir: str, month: date = NOWCAST_MONTH) -> DataFrame:
    """Active customers that each month is expected to show once late activity is loaded, seen from the end of ``month``."""
    periods = _with_load_time(spark, data_dir)
    first = nowcast.first_load_month(periods) or month
    run = new_run_dir(spark, "active_customers_nowcast")
    by_delay = write_table(nowcast.customers_by_delay(periods, first, month), f"{run}/customers_by_delay").read(spark)
    return nowcast.active_customers_nowcast(by_delay, first, month)


def conformed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with country and business group as the accepted lists spell them.

    Published as table ``conformed_customers``; raw rows with a value that fits no list entry
    are in table ``unrecognised_customer_values``.
    """
    run = new_run_dir(spark, "conformed_customers")
    st = stage_all(spark, data_dir)
    countries = seed_values(read_source(spark, data_dir, "customer_country"), "customer_country")
    groups = seed_values(read_source(spark, data_dir, "taxonomy_business_category"), "business_group")
    by_country = master_data.with_conformed(st.customers, "customer_country", countries)
    by_group = master_data.with_conformed(st.acq_orders, "taxonomy_business_category_group", groups)
    tables = {
        "conformed_customers": master_data.conformed_customers(by_country, by_group),
        "unrecognised_customer_values": master_data.unrecognised(by_country, by_group),
    }
    for name, rows in tables.items():
        publish_table(spark, rows, name, f"{run}/{name}", column_comments=COLUMN_DOCS[name], table_comment=TABLE_DOCS[name])
    return spark.table("conformed_customers")
