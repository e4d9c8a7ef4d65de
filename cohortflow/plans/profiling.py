"""Profiling and exploration jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import profiling, staging
from cohortflow.sources import new_run_dir, read_source
from cohortflow.sources.catalog import table_catalog as catalog_of
from cohortflow.sources.seeds import TAXONOMY_DISPLAY_ORDER, seed_values
from cohortflow.sources.sinks import publish_table, write_table
from cohortflow.sources.tables import table_path

DATA_TABLES = ("raw_customers", "raw_acq_orders", "raw_activity", "acq_order_extracts")
SOURCE_TABLES = (*DATA_TABLES, "customer_country", "taxonomy_business_category")
INSPECTED_GROUPS = ("Unknown", "Fertility Group")
BUSIEST_ACCOUNT = 7777777


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records in each raw data table."""
    return _union([profiling.row_count(read_source(spark, data_dir, t), t) for t in DATA_TABLES])


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each acquisition group value, most frequent first."""
    return profiling.value_counts(read_source(spark, data_dir, "raw_acq_orders"), profiling.ACQ_GROUP)


def country_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each customer country value, most frequent first."""
    return profiling.value_counts(read_source(spark, data_dir, "raw_customers"), "customer_country")


def multi_valued_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several groups, and with several countries."""
    return profiling.multi_valued_keys(
        read_source(spark, data_dir, "raw_acq_orders"), "customer_id", profiling.ACQ_GROUP, "raw_acq_orders"
    ).unionByName(
        profiling.multi_valued_keys(
            read_source(spark, data_dir, "raw_customers"), "customer_id", "customer_country", "raw_customers"
        )
    )


def median_periods_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median number of raw activity records per customer."""
    return profiling.median_rows_per_key(read_source(spark, data_dir, "raw_activity"), "customer_id")


def invalid_period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw periods ending before they start."""
    return profiling.invalid_period_count(read_source(spark, data_dir, "raw_activity"))


def subscription_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether subscription_id is unique, and how many repeats it has."""
    return profiling.key_uniqueness(read_source(spark, data_dir, "raw_activity"), "subscription_id")


def duplicate_subscription_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose subscription_id repeats, grouped by it."""
    raw = read_source(spark, data_dir, "raw_activity")
    return profiling.duplicate_rows(raw, "subscription_id", ("customer_id", "from_date", "to_date", "loaded_at"))


def group_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period counts per start month for the Unknown and Fertility groups."""
    return profiling.group_activity_by_month(
        read_source(spark, data_dir, "raw_activity"), read_source(spark, data_dir, "raw_acq_orders"), INSPECTED_GROUPS
    )


def _taxonomy(spark: SparkSession, data_dir: str) -> list[str]:
    return seed_values(read_source(spark, data_dir, "taxonomy_business_category"), "business_group", TAXONOMY_DISPLAY_ORDER)


def monthly_group_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start month by business group matrix of raw period counts since 2024-01."""
    return profiling.monthly_group_pivot(
        read_source(spark, data_dir, "raw_activity"),
        read_source(spark, data_dir, "raw_acq_orders"),
        _taxonomy(spark, data_dir),
    )


def daily_group_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start day by business group matrix of raw period counts since 2024-07."""
    return profiling.daily_group_pivot(
        read_source(spark, data_dir, "raw_activity"),
        read_source(spark, data_dir, "raw_acq_orders"),
        _taxonomy(spark, data_dir),
    )


def same_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of same-day periods per start month since 2024-01."""
    return profiling.same_day_share(
        read_source(spark, data_dir, "raw_activity"), read_source(spark, data_dir, "raw_acq_orders")
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw periods of the busiest account, by start date."""
    return profiling.customer_timeline(read_source(spark, data_dir, "raw_activity"), BUSIEST_ACCOUNT)


def activity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw activity rows in load order."""
    return profiling.preview(read_source(spark, data_dir, "raw_activity"))


def activity_with_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw period with its acquisition group, before validation."""
    return profiling.activity_with_group(
        read_source(spark, data_dir, "raw_activity"), read_source(spark, data_dir, "raw_acq_orders")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving activity rows per load month."""
    return profiling.late_arrival_profile(read_source(spark, data_dir, "raw_activity"))


def quarantine_invalid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected periods with reasons, written to a quarantine table apart from staging."""
    run = new_run_dir(spark, "quarantine_invalid_periods")
    rejected = staging.quarantine_invalid_periods(read_source(spark, data_dir, "raw_activity"))
    return write_table(rejected, f"{run}/quarantine_activity").read(spark)


def load_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lookup lists, each published as its own table, as (list_name, value) rows."""
    run = new_run_dir(spark, "load_seeds")
    parts = []
    for name, column in (("customer_country", "customer_country"), ("taxonomy_business_category", "business_group")):
        stored = publish_table(spark, read_source(spark, data_dir, name), name, f"{run}/{name}")
        parts.append(stored.read(spark).select(F.lit(name).alias("list_name"), F.col(column).alias("value")))
    return _union(parts)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, row counts and stored sizes of the six source tables."""
    return catalog_of(spark, {t: table_path(data_dir, t) for t in SOURCE_TABLES})
