"""Staging, dimension, intermediate models and the three retention marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.docs import COLUMN_DOCS, TABLE_DOCS
from cohortflow.functions import spread
from cohortflow.operators import activity, cohorts, dimension, monthly, retention, staging
from cohortflow.plans.concurrency import run_together
from cohortflow.schemas import (
    DIM_CUSTOMERS,
    FCT_COHORT_RETENTION,
    FCT_CUSTOMER_RETENTION,
    FCT_MONTHLY_METRICS,
    SEGMENT,
)
from cohortflow.sources import new_run_dir, read_source, source_partitions, source_version
from cohortflow.sources.sinks import (
    is_built_from,
    publish_table,
    publish_view,
    register_table,
    shuffle_partitions,
    write_clustered,
    write_table,
)
from cohortflow.sources.storage import StoredTable


@dataclass
class Staged:
    """The three staged inputs of the marts, published as views, and the partitions for work by customer."""

    customers: DataFrame
    acq_orders: DataFrame
    activity: DataFrame
    partitions: int | None = None


def stage_all(spark: SparkSession, data_dir: str) -> Staged:
    """Read the raw tables with declared schemas and publish the staging views."""
    customers = publish_view(staging.stage_customers(read_source(spark, data_dir, "raw_customers")), "stg_customers")
    acq = publish_view(staging.stage_acq_orders(read_source(spark, data_dir, "raw_acq_orders")), "stg_acq_orders")
    act = publish_view(staging.stage_activity(read_source(spark, data_dir, "raw_activity")), "stg_activity")
    return Staged(customers, acq, act, source_partitions(spark, data_dir, "raw_activity"))


def fact_from_staged(st: Staged) -> DataFrame:
    """The customer retention fact over staged inputs, as a lazy plan."""
    segments = dimension.segment_copies(st.customers, st.acq_orders, st.partitions)
    return retention.customer_retention_fact(st.activity, segments, st.partitions)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer retention fact from the raw tables, as a lazy plan."""
    return fact_from_staged(stage_all(spark, data_dir))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers, published as view ``stg_customers``."""
    return stage_all(spark, data_dir).customers


def stage_acq_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged acquisitions, published as view ``stg_acq_orders``."""
    return stage_all(spark, data_dir).acq_orders


def stage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid periods with duration and start month/year, published as view ``stg_activity``."""
    return stage_all(spark, data_dir).activity


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension, published as catalogued table ``dim_customers``."""
    st = stage_all(spark, data_dir)
    dim = dimension.dim_customers(st.customers, st.acq_orders)
    run = new_run_dir(spark, "dim_customers")
    stored = publish_table(spark, dim, "dim_customers", f"{run}/dim_customers", schema=DIM_CUSTOMERS)
    return stored.read(spark)


def customer_activity_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first valid start and cohort, published as a view."""
    st = stage_all(spark, data_dir)
    return publish_view(activity.customer_activity_first(st.activity), "int_customer_activity_first")


def customer_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active months per customer, published as a view."""
    st = stage_all(spark, data_dir)
    return publish_view(activity.customer_activity_monthly(st.activity), "int_customer_activity_monthly")


def store_fact(spark: SparkSession, fact: DataFrame, run: str):
    """Write the fact partitioned by month, clustered by cohort and segment."""
    return write_clustered(
        fact,
        f"{run}/fct_customer_retention",
        "activity_month",
        ("cohort_month", *SEGMENT),
        schema=FCT_CUSTOMER_RETENTION,
        derived=retention.cohort_columns(),
    )


def store_cohort_retention(spark: SparkSession, mart: DataFrame, run: str):
    """Write the cohort mart partitioned by cohort month, clustered by segment."""
    return write_clustered(
        mart,
        f"{run}/fct_cohort_retention",
        "cohort_month",
        SEGMENT,
        schema=FCT_COHORT_RETENTION,
        writers=shuffle_partitions(spark),
    )


def store_monthly_metrics(spark: SparkSession, mart: DataFrame, run: str):
    """Write the monthly mart partitioned by activity month, clustered by segment."""
    return write_clustered(
        mart,
        f"{run}/fct_monthly_metrics",
        "activity_month",
        SEGMENT,
        schema=FCT_MONTHLY_METRICS,
        writers=shuffle_partitions(spark),
    )


def counted_fact(spark: SparkSession, fact: StoredTable, partitions: int | None, run: str) -> DataFrame:
    """The stored fact's customers, dealt out and counted once for both marts."""
    by_customer = spread(fact.read(spark), partitions, "customer_id")
    return write_table(monthly.count_by_cohort(by_customer), f"{run}/customer_counts").read(spark)


def store_marts(spark: SparkSession, fact: StoredTable, partitions: int | None, run: str) -> list[StoredTable]:
    """Write the cohort and the monthly mart from the stored fact."""
    counts = counted_fact(spark, fact, partitions, run)
    return run_together(
        [
            lambda: store_cohort_retention(spark, cohorts.cohort_retention(counts), run),
            lambda: store_monthly_metrics(spark, monthly.monthly_metrics(counts), run),
        ]
    )


FACT_SOURCES = ("raw_activity", "raw_customers", "raw_acq_orders")


def _named(spark: SparkSession, mart: StoredTable, version: str) -> StoredTable:
    """Make a freshly stored mart readable by its name, noting the version of its sources."""
    register_table(spark, mart, COLUMN_DOCS[mart.name], TABLE_DOCS[mart.name], version)
    return mart


def stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A mart as last stored under its name; built and stored first if there is none from the present sources."""
    build = {"fct_customer_retention": customer_retention_fact, "fct_monthly_metrics": monthly_metrics}[name]
    if not is_built_from(spark, name, source_version(spark, data_dir, *FACT_SOURCES)):
        build(spark, data_dir)
    return spark.table(name)


def stored_or_planned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact dealt by customer for a single count: as stored, or else as a plan, without storing it first."""
    if is_built_from(spark, "fct_customer_retention", source_version(spark, data_dir, *FACT_SOURCES)):
        return fact_by_customer(spark, data_dir)
    return build_fact(spark, data_dir)


def fact_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact for counts of distinct customers, a large one dealt out by customer once."""
    fact = stored_mart(spark, data_dir, "fct_customer_retention")
    return spread(fact, source_partitions(spark, data_dir, "raw_activity"), "customer_id")


def customer_retention_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer-month labelled new, retained or reactivated, with cohort and segment; stored as ``fct_customer_retention``."""
    run, version = new_run_dir(spark, "customer_retention_fact"), source_version(spark, data_dir, *FACT_SOURCES)
    return _named(spark, store_fact(spark, build_fact(spark, data_dir), run), version).read(spark)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curve of each cohort and segment with rates and running totals; stored as ``fct_cohort_retention``."""
    run, version = new_run_dir(spark, "cohort_retention"), source_version(spark, data_dir, *FACT_SOURCES)
    mart = cohorts.cohort_retention(build_fact(spark, data_dir))
    return _named(spark, store_cohort_retention(spark, mart, run), version).read(spark)


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active, new, retained, reactivated and churned customers with rates per segment; stored as ``fct_monthly_metrics``."""
    run, version = new_run_dir(spark, "monthly_metrics"), source_version(spark, data_dir, *FACT_SOURCES)
    mart = monthly.monthly_metrics(build_fact(spark, data_dir))
    return _named(spark, store_monthly_metrics(spark, mart, run), version).read(spark)


def retention_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build: staging views, dimension, intermediates, fact, then both marts.

    The fact is stored once and both marts read the stored fact, so the
    expensive customer shuffle runs once per night. Returns rows written per
    relation, counted from storage.
    """
    run, version = new_run_dir(spark, "retention_build_all"), source_version(spark, data_dir, *FACT_SOURCES)
    st = stage_all(spark, data_dir)
    publish_view(activity.customer_activity_first(st.activity), "int_customer_activity_first")
    publish_view(activity.customer_activity_monthly(st.activity), "int_customer_activity_monthly")
    dim = publish_table(
        spark,
        dimension.dim_customers(st.customers, st.acq_orders),
        "dim_customers",
        f"{run}/dim_customers",
        schema=DIM_CUSTOMERS,
    )
    dim_df = dim.read(spark)
    fact = store_fact(spark, retention.customer_retention_fact(st.activity, dim_df, st.partitions), run)
    cohort, month = store_marts(spark, fact, st.partitions, run)
    for mart in (fact, cohort, month):
        _named(spark, mart, version)
    counts = [
        t.read(spark).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("relation"), "row_count")
        for n, t in [
            ("dim_customers", dim),
            ("fct_customer_retention", fact),
            ("fct_cohort_retention", cohort),
            ("fct_monthly_metrics", month),
        ]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
