"""Data-quality check jobs and the full test run with stored failures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import activity, dimension, monthly, quality, retention
from cohortflow.plans.concurrency import run_together
from cohortflow.plans.marts import Staged, stage_all
from cohortflow.sources import new_run_dir, read_source
from cohortflow.sources.sinks import register_table, store_failures, write_table

ACTIVITY_NOT_NULL_COLUMNS = ("subscription_id", "from_date", "to_date")


def check_customer_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL customer_id count in the staging models, the dimension and the fact.

    The violating rows of each relation are stored in their own failures table.
    """
    run = new_run_dir(spark, "check_customer_id_not_null")
    st = stage_all(spark, data_dir)
    dim = dimension.dim_customers(st.customers, st.acq_orders)
    fact = retention.customer_retention_fact(st.activity, dim, st.partitions)
    relations = [
        ("stg_customers", st.customers),
        ("stg_acq_orders", st.acq_orders),
        ("stg_activity", st.activity),
        ("dim_customers", dim),
        ("fct_customer_retention", fact),
    ]
    stored = run_together(
        [(lambda n=n, df=df: store_failures(quality.check_not_null(df, "customer_id"), run, f"not_null_{n}")) for n, df in relations]
    )
    return _union([_count_rows(t.read(spark), n) for (n, _), t in zip(relations, stored)])


def _count_rows(df: DataFrame, label: str, label_col: str = "relation", count_col: str = "failures") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_activity_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw periods with a NULL subscription_id, from_date or to_date, naming which."""
    raw = read_source(spark, data_dir, "raw_activity")
    return quality.check_any_null(raw, ACTIVITY_NOT_NULL_COLUMNS)


def check_customers_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids occurring more than once in staged customers or the dimension."""
    st = stage_all(spark, data_dir)
    dim = dimension.dim_customers(st.customers, st.acq_orders)
    parts = [
        quality.check_unique(df, "customer_id").select(F.lit(n).alias("relation"), "customer_id", "occurrences")
        for n, df in [("stg_customers", st.customers), ("dim_customers", dim)]
    ]
    return parts[0].unionByName(parts[1])


def check_country_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged country values outside the accepted country list (a warning)."""
    st = stage_all(spark, data_dir)
    seeds = read_source(spark, data_dir, "customer_country")
    return quality.check_accepted_values(st.customers, "customer_country", seeds, "customer_country")


def check_group_in_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged acquisition groups absent from the business-group taxonomy (a warning)."""
    st = stage_all(spark, data_dir)
    taxonomy = read_source(spark, data_dir, "taxonomy_business_category")
    return quality.check_relationships(st.acq_orders, "taxonomy_business_category_group", taxonomy, "business_group")


def check_one_group_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers acquired into more than one business group."""
    raw = read_source(spark, data_dir, "raw_acq_orders")
    return quality.check_one_value_per_key(raw, "customer_id", "taxonomy_business_category_group")


def _metrics(st: Staged) -> DataFrame:
    dim = dimension.dim_customers(st.customers, st.acq_orders, st.partitions)
    return monthly.monthly_metrics(retention.customer_retention_fact(st.activity, dim, st.partitions))


def check_active_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows where active differs from new + retained + reactivated."""
    return quality.check_active_components(_metrics(stage_all(spark, data_dir)))


def check_retained_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten monthly rows where retained exceeds the previous month's active."""
    return quality.check_retained_bound(_metrics(stage_all(spark, data_dir)))


def check_activity_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start months since 2024-01 whose staged period count rose by more than 50%."""
    return quality.check_volume_spike(stage_all(spark, data_dir).activity)


@dataclass(frozen=True)
class CheckSpec:
    check_type: str
    target: str
    severity: str

    @property
    def table(self) -> str:
        """Name of the table that holds the failing rows of the latest run."""
        return f"failed_{self.check_type}__{self.target.replace('.', '__')}"


def _store_failures(spark: SparkSession, run: str, checks: list[tuple[CheckSpec, DataFrame]]) -> list[DataFrame]:
    """Store each check's failing rows and show them, in place of the last run's, under the check's table name."""

    def store(spec: CheckSpec, violations: DataFrame) -> DataFrame:
        stored = store_failures(violations, f"{run}/failures", spec.table)
        register_table(spark, stored)
        return stored.read(spark)

    return run_together([(lambda spec=spec, v=violations: store(spec, v)) for spec, violations in checks])


def master_data_checks(spark: SparkSession, data_dir: str, st: Staged, dim: DataFrame) -> list[tuple[CheckSpec, DataFrame]]:
    """The five checks of customer and acquisition records, with their failing rows."""
    countries = read_source(spark, data_dir, "customer_country")
    taxonomy = read_source(spark, data_dir, "taxonomy_business_category")
    group = "taxonomy_business_category_group"
    return [
        (CheckSpec("unique", "stg_customers.customer_id", quality.ERROR), quality.check_unique(st.customers, "customer_id")),
        (CheckSpec("unique", "dim_customers.customer_id", quality.ERROR), quality.check_unique(dim, "customer_id")),
        (
            CheckSpec("accepted_values", "stg_customers.customer_country", quality.WARN),
            quality.check_accepted_values(st.customers, "customer_country", countries, "customer_country"),
        ),
        (
            CheckSpec("relationships", f"stg_acq_orders.{group}", quality.WARN),
            quality.check_relationships(st.acq_orders, group, taxonomy, "business_group"),
        ),
        (
            CheckSpec("one_group_per_customer", "raw_acq_orders", quality.ERROR),
            quality.check_one_value_per_key(read_source(spark, data_dir, "raw_acq_orders"), "customer_id", group),
        ),
    ]


def master_data_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers behind failing master-data checks, those with the most months of activity first."""
    run = new_run_dir(spark, "master_data_worklist")
    st = stage_all(spark, data_dir)
    checks = master_data_checks(spark, data_dir, st, dimension.dim_customers(st.customers, st.acq_orders))
    relations = {"accepted_values": st.customers, "relationships": st.acq_orders}
    failing = _union(
        [
            quality.customers_behind(rows, relations.get(spec.check_type)).select(
                F.lit(spec.check_type).alias("check_type"), F.lit(spec.target).alias("target"), "customer_id"
            )
            for (spec, _), rows in zip(checks, _store_failures(spark, run, checks))
        ]
    )
    failing = write_table(failing, f"{run}/worklist").read(spark)
    periods = st.activity.join(failing.select("customer_id").distinct(), "customer_id", "left_semi")
    months = activity.customer_activity_monthly(periods).groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_months"))
    return (
        failing.join(months, "customer_id", "left")
        .select("check_type", "target", "customer_id", F.coalesce("active_months", F.lit(0)).alias("active_months"))
        .orderBy(F.desc("active_months"), "customer_id", "check_type", "target")
    )


def data_tests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all sixteen checks, store each one's failing rows, return one summary row each.

    The dimension, the fact and the monthly mart are built once and stored unpartitioned as
    check inputs (the checks need no month layout); the checks on them read the
    stored tables. Failing rows are written concurrently and can be queried as
    ``failed_<check>__<target>``; each run replaces those of the last. The summary is
    returned even when checks fail.
    """
    run = new_run_dir(spark, "data_tests_run")
    st = stage_all(spark, data_dir)
    dim = write_table(dimension.dim_customers(st.customers, st.acq_orders), f"{run}/dim_customers").read(spark)
    fact = write_table(retention.customer_retention_fact(st.activity, dim, st.partitions), f"{run}/fct_customer_retention").read(spark)
    metrics = write_table(monthly.monthly_metrics(fact), f"{run}/fct_monthly_metrics").read(spark)
    checks = master_data_checks(spark, data_dir, st, dim)
    for rel, df in [
        ("stg_customers", st.customers),
        ("stg_acq_orders", st.acq_orders),
        ("stg_activity", st.activity),
        ("dim_customers", dim),
        ("fct_customer_retention", fact),
    ]:
        checks.append((CheckSpec("not_null", f"{rel}.customer_id", quality.ERROR), quality.check_not_null(df, "customer_id")))
    for col in ACTIVITY_NOT_NULL_COLUMNS:
        checks.append((CheckSpec("not_null", f"stg_activity.{col}", quality.ERROR), quality.check_not_null(st.activity, col)))
    checks += [
        (CheckSpec("active_components", "fct_monthly_metrics", quality.ERROR), quality.check_active_components(metrics)),
        (CheckSpec("retained_bound", "fct_monthly_metrics", quality.ERROR), quality.check_retained_bound(metrics)),
        (CheckSpec("volume_spike", "stg_activity", quality.WARN), quality.check_volume_spike(st.activity)),
    ]

    stored_failures = _store_failures(spark, run, checks)
    summaries = []
    for (spec, _), stored in zip(checks, stored_failures):
        summaries.append(
            stored.agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(spec.check_type).alias("check_type"),
                F.lit(spec.target).alias("target"),
                F.lit(spec.severity).alias("severity"),
                "failures",
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(spec.severity)).alias("status"),
            )
        )
    return _union(summaries)
