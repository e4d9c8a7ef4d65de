"""Cohort retention mart: the retention curve of every cohort and segment.

Distinct customers are counted in two grouped steps instead of several
``countDistinct`` (which would copy each row once per distinct count): first
one row per (group, customer) with the flags' maxima, then plain conditional
counts. The cohort size of a (cohort, country, group) is the number of distinct
customers active in the cohort month itself, i.e. the active count at age 0 of
the same curve, so it is read with a window over the small aggregated curve
instead of a second aggregation and join; it is NULL when any of the three
keys is NULL, as an equality join would leave it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import safe_divide
from cohortflow.schemas import FCT_COHORT_RETENTION, SEGMENT

CURVE_KEYS = ("cohort_month", *SEGMENT, "months_since_cohort")


def cohort_period_counts(fact: DataFrame) -> DataFrame:
    """Distinct active, retained and reactivated customers per cohort, segment and age.

    ``fact`` may be given already counted by ``monthly.count_by_cohort``.
    """
    if "active_customers" in fact.columns:
        counts = ("active_customers", "retained_customers", "reactivated_customers")
        return fact.groupBy(*CURVE_KEYS).agg(*[F.sum(c).alias(c) for c in counts])
    per_customer = fact.groupBy(*CURVE_KEYS, "customer_id").agg(
        F.max("is_retained_from_previous_month").alias("retained"),
        F.max("is_reactivation").alias("reactivated"),
    )
    cid = F.col("customer_id")
    return per_customer.groupBy(*CURVE_KEYS).agg(
        F.count(cid).alias("active_customers"),
        F.count(F.when(F.col("retained") == 1, cid)).alias("retained_customers"),
        F.count(F.when(F.col("reactivated") == 1, cid)).alias("reactivated_customers"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Cohort curve with sizes, rates, running totals and previous-age rates."""
    counts = cohort_period_counts(fact)
    curve = Window.partitionBy("cohort_month", *SEGMENT)
    by_age = curve.orderBy(F.asc_nulls_first("months_since_cohort"))
    keys_present = F.col("cohort_month").isNotNull() & F.col("customer_country").isNotNull() & F.col(
        "business_group"
    ).isNotNull()
    age0_active = F.max(F.when(F.col("months_since_cohort") == 0, F.col("active_customers"))).over(curve)

    sized = counts.select(
        *CURVE_KEYS,
        F.when(keys_present, age0_active).alias("cohort_size"),
        "active_customers",
        "retained_customers",
        "reactivated_customers",
        F.sum("active_customers")
        .over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cumulative_active_customers"),
    )
    rated = sized.select(
        "*",
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
        safe_divide("retained_customers", "active_customers").alias("mom_retention_rate"),
    ).withColumn("churn_rate", F.lit(1.0) - F.col("retention_rate"))
    out = rated.select(
        "*",
        F.lag("retention_rate").over(by_age).alias("previous_retention_rate"),
        F.lag("churn_rate").over(by_age).alias("previous_churn_rate"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FCT_COHORT_RETENTION.fields])
