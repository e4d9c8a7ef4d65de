"""Monthly metrics mart: active, new, retained, reactivated and churned customers.

Counts are distinct non-NULL customers per (month, country, group), computed in
two grouped steps (per customer, then per group). When the input is the fact
as built in the same plan it is already hash-partitioned by ``customer_id``, so
the first step needs no shuffle and only per-group partial counts move.
Previous values come from the segment's previous *present* month: empty months
are not filled, so a gap reports churn late. Each segment's first month is
dropped last, after all lags.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import safe_divide
from cohortflow.schemas import FCT_MONTHLY_METRICS, KPI_CUBE, SEGMENT

MONTH_KEYS = ("activity_month", *SEGMENT)
FLAGS = ("is_cohort_month", "is_retained_from_previous_month", "is_reactivation")
COUNTS = ("active_customers", "new_customers", "retained_customers", "reactivated_customers")

#: Levels of the dashboard's table, with the segment columns of each.
CUBE_LEVELS = {
    "total": (),
    "country": ("customer_country",),
    "group": ("business_group",),
    "country_and_group": SEGMENT,
}


def count_by_cohort(fact: DataFrame) -> DataFrame:
    """Distinct customers per month, segment and cohort, from which both marts can be made.

    A customer belongs to one cohort, so these counts add up to those of a month and segment.
    """
    return _count_customers(fact, (*MONTH_KEYS, "cohort_month", "months_since_cohort"))


def monthly_counts(fact: DataFrame, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """Distinct active, new, retained and reactivated customers per month and segment.

    ``fact`` may be given already counted by ``count_by_cohort``, for the whole ``SEGMENT`` only.
    """
    keys = ("activity_month", *segment)
    if tuple(segment) == SEGMENT and "active_customers" in fact.columns:
        return fact.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return _count_customers(fact, keys)


def _count_customers(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_customer = fact.groupBy(*keys, "customer_id").agg(
        F.max("is_cohort_month").alias("new"),
        F.max("is_retained_from_previous_month").alias("retained"),
        F.max("is_reactivation").alias("reactivated"),
    )
    cid = F.col("customer_id")
    return per_customer.groupBy(*keys).agg(
        F.count(cid).alias("active_customers"),
        F.count(F.when(F.col("new") == 1, cid)).alias("new_customers"),
        F.count(F.when(F.col("retained") == 1, cid)).alias("retained_customers"),
        F.count(F.when(F.col("reactivated") == 1, cid)).alias("reactivated_customers"),
    )


def with_previous_month(counts: DataFrame, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """Adds the previous present month of the segment and its active count and rates."""
    w = Window.partitionBy(*segment).orderBy("activity_month")
    prev = counts.select(
        "*",
        F.lag("activity_month").over(w).alias("previous_month"),
        F.lag("active_customers").over(w).alias("previous_month_active"),
    ).withColumn("retention_rate", safe_divide("retained_customers", "previous_month_active"))
    return prev.withColumn("previous_month_retention_rate", F.lag("retention_rate").over(w))


def monthly_metrics_with_previous(fact: DataFrame, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """All monthly metric columns plus ``previous_month``, first months still present."""
    m = with_previous_month(monthly_counts(fact, segment), segment)
    churned = F.col("previous_month_active") - F.col("retained_customers")
    return m.select(
        "activity_month",
        *segment,
        "active_customers",
        "new_customers",
        "retained_customers",
        "reactivated_customers",
        "previous_month_active",
        churned.alias("churned_customers"),
        "retention_rate",
        "previous_month_retention_rate",
        (F.col("retention_rate") - F.col("previous_month_retention_rate")).alias("retention_rate_mom_change"),
        safe_divide(churned, "previous_month_active").alias("churn_rate"),
        safe_divide(F.col("active_customers") - F.col("previous_month_active"), "previous_month_active").alias(
            "growth_rate"
        ),
        safe_divide("new_customers", "active_customers").alias("acquisition_rate"),
        "previous_month",
    )


def drop_first_period(df: DataFrame) -> DataFrame:
    """Removes each segment's first month (no previous month to compare with)."""
    return df.where(F.col("previous_month_active").isNotNull())


def monthly_metrics(fact: DataFrame) -> DataFrame:
    """The monthly metrics mart from customer retention fact rows."""
    out = drop_first_period(monthly_metrics_with_previous(fact))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in FCT_MONTHLY_METRICS.fields])


def kpi_cube(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """The monthly metrics in total, per country, per group and per both, as one table with a ``level``.

    Customers are counted anew at every level, since one with two countries counts once in total.
    The fact is shuffled once, by month and customer, into ``partitions`` if given; every level
    counts from there.
    """
    dealt = fact.select(*MONTH_KEYS, "customer_id", *FLAGS).repartition(*filter(None, [partitions]), "activity_month", "customer_id")
    rows = dealt.groupBy(*MONTH_KEYS, "customer_id").agg(*[F.max(flag).alias(flag) for flag in FLAGS])
    levels = []
    for level, segment in CUBE_LEVELS.items():
        metrics = drop_first_period(monthly_metrics_with_previous(rows, segment))
        unused = {c: F.lit(None).cast("string") for c in SEGMENT if c not in segment}
        levels.append(metrics.withColumns({"level": F.lit(level), **unused}).select(*[F.col(f.name).cast(f.dataType) for f in KPI_CUBE.fields]))
    return reduce(DataFrame.unionByName, levels)


def restated_metrics(published: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of monthly metrics that are new or differ from those published, with both values."""
    compared = ("active_customers", "new_customers", "retained_customers", "reactivated_customers", "previous_month_active")
    p, c = published.alias("p"), current.alias("c")
    same_row = reduce(Column.__and__, [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in MONTH_KEYS])
    same_values = reduce(Column.__and__, [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in compared])
    shown = ("active_customers", "new_customers", "retention_rate")
    return (
        c.join(p, same_row, "left")
        .where(F.col("p.activity_month").isNull() | ~same_values)
        .select(
            *[f"c.{k}" for k in MONTH_KEYS],
            *[F.col(f"{side}.{k}").alias(f"{name}_{k}") for k in shown for side, name in (("p", "published"), ("c", "current"))],
            (F.col("c.retention_rate") - F.col("p.retention_rate")).alias("retention_rate_change"),
        )
    )
