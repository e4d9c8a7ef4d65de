"""Data-quality checks. Each returns the violating rows; an empty result passes.

Value checks aggregate first (one row per offending value with its count) and
only then compare against the small lookup list, so the comparison never
touches the raw rows. Equality is byte for byte: case, blanks and Unicode form
all count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import pct_change
from cohortflow.operators.dimension import DIM_CUSTOMERS_CTE
from cohortflow.operators.profiling import since_month
from cohortflow.operators.staging import STAGED_ACTIVITY_CTE

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def null_columns(columns: Sequence[str]):
    """Array of the names of ``columns`` that are NULL in the row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def check_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, plus ``null_columns`` naming them."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond).withColumn("null_columns", null_columns(columns))


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame, accepted_column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` not in the accepted list, with ``n_records``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    allowed = accepted.select(F.col(accepted_column).alias("__accepted")).distinct()
    return counts.join(allowed, counts[column] == allowed["__accepted"], "left_anti")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with ``n_records``."""
    return check_accepted_values(child, column, parent, field)


def check_one_value_per_key(df: DataFrame, key: str, column: str, count_name: str = "group_count") -> DataFrame:
    """Keys (NULL is one key) with more than one distinct non-NULL value of ``column``."""
    return (
        df.groupBy(key)
        .agg(F.countDistinct(column).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def customers_behind(failures: DataFrame, relation: DataFrame | None = None) -> DataFrame:
    """Non-NULL customers that a check's failing rows stand for.

    The rows name them, or, if ``relation`` is given, hold values that its rows are looked up by.
    """
    if relation is not None:
        value = next(c for c in failures.columns if c in relation.columns)
        failures = relation.join(failures.select(value), value, "left_semi")
    return failures.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def check_active_components(metrics: DataFrame) -> DataFrame:
    """Monthly rows whose active count differs from new + retained + reactivated."""
    total = F.col("retained_customers") + F.col("reactivated_customers") + F.col("new_customers")
    return metrics.where(F.col("active_customers") != total).select(
        "activity_month",
        "customer_country",
        "business_group",
        "active_customers",
        "new_customers",
        "retained_customers",
        "reactivated_customers",
    )


def check_retained_bound(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """At most ``limit`` monthly rows where retained exceeds the previous month's active."""
    bad = metrics.where(
        F.col("previous_month_active").isNotNull() & (F.col("retained_customers") > F.col("previous_month_active"))
    )
    return bad.limit(limit)


def monthly_record_counts(staged: DataFrame) -> DataFrame:
    """Number of staged periods per start month (repeats included)."""
    return staged.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("record_count"))


def check_volume_spike(staged: DataFrame, since: str = "2024-01-01", threshold: float = 50.0) -> DataFrame:
    """Start months whose period count rose by more than ``threshold`` percent.

    Months before ``since`` are removed, by a filter that reaches the scan, before the
    previous month is looked up, and only rises fire. The window runs over one row per month, a set bounded
    by the calendar, not by the data.
    """
    counts = monthly_record_counts(since_month(staged, "from_date", since))
    w = Window.orderBy("cohort_month")
    with_prev = counts.select(
        "cohort_month", "record_count", F.lag("record_count").over(w).alias("previous_month_count")
    ).withColumn("pct_change", pct_change("record_count", "previous_month_count"))
    return with_prev.where(F.col("pct_change") > threshold)


# DuckDB reference SQL of the checks, over the raw tables and lookup lists.
CHECK_ACTIVITY_NOT_NULL_SQL = """
SELECT customer_id, subscription_id, from_date, to_date, timezone('UTC', loaded_at) AS loaded_at,
       list_filter([CASE WHEN subscription_id IS NULL THEN 'subscription_id' END,
                    CASE WHEN from_date IS NULL THEN 'from_date' END,
                    CASE WHEN to_date IS NULL THEN 'to_date' END], lambda x: x IS NOT NULL) AS null_columns
FROM raw_activity
WHERE subscription_id IS NULL OR from_date IS NULL OR to_date IS NULL
"""

CHECK_COUNTRY_ACCEPTED_SQL = """
SELECT customer_country, count(*) AS n_records
FROM raw_customers
WHERE customer_country IS NOT NULL
  AND customer_country NOT IN (SELECT customer_country FROM customer_country)
GROUP BY customer_country
"""

CHECK_GROUP_IN_TAXONOMY_SQL = """
SELECT taxonomy_business_category_group, count(*) AS n_records
FROM raw_acq_orders
WHERE taxonomy_business_category_group IS NOT NULL
  AND taxonomy_business_category_group NOT IN (SELECT business_group FROM taxonomy_business_category)
GROUP BY taxonomy_business_category_group
"""

CHECK_ONE_GROUP_PER_CUSTOMER_SQL = """
SELECT customer_id, count(DISTINCT taxonomy_business_category_group) AS group_count
FROM raw_acq_orders
GROUP BY customer_id
HAVING count(DISTINCT taxonomy_business_category_group) > 1
"""

CHECK_VOLUME_SPIKE_CTE = """
monthly_record_counts AS (
    SELECT cohort_month, count(*) AS record_count
    FROM stg_activity WHERE cohort_month >= DATE '2024-01-01'
    GROUP BY cohort_month
),
spike_previous AS (
    SELECT *, lag(record_count) OVER (ORDER BY cohort_month) AS previous_month_count
    FROM monthly_record_counts
)"""

CHECK_VOLUME_SPIKE_SQL = f"""WITH {STAGED_ACTIVITY_CTE},
{CHECK_VOLUME_SPIKE_CTE}
SELECT cohort_month, record_count, previous_month_count,
       round((record_count - previous_month_count) / NULLIF(previous_month_count, 0) * 100, 2) AS pct_change
FROM spike_previous
WHERE round((record_count - previous_month_count) / NULLIF(previous_month_count, 0) * 100, 2) > 50"""


CHECK_CUSTOMERS_UNIQUE_SQL = f"""WITH {DIM_CUSTOMERS_CTE}
SELECT 'stg_customers' AS relation, customer_id, count(*) AS occurrences
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id, count(*)
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""
