"""Intermediate models: each customer's first activity and active months.

A period makes every calendar month it touches active, so 31 January to
1 February is two months. Months are generated per row with ``explode`` of a
month sequence (a ``Generate`` node, no range join) and deduplicated with a
grouped aggregation, whose map-side partial step collapses a busy account's
many overlapping periods before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import month_range, month_start, spread, year_start
from cohortflow.operators.staging import STAGED_ACTIVITY_CTE


def expand_months(periods: DataFrame, *carry: str) -> DataFrame:
    """One row per (period, calendar month it touches), as ``activity_month``."""
    return periods.select(
        "customer_id",
        F.explode(month_range("from_date", "to_date")).alias("activity_month"),
        *carry,
    )


def month_spans(periods: DataFrame, partitions: int | None, *starts: str) -> DataFrame:
    """Periods of a large table dealt by customer, those of one customer over the same months as one.

    The earliest ``from_date`` and further ``starts`` of the merged periods are kept. Merging first
    leaves a busy account few rows, so one task can take all of a customer's periods; their months
    are then made and counted there without being moved. None leaves the periods as they are.
    """
    if partitions is None:
        return periods
    kept = ("from_date", *starts)
    months = periods.select("customer_id", month_start("from_date").alias("first_month"), month_start("to_date").alias("to_date"), *kept)
    span = ("customer_id", "first_month", "to_date")
    merged = spread(months, partitions, *span).groupBy(*span).agg(*[F.min(c).alias(c) for c in kept])
    return spread(merged.drop("first_month"), partitions, "customer_id")


def first_covered_months(spans: DataFrame) -> DataFrame:
    """Each customer's active months once, as ``activity_month`` with the earliest ``from_date`` that covers it.

    ``spans`` end on the first of a month, as ``month_spans`` deals them. In order of their start,
    a span adds only the months after the latest end so far, so no month has to be removed again.
    """
    earlier = Window.partitionBy("customer_id").orderBy("from_date").rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.greatest(month_start("from_date"), F.add_months(F.max("to_date").over(earlier), 1))
    added = spans.select("customer_id", "from_date", "to_date", first_new.alias("first_new")).where("first_new <= to_date")
    return added.select("customer_id", F.explode(month_range("first_new", "to_date")).alias("activity_month"), "from_date")


def customer_activity_monthly(periods: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct (customer_id, activity_month) over valid periods; NULL id is one value."""
    return expand_months(month_spans(periods, partitions)).distinct()


def customer_activity_first(periods: DataFrame) -> DataFrame:
    """Earliest valid start per customer, and the cohort month and year it defines."""
    return (
        periods.groupBy("customer_id")
        .agg(F.min("from_date").alias("first_activity_date"))
        .select(
            "customer_id",
            "first_activity_date",
            month_start("first_activity_date").alias("cohort_month"),
            year_start("first_activity_date").alias("cohort_year"),
        )
    )


ACTIVITY_MONTHLY_CTE = """
int_customer_activity_monthly AS (
    SELECT DISTINCT customer_id, CAST(m AS DATE) AS activity_month
    FROM (
        SELECT customer_id,
               UNNEST(generate_series(CAST(date_trunc('month', from_date) AS TIMESTAMP),
                                      CAST(date_trunc('month', to_date) AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS m
        FROM stg_activity
    )
)"""

ACTIVITY_FIRST_CTE = """
int_customer_activity_first AS (
    SELECT customer_id, min(from_date) AS first_activity_date,
           CAST(date_trunc('month', min(from_date)) AS DATE) AS cohort_month,
           CAST(date_trunc('year', min(from_date)) AS DATE) AS cohort_year
    FROM stg_activity
    GROUP BY customer_id
)"""

CUSTOMER_ACTIVITY_MONTHLY_SQL = (
    f"WITH {STAGED_ACTIVITY_CTE},\n{ACTIVITY_MONTHLY_CTE}\nSELECT * FROM int_customer_activity_monthly"
)

CUSTOMER_ACTIVITY_FIRST_SQL = (
    f"WITH {STAGED_ACTIVITY_CTE},\n{ACTIVITY_FIRST_CTE}\nSELECT * FROM int_customer_activity_first"
)

MONTHLY_ACTIVE_COUNTS_SQL = f"""WITH {STAGED_ACTIVITY_CTE},
{ACTIVITY_MONTHLY_CTE}
SELECT activity_month, count(customer_id) AS active_customers
FROM int_customer_activity_monthly WHERE customer_id IS NOT NULL
GROUP BY activity_month"""
