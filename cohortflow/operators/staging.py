"""Staging of the three raw tables.

Customers and acquisitions pass through unchanged: cleaning would hide the
problems the data-quality checks must report. Periods are validated: a period
needs both bounds and an end on or after its start. Rejected periods are kept
apart by ``quarantine_invalid_periods`` instead of being silently lost.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import days_between, month_start, utc_date, year_start

STAGED_ACTIVITY_COLUMNS = (
    "customer_id",
    "subscription_id",
    "from_date",
    "to_date",
    "subscription_days",
    "cohort_month",
    "cohort_year",
)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customer id and country as read: no trimming, case folding or dedup."""
    return raw.select("customer_id", "customer_country")


def stage_acq_orders(raw: DataFrame) -> DataFrame:
    """Customer id and acquisition group as read, repeats and conflicts kept."""
    return raw.select("customer_id", "taxonomy_business_category_group")


def is_valid_period(from_col: str = "from_date", to_col: str = "to_date") -> Column:
    """Both bounds present and the end not before the start (same day is valid)."""
    return F.col(to_col) >= F.col(from_col)


def valid_periods(raw: DataFrame) -> DataFrame:
    """Periods with both bounds and ``to_date >= from_date``; NULL comparisons reject."""
    return raw.where(is_valid_period())


def observed_until(periods: DataFrame) -> date:
    """First day of the month after the latest period start: the months before it are complete.

    Periods booked to start after they were loaded say nothing about the months in between,
    so they don't count. ``periods`` need ``loaded_at``.
    """
    begun = periods.where(F.col("from_date") <= utc_date("loaded_at"))
    latest = begun.agg(F.add_months(F.trunc(F.max("from_date"), "month"), 1)).first()[0]
    return latest or date(1970, 1, 1)


def data_day(periods: DataFrame) -> date:
    """The latest period start that had come when its row was loaded. ``periods`` need ``loaded_at``."""
    begun = periods.where(F.col("from_date") <= utc_date("loaded_at"))
    return begun.agg(F.max("from_date")).first()[0] or date(1970, 1, 1)


def data_month(periods: DataFrame) -> date:
    """The month of the latest period start."""
    return periods.agg(month_start(F.max("from_date"))).first()[0] or date(1970, 1, 1)


def stage_activity(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Valid periods with duration in days and the period's own start month and year.

    ``cohort_month`` here is the period's start month, not the customer's
    first month; the customer cohort comes from ``customer_activity_first``.
    """
    extra = ["loaded_at"] if keep_loaded_at else []
    return valid_periods(raw).select(
        "customer_id",
        "subscription_id",
        "from_date",
        "to_date",
        days_between("to_date", "from_date").alias("subscription_days"),
        month_start("from_date").alias("cohort_month"),
        year_start("from_date").alias("cohort_year"),
        *extra,
    )


def rejection_reason() -> Column:
    """Why staging drops a period, NULL when it keeps it."""
    f, t = F.col("from_date"), F.col("to_date")
    return (
        F.when(f.isNull() & t.isNull(), F.lit("missing_both_dates"))
        .when(f.isNull(), F.lit("missing_from_date"))
        .when(t.isNull(), F.lit("missing_to_date"))
        .when(t < f, F.lit("reversed_dates"))
    )


def quarantine_invalid_periods(raw: DataFrame) -> DataFrame:
    """Every period staging rejects, all raw columns, with the reason."""
    return raw.select(
        "customer_id", "subscription_id", "from_date", "to_date", "loaded_at", rejection_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


# DuckDB reference SQL over the raw tables, for tests of the operators above.
STAGED_ACTIVITY_CTE = """
stg_activity AS (
    SELECT customer_id, subscription_id, from_date, to_date,
           CAST(to_date - from_date AS BIGINT) AS subscription_days,
           CAST(date_trunc('month', from_date) AS DATE) AS cohort_month,
           CAST(date_trunc('year', from_date) AS DATE) AS cohort_year
    FROM raw_activity
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date >= from_date
)"""

STAGE_ACTIVITY_SQL = f"WITH {STAGED_ACTIVITY_CTE}\nSELECT * FROM stg_activity"

STAGE_CUSTOMERS_SQL = "SELECT customer_id, customer_country FROM raw_customers"

STAGE_ACQ_ORDERS_SQL = "SELECT customer_id, taxonomy_business_category_group FROM raw_acq_orders"

QUARANTINE_INVALID_PERIODS_SQL = """
SELECT customer_id, subscription_id, from_date, to_date, timezone('UTC', loaded_at) AS loaded_at,
       CASE WHEN from_date IS NULL AND to_date IS NULL THEN 'missing_both_dates'
            WHEN from_date IS NULL THEN 'missing_from_date'
            WHEN to_date IS NULL THEN 'missing_to_date'
            ELSE 'reversed_dates' END AS reason
FROM raw_activity
WHERE from_date IS NULL OR to_date IS NULL OR to_date < from_date
"""

RAW_ACTIVITY_SQL = """
SELECT customer_id, subscription_id, from_date, to_date, timezone('UTC', loaded_at) AS loaded_at FROM raw_activity"""

STAGE_ACTIVITY_WITH_LOAD_SQL = """
SELECT customer_id, subscription_id, from_date, to_date,
       CAST(to_date - from_date AS BIGINT) AS subscription_days,
       CAST(date_trunc('month', from_date) AS DATE) AS cohort_month,
       CAST(date_trunc('year', from_date) AS DATE) AS cohort_year,
       timezone('UTC', loaded_at) AS loaded_at
FROM raw_activity
WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date >= from_date"""
