"""The customer retention fact: one row per active customer-month and segment row.

Plan, for a table where one account may hold a large share of all periods:

1. Explode valid periods into months and aggregate to distinct
   ``(customer_id, activity_month)``, keeping the earliest period start seen in
   each month. Of a large table, periods over the same months are merged
   before they are dealt out by customer, so a busy account fills no task.
2. Left-join the customer dimension on ``customer_id`` as distinct segment
   rows with a ``copies`` count, so repeated dimension rows (however many)
   never multiply rows before the shuffle or the window; no match gives NULL
   segment columns.
3. One window partitioned by ``customer_id`` (reusing the join's partitioning)
   gives both the previous active month (ordered by month, country, group,
   NULLs first, so tie rows are deterministic) and the customer's first start,
   the minimum of the per-month starts. This replaces a second aggregation of
   the periods and a second join.
4. Copies are restored map-side at the end: a segment row with k copies
   becomes k rows, of which only the first can carry the retained or
   reactivated flag, exactly as k adjacent tie rows would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import (
    flag_cohort_month,
    flag_reactivated,
    flag_retained,
    month_start,
    months_since,
    spread,
    year_start,
)
from cohortflow.operators.activity import expand_months, first_covered_months, month_spans
from cohortflow.operators.dimension import count_copies
from cohortflow.schemas import FCT_CUSTOMER_RETENTION

FACT_COLUMNS = tuple(FCT_CUSTOMER_RETENTION.fieldNames())


def customer_months(periods: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct active customer-months with the earliest period start seen in each.

    With ``partitions`` the customers are dealt into so many, and stay so.
    """
    if partitions is not None:
        return first_covered_months(month_spans(periods, partitions)).withColumnRenamed("from_date", "month_first_start")
    return (
        expand_months(periods, "from_date")
        .groupBy("customer_id", "activity_month")
        .agg(F.min("from_date").alias("month_first_start"))
    )


def customer_retention_fact(periods: DataFrame, dim: DataFrame, partitions: int | None = None) -> DataFrame:
    """Label each active customer-month as new, retained or reactivated.

    ``periods`` are staged (valid) periods; ``dim`` is the customer dimension,
    either row by row or already counted as ``segment_copies``. ``partitions`` is the
    number of tasks that share the customers of a large table.
    """
    return label_months(customer_months(periods, partitions), dim, partitions)


def cohort_columns() -> dict[str, Column]:
    """Columns of the fact that follow from its month and the customer's first activity date."""
    cohort = month_start("first_activity_date")
    return {
        "cohort_month": cohort,
        "cohort_year": year_start("first_activity_date"),
        "months_since_cohort": months_since("activity_month", cohort),
        "is_active": F.lit(1).cast("long"),
        "is_cohort_month": flag_cohort_month("activity_month", cohort),
    }


def label_months(months: DataFrame, dim: DataFrame, partitions: int | None = None) -> DataFrame:
    """The fact from distinct customer-months, as ``customer_months`` gives them, dealt by customer."""
    segments = spread(count_copies(dim), partitions, "customer_id")
    if partitions is not None:  # a task's share of the segments is small, and its months need no further sort
        segments = segments.hint("shuffle_hash")
    joined = months.join(segments, "customer_id", "left")

    ordered = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("activity_month"),
        F.asc_nulls_first("customer_country"),
        F.asc_nulls_first("business_group"),
    )
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_start = F.when(F.col("customer_id").isNotNull(), F.min("month_first_start").over(whole))

    staged = joined.select(
        "customer_id",
        "activity_month",
        "customer_country",
        "business_group",
        first_start.alias("first_activity_date"),
        F.lag("activity_month").over(ordered).alias("previous_activity_month"),
        F.coalesce(F.col("copies"), F.lit(1)).alias("copies"),
    )
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    staged = staged.select("*", copy_no.alias("copy_no"))
    first_copy = F.col("copy_no") == 1
    on_first_copy = lambda flag: F.when(first_copy, flag("activity_month", "previous_activity_month")).otherwise(F.lit(0).cast("long"))
    flags = {"is_retained_from_previous_month": on_first_copy(flag_retained), "is_reactivation": on_first_copy(flag_reactivated)}
    return staged.withColumns(cohort_columns() | flags).select(*FACT_COLUMNS)
