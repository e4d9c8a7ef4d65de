"""Estimating what recent months will show once all their activity has been loaded.

Older months tell how much a month's count still grows from one month after it to the next.
A recent month's count is carried on by the growth that it has yet to see.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import month_start, months_since, utc_date
from cohortflow.operators.activity import expand_months


def first_load_month(periods: DataFrame) -> date | None:
    """The month in which the first row of a known customer was loaded."""
    return periods.where("customer_id IS NOT NULL").agg(month_start(utc_date(F.min("loaded_at")))).first()[0]


def customers_by_delay(periods: DataFrame, first: date, last: date) -> DataFrame:
    """Per month from ``first`` to ``last``, its customers by the months until they were known.

    ``delay`` is 0 for a customer known by the end of the month itself. Periods are cut to the
    months in question before they are expanded, so placeholder ends far away cost nothing.
    """
    cut = periods.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.greatest(F.col("from_date"), F.lit(first)).alias("from_date"),
        F.least(F.col("to_date"), F.last_day(F.lit(last))).alias("to_date"),
        month_start(utc_date("loaded_at")).alias("load_month"),
    )
    months = expand_months(cut.where("from_date <= to_date"), "load_month")
    known = months.groupBy("customer_id", "activity_month").agg(F.min("load_month").alias("load_month"))
    delay = F.when(F.col("load_month").isNotNull(), F.greatest(months_since("load_month", "activity_month"), F.lit(0).cast("long")))
    return known.groupBy("activity_month", delay.alias("delay")).agg(F.count(F.lit(1)).alias("customers"))


def active_customers_nowcast(by_delay: DataFrame, first: date, last: date) -> DataFrame:
    """Known, expected and current active customers of each month, seen from the end of month ``last``.

    ``by_delay`` comes from ``customers_by_delay``: a row per month and delay, whatever the size
    of the activity table.
    """
    rows = by_delay.withColumn("age", months_since(F.lit(last), "activity_month"))
    by_then = F.when(F.col("delay") <= F.col("age"), F.col("customers"))
    months = rows.groupBy("activity_month", "age").agg(F.sum(by_then).alias("known_customers"), F.sum("customers").alias("current_customers"))

    # A customer counts at every age from its delay on.
    counts = rows.where("delay <= age").select("age", "customers", F.explode(F.sequence("delay", "age")).alias("at"))
    before = F.sum(F.when(F.col("at") < F.col("age"), F.col("customers")))
    totals = counts.groupBy("at").agg(F.sum("customers").alias("reached"), before.alias("before"))
    # Months old enough to have reached an age are those that count before it, one age earlier.
    steps = totals.select("at", "before").join(totals.select((F.col("at") - 1).alias("at"), "reached"), "at")
    ages = by_delay.sparkSession.range((last.year - first.year) * 12 + last.month - first.month + 1).toDF("age")
    growth = ages.join(steps.select(F.col("at").alias("age"), (F.col("reached") / F.col("before")).alias("growth")), "age", "left")
    # One row per month of age.
    to_come = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.orderBy(F.desc("age")))
    return (
        months.where("known_customers > 0")
        .join(growth.select("age", to_come.alias("to_come")), "age")
        .select("activity_month", "known_customers", (F.col("known_customers") * F.col("to_come")).alias("expected_customers"), "current_customers")
    )
