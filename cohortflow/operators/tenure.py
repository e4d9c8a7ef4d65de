"""How long customers stay: spells, daily counts, survival, remaining months and load watermarks.

The busiest account may hold a tenth of all periods. Its periods are therefore reduced to one
row per start day, by partial aggregation and over many tasks, before a window puts them in
order; a window never sees more rows of a customer than the calendar has days or months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import days_between, month_start, months_since, utc_date
from cohortflow.operators.activity import customer_activity_monthly
from cohortflow.operators.staging import is_valid_period


def subscription_spells(periods: DataFrame) -> DataFrame:
    """Each customer's overlapping and directly following periods merged into uninterrupted spells."""
    starts = (
        periods.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "from_date")
        .agg(F.max("to_date").alias("to_date"), F.count(F.lit(1)).alias("periods"))
    )
    by_start = Window.partitionBy("customer_id").orderBy("from_date")
    reached = F.max("to_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    marked = starts.withColumn("opens", F.coalesce(F.datediff("from_date", reached) > 1, F.lit(True)).cast("int"))
    spells = (
        marked.withColumn("spell", F.sum("opens").over(by_start))
        .groupBy("customer_id", "spell")
        .agg(F.min("from_date").alias("spell_start"), F.max("to_date").alias("spell_end"), F.sum("periods").alias("periods"))
    )
    previous_end = F.lag("spell_end").over(Window.partitionBy("customer_id").orderBy("spell_start"))
    return spells.select(
        "customer_id",
        "spell_start",
        "spell_end",
        (days_between("spell_end", "spell_start") + 1).alias("spell_days"),
        "periods",
        (days_between("spell_start", previous_end) - 1).alias("gap_days"),
    )


def daily_active_customers(spells: DataFrame) -> DataFrame:
    """Customers active, starting and stopping on each calendar day with any.

    A spell counts as two events, on its first and last day, however long it is. Their sums per
    day are run up in date order (one row per day, a set bounded by the calendar), and days
    between events repeat the count that holds there.
    """
    event = lambda day, started, stopped: F.struct(
        F.col(day).alias("day"), F.lit(started).alias("started"), F.lit(stopped).alias("stopped")
    )
    events = spells.select(F.explode(F.array(event("spell_start", 1, 0), event("spell_end", 0, 1))).alias("e"))
    days = events.groupBy("e.day").agg(F.sum("e.started").alias("started"), F.sum("e.stopped").alias("stopped"))
    in_order = Window.partitionBy().orderBy("day")
    run_up = days.select(
        "*",
        F.sum(F.col("started") - F.col("stopped")).over(in_order).alias("staying"),
        F.lead("day").over(in_order).alias("next_day"),
    )
    until = F.when(F.col("staying") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    filled = run_up.select("*", F.posexplode(F.sequence("day", until)).alias("after", "activity_date"))
    on_event_day = F.col("after") == 0
    return filled.select(
        "activity_date",
        (F.col("staying") + F.when(on_event_day, F.col("stopped")).otherwise(0)).alias("active_customers"),
        F.when(on_event_day, F.col("started")).otherwise(0).alias("started_customers"),
        F.when(on_event_day, F.col("stopped")).otherwise(0).alias("stopped_customers"),
    )


def activity_load_watermark(raw: DataFrame) -> DataFrame:
    """Per load day (UTC): rows loaded, and the earliest valid start among them with its month."""
    days = raw.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.min(F.when(is_valid_period(), F.col("from_date"))).alias("earliest_from_date")
    )
    return days.withColumn("restate_from_month", month_start("earliest_from_date"))


def first_lapse_survival(periods: DataFrame, dim: DataFrame, data_month: date) -> DataFrame:
    """Per business group and tenure in months: customers at risk, lapsing, and the share still unbroken.

    Customers whose next month isn't over yet leave the count without a lapse (the
    Kaplan-Meier estimate), so recent customers don't make survival look better or worse.
    ``data_month`` is the last month with data.
    """
    months = customer_activity_monthly(periods.where(F.col("customer_id").isNotNull()))
    in_order = Window.partitionBy("customer_id").orderBy("activity_month")
    first = F.min("activity_month").over(in_order)
    unbroken = months_since("activity_month", first) == F.row_number().over(in_order) - 1
    customers = (
        months.select("customer_id", "activity_month", unbroken.alias("unbroken"))
        .where("unbroken")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("run"), F.min("activity_month").alias("cohort_month"))
    )
    watched = months_since(F.lit(data_month), "cohort_month")
    customers = customers.select(
        "customer_id", F.least("run", watched).alias("tenure_months"), (F.col("run") <= watched).cast("long").alias("lapses")
    ).where("tenure_months > 0")
    groups = dim.select("customer_id", "business_group").distinct()
    ends = (
        customers.join(groups, "customer_id", "left")
        .groupBy("business_group", "tenure_months")
        .agg(F.count(F.lit(1)).alias("ending"), F.sum("lapses").alias("lapses"))
    )
    by_tenure = Window.partitionBy("business_group").orderBy("tenure_months")
    at_least = by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = F.coalesce(F.lag("tenure_months").over(by_tenure), F.lit(0))
    # Tenures at which nobody leaves the count still have a row.
    filled = ends.select(
        "business_group",
        F.col("tenure_months").alias("last"),
        "lapses",
        F.sum("ending").over(at_least).alias("at_risk"),
        F.sequence(shorter + 1, F.col("tenure_months")).alias("tenures"),
    ).select("*", F.explode("tenures").alias("tenure_months"))
    rated = filled.withColumn("lapsed", F.when(F.col("tenure_months") == F.col("last"), F.col("lapses")).otherwise(0)).withColumn(
        "lapse_rate", F.col("lapsed") / F.col("at_risk")
    )
    survival = F.product(1 - F.col("lapse_rate")).over(by_tenure)
    return rated.select("business_group", "tenure_months", "at_risk", "lapsed", "lapse_rate", survival.alias("survival"))


def remaining_months_by_cohort(periods: DataFrame, data_month: date) -> DataFrame:
    """Expected active months after the first one per cohort: the sum of its retention curve.

    A curve's sum is the customers' later active months over the customers, so no curve is needed.
    """
    later = F.count(F.lit(1)) - 1
    observed = F.count(F.when(F.col("activity_month") <= F.lit(data_month), 1)) - 1
    customers = (
        customer_activity_monthly(periods.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(F.min("activity_month").alias("cohort_month"), later.alias("later"), observed.alias("observed"))
    )
    return customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_customers"),
        (F.sum("later") / F.count(F.lit(1))).alias("expected_remaining_months"),
        F.first(months_since(F.lit(data_month), "cohort_month")).alias("observable_months"),
        (F.sum("observed") / F.count(F.lit(1))).alias("observed_remaining_months"),
    )


def subscription_end_outcomes(periods: DataFrame, segments: DataFrame, data_day: date) -> DataFrame:
    """Per month and segment: subscriptions that ended, and whether the customer switched, returned or stayed away.

    A subscription ends on its latest last day, and counts if that is before ``data_day``. The
    customer switched if any period covers the day after (none of the ended subscription can).
    ``segments`` has each customer's different (customer_country, business_group) once.
    """
    known = periods.where(F.col("customer_id").isNotNull())
    starts = known.groupBy("customer_id", F.col("from_date").alias("day")).agg(F.max("to_date").alias("reach"), F.lit(0).cast("long").alias("ended"))
    ends = (
        known.groupBy("customer_id", "subscription_id")
        .agg(F.max("to_date").alias("end"))
        .where(F.col("end") < F.lit(data_day))
        .groupBy("customer_id", F.date_add("end", 1).alias("day"))
        .agg(F.lit(None).cast("date").alias("reach"), F.count(F.lit(1)).alias("ended"))
    )
    customer = Window.partitionBy("customer_id")
    # Rows of one day are peers, so a period that starts on the day after the end counts.
    reached = F.max("reach").over(customer.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    latest_start = F.max(F.when(F.col("reach").isNotNull(), F.col("day"))).over(customer)
    outcome = F.when(reached >= F.col("day"), "switched").when(latest_start > F.col("day"), "returned").otherwise("stayed_away")
    ended = starts.unionByName(ends).withColumn("outcome", outcome).where("ended > 0")
    by_month = ended.groupBy("customer_id", month_start(F.date_sub("day", 1)).alias("end_month"), "outcome").agg(F.sum("ended").alias("ended"))
    of_outcome = lambda name: F.sum(F.when(F.col("outcome") == name, F.col("ended")).otherwise(0)).alias(name)
    return (
        by_month.join(segments.select("customer_id", "customer_country", "business_group"), "customer_id", "left")
        .groupBy("end_month", "customer_country", "business_group")
        .agg(F.sum("ended").alias("ended_subscriptions"), *(of_outcome(n) for n in ("switched", "returned", "stayed_away")))
    )
