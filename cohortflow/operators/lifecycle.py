"""Customer lifecycle analyses: lifetimes, reactivation gaps, cohort triangle and restatements.

All start from distinct active customer-months. The customer's cohort is the
first of their active months, taken with a window over the customer's months
(at most one row per calendar month, however many periods they have) rather
than a second aggregation of the periods and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import month_start, months_since, safe_divide
from cohortflow.operators.activity import customer_activity_monthly
from cohortflow.operators.dimension import count_copies
from cohortflow.operators.profiling import exact_median

MATRIX_AGES = tuple(range(13))


def months_with_previous(monthly: DataFrame) -> DataFrame:
    """Non-NULL customers' active months with the previous active month and the gap between."""
    w = Window.partitionBy("customer_id").orderBy("activity_month")
    return (
        monthly.where(F.col("customer_id").isNotNull())
        .select("customer_id", "activity_month", F.lag("activity_month").over(w).alias("previous_month"))
        .withColumn("gap_months", months_since("activity_month", "previous_month") - 1)
    )


def customer_lifetime_summary(periods: DataFrame) -> DataFrame:
    """Per customer: first and last active month, active months, tenure, reactivations, inactive months."""
    m = months_with_previous(customer_activity_monthly(periods))
    agg = m.groupBy("customer_id").agg(
        F.min("activity_month").alias("first_activity_month"),
        F.max("activity_month").alias("last_activity_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.count_if(F.col("gap_months") >= 1).alias("reactivations"),
    )
    tenure = months_since("last_activity_month", "first_activity_month") + 1
    return agg.select(
        "customer_id",
        "first_activity_month",
        "last_activity_month",
        "active_months",
        tenure.alias("tenure_months"),
        "reactivations",
        (tenure - F.col("active_months")).alias("inactive_months"),
    )


def reactivation_gap_distribution(periods: DataFrame) -> DataFrame:
    """Reactivations and customers by the number of inactive months before the return."""
    m = months_with_previous(customer_activity_monthly(periods)).where(F.col("gap_months") >= 1)
    per_gap = m.groupBy("gap_months").agg(
        F.count(F.lit(1)).alias("reactivations"), F.countDistinct("customer_id").alias("customers")
    )
    total = F.sum("reactivations").over(Window.partitionBy())
    return per_gap.select("gap_months", "reactivations", "customers", safe_divide("reactivations", total).alias("share"))


def cohort_retention_matrix(periods: DataFrame, ages=MATRIX_AGES) -> DataFrame:
    """Share of each monthly cohort (all segments) active 0 to 12 months after its first month."""
    monthly = customer_activity_monthly(periods).where(F.col("customer_id").isNotNull())
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    aged = monthly.select("activity_month", cohort.alias("cohort_month")).withColumn(
        "age", months_since("activity_month", "cohort_month")
    )
    counts = aged.groupBy("cohort_month").agg(
        F.count_if(F.col("age") == 0).alias("cohort_customers"),
        *[F.count_if(F.col("age") == k).alias(f"n{k}") for k in ages],
    )
    return counts.select(
        "cohort_month",
        "cohort_customers",
        *[F.coalesce(safe_divide(f"n{k}", "cohort_customers"), F.lit(0.0)).alias(f"m{k}") for k in ages],
    )


def cohort_restatement(staged: DataFrame, cutoff: str) -> DataFrame:
    """Customers whose cohort month moves earlier once periods loaded after ``cutoff`` count."""
    t = F.lit(cutoff).cast("timestamp")
    per_customer = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        month_start(F.min(F.when(F.col("loaded_at") < t, F.col("from_date")))).alias("cohort_before"),
        month_start(F.min("from_date")).alias("cohort_after"),
    )
    return per_customer.where(F.col("cohort_before") != F.col("cohort_after")).select(
        "customer_id", "cohort_before", "cohort_after", months_since("cohort_before", "cohort_after").alias("months_moved")
    )


def customers_without_profile(staged: DataFrame, customers: DataFrame, acq: DataFrame) -> DataFrame:
    """Customers with valid activity but no customer row, with periods and acquisition presence."""
    active = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("periods"), F.min("from_date").alias("first_from_date")
    )
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    acquired = acq.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("has_acq")).distinct()
    missing = active.join(known, "customer_id", "left_anti")
    return missing.join(acquired, "customer_id", "left").select(
        "customer_id",
        "periods",
        F.coalesce("has_acq", F.lit(False)).alias("has_acquisition"),
        "first_from_date",
    )


def approx_monthly_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month and segment (mergeable, map-side)."""
    return fact.groupBy("activity_month", "customer_country", "business_group").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_active_customers")
    )


def approx_subscription_days_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact period counts and approximate 50/90/99th percentiles of length per start year."""
    q = F.percentile_approx("subscription_days", [0.5, 0.9, 0.99], accuracy)
    return (
        staged.groupBy("cohort_year")
        .agg(F.count(F.lit(1)).alias("periods"), q.alias("q"))
        .select(
            "cohort_year",
            "periods",
            F.col("q")[0].cast("long").alias("p50_days"),
            F.col("q")[1].cast("long").alias("p90_days"),
            F.col("q")[2].cast("long").alias("p99_days"),
        )
    )


def subscription_length_by_group(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Count, mean, exact median and maximum period length per business group.

    Periods are first reduced to a (customer, length) histogram, joined to the
    dimension counted per (customer, group) and weighted by that count (as if
    joined to every dimension row), then reduced to a (group, length)
    histogram from which the exact median is read.
    """
    per_customer = staged.groupBy("customer_id", "subscription_days").agg(F.count(F.lit(1)).alias("n"))
    seg = (
        count_copies(dim)
        .groupBy(F.col("customer_id").alias("__dim_id"), "business_group")
        .agg(F.sum("copies").alias("copies"))
    )
    joined = per_customer.join(seg, per_customer["customer_id"] == seg["__dim_id"], "left")
    weighted = F.col("n") * F.coalesce(F.col("copies"), F.lit(1))
    hist = joined.groupBy("business_group", "subscription_days").agg(F.sum(weighted).alias("n"))
    med = exact_median(hist, "subscription_days", "n", by=("business_group",))
    stats = hist.groupBy("business_group").agg(
        F.sum("n").cast("long").alias("periods"),
        (F.sum(F.col("n") * F.col("subscription_days")) / F.sum("n")).alias("mean_days"),
        F.max("subscription_days").cast("long").alias("max_days"),
    )
    return stats.join(med, stats["business_group"].eqNullSafe(med["business_group"])).select(
        stats["business_group"], "periods", "mean_days", F.col("median").cast("double").alias("median_days"), "max_days"
    )


# DuckDB reference SQL of the lifecycle analyses, over the raw tables.
def _sql():
    from cohortflow.operators.activity import ACTIVITY_MONTHLY_CTE
    from cohortflow.operators.dimension import DIM_CUSTOMERS_CTE
    from cohortflow.operators.staging import STAGED_ACTIVITY_CTE

    months = f"""WITH {STAGED_ACTIVITY_CTE},
{ACTIVITY_MONTHLY_CTE},
m AS (
    SELECT customer_id, activity_month,
           lag(activity_month) OVER (PARTITION BY customer_id ORDER BY activity_month) AS previous_month
    FROM int_customer_activity_monthly WHERE customer_id IS NOT NULL
),
g AS (SELECT *, datediff('month', previous_month, activity_month) - 1 AS gap_months FROM m)"""
    out = {}
    out["customer_lifetime_summary"] = f"""{months}
SELECT customer_id, min(activity_month) AS first_activity_month, max(activity_month) AS last_activity_month,
       count(*) AS active_months,
       CAST(datediff('month', min(activity_month), max(activity_month)) + 1 AS BIGINT) AS tenure_months,
       count(*) FILTER (WHERE gap_months >= 1) AS reactivations,
       CAST(datediff('month', min(activity_month), max(activity_month)) + 1 - count(*) AS BIGINT) AS inactive_months
FROM g GROUP BY customer_id"""
    out["reactivation_gap_distribution"] = f"""{months}
SELECT CAST(gap_months AS BIGINT) AS gap_months, count(*) AS reactivations,
       count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER () AS share
FROM g WHERE gap_months >= 1 GROUP BY gap_months"""
    ages = ",\n       ".join(
        f"COALESCE(count(*) FILTER (WHERE age = {k}) / NULLIF(count(*) FILTER (WHERE age = 0), 0), 0.0) AS m{k}"
        for k in MATRIX_AGES
    )
    out["cohort_retention_matrix"] = f"""WITH {STAGED_ACTIVITY_CTE},
{ACTIVITY_MONTHLY_CTE},
c AS (
    SELECT activity_month, min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM int_customer_activity_monthly WHERE customer_id IS NOT NULL
),
a AS (SELECT *, datediff('month', cohort_month, activity_month) AS age FROM c)
SELECT cohort_month, count(*) FILTER (WHERE age = 0) AS cohort_customers,
       {ages}
FROM a GROUP BY cohort_month"""
    out["cohort_restatement"] = """
WITH s AS (
    SELECT customer_id, from_date, loaded_at FROM raw_activity
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL AND to_date >= from_date AND customer_id IS NOT NULL
),
c AS (
    SELECT customer_id,
           CAST(date_trunc('month', min(from_date) FILTER (WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'))
                AS DATE) AS cohort_before,
           CAST(date_trunc('month', min(from_date)) AS DATE) AS cohort_after
    FROM s GROUP BY customer_id
)
SELECT customer_id, cohort_before, cohort_after,
       CAST(datediff('month', cohort_after, cohort_before) AS BIGINT) AS months_moved
FROM c WHERE cohort_before <> cohort_after"""
    out["activity_customers_without_profile"] = f"""WITH {STAGED_ACTIVITY_CTE}
SELECT s.customer_id, count(*) AS periods,
       EXISTS (SELECT 1 FROM raw_acq_orders a WHERE a.customer_id = s.customer_id) AS has_acquisition,
       min(from_date) AS first_from_date
FROM stg_activity s
WHERE s.customer_id IS NOT NULL
  AND s.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY s.customer_id"""
    out["subscription_length_by_group"] = f"""WITH {STAGED_ACTIVITY_CTE},
{DIM_CUSTOMERS_CTE}
SELECT d.business_group, count(*) AS periods, avg(s.subscription_days) AS mean_days,
       CAST(median(s.subscription_days) AS DOUBLE) AS median_days, max(s.subscription_days) AS max_days
FROM stg_activity s LEFT JOIN dim_customers d ON s.customer_id = d.customer_id
GROUP BY d.business_group"""
    return out


LIFECYCLE_SQL = _sql()


def customer_status_flow(fact: DataFrame, observed_until: str) -> DataFrame:
    """Per month and segment: new, retained, reactivated and churned customers, churn dated when it happens.

    A customer churns in month m+1 when active in m and not in m+1, counted in
    the segment of their month-m rows. From ``observed_until`` on churn is NULL,
    since new periods can still start in those months. Distinct non-NULL
    customers throughout; the window runs per (customer, segment), whose rows
    are at most one per calendar month.
    """
    rows = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_country", "business_group", "activity_month")
        .agg(
            F.max("is_cohort_month").alias("new"),
            F.max("is_retained_from_previous_month").alias("retained"),
            F.max("is_reactivation").alias("reactivated"),
        )
    )
    w = Window.partitionBy("customer_id", "customer_country", "business_group").orderBy("activity_month")
    following = F.add_months(F.col("activity_month"), 1)
    flagged = rows.withColumn("churns_next", F.coalesce(F.lead("activity_month").over(w) != following, F.lit(True)))
    seg = ["customer_country", "business_group"]
    until = F.lit(observed_until).cast("date")
    observed = F.col("activity_month") < until
    # A row speaks for its own month and, if the customer leaves, for the next one.
    own = F.struct("activity_month", "new", "retained", "reactivated", F.lit(0).alias("churned"))
    unknown = [F.lit(None).cast("long").alias(c) for c in ("new", "retained", "reactivated")]
    left = F.struct(following.alias("activity_month"), *unknown, F.lit(1).alias("churned"))
    events = F.when(F.col("churns_next") & (following < until), F.array(own, left)).otherwise(F.array(own))
    cid = F.col("customer_id")
    return (
        flagged.select(*seg, "customer_id", F.inline(events))
        .groupBy("activity_month", *seg)
        .agg(
            F.count(F.when(F.col("churned") == 0, cid)).alias("active_customers"),
            F.count(F.when(F.col("new") == 1, cid)).alias("new_customers"),
            F.count(F.when(F.col("retained") == 1, cid)).alias("retained_customers"),
            F.count(F.when(F.col("reactivated") == 1, cid)).alias("reactivated_customers"),
            F.count(F.when(F.col("churned") == 1, cid)).alias("churned"),
        )
        .withColumn("churned_customers", F.when(observed, F.col("churned")))
        .drop("churned")
    )
