"""Dashboard feeds over the monthly metrics mart.

Roll-ups sum the segment counts and divide afterwards; rates are never
averaged. They inherit the mart's rule that each segment's first month is left
out.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import safe_divide

COUNT_COLUMNS = (
    "active_customers",
    "new_customers",
    "retained_customers",
    "reactivated_customers",
    "previous_month_active",
    "churned_customers",
)


def retention_trend(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summed counts, retention and churn rate and retention change per month (and ``by``).

    The lag window is partitioned by ``by``; for the company-wide trend it runs
    over one row per month, a set bounded by the calendar.
    """
    sums = metrics.groupBy("activity_month", *by).agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
    rated = sums.select(
        "*",
        safe_divide("retained_customers", "previous_month_active").alias("retention_rate"),
        safe_divide("churned_customers", "previous_month_active").alias("churn_rate"),
    )
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("activity_month")
    with_prev = rated.withColumn("previous_retention_rate", F.lag("retention_rate").over(w))
    return with_prev.select(
        "activity_month",
        *by,
        *COUNT_COLUMNS,
        "retention_rate",
        "churn_rate",
        "previous_retention_rate",
        (F.col("retention_rate") - F.col("previous_retention_rate")).alias("retention_rate_mom_change"),
    )


def retention_change_drivers(metrics: DataFrame) -> DataFrame:
    """Each month's change in the overall retention rate, split by segment into a rate and a mix effect.

    The overall rate is the sum of share times rate over the segments. The rate effect is the
    change of a segment's own rate at its mean share; the mix effect is the change of its share
    at its mean rate, measured from the overall rate. Together they add up to the whole change.
    A segment without a rate in one month has no rate effect. Months are compared with the
    previous one present.
    """
    months = metrics.groupBy("activity_month").agg(
        F.sum("previous_month_active").alias("total"), safe_divide(F.sum("retained_customers"), F.sum("previous_month_active")).alias("overall")
    )
    in_order = Window.partitionBy().orderBy("activity_month")  # one row per month
    months = months.select(
        "*",
        F.lead("activity_month").over(in_order).alias("next_month"),
        F.lag("activity_month").over(in_order).alias("previous_month"),
        F.lag("total").over(in_order).alias("previous_total"),
        F.lag("overall").over(in_order).alias("previous_overall"),
    )
    # Every row speaks for its own month and is what the next month is compared with.
    roles = F.array(
        F.struct(F.col("activity_month").alias("month"), F.lit(True).alias("now")),
        F.struct(F.col("next_month").alias("month"), F.lit(False).alias("now")),
    )
    segment = ["customer_country", "business_group"]
    sides = metrics.join(months.select("activity_month", "next_month"), "activity_month").select(
        *segment, "previous_month_active", "retention_rate", F.explode(roles).alias("role")
    )
    side = lambda column, now: F.max(F.when(F.col("role.now") == now, F.col(column)))
    paired = sides.groupBy(F.col("role.month").alias("activity_month"), *segment).agg(
        F.coalesce(side("previous_month_active", True), F.lit(0)).alias("base"),
        F.coalesce(side("previous_month_active", False), F.lit(0)).alias("previous_base"),
        side("retention_rate", True).alias("retention_rate"),
        side("retention_rate", False).alias("previous_retention_rate"),
    )
    shares = paired.join(months.where("previous_month IS NOT NULL"), "activity_month").select(
        "*", safe_divide("base", "total").alias("share"), safe_divide("previous_base", "previous_total").alias("previous_share")
    )
    rate = F.coalesce("retention_rate", "previous_retention_rate")
    previous_rate = F.coalesce("previous_retention_rate", "retention_rate")
    rate_effect = (F.col("share") + F.col("previous_share")) / 2 * (rate - previous_rate)
    above = (rate + previous_rate) / 2 - (F.col("overall") + F.col("previous_overall")) / 2
    effect = lambda value: F.when((F.col("total") != 0) & (F.col("previous_total") != 0), F.coalesce(value, F.lit(0.0)))
    return shares.select(
        "activity_month",
        *segment,
        "share",
        "previous_share",
        "retention_rate",
        "previous_retention_rate",
        effect(rate_effect).alias("rate_effect"),
        effect((F.col("share") - F.col("previous_share")) * above).alias("mix_effect"),
    )


def country_column_name(country: str) -> str:
    """Column name of a country: accents dropped, lower case, blanks as underscores."""
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", country) if not unicodedata.combining(ch))
    return plain.lower().replace(" ", "_")


def retention_heatmap(trend_by_country: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Retention rate by month (rows) and accepted country (columns), byte-exact match."""
    names = {c: country_column_name(c) for c in countries}
    pivoted = trend_by_country.groupBy("activity_month").pivot("customer_country", list(countries)).agg(
        F.first("retention_rate")
    )
    return pivoted.select("activity_month", *[F.col(f"`{c}`").cast("double").alias(n) for c, n in names.items()])
