"""Approximate counts and quantiles stay within their stated error on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortflow.operators import lifecycle, monthly
from cohortflow.plans import marts


def test_approx_active_customers_within_five_percent(spark, sf001):
    fact = marts.build_fact(spark, sf001)
    approx = lifecycle.approx_monthly_active_customers(fact)
    exact = monthly.monthly_counts(fact).select("activity_month", "customer_country", "business_group", "active_customers")
    keys = ["activity_month", "customer_country", "business_group"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full")
    rows = joined.select("approx_active_customers", "active_customers").collect()
    assert rows and all(r.approx_active_customers is not None and r.active_customers is not None for r in rows)
    for r in rows:
        assert abs(r.approx_active_customers - r.active_customers) <= 0.05 * r.active_customers + 1


def test_approx_quantiles_rank_bounds(spark, sf001):
    staged = marts.stage_all(spark, sf001).activity
    q = {r.cohort_year: r for r in lifecycle.approx_subscription_days_quantiles(staged).collect()}
    values = {}
    for r in staged.select("cohort_year", "subscription_days").collect():
        values.setdefault(r.cohort_year, []).append(r.subscription_days)
    assert set(q) == set(values)
    for year, vs in values.items():
        n = len(vs)
        assert q[year].periods == n
        for col, p in (("p50_days", 0.5), ("p90_days", 0.9), ("p99_days", 0.99)):
            v = getattr(q[year], col)
            assert v in vs
            # Equal values fill a block of sorted positions; one of them must lie in the band.
            first_pos = sum(1 for x in vs if x < v) + 1
            last_pos = sum(1 for x in vs if x <= v)
            assert first_pos <= (p + 0.01) * n + 1 and last_pos >= (p - 0.01) * n


def test_streaming_counts_equal_batch_counts(spark, sf0001):
    from cohortflow.sources import read_source
    from cohortflow.streaming.active_counts import monthly_active_counts

    raw = read_source(spark, sf0001, "raw_activity")
    batch = {r.activity_month: r.active_customers for r in monthly_active_counts(raw).collect()}
    exact = (
        marts.customer_activity_monthly(spark, sf0001)
        .where(F.col("customer_id").isNotNull())
        .groupBy("activity_month")
        .count()
        .collect()
    )
    assert batch == {r.activity_month: r["count"] for r in exact}
