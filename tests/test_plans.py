"""Physical plan shapes that matter at scale: pushdown, pruning, shuffles, no row copies."""

from __future__ import annotations

from cohortflow.operators import cohorts, monthly
from cohortflow.plans import profiling as profiling_jobs
from cohortflow.plans.marts import build_fact, stage_all


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_prunes_columns_and_pushes_null_filters(spark, sf0001):
    p = plan(stage_all(spark, sf0001).activity)
    assert "IsNotNull(from_date)" in p and "IsNotNull(to_date)" in p
    assert "loaded_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_distinct_counts_plan_without_row_expansion(spark, sf0001):
    fact = build_fact(spark, sf0001)
    for mart in (monthly.monthly_metrics(fact), cohorts.cohort_retention(fact)):
        assert "Expand" not in plan(mart)


def test_fact_reuses_customer_partitioning_for_window_and_counts(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(monthly.monthly_counts(build_fact(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line.split("Exchange hashpartitioning(")[1].split("), ")[0] for line in p.split("\n")
                 if "Exchange hashpartitioning" in line]
    keys = [tuple(k.split("#")[0].strip() for k in e.split(",")[:-1]) for e in exchanges]
    # Period rows cross the network once, already reduced to customer-months map-side.
    assert keys.count(("customer_id", "activity_month")) == 1, p
    # The window and the per-customer counting step reuse the customer partitioning.
    assert not any("customer_id" in k and "activity_month" in k and "customer_country" in k for k in keys), p
    # The dimension side moves counted (id, value) rows, then joins on the id.
    assert ("customer_id", "customer_country") in keys and ("customer_id", "taxonomy_business_category_group") in keys
    assert len(keys) == 7, p


def test_preview_is_a_top_n_not_a_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(profiling_jobs.activity_preview(spark, sf0001))


def test_pivot_values_are_fixed(spark, sf0001):
    cols = profiling_jobs.monthly_group_pivot(spark, sf0001).columns
    assert cols == [
        "activity_month", "skin_care_group", "allergy_group", "nutrition_group", "vision_group",
        "dental_group", "fertility_group", "general_group", "unknown_group", "other_groups",
    ]
