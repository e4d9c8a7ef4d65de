"""Each check passes on clean rows and fires on rows built to break it."""

from __future__ import annotations

from datetime import date

from cohortflow.operators import quality
from cohortflow.schemas import RAW_ACQ_ORDERS, RAW_ACTIVITY, RAW_CUSTOMERS


def test_not_null_and_null_columns(spark):
    rows = [
        (1, 10, date(2024, 1, 1), date(2024, 1, 2), None),
        (2, None, None, date(2024, 1, 2), None),
        (3, 30, date(2024, 1, 1), None, None),
        (3, 30, date(2024, 1, 1), None, None),
    ]
    df = spark.createDataFrame(rows, RAW_ACTIVITY)
    out = quality.check_any_null(df, ("subscription_id", "from_date", "to_date")).collect()
    assert sorted((r.customer_id, tuple(r.null_columns)) for r in out) == [
        (2, ("subscription_id", "from_date")),
        (3, ("to_date",)),
        (3, ("to_date",)),
    ]
    assert quality.check_not_null(df, "customer_id").count() == 0


def test_unique_ignores_null_and_counts_copies(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (None, "C"), (None, "C")], RAW_CUSTOMERS)
    assert [(r.customer_id, r.occurrences) for r in quality.check_unique(df, "customer_id").collect()] == [(1, 2)]


def test_accepted_values_is_byte_exact(spark):
    # Made-up spellings for the test: case, blanks and a decomposed accent must all fail.
    customers = spark.createDataFrame(
        [(1, "México"), (2, "Mexico"), (3, "México"), (4, " Ireland"), (5, "ireland"), (6, None), (7, "Ireland")],
        RAW_CUSTOMERS,
    )
    seeds = spark.createDataFrame([("México",), ("Ireland",)], "customer_country string")
    bad = {r.customer_country: r.n_records for r in quality.check_accepted_values(customers, "customer_country", seeds, "customer_country").collect()}
    assert bad == {"Mexico": 1, "México": 1, " Ireland": 1, "ireland": 1}


def test_one_group_per_customer(spark):
    acq = spark.createDataFrame(
        [(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, None), (None, "A"), (None, "B"), (4, "a"), (4, "A")],
        RAW_ACQ_ORDERS,
    )
    got = sorted((r.customer_id or -1, r.group_count) for r in quality.check_one_value_per_key(acq, "customer_id", "taxonomy_business_category_group").collect())
    assert got == [(-1, 2), (2, 2), (4, 2)]


def _metrics(spark, rows):
    schema = (
        "activity_month date, customer_country string, business_group string, active_customers bigint, "
        "new_customers bigint, retained_customers bigint, reactivated_customers bigint, previous_month_active bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_components_and_retained_bound(spark):
    m = date(2024, 1, 1)
    rows = [(m, "X", "G", 5, 1, 3, 1, 4), (m, "Y", "G", 5, 1, 3, 0, 2)] + [
        (date(2024, k, 1), "Z", "G", 9, 0, 9, 0, 3) for k in range(1, 13)
    ]
    df = _metrics(spark, rows)
    assert [r.customer_country for r in quality.check_active_components(df).collect()] == ["Y"]
    bound = quality.check_retained_bound(df)
    assert bound.count() == 10
    assert all(r.retained_customers > r.previous_month_active for r in bound.collect())
    clean = _metrics(spark, [(m, "X", "G", 5, 1, 3, 1, 3)])
    assert quality.check_retained_bound(clean).count() == 0
    assert quality.check_active_components(clean).count() == 0


def test_volume_spike_filters_before_lag_and_ignores_drops(spark):
    def month(y, mo, n):
        return [(1, 1, date(y, mo, 1), date(y, mo, 1), 0, date(y, mo, 1), date(y, 1, 1))] * n

    schema = (
        "customer_id bigint, subscription_id bigint, from_date date, to_date date, subscription_days bigint, "
        "cohort_month date, cohort_year date"
    )
    rows = month(2023, 12, 1) + month(2024, 1, 10) + month(2024, 2, 16) + month(2024, 3, 4) + month(2024, 4, 20)
    staged = spark.createDataFrame(rows, schema)
    got = [(r.cohort_month, r.record_count, r.previous_month_count, r.pct_change) for r in quality.check_volume_spike(staged).orderBy("cohort_month").collect()]
    assert got == [(date(2024, 2, 1), 16, 10, 60.0), (date(2024, 4, 1), 20, 4, 400.0)]
