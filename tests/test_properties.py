"""The customer fact against a plain-Python model of active months, on generated periods."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.operators import cohorts, dimension, monthly, retention, staging
from cohortflow.schemas import RAW_ACQ_ORDERS, RAW_ACTIVITY, RAW_CUSTOMERS

# Periods are generated for the test; ids 1 to 3 and NULL, some without an end date.
BASE = date(2023, 1, 1)

period = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.integers(0, 700),
    st.integers(-5, 120),
    st.booleans(),
)


def month_of(d: date) -> date:
    return d.replace(day=1)


def add_month(d: date, k: int) -> date:
    y, m = divmod(d.month - 1 + k, 12)
    return date(d.year + y, m + 1, 1)


def model(periods):
    """customer -> set of active months, from valid periods."""
    active = {}
    for cid, start, length, has_end in periods:
        s, e = BASE + timedelta(days=start), BASE + timedelta(days=start + length)
        if not has_end or e < s:
            continue
        m = month_of(s)
        while m <= month_of(e):
            active.setdefault(cid, set()).add(m)
            m = add_month(m, 1)
    return active


def build(spark, periods, dup=False):
    rows = []
    for i, (cid, start, length, has_end) in enumerate(periods):
        s = BASE + timedelta(days=start)
        e = BASE + timedelta(days=start + length) if has_end else None
        rows.append((cid, i, s, e, None))
        if dup:
            rows.append((cid, i, s, e, None))
    customers = spark.createDataFrame([(1, "P"), (2, "P"), (2, "Q")], RAW_CUSTOMERS)
    acq = spark.createDataFrame([(1, "G1"), (3, "G2")], RAW_ACQ_ORDERS)
    dim = dimension.dim_customers(customers, acq)
    return retention.customer_retention_fact(staging.stage_activity(spark.createDataFrame(rows, RAW_ACTIVITY)), dim)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(period, min_size=1, max_size=12))
def test_fact_matches_model(spark, periods):
    fact = build(spark, periods).collect()
    active = model(periods)
    by_customer = {}
    for r in fact:
        by_customer.setdefault(r.customer_id, set()).add(r.activity_month)
    assert by_customer == active
    for r in fact:
        months = sorted(active[r.customer_id])
        if r.customer_id is not None:
            assert r.cohort_month == months[0]
    # exactly one labelled row per (customer, month) among the first tie rows
    for cid, months in active.items():
        rows = [r for r in fact if r.customer_id == cid]
        ordered = sorted(months)
        for prev, cur in zip(ordered, ordered[1:]):
            flagged = [r for r in rows if r.activity_month == cur]
            expect_ret = int(prev == add_month(cur, -1))
            assert sum(r.is_retained_from_previous_month for r in flagged) == expect_ret
            assert sum(r.is_reactivation for r in flagged) == 1 - expect_ret


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(period, min_size=1, max_size=10))
def test_duplicated_periods_change_no_mart(spark, periods):
    once, twice = build(spark, periods), build(spark, periods, dup=True)
    for op in (monthly.monthly_metrics, cohorts.cohort_retention):
        a = sorted(map(repr, op(once).collect()))
        b = sorted(map(repr, op(twice).collect()))
        assert a == b


def test_repeated_dimension_rows_are_counted_not_multiplied(spark):
    from cohortflow.operators import dimension

    # Made-up rows: customer 1 repeated 40 times in the customer table and 3 times in acquisitions.
    customers = spark.createDataFrame([(1, "P")] * 40 + [(2, "Q"), (None, "R")], RAW_CUSTOMERS)
    acq = spark.createDataFrame([(1, "G")] * 2 + [(1, None), (2, "Unknown"), (2, None)], RAW_ACQ_ORDERS)
    dim = dimension.dim_customers(customers, acq)
    copies = dimension.segment_copies(customers, acq)
    counted = sorted((r.customer_id, r.customer_country, r.business_group, r.copies) for r in copies.collect())
    assert counted == [(1, "P", "G", 80), (1, "P", "Unknown", 40), (2, "Q", "Unknown", 2)]
    by_rows = sorted(
        (r.customer_id, r.customer_country, r.business_group, r["count"])
        for r in dim.where("customer_id IS NOT NULL").groupBy("customer_id", "customer_country", "business_group").count().collect()
    )
    assert by_rows == counted
    periods = spark.createDataFrame(
        [(1, 1, date(2024, 1, 5), date(2024, 2, 3), None), (2, 2, date(2024, 1, 1), date(2024, 1, 1), None)], RAW_ACTIVITY
    )
    fact = retention.customer_retention_fact(staging.stage_activity(periods), copies).collect()
    feb = [r for r in fact if r.customer_id == 1 and r.activity_month == date(2024, 2, 1)]
    assert len(feb) == 120
    assert sum(r.is_retained_from_previous_month for r in feb) == 1
    assert [r.business_group for r in feb if r.is_retained_from_previous_month] == ["G"]
    same = retention.customer_retention_fact(staging.stage_activity(periods), dim).collect()
    assert sorted(map(repr, same)) == sorted(map(repr, fact))
