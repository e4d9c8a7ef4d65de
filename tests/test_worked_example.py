"""A small hand-checked example: six customers, eleven periods, three marts."""

from __future__ import annotations

from datetime import date

import pytest

from cohortflow.operators import cohorts, dimension, monthly, retention, staging
from cohortflow.schemas import RAW_ACQ_ORDERS, RAW_ACTIVITY, RAW_CUSTOMERS

D = date


def m(text: str) -> date:
    y, mo = text.split("-")
    return date(int(y), int(mo), 1)


@pytest.fixture(scope="module")
def inputs(spark):
    # Customers, groups and periods are made up for the test.
    customers = spark.createDataFrame(
        [(1, "Brazil"), (2, "Brazil"), (3, "Brazil"), (4, "United Kingdom"), (5, "United Kingdom")], RAW_CUSTOMERS
    )
    acq = spark.createDataFrame(
        [(1, "Sleep Group"), (2, "Sleep Group"), (3, "Sleep Group"), (5, "Other Group"), (6, "Other Group")],
        RAW_ACQ_ORDERS,
    )
    periods = [
        (1, 10, D(2024, 1, 15), D(2024, 3, 10)),
        (1, 11, D(2024, 2, 1), D(2024, 2, 20)),
        (2, 20, D(2024, 1, 31), D(2024, 2, 1)),
        (2, 20, D(2024, 4, 5), D(2024, 4, 5)),
        (3, 30, D(2024, 2, 29), D(2024, 4, 1)),
        (4, 40, D(2023, 12, 10), D(2023, 12, 20)),
        (4, 41, D(2024, 3, 1), D(2024, 3, 31)),
        (5, 50, D(2024, 3, 10), D(2024, 3, 1)),
        (5, 51, D(2024, 3, 10), None),
        (5, 52, None, D(2024, 3, 10)),
        (6, 60, D(2024, 1, 5), D(2024, 2, 5)),
    ]
    activity = spark.createDataFrame([(*p, None) for p in periods], RAW_ACTIVITY)
    dim = dimension.dim_customers(staging.stage_customers(customers), staging.stage_acq_orders(acq))
    fact = retention.customer_retention_fact(staging.stage_activity(activity), dim)
    return fact


def test_customer_fact(inputs):
    got = sorted(
        (r.customer_id, r.activity_month, r.cohort_month, r.months_since_cohort, r.is_cohort_month,
         r.is_retained_from_previous_month, r.is_reactivation)
        for r in inputs.collect()
    )
    want = [
        (1, m("2024-01"), m("2024-01"), 0, 1, 0, 0),
        (1, m("2024-02"), m("2024-01"), 1, 0, 1, 0),
        (1, m("2024-03"), m("2024-01"), 2, 0, 1, 0),
        (2, m("2024-01"), m("2024-01"), 0, 1, 0, 0),
        (2, m("2024-02"), m("2024-01"), 1, 0, 1, 0),
        (2, m("2024-04"), m("2024-01"), 3, 0, 0, 1),
        (3, m("2024-02"), m("2024-02"), 0, 1, 0, 0),
        (3, m("2024-03"), m("2024-02"), 1, 0, 1, 0),
        (3, m("2024-04"), m("2024-02"), 2, 0, 1, 0),
        (4, m("2023-12"), m("2023-12"), 0, 1, 0, 0),
        (4, m("2024-03"), m("2023-12"), 3, 0, 0, 1),
        (6, m("2024-01"), m("2024-01"), 0, 1, 0, 0),
        (6, m("2024-02"), m("2024-01"), 1, 0, 1, 0),
    ]
    assert got == want
    segs = {r.customer_id: (r.customer_country, r.business_group) for r in inputs.collect()}
    assert segs[4] == ("United Kingdom", "Unknown")
    assert segs[6] == (None, None)
    assert {r.first_activity_date for r in inputs.collect() if r.customer_id == 1} == {D(2024, 1, 15)}


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-12


def test_cohort_mart(inputs):
    rows = {
        (r.cohort_month, r.customer_country, r.business_group, r.months_since_cohort): r
        for r in cohorts.cohort_retention(inputs).collect()
    }
    N = None
    want = [
        ("2023-12", "United Kingdom", "Unknown", 0, 1, 1, 0, 0, 1, 0, 0, 1, N, N),
        ("2023-12", "United Kingdom", "Unknown", 3, 1, 1, 0, 1, 1, 0, 0, 2, 1, 0),
        ("2024-01", "Brazil", "Sleep Group", 0, 2, 2, 0, 0, 1, 0, 0, 2, N, N),
        ("2024-01", "Brazil", "Sleep Group", 1, 2, 2, 2, 0, 1, 1, 0, 4, 1, 0),
        ("2024-01", "Brazil", "Sleep Group", 2, 2, 1, 1, 0, 0.5, 1, 0.5, 5, 1, 0),
        ("2024-01", "Brazil", "Sleep Group", 3, 2, 1, 0, 1, 0.5, 0, 0.5, 6, 0.5, 0.5),
        ("2024-01", N, N, 0, N, 1, 0, 0, N, 0, N, 1, N, N),
        ("2024-01", N, N, 1, N, 1, 1, 0, N, 1, N, 2, N, N),
        ("2024-02", "Brazil", "Sleep Group", 0, 1, 1, 0, 0, 1, 0, 0, 1, N, N),
        ("2024-02", "Brazil", "Sleep Group", 1, 1, 1, 1, 0, 1, 1, 0, 2, 1, 0),
        ("2024-02", "Brazil", "Sleep Group", 2, 1, 1, 1, 0, 1, 1, 0, 3, 1, 0),
    ]
    assert len(rows) == len(want)
    for w in want:
        r = rows[(m(w[0]), w[1], w[2], w[3])]
        assert (r.cohort_size, r.active_customers, r.retained_customers, r.reactivated_customers) == w[4:8]
        assert r.cumulative_active_customers == w[11]
        for got, exp in zip(
            (r.retention_rate, r.mom_retention_rate, r.churn_rate, r.previous_retention_rate, r.previous_churn_rate),
            (w[8], w[9], w[10], w[12], w[13]),
        ):
            assert _approx(got, exp)


def test_monthly_mart(inputs):
    rows = {(r.activity_month, r.customer_country, r.business_group): r for r in monthly.monthly_metrics(inputs).collect()}
    N = None
    want = [
        ("2024-02", "Brazil", "Sleep Group", 3, 1, 2, 0, 2, 0, 1, N, N, 0, 1 / 2, 1 / 3),
        ("2024-03", "Brazil", "Sleep Group", 2, 0, 2, 0, 3, 1, 2 / 3, 1, -1 / 3, 1 / 3, -1 / 3, 0),
        ("2024-04", "Brazil", "Sleep Group", 2, 0, 1, 1, 2, 1, 1 / 2, 2 / 3, -1 / 6, 1 / 2, 0, 0),
        ("2024-03", "United Kingdom", "Unknown", 1, 0, 0, 1, 1, 1, 0, N, N, 1, 0, 0),
        ("2024-02", N, N, 1, 0, 1, 0, 1, 0, 1, N, N, 0, 0, 0),
    ]
    assert len(rows) == len(want)
    for w in want:
        r = rows[(m(w[0]), w[1], w[2])]
        assert (
            r.active_customers, r.new_customers, r.retained_customers, r.reactivated_customers,
            r.previous_month_active, r.churned_customers,
        ) == w[3:9]
        for got, exp in zip(
            (r.retention_rate, r.previous_month_retention_rate, r.retention_rate_mom_change, r.churn_rate,
             r.growth_rate, r.acquisition_rate),
            w[9:],
        ):
            assert _approx(got, exp)


def test_status_flow_dates_churn_when_it_happens(inputs):
    from cohortflow.operators.lifecycle import customer_status_flow

    got = {
        (r.activity_month, r.customer_country): (
            r.active_customers, r.new_customers, r.retained_customers, r.reactivated_customers, r.churned_customers,
        )
        for r in customer_status_flow(inputs, "2024-06-01").collect()
    }
    want = {
        (m("2023-12"), "United Kingdom"): (1, 1, 0, 0, 0),
        (m("2024-01"), "United Kingdom"): (0, 0, 0, 0, 1),
        (m("2024-03"), "United Kingdom"): (1, 0, 0, 1, 0),
        (m("2024-04"), "United Kingdom"): (0, 0, 0, 0, 1),
        (m("2024-01"), "Brazil"): (2, 2, 0, 0, 0),
        (m("2024-02"), "Brazil"): (3, 1, 2, 0, 0),
        (m("2024-03"), "Brazil"): (2, 0, 2, 0, 1),
        (m("2024-04"), "Brazil"): (2, 0, 1, 1, 1),
        (m("2024-05"), "Brazil"): (0, 0, 0, 0, 2),
        (m("2024-01"), None): (1, 1, 0, 0, 0),
        (m("2024-02"), None): (1, 0, 1, 0, 0),
        (m("2024-03"), None): (0, 0, 0, 0, 1),
    }
    assert got == want


def test_status_flow_reports_months_that_are_not_complete(inputs):
    from cohortflow.operators.lifecycle import customer_status_flow

    got = {
        (r.activity_month, r.customer_country): (r.active_customers, r.churned_customers)
        for r in customer_status_flow(inputs, "2024-03-01").collect()
    }
    assert got[m("2024-02"), "Brazil"] == (3, 0)
    assert got[m("2024-03"), "Brazil"] == (2, None)
    assert got[m("2024-04"), "Brazil"] == (2, None)
