"""Dashboard feeds and mart checks, on a few metric rows with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from cohortflow.operators import quality, reports

# month, country, group, active, new, retained, reactivated, previous active, churned
ROWS = [
    (date(2024, 1, 1), "Portugal", "A", 10, 4, 5, 1, 10, 5),
    (date(2024, 1, 1), "Portugal", "B", 30, 5, 25, 0, 40, 15),
    (date(2024, 1, 1), "México", "A", 8, 0, 8, 0, 8, 0),
    (date(2024, 2, 1), "Portugal", "A", 9, 0, 9, 0, 10, 1),
]
SCHEMA = (
    "activity_month date, customer_country string, business_group string, active_customers long, new_customers long, "
    "retained_customers long, reactivated_customers long, previous_month_active long, churned_customers long"
)


@pytest.fixture(scope="module")
def metrics(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_trend_divides_summed_counts(metrics):
    january, february = reports.retention_trend(metrics).orderBy("activity_month").collect()
    assert (january.active_customers, january.previous_month_active) == (48, 58)
    assert january.retention_rate == pytest.approx(38 / 58) and january.churn_rate == pytest.approx(20 / 58)
    assert january.retention_rate_mom_change is None
    assert february.retention_rate_mom_change == pytest.approx(0.9 - 38 / 58)


def test_heatmap_has_a_column_per_accepted_country(metrics):
    trend = reports.retention_trend(metrics, ["customer_country"])
    january, february = reports.retention_heatmap(trend, ["Portugal", "México", "Ireland"]).orderBy("activity_month").collect()
    assert (january.portugal, january.mexico, january.ireland) == (0.6, 1.0, None)
    assert (february.portugal, february.mexico) == (0.9, None)


def test_component_and_bound_checks_fire(spark, metrics):
    assert quality.check_active_components(metrics).count() == 0
    assert quality.check_retained_bound(metrics).count() == 0
    wrong = spark.createDataFrame([(date(2024, 3, 1), "Ireland", "A", 10, 1, 7, 1, 6, -1)], SCHEMA)
    assert quality.check_active_components(metrics.union(wrong)).first().customer_country == "Ireland"
    assert quality.check_retained_bound(metrics.union(wrong)).count() == 1
