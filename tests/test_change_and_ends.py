"""Drivers of retention changes and outcomes of ended subscriptions, against plain Python over made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from cohortflow.operators import reports, staging, tenure
from cohortflow.schemas import RAW_ACTIVITY

DAY = timedelta(days=1)


def test_effects_add_up_to_the_change_in_retention(spark):
    rng = random.Random(2)
    rows = []
    for month in (1, 2, 3, 5, 6, 7, 8):
        for country in ("A", "B", None):
            for group in ("x", None):
                if rng.random() < 0.8:
                    before = 0 if month == 6 else rng.choice([0, 5, 40, 90])
                    kept = rng.randint(0, before)
                    rows.append((date(2024, month, 1), country, group, before, kept, 0, 0, before, before - kept, kept / before if before else None))
    columns = "activity_month date, customer_country string, business_group string, active_customers long, retained_customers long,"
    columns += " new_customers long, reactivated_customers long, previous_month_active long, churned_customers long, retention_rate double"
    metrics = spark.createDataFrame(rows, columns)
    change = {r.activity_month: r.retention_rate_mom_change for r in reports.retention_trend(metrics).collect()}
    found = defaultdict(list)
    for r in reports.retention_change_drivers(metrics).collect():
        found[r.activity_month].append(r)
    months = sorted(change)
    assert sorted(found) == months[1:]
    for previous, month in zip(months, months[1:]):
        segments = {r[1:3] for r in rows if r[0] in (previous, month)}
        assert len(found[month]) == len(segments) and {(r.customer_country, r.business_group) for r in found[month]} == segments
        if change[month] is None:
            assert all(r.rate_effect is None and r.mix_effect is None for r in found[month])
        else:
            assert sum(r.rate_effect + r.mix_effect for r in found[month]) == pytest.approx(change[month], abs=1e-12)
            assert sum(r.share for r in found[month]) == pytest.approx(1)
    assert all(r.share is None and r.previous_share is not None for r in found[date(2024, 6, 1)])


def test_outcomes_of_ended_subscriptions_match_brute_force(spark):
    rng = random.Random(7)
    raw = []
    for _ in range(500):
        start = date(2024, 1, 1) + DAY * rng.randrange(300)
        customer, subscription = rng.choice([None, 1, 1, *range(2, 60)]), rng.randrange(4)
        raw.append((customer, subscription, start, start + DAY * rng.choice([0, 1, 10, 30, -2, 30_000]), datetime(2024, 12, 1)))
    raw += [*raw[:30], (3, 9, date(2030, 1, 1), date(2030, 2, 1), datetime(2024, 12, 1))]  # booked ahead
    segments = [(c, "A" if c % 3 else None, g) for c in range(1, 50) for g in (["x", "y"] if c % 7 == 0 else ["x"])]
    periods = staging.stage_activity(spark.createDataFrame(raw, RAW_ACTIVITY).repartition(5), keep_loaded_at=True)
    today = staging.data_day(periods)
    assert today == max(r[2] for r in raw if r[2] <= r[4].date() and r[3] >= r[2])

    valid = {r[:4] for r in raw if r[0] is not None and r[3] >= r[2]}
    expected = defaultdict(Counter)
    for customer, subscription in {r[:2] for r in valid}:
        own = [r for r in valid if r[0] == customer]
        end = max(r[3] for r in own if r[1] == subscription)
        if end >= today:
            continue
        after = end + DAY
        others = any(r[1] != subscription and r[2] <= after <= r[3] for r in own)
        outcome = "switched" if others else "returned" if any(r[2] > after for r in own) else "stayed_away"
        for segment in [s[1:] for s in segments if s[0] == customer] or [(None, None)]:
            expected[(end.replace(day=1), *segment)][outcome] += 1
    table = spark.createDataFrame(segments, "customer_id long, customer_country string, business_group string")
    found = tenure.subscription_end_outcomes(periods, table, today).collect()
    assert {r[:3]: r[4:] for r in found} == {k: (c["switched"], c["returned"], c["stayed_away"]) for k, c in expected.items()}
    assert len(found) == len(expected) and all(r.ended_subscriptions == sum(r[4:]) for r in found)
