"""Spells, daily counts, survival and cohort lifetimes against plain Python over made-up periods."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import staging, tenure
from cohortflow.schemas import RAW_ACTIVITY

DAY = timedelta(days=1)


def months_of(start, end):
    return {date(m // 12, m % 12 + 1, 1) for m in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)}


def month_number(d):
    return d.year * 12 + d.month


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = []
    for _ in range(900):
        start = date(2023, 1, 1) + DAY * rng.randrange(700)
        end = start + DAY * rng.choice([0, 0, 5, 30, 90, -3])
        customer = rng.choice([None, 1, 1, 1, *range(2, 90)])
        made.append((customer, 1, rng.choice([start] * 30 + [None]), rng.choice([end] * 30 + [None]), datetime(2025, 1, 1)))
    return made + made[:40]


@pytest.fixture(scope="module")
def periods(spark, rows):
    return staging.stage_activity(spark.createDataFrame(rows, RAW_ACTIVITY).repartition(6)).cache()


@pytest.fixture(scope="module")
def valid(rows):
    return [r for r in rows if r[2] and r[3] and r[3] >= r[2]]


@pytest.fixture(scope="module")
def days(valid):
    """Days on which each customer is active, one by one."""
    out = defaultdict(set)
    for customer, _, start, end, _ in valid:
        if customer is not None:
            out[customer] |= {start + DAY * i for i in range((end - start).days + 1)}
    return out


def test_spells_are_stretches_of_active_days(periods, valid, days):
    want = []
    for customer, active in days.items():
        previous = None
        for start in sorted(d for d in active if d - DAY not in active):
            end = start
            while end + DAY in active:
                end += DAY
            inside = sum(r[0] == customer and start <= r[2] <= end for r in valid)
            want.append((customer, start, end, (end - start).days + 1, inside, previous and (start - previous).days - 1))
            previous = end
    assert sorted(map(tuple, tenure.subscription_spells(periods).collect())) == sorted(want)


def test_splitting_or_repeating_a_period_changes_only_the_number_of_periods(periods):
    longer = periods.where("to_date > from_date")
    halves = longer.withColumn("to_date", F.col("from_date")).union(longer.withColumn("from_date", F.date_add("from_date", 1)))
    spells = lambda df: sorted(map(tuple, tenure.subscription_spells(df).drop("periods").collect()))
    assert spells(halves.union(periods.where("to_date = from_date")).union(periods)) == spells(periods)


def test_daily_counts(periods, days):
    active = Counter(d for mine in days.values() for d in mine)
    started = Counter(d for mine in days.values() for d in mine if d - DAY not in mine)
    stopped = Counter(d for mine in days.values() for d in mine if d + DAY not in mine)
    got = {r[0]: tuple(r)[1:] for r in tenure.daily_active_customers(tenure.subscription_spells(periods)).collect()}
    assert got == {d: (n, started[d], stopped[d]) for d, n in active.items()}


def test_days_between_events_are_filled_after_a_break(spark):
    spells = spark.createDataFrame([(date(2024, 1, 1), date(2024, 1, 3)), (date(2024, 1, 6), date(2024, 1, 6))], "spell_start date, spell_end date")
    got = sorted((r[0].day, *r[1:]) for r in tenure.daily_active_customers(spells).collect())
    assert got == [(1, 1, 1, 0), (2, 1, 0, 0), (3, 1, 0, 1), (6, 1, 1, 1)]


def test_survival_is_fair_to_customers_still_running(spark):
    """Worked by hand: data ends in April. Customers 1 and 2 start in January; 1 lapses after two months, 2 runs on.
    Customer 3 starts in March and runs on, so it is at risk in its first month only. Customer 4 starts in April."""
    spans = [(1, 1, 2), (2, 1, 12), (3, 3, 4), (4, 4, 4), (1, 4, 4)]
    table = spark.createDataFrame([(c, date(2024, a, 5), date(2024, b, 5)) for c, a, b in spans], "customer_id long, from_date date, to_date date")
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (2, "A"), (3, "A"), (4, "A")], "customer_id long, business_group string")
    got = sorted(map(tuple, tenure.first_lapse_survival(table, dim, date(2024, 4, 1)).collect()))
    assert got == [("A", 1, 3, 0, 0.0, 1.0), ("A", 2, 2, 1, 0.5, 0.5), ("A", 3, 1, 0, 0.0, 0.5)]


def test_survival_equals_counting_customers_one_by_one(spark, periods, days):
    groups = {c: [g for g in "ABC" if (c + ord(g)) % 3 or c % 5 == 0] for c in days if c % 7}
    dim = spark.createDataFrame([(c, g) for c, gs in groups.items() for g in gs], "customer_id long, business_group string")
    last = staging.data_month(periods)
    at_risk, lapsed = Counter(), Counter()
    for customer, active in days.items():
        months = {month_number(d) for d in active}
        run = next(k for k in range(1, 999) if min(months) + k not in months)
        seen = month_number(last) - min(months) + 1
        for group in groups.get(customer, [None]):
            for k in range(1, run + 1):
                at_risk[group, k] += seen > k
                lapsed[group, k] += seen > k and run == k
    got = {(r[0], r[1]): tuple(r)[2:] for r in tenure.first_lapse_survival(periods, dim, last).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: (n, lapsed[k]) for k, n in at_risk.items() if n}
    for (group, k), (risk, gone, rate, survival) in got.items():
        assert rate == pytest.approx(gone / risk)
        assert survival == pytest.approx((got[group, k - 1][3] if k > 1 else 1) * (1 - rate))


def test_remaining_months_are_the_sum_of_the_retention_curve(periods, days):
    last = staging.data_month(periods)
    cohorts = defaultdict(list)
    for active in days.values():
        months = {month_number(d) for d in active}
        cohorts[min(months)].append(months)
    want = {}
    for first, members in cohorts.items():
        shares = {m: sum(m in months for months in members) / len(members) for m in range(first + 1, first + 60)}
        want[first] = (len(members), sum(shares.values()), month_number(last) - first, sum(v for m, v in shares.items() if m <= month_number(last)))
    got = {month_number(r[0]): tuple(r)[1:] for r in tenure.remaining_months_by_cohort(periods, last).collect()}
    assert got.keys() == want.keys()
    for cohort, figures in got.items():
        assert figures == pytest.approx(want[cohort])


def test_load_watermark_ignores_rejected_rows_and_time_zones(spark):
    rows = [
        (1, 1, date(2024, 3, 9), date(2024, 3, 9), datetime(2024, 4, 1, 23, 30)),
        (None, 1, date(2024, 2, 9), date(2024, 3, 9), datetime(2024, 4, 1, 0, 0)),
        (1, 1, date(1999, 1, 1), date(1998, 1, 1), datetime(2024, 4, 1, 12, 0)),
        (1, 1, None, date(1998, 1, 1), datetime(2024, 4, 2, 0, 0)),
    ]
    raw = spark.createDataFrame(rows, RAW_ACTIVITY).cache()
    raw.count()
    want = [(date(2024, 4, 1), 3, date(2024, 2, 9), date(2024, 2, 1)), (date(2024, 4, 2), 1, None, None)]
    for zone in ("Asia/Tokyo", "America/Lima", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted(map(tuple, tenure.activity_load_watermark(raw).collect())) == want


def test_periods_booked_ahead_do_not_move_the_last_complete_month(spark):
    raw = [(1, 1, date(2024, 5, 9), date(2024, 6, 9), datetime(2024, 5, 10)), (1, 1, date(2031, 1, 1), date(2031, 2, 1), datetime(2024, 5, 1))]
    assert staging.observed_until(spark.createDataFrame(raw, RAW_ACTIVITY)) == date(2024, 6, 1)
