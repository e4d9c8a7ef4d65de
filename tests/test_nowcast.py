"""The nowcast against its definition in plain Python, over made-up periods."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from cohortflow.operators import nowcast, staging
from cohortflow.schemas import RAW_ACTIVITY

LAST = date(2024, 6, 1)


def number(d):
    return d.year * 12 + d.month - 1


def made_rows():
    rng = random.Random(5)
    rows = []
    for _ in range(500):
        start = date(2023, 6, 1) + timedelta(rng.randrange(420))
        end = rng.choice([start, start + timedelta(rng.randrange(120)), date(2099, 12, 31), start - timedelta(2)])
        loaded = datetime(start.year, start.month, start.day, 23) + timedelta(rng.choice([-40, 0, 0, 10, 45, 100, 300]))
        rows.append((rng.choice([None, 1, 1, *range(2, 60)]), 1, start, end, max(loaded, datetime(2023, 9, 3))))
    return rows


def expected(rows):
    valid = [(c, number(f), number(t), number(at)) for c, _, f, t, at in rows if c is not None and t >= f]
    first, last = min(r[3] for r in valid), number(LAST)

    def count(month, by):
        return len({c for c, f, t, at in valid if f <= month <= t and at <= by})

    span = last - first
    growth = []
    for k in range(span + 1):
        months = [i for i in range(first, last + 1) if i + k + 1 <= last]
        before = sum(count(i, i + k) for i in months)
        growth.append(sum(count(i, i + k + 1) for i in months) / before if before else 1)
    out = {}
    for i in range(first, last + 1):
        known = count(i, last)
        if known:
            value = known
            for g in growth[last - i :]:
                value *= g
            out[date(i // 12, i % 12 + 1, 1)] = (known, pytest.approx(value), count(i, 10**6))
    return out


def run(spark, rows):
    periods = staging.stage_activity(spark.createDataFrame(rows, RAW_ACTIVITY).repartition(4), keep_loaded_at=True)
    first = nowcast.first_load_month(periods) or LAST
    found = nowcast.active_customers_nowcast(nowcast.customers_by_delay(periods, first, LAST), first, LAST).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_equals_definition_and_ignores_repeated_rows(spark):
    rows = made_rows()
    wanted = expected(rows)
    assert len(wanted) == 10
    assert any(known != current for known, _, current in wanted.values())
    assert run(spark, rows) == wanted
    assert run(spark, rows + rows[:200]) == wanted


def test_rows_loaded_later_change_current_customers_only(spark):
    rows = made_rows()
    late = [(1000 + i, 1, date(2024, 1, 5), date(2024, 3, 5), datetime(2024, 7, 1)) for i in range(9)]
    before, after = run(spark, rows), run(spark, rows + late)
    assert {m: v[:2] for m, v in before.items()} == {m: pytest.approx(v[:2]) for m, v in after.items()}
    assert after[date(2024, 2, 1)][2] == before[date(2024, 2, 1)][2] + 9


def test_no_rows(spark):
    assert run(spark, []) == {}
