"""Exact medians from histograms, uniqueness summaries and value counts on built rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from cohortflow.operators import profiling
from cohortflow.schemas import RAW_ACTIVITY


def test_exact_median_matches_statistics(spark):
    rng = random.Random(7)
    for n in (1, 2, 5, 10, 33):
        values = [rng.randint(0, 6) for _ in range(n)]
        rows = [(g, v) for g in ("a", "b") for v in values]
        df = spark.createDataFrame(rows, "g string, v long")
        hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
        got = {r.g: r.median for r in profiling.exact_median(hist, "v", "n", by=("g",)).collect()}
        assert got == {"a": statistics.median(values), "b": statistics.median(values)}


def test_median_rows_per_key_ignores_null_keys(spark):
    rows = [(1, i, None, None, None) for i in range(3)] + [(2, 9, None, None, None)] + [(None, 5, None, None, None)] * 7
    out = profiling.median_rows_per_key(spark.createDataFrame(rows, RAW_ACTIVITY), "customer_id").collect()[0]
    assert (out.customers, out.median_records) == (2, 2.0)


def test_key_uniqueness_counts_null_as_one_value(spark):
    rows = [(1, 10, None, None, None), (1, 10, None, None, None), (1, 11, None, None, None), (1, None, None, None, None)]
    r = profiling.key_uniqueness(spark.createDataFrame(rows, RAW_ACTIVITY), "subscription_id").collect()[0]
    assert (r.total_records, r.distinct_ids, r.is_unique, r.has_duplicates, r.duplicate_count) == (4, 3, False, True, 1)


def test_value_counts_sorted_and_byte_exact(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (" a",), (None,), (None,), (None,)], "v string")
    got = [(r.v, r.record_count) for r in profiling.value_counts(df, "v").collect()]
    assert got[0] == ("a", 2) and sorted(got[1:]) == [(" a", 1), ("A", 1)]


def test_duplicate_rows_keep_all_copies(spark):
    rows = [(1, 10, None, None, None), (1, 10, None, None, None), (2, 10, None, None, None), (3, 11, None, None, None)]
    out = profiling.duplicate_rows(spark.createDataFrame(rows, RAW_ACTIVITY), "subscription_id").collect()
    assert sorted((r.customer_id, r.occurrences) for r in out) == [(1, 3), (1, 3), (2, 3)]


def test_since_month_filter_groups_and_sort(spark):
    from datetime import date

    df = spark.createDataFrame(
        [(date(2023, 12, 31), "a"), (date(2024, 1, 1), "b"), (None, "a"), (date(2024, 3, 9), None)], "d date, g string"
    )
    assert [r.g for r in profiling.since_month(df, "d", "2024-01-15").orderBy("d").collect()] == ["b", None]
    assert sorted(r.d for r in profiling.filter_groups(df, "g", ["a"]).collect() if r.d) == [date(2023, 12, 31)]
    ordered = [r.d for r in profiling.sort_rows(df, [("d", False)]).collect()]
    assert ordered == [date(2024, 3, 9), date(2024, 1, 1), date(2023, 12, 31), None]
