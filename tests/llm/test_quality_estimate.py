"""The robust estimate behind the quality rules, and dropping of named rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortflow.llm import quality_rules
from cohortflow.llm.row_filter import only_rows, without_rows
from cohortflow.sources.storage import new_run_dir


def test_estimate_has_the_right_scale_and_ignores_a_cluster_of_outliers(spark):
    rng = np.random.default_rng(3)
    mix = np.linalg.qr(rng.normal(size=(5, 5)))[0] * [90, 70, 50, 40, 30]
    normal = rng.normal(size=(8000, 5)) @ mix.T
    planted = rng.normal(size=(1500, 5)) + 600
    groups = {"clean": normal[:4000], "mixed": np.concatenate((normal[4000:], planted))}
    names = list(quality_rules.STATISTICS)
    rows = [(i, peers, *map(float, x)) for peers, values in groups.items() for i, x in enumerate(values)]
    table = spark.createDataFrame(rows, "row long, peers string, " + ", ".join(f"{n} double" for n in names))
    estimates = quality_rules.robust_estimates(table, new_run_dir(spark, "test-estimate"))
    found = table.join(estimates, "peers").select("peers", "row", quality_rules._distance(names).alias("d")).toPandas()
    clean, mixed = (found[found.peers == peers].sort_values("row").d.to_numpy() for peers in groups)
    # Of five normal statistics, 1 % lie beyond a squared distance of 15.09 and half beyond 4.35.
    assert 0.005 < (clean > 15.09).mean() < 0.02 and 0.45 < (clean > 4.35).mean() < 0.55
    assert mixed[:4000].max() < quality_rules.CUTOFF < mixed[4000:].min()


def test_correction_of_the_core_matches_simulated_normal_values():
    x = np.random.default_rng(1).normal(size=(200_000, 5))
    distance = (x**2).sum(1)
    core = x[distance <= np.quantile(distance, 0.6)]
    assert abs(quality_rules.core_correction(0.6, 5) * core.var(0).mean() - 1) < 0.01


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(5)
    texts = [[rng.choice("abcdefghij") for _ in range(rng.randint(0, 60))] for _ in range(200)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in quality_rules.text_counts(table, "doc_id").collect():
        words = texts[r.doc_id]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(inside))


def test_named_rows_are_dropped_or_picked_whatever_the_bitmap_says(spark, monkeypatch):
    rows = [(i % 700 if i % 50 else None, f"t{i % 3}", i) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, text string, n long")
    names = [(i, "t1") for i in range(0, 700, 2)] + [(None, "t2"), (None, None), (10**6, "t0")]
    wanted = spark.createDataFrame([*names, *names], "a long, b string")
    for places in (1 << 25, 64):  # 64 places are all taken
        monkeypatch.setattr("cohortflow.llm.row_filter.PLACES", places)
        kept = without_rows(table, [F.col("id"), F.col("text")], wanted)
        picked = only_rows(table, [F.col("id"), F.col("text")], wanted)
        assert sorted(kept.toPandas().n) == [n for i, t, n in rows if (i, t) not in names]
        assert sorted(picked.toPandas().n) == [n for i, t, n in rows if (i, t) in names]
    assert without_rows(table.select("id", "text"), [F.col("id")], wanted.select("a").limit(0)).count() == 3000
