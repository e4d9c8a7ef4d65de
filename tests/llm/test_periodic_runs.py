"""Periodic runs against a search that tries every period of every text."""

from __future__ import annotations

import numpy as np
import pytest

from cohortflow.llm import periodic_runs


def all_runs(words, least=1):
    """Every run, by trying all periods; a period counts only where no smaller one explains it."""
    words, found = np.array(words), []
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate(([0], words[period:] == words[:-period], [0])).astype(int)
        edges = np.flatnonzero(np.diff(same))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            length = stop + period - start
            shorter = any(s <= start and start + length <= s + k for s, k, _ in found)
            if length >= 4 * period and not shorter:
                found.append((start, length, period))
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + k for s, k, p in runs))


def made_up_texts(rng, n):
    """Random words with stretches that repeat, some of them inside others."""
    for _ in range(n):
        words = list(rng.choice(list("abcd"), rng.integers(0, 40), p=[0.7, 0.1, 0.1, 0.1]))
        for _ in range(rng.integers(0, 4)):
            period = int(rng.integers(1, 30))
            block = list(rng.choice(list("ab" if rng.random() < 0.5 else "abcdefgh"), period))
            words += (block * 9)[: int(period * rng.uniform(3, 8))]
            if rng.random() < 0.3:
                words = words * int(rng.integers(2, 6))
            words += list(rng.choice(list("abcxyz"), rng.integers(0, 5)))
        yield words[:1500]


def test_runs_equal_those_of_all_periods():
    rng = np.random.default_rng(5)
    texts = list(made_up_texts(rng, 150))
    codes = {w: np.uint64(x) for w, x in zip("abcdefghxyz", rng.integers(1, 2**63, 11))}
    rows = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = periodic_runs.find_runs(np.array([codes[w] for t in texts for w in t], np.uint64), rows)
    for text, first, last in zip(texts, rows[:-1], rows[1:]):
        here = found[:, (found[0] >= first) & (found[0] < last)]
        assert [(s - first, k, p) for s, k, p in here.T.tolist()] == all_runs(text)


def test_odd_rows(spark):
    texts = [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \t\n", "x"),
        (4, "no  no\tno no no no", "x"),
        (4, "no  no\tno no no no", "x"),
        (None, "é ß é ß é ß é ß end", None),
        (5, "five five five five five", "x"),
        (6, "a\x0bb\x0ca b a b a b\u00a0 c " + "w " * 50_000, "x"),
    ]
    # The extra column bears the name of a result; a no-break space belongs to its word.
    rows = spark.createDataFrame(texts, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(rows).collect()), key=str)
    assert got == sorted(
        [
            (1, [], ""),
            (2, [], ""),
            (3, [], ""),
            (4, [(0, 6, 1)], "no"),
            (4, [(0, 6, 1)], "no"),
            (0, [(0, 8, 2)], "é ß end"),
            (5, [], "five five five five five"),
            (6, [(9, 50_000, 1)], "a b a b a b a b\u00a0 c w"),
        ],
        key=str,
    )
    assert periodic_runs.collapse_runs(rows.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_texts_equal_a_plain_search(spark, seed):
    texts = list(made_up_texts(np.random.default_rng(seed), 50))
    rows = spark.createDataFrame([(i, "  ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(rows).collect()}
    for i, text in enumerate(texts):
        runs = all_runs(text, 6)
        assert got[i] == (runs, collapse(text, runs))
