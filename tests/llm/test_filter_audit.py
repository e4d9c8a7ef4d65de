"""The filter audit against filters applied one after another to plain lists."""

from __future__ import annotations

import random
import re
from itertools import permutations

from cohortflow.llm import filter_audit


def fails(rows):
    """The filters that each (id, text, part) row fails."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "short": len(words) < 200,
            "repetitive": 100 * len(set(words)) < 50 * len(words),
            "capitals": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "symbols": bool(re.search(r"[#$%&*|]", text)),
            "copy": any((t or "") == text and j < i for j, t, _ in rows),
        }
        out.append({name for name, is_failed in failed.items() if is_failed})
    return out


def apply_in_order(rows, labels):
    """Every figure of the audit, by really removing rows."""
    failed, figures = fails(rows), {}
    filters = (*filter_audit.TEXT_FILTERS, "copy")
    for part in {p or "" for _, _, p in rows}:
        mine = [(i, f) for (i, _, p), f in zip(rows, failed) if (p or "") == part]
        shapley = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                figures[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in mine) - len(gone),
                    sum(f == {name} for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for order in permutations(filters):
            for step, name in enumerate(order, 1):
                figures[part, order, step].append(shapley[name])
    return figures


def test_figures_equal_those_of_removing_rows(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ß"]
    texts = [None, "", "#", "ABC"]
    for _ in range(40):
        words = rng.choices(vocabulary[: rng.choice([20, 402])], k=rng.choice([5, 199, 200, 500]))
        texts.append(" ".join(words).replace("w1", rng.choice(["w1", "W1", "w1"])) + rng.choice(["", "", " 5%", "\n"]))
    rows = [(i * 7 % 1009, rng.choice(texts), rng.choice(["en", "en", "de", "", None])) for i in range(250)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows if rng.random() < 0.6}
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, row int").repartition(5)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    # Small stretches, so that parts are spread over several.
    monkeypatch.setattr(filter_audit, "STRETCH", 16)
    found = filter_audit.audit(table, marks)
    got = {(r.part, tuple(r.order), r.step): [r[c] for c in counts] for r in found.collect()}
    assert got == apply_in_order(rows, labels)
    assert filter_audit.audit(table.limit(0), marks.limit(0)).count() == 0


def test_rows_without_or_with_equal_keys_count_once_each(spark):
    rows = [(None, "a"), (None, "a"), (5, "a"), (5, "a"), (6, "b")]
    table = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(5, 1, 0), (5, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(table, marks, ("copy", "short")).where("step = 1 AND filter = 'copy'").first()
    assert (found.kept, found.removed, found.good_lost, found.toxic_lost) == (2, 3, 1, 1)
