"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. ``ODD`` holds the rows that every operator must
take: missing and empty texts, very long ones, repeats, and clashing column names.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import (
    bpe,
    decontamination,
    html_extraction,
    language_id,
    license_scan,
    near_duplicates,
    quality_model,
    quality_rules,
    sharding,
    token_files,
)
from cohortflow.sources.storage import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component string"
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
ODD_TEXTS = [None, "", "  \n\t ", "one", "12 34 !?", "a b\x00c", "it's  <|endoftext|>\n\n we'll", "ünï ©　漢字  x", LONG, "same text here", "same text here"]


def rows_of(spark, texts, first=1):
    rows = [(i, t, None if i % 3 else "en", "s", None, 0.5, "x") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return rows_of(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def prose(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_fragments_encode_like_whole_texts(spark, odd, nothing):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    whole = Tokenizer.from_file(path)
    rng = random.Random(4)
    pieces = [*"abs '\n\t　é1!<|>", "'re", "<|endoftext|>", "漢", "́", "  "]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    got = {r.doc_id: r for r in bpe.encode_and_decode(rows_of(spark, texts), path).collect()}
    for i, text in enumerate(texts, 1):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == whole.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(nothing, path).count() == 0


def test_token_files_give_back_every_id_in_order(spark, odd, nothing):
    path = bpe.default_tokenizer()
    expected = {r.doc_id: r.ids for r in bpe.encode_and_decode(odd, path).collect()}
    folder = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(odd.orderBy("text"), folder, path, 2)
    start = 0
    for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert (r.start, ids) == (start, expected[r.doc_id] + [2])
        start += r.n_tokens
    token_files.write_token_files(nothing, folder + "-empty", path, 2)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = {i: 2**i for i in range(40)}
    lengths = token_files.code_lengths(counts)
    assert max(lengths.values()) <= token_files.MOST_BITS
    assert sum(2.0**-n for n in lengths.values()) <= 1


def brute_components(texts, words, percent):
    sets = {}
    for i, t in enumerate(texts, 1):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 1 << 63, 3000, np.uint64)
    sets = [pool[:n][rng.random(n) < 0.9] for n in (0, 1, 40, 40, 900, 900, 3000, 3000)]
    rows = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    sketches = near_duplicates.parity_sketches(np.concatenate(sets), rows)
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            assert int(np.bitwise_count(x ^ y).sum()) <= len(np.setxor1d(a, b))
    assert near_duplicates.parity_sketches(pool[:0], np.zeros(3, int)).tolist() == [[0] * near_duplicates.SKETCH_WORDS] * 2


def test_a_script_without_spaces_is_learned_beside_spaced_ones(spark):
    rng = random.Random(8)
    # Made-up texts: common characters of Chinese in clauses that hardly ever repeat, and syllables of two languages.
    clause = lambda: "".join(rng.choices("的一是不了人我在有他这中大来上国个到说们", k=rng.randint(8, 30)))
    word = lambda syllables: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    make = {
        "zh": lambda: "，".join(clause() for _ in range(12)) + ",",
        "en": lambda: " ".join(word(["the", "ing", "wh", "ough", "and", "er", "sh"]) for _ in range(80)),
        "de": lambda: " ".join(word(["sch", "ung", "ein", "ä", "ich", "kei", "zu"]) for _ in range(80)),
    }
    rows = [(i, make[lang](), lang) for i, lang in enumerate(["zh", "en", "de"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 120"), words_per_language=300)
    found = language_id.predict(table.where("doc_id >= 120"), model).join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 58
    unlabelled = language_id.predict(table, language_id.train(table.withColumn("lang", F.lit(None).cast("string"))))
    assert [tuple(r) for r in unlabelled.select("lang_pred", "score").distinct().collect()] == [("und", 0.0)]


def test_near_duplicate_rows_without_or_with_equal_ids_are_judged_by_their_text(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(reversed(words)), "alone"]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (3, texts[1]), (None, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, name string")
    kept = near_duplicates.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


@pytest.mark.parametrize(("words", "share"), [(2, near_duplicates.SHARE), (5, near_duplicates.SHARE), (2, 8)])
def test_near_duplicates_match_all_pairs(spark, nothing, monkeypatch, words, share):
    monkeypatch.setattr(near_duplicates, "SHARE", share)
    rng = random.Random(8)
    base = prose(1, 150)
    copies = []
    for k in range(70):  # copies of one text with ever more words replaced
        copy = list(base)
        for _ in range(k // 7):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        copies.append(" ".join(copy))
    texts = [t for t in ODD_TEXTS if t != LONG] + copies + [" ".join(prose(s, 60)) for s in range(2, 30)]
    settings = near_duplicates.Settings(words=words)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(rows_of(spark, texts), settings).collect()}
    assert got == brute_components(texts, words, 80)
    assert near_duplicates.near_duplicates(nothing, settings).count() == 0


def test_benchmark_passages_are_found_exactly(spark, odd, nothing):
    passage = prose(5, 14, "klmnop")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "Short ITEM"), (3, None), (None, ""), (1, " ".join(passage))], "item_id long, text string")
    texts = ["x " + ", ".join(passage).upper() + " y", " ".join(passage[:9]), "a short item, a short item", " ".join(passage[3:13]), *ODD_TEXTS]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(rows_of(spark, texts), items).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [(16, 14, ["1"]), (9, 0, []), (6, 4, ["2"]), (10, 10, ["1"])]
    assert all(got[i][1] == 0 for i in range(5, len(texts) + 1)) and len(got) == len(texts)
    assert decontamination.contamination(nothing, items).count() == 0
    assert decontamination.contamination(odd, items.limit(0)).where("n_hit > 0").count() == 0
    # With slack, neighbouring words may have changed places.
    swapped = passage[:4] + [passage[5], passage[4]] + passage[6:10]
    index = decontamination.build_index(rows_of(spark, [" ".join(swapped)]))
    assert decontamination.find_items(index, items, slack=0).count() == 0
    assert decontamination.find_items(index, items, slack=1).count() == 1


def test_languages_are_told_apart(spark, nothing):
    texts = [" ".join(prose(s, 40, "aeioulmn" if s % 2 else "krstvxzy")) for s in range(120)]
    rows = spark.createDataFrame([(i, t, "soft" if i % 2 else "hard") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.train(rows.where("doc_id < 80"), passes=4)
    test = language_id.predict(rows.where("doc_id >= 80"), model).join(rows, "doc_id")
    assert test.where("lang = lang_pred").count() >= 38
    found = {r.doc_id: r for r in language_id.predict(rows_of(spark, ODD_TEXTS), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 5)] == ["und"] * 4 and found[4].lang_pred != "und"
    assert language_id.predict(nothing, language_id.train(nothing)).count() == 0


def test_long_texts_of_symbols_have_no_language(spark):
    model = language_id.ByteTagger.fresh(["a", "b"], 4)
    texts = ["12 € – 34 € " * 5, "12 € – 34 € " * 5000, "12 € – 34 € " * 5000 + "é"]
    assert [r.lang_pred == "und" for r in language_id.predict(rows_of(spark, texts), model).orderBy("doc_id").collect()] == [True, True, False]


def test_quality_model_learns_structure(spark, nothing):
    texts = [" ".join(w + ("$$" if s % 2 else "") for w in prose(s, 50)) for s in range(200)]
    rows = rows_of(spark, texts, 0)
    labels = rows.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    model = quality_model.train(rows, labels.where("doc_id < 120"), metadata=("n_chars",))
    test = quality_model.score(rows.where("doc_id >= 120"), model).join(labels, "doc_id")
    assert test.where("predicted = quality").count() >= 76
    assert quality_model.score(rows_of(spark, ODD_TEXTS), model).where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    assert quality_model.score(nothing, quality_model.train(nothing, labels.limit(0))).count() == 0


def test_rules_reject_junk_and_keep_prose(spark, odd, nothing):
    texts = [" ".join(prose(s, 80 + s % 50)) for s in range(300)] + [" ".join(w + "***" for w in prose(s, 90)) for s in range(20)]
    rows = rows_of(spark, texts, 0).selectExpr("doc_id", "text", "'en' AS lang", "source")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(rows).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 320))
    counts = {r.doc_id: r for r in quality_rules.text_counts(rows_of(spark, ["a b c a b c d", "x\nx\n\n y <b>\nx"]), "doc_id").collect()}
    assert (counts[1].n_words, counts[1].n_repeat_words) == (7, 6)
    assert (counts[2].n_dup_lines, counts[2].n_symbols, counts[2].word_chars) == (2, 2, 7)
    assert quality_rules.quality_verdicts(odd).count() == len(ODD_TEXTS)
    assert quality_rules.quality_verdicts(nothing).count() == 0


def test_licence_notices_survive_small_changes(spark, odd):
    notice = license_scan.NOTICES["MIT"][2]
    texts = ["Intro. " + notice + " more", notice.replace("free of charge", "free of any charge"), "the license of the software", "Licensed under CC BY-NC 4.0."]
    got = [[x.licence for x in r.licences] for r in license_scan.scan(rows_of(spark, texts)).orderBy("doc_id").collect()]
    assert got == [["MIT"], ["MIT"], [], ["CC-BY-NC-4.0"]]
    assert license_scan.scan(odd).where("size(licences) > 0").count() == 0


def test_related_licences_are_told_apart(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or later"
    expected = {
        gnu.format("General Public License", 3): ["GPL-3.0"],
        gnu.format("General Public License", 2): ["GPL-2.0"],
        gnu.format("Lesser General Public License", 3): ["LGPL-3.0"],
        gnu.format("Affero General Public License", 3): ["AGPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Distributed under the ISC license.": ["ISC"],
        "made available under the terms of the Eclipse Public License 2.0 which is available at x": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the extent possible under law, A has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR mit) AND OFL-1.1": ["GPL-2.0", "MIT", "OFL-1.1"],
        "SPDX-License-Identifier: NONE": [],
        "SPDX-License-Identifier:": [],
        "MIT": [],
    }
    found = license_scan.scan(rows_of(spark, list(expected)).coalesce(1)).orderBy("doc_id").collect()
    assert [[x.licence for x in r.licences] for r in found] == list(expected.values())


def test_shards_own_equal_parts_and_few_slots_move(spark, odd):
    names = [f"s{i}" for i in range(7)]
    before = {r.slot: r.shard for r in sharding.lookup_table(spark, names, 1009).collect()}
    after = {r.slot: r.shard for r in sharding.lookup_table(spark, names[:-1], 1009).collect()}
    sizes = [list(before.values()).count(n) for n in names]
    assert len(before) == 1009 and max(sizes) - min(sizes) <= 1
    moved = sum(before[s] != after[s] for s in before if before[s] != "s6")
    assert moved < 0.25 * 1009
    assert sharding.place(odd, names).where("shard IS NOT NULL").count() == len(ODD_TEXTS)


def test_stages_judge_rows_without_or_with_equal_ids_separately(spark):
    passage = " ".join(prose(5, 14, "klmnop"))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    good, bad = [" ".join(prose(s, 80)) for s in range(4)], " ".join(prose(9, 60)) + " " + passage
    rows = [(i, t, None, None) for i in (None, 7) for t in (*good, bad, "too short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clean = decontamination.keep_uncontaminated(docs, items)
    assert clean.columns == docs.columns and clean.where("text IS NULL").count() == 2
    assert sorted(r.text for r in clean.where("text IS NOT NULL").collect()) == sorted(2 * [*good, "too short"])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(2 * [*good, bad])


PAGE = (
    "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><script>var a='<p>no</p>'</script>"
    "<div class='story'><h1>{0} &amp; more</h1><p>First  <b>{0}</b>\n line<br>two<p>Second {0}</div>"
    "<div class=comments><p>Nice {0}!</p></div><footer>All rights</footer></body></html>"
)


def test_pages_keep_their_content_slot_only(spark):
    pages = [(i, f"https://host.example/{i}", PAGE.format(f"topic {i}")) for i in range(6)]
    pages += [(6, None, None), (7, "nonsense", ""), (8, "https://alone.example", "<p>Only this"), (9, "https://host.example/x", "<!-- open")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == f"topic {i} & more\nFirst topic {i} line two\nSecond topic {i}"
    assert [got[i] for i in (6, 7, 8, 9)] == ["", "", "Only this", ""]


def texts_of_pages(spark, template, topics=6):
    """The texts extracted from one host's pages, which a template and a few made-up topics give."""
    pages = [(i, f"https://host.example/{i}", template.format(f"topic {i}")) for i in range(topics)]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_titles_and_leads_beside_a_long_section_are_kept(spark):
    long = "long story " * 50
    got = texts_of_pages(spark, f"<body><article><h1>{{0}}</h1><section><p>Lead {{0}}</section><div class=body><p>{long}{{0}}</div></article><footer>End</footer>")
    assert got == [f"topic {i}\nLead topic {i}\n{long}topic {i}" for i in range(6)]


@pytest.mark.parametrize("opening", ["<body class=has-sidebar><article class='post comments-open'>", "<body><div class='page with-sidebar'>"])
def test_names_do_not_hide_the_section_that_holds_most_text(spark, opening):
    got = texts_of_pages(spark, opening + "<h1>{0}</h1><p>A story of {0}<div class=comments><p>Hi {0}</div>")
    assert got == [f"topic {i}\nA story of topic {i}" for i in range(6)]


def test_text_that_most_pages_share_is_left_out_inside_the_article_too(spark):
    page = "<body><div>Our site</div><article><h1>{0}</h1><div>Buy now</div><div>A story of {0}</div><section>Thanks</section></article>"
    assert texts_of_pages(spark, page) == [f"topic {i}\nA story of topic {i}" for i in range(6)]
    # Two versions of one text share most of it.
    assert texts_of_pages(spark, "<article><div>{0}</div><div>The same story</div></article>", 2) == [f"topic {i}\nThe same story" for i in range(2)]


def test_pipeline_keeps_columns_and_drops_what_it_should(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{data}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = new_run_dir(spark, "test-stage")
        stage(spark, docs, data).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == documents.columns and 0 < kept.count() <= docs.count()
        docs = kept
