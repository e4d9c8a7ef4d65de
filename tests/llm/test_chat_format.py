"""Chat layouts, the training format and its way back. All chats here are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortflow.llm import chat_format
from cohortflow.llm.chat_format import Layout


def formatted(records, **options):
    chats = chat_format.format_chats(records, **options)
    return chats.select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")
    )


def turns(row):
    return [tuple(t) for t in row.turns]


def test_layouts_in_one_table_are_told_apart(spark):
    """Read from JSON lines, as collections come: fields of other layouts are null."""
    lines = [
        '{"n": 1, "prompt": "Hi", "response": "Hello"}',
        '{"n": 2, "prompt": "Hi", "completion": "there"}',
        '{"n": 3, "instruction": "Add", "input": "1 2", "output": "3", "layout": 5}',
        '{"n": 4, "instruction": "Sing", "output": "La"}',
        '{"n": 5, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "tool", "value": null}]}',
        '{"n": 6, "messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "u"}]}',
        '{"n": 7, "system": "Be kind", "prompt": "Hi", "response": ""}',
        '{"n": 8, "comment": "no chat"}',
        '{"n": 9, "messages": []}',
        '{"n": 10, "prompt": "x", "messages": [{"role": "user", "content": "u"}]}',
    ]
    records = spark.read.json(spark.createDataFrame([(x,) for x in lines], "value string").rdd.map(lambda r: r.value))
    got = {r.n: (r.layout, turns(r), r.learned) for r in formatted(records).collect()}
    assert got == {
        1: ("prompt", [("user", "Hi"), ("assistant", "Hello")], "Hello"),
        2: ("completion", [("user", "Hi"), ("assistant", "there")], "there"),
        3: ("instruction", [("user", "Add\n1 2"), ("assistant", "3")], "3"),
        4: ("instruction", [("user", "Sing"), ("assistant", "La")], "La"),
        5: ("speakers", [("user", "a"), ("assistant", "b"), ("tool", "")], "b"),
        6: ("messages", [("system", "s"), ("user", "u")], ""),
        7: ("prompt", [("system", "Be kind"), ("user", "Hi"), ("assistant", "")], ""),
        8: (None, [], ""),
        9: (None, [], ""),
        10: (None, [], ""),
    }


def test_a_new_layout_needs_only_a_declaration(spark):
    records = spark.createDataFrame([("q", "a")], "ask string, tell string")
    layout = Layout("asked", fields=(("user", "ask"), ("assistant", "tell")))
    assert turns(formatted(records, layouts=(layout,)).first()) == [("user", "q"), ("assistant", "a")]


def test_any_text_comes_back(spark):
    rng = random.Random(1)
    pieces = ["<", "\\", "|", "<|", "<|end|>", "<|text|>", "<|role|>", "</s>", "<s>", "[INST]", "[/INST]", "[", "$1", "\n", "é", "end|>", ""]
    rows = []
    for conversation in range(200):
        for turn in range(rng.randint(1, 5)):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 8)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "<|end|>", "a\nb"]), text))
    records = chat_format.gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in formatted(records).collect():
        mine = [x[2:] for x in rows if x[0] == r.conv_id]
        assert turns(r) == mine
        assert r.learned == "".join(text for role, text in mine if role == "assistant")
        assert r.formatted.count("<|") == 3 * len(mine)
        assert not any(mark in r.formatted for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_odd_rows(spark):
    rows = [(1, 0, None, None, "x"), (1, 0, None, None, "x"), (1, None, "assistant", "first", "x"), (None, 2, "assistant", "y" * 300_000, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, messages string")
    got = {r.conv_id: turns(r) for r in formatted(chat_format.gather_messages(table)).collect()}
    assert got == {1: [("assistant", "first"), ("", ""), ("", "")], None: [("assistant", "y" * 300_000)]}
    assert formatted(chat_format.gather_messages(table.limit(0))).count() == 0
