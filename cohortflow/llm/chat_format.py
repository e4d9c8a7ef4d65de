"""Chat records of many layouts, turned into one training format.

Chat collections store the same thing as prompt and response, as instruction, input and
output, or as lists of messages. A record's fingerprint is a hash of the nested field paths
that hold a value in it. Each declared ``Layout`` knows the fingerprints it can have, so the
fingerprint alone selects the mapping that makes canonical turns (role, text).

A formatted conversation is one text in which three marks frame every turn::

    <|role|>user<|text|>Hello<|end|>

Texts may contain such marks, or other control strings that models react to. They get a
backslash after their first character, and one more if they have some already, so every text
can be read back exactly. The loss mask comes as ``segments``: pieces of the formatted text in
order, each with ``learn`` true if a model is trained to write it.

Everything is a column expression. A conversation is one row in the end, so its turns must fit
into one; nothing else is gathered. Missing texts and roles are empty strings. A record of an
unknown layout is kept, with no layout and no turns. Rows of one conversation that share a turn
number are all kept, in order of role and text. Fields that no layout names are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Control strings: the marks above begin with ``<|``; ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]`` are common elsewhere.
CONTROL_TAIL = r"(\||/?s>|/?INST\])"
TURNS = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))


@dataclass(frozen=True)
class Layout:
    """How records of one kind hold their turns.

    ``fields`` lists (role, path) of single texts; neighbours with one role are one turn, joined by
    a line break. ``messages`` names a list and its role and text fields instead. Fields in
    ``optional`` may be missing.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            array, role, text = self.messages
            return [f"{array}[].{role}", f"{array}[].{text}"]
        return [path for _, path in self.fields]

    def fingerprints(self) -> list[str]:
        """Of all records that this layout fits: with every choice of optional fields."""
        needed = set(self.paths()) - set(self.optional)
        choices = (c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n))
        return [hashlib.md5("\n".join(sorted({*needed, *chosen})).encode()).hexdigest() for chosen in choices]


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content"), optional=("messages[].content",)),
    Layout("speakers", messages=("conversations", "from", "value"), optional=("conversations[].value",)),
    Layout("prompt", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(
        "instruction",
        fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
        optional=("system", "input"),
    ),
    Layout("question", fields=(("user", "question"), ("assistant", "answer"))),
)
#: Names that collections give to the usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _text_type(kind: T.DataType | None) -> bool:
    return isinstance(kind, T.StringType)


def _holds(schema: T.StructType, path: str) -> Column | None:
    """Whether a record has a value at the path; None if the table has no such text field."""
    kinds = {f.name: f.dataType for f in schema.fields}
    array, _, field = path.partition("[].")
    if not field:
        return F.col(f"`{path}`").isNotNull() if _text_type(kinds.get(path)) else None
    kind = kinds.get(array)
    items = kind.elementType if isinstance(kind, T.ArrayType) else None
    if not isinstance(items, T.StructType) or field not in items.names or not _text_type(items[field].dataType):
        return None
    return F.coalesce(F.exists(F.col(f"`{array}`"), lambda m: m[field].isNotNull()), F.lit(False))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(schema: T.StructType, layout: Layout, present: dict[str, Column]) -> Column:
    """The turns of a record of this layout."""
    if layout.messages:
        array, role, text = layout.messages
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        has_text = layout.paths()[1] in present

        def turn(m: Column) -> Column:
            return _turn(F.coalesce(names[m[role]], m[role]), m[text] if has_text else F.lit(""))

        return F.transform(F.col(f"`{array}`"), turn)
    turns: list[tuple[str, list[str]]] = []
    for role, path in layout.fields:
        if path in present and turns and turns[-1][0] == role:
            turns[-1][1].append(path)
        elif path in present:
            turns.append((role, [path]))
    made = [
        F.when(reduce(Column.__or__, [present[p] for p in paths]), _turn(F.lit(role), F.concat_ws("\n", *[f"`{p}`" for p in paths])))
        for role, paths in turns
    ]
    return F.array_compact(F.array(*made))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records with ``layout`` (its name) and ``turns`` (role and text of each); columns of these names are replaced."""
    known = sorted({p for layout in layouts for p in layout.paths()})
    present = {p: held for p in known if (held := _holds(records.schema, p)) is not None}
    fingerprint = F.md5(F.concat_ws("\n", *[F.when(held, F.lit(p)) for p, held in present.items()]))
    fitting = [layout for layout in layouts if set(layout.paths()) - set(layout.optional) <= set(present)]
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for layout in reversed(fitting):
        chosen = fingerprint.isin(layout.fingerprints())
        name = F.when(chosen, F.lit(layout.name)).otherwise(name)
        turns = F.when(chosen, _turns(records.schema, layout, present)).otherwise(turns)
    return records.withColumns({"layout": name, "turns": turns})


def gather_messages(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record with a list of ``messages`` per conversation, from a table with one row per turn."""
    message = F.struct(turn, F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    return rows.groupBy(conversation).agg(F.sort_array(F.collect_list(message)).alias("messages"))


def escape(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, r"$1$2$3")


def format_turns(turns: Column, learn_role: str = "assistant") -> Column:
    """The conversation as ``segments``: pieces of text, and whether a model learns to write them."""

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def framed(turn: Column) -> Column:
        head = F.concat(F.lit("<|role|>"), escape(turn["role"]), F.lit("<|text|>"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == learn_role),
            segment(F.lit("<|end|>"), F.lit(False)),
        )

    return F.flatten(F.transform(turns, framed))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records with their ``layout``, loss-masked ``segments`` and whole ``formatted`` text."""
    found = canonical_turns(records, layouts)
    found = found.withColumn("segments", format_turns(F.col("turns"))).drop("turns")
    return found.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""

    def read(piece: Column) -> Column:
        parts = F.split(piece, r"<\|(?:role|text)\|>", -1)
        return F.struct(unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>", -1), lambda piece: piece != ""), read)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
