"""What each quality filter removes on its own, after others, and in any order.

Filters overlap, so what one removes depends on those applied before it. The audit keeps
sorted posting lists: for each part of the corpus, stretch of row numbers and filter, the
rows that fail. The rows lost to a set of filters are the union of its lists. A union grows
by one list at a time: the shorter side is looked up in the longer by binary search, which
jumps over the stretches between. Sizes of unions add up over stretches, and every figure of
every order follows from the sizes for the 2**n sets of n filters.

A stretch holds at most ``STRETCH`` rows, so lists stay small however large a part is, and
texts themselves are never shuffled. Rows are numbered once, when their verdicts are stored;
missing and repeated keys therefore need no care. A missing part counts as the empty string,
a missing text as an empty one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.textbuffers import byte_table, find_words, hash_spans, mix, row_sums, text_slices
from cohortflow.sources.storage import new_run_dir

STRETCH = 1 << 16
CAPITALS = byte_table(bytes(range(65, 91)))
SYMBOLS = byte_table(b"#$%&*|")
CHARACTER_STARTS = byte_table(bytes(b for b in range(256) if b & 0xC0 != 0x80))

#: Filters on single texts, in the order of ``text_verdicts``.
TEXT_FILTERS = ("short", "repetitive", "capitals", "symbols")


def text_verdicts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For slices of a text column: the first row, and which rows fail each of ``TEXT_FILTERS``.

    A text fails for under 200 words, for fewer distinct words than half of them, for more than
    3 % of its characters from A to Z, or for holding any of ``#$%&*|``.
    """
    for part in text_slices(column):
        words = find_words(part)
        n_words, row = np.diff(words.rows), words.row_of()
        keys = mix(hash_spans(part.data, words.starts, words.ends) + row.astype(np.uint64))
        order = np.argsort(keys)
        fresh = np.ones(len(keys), bool)
        fresh[1:] = np.diff(keys[order]) != 0
        distinct = np.bincount(row[order[fresh]], minlength=part.rows)
        capitals, symbols, characters = (row_sums(t[part.data], part.offsets) for t in (CAPITALS, SYMBOLS, CHARACTER_STARTS))
        yield part.first, np.array([n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 3 * characters, symbols > 0])


def judge_texts(documents: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``part``, ``failed`` (names of the text filters it fails) and a ``digest`` of its text."""
    source = documents.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        F.col(text).alias("text"),
    )
    schema = T.StructType(source.schema.fields[:3]).add("failed", T.ArrayType(T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(TEXT_FILTERS)
        for batch in batches:
            for first, fails in text_verdicts(batch.column(3)):
                bounds = np.concatenate(([0], np.cumsum(fails.sum(axis=0))))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names.take(pa.array(np.nonzero(fails.T)[1])))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, fails.shape[1]) for c in batch.columns[:3]), lists], schema.names)

    return source.mapInArrow(run, schema)


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted values are in the other sorted list."""
    at = np.searchsorted(among, values)
    here = at < len(among)
    here[here] = among[at[here]] == values[here]
    return here


def united(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists without repeats."""
    short, long = sorted((a, b), key=len)
    fresh = short[~_found(short, long)]
    return np.insert(long, np.searchsorted(long, fresh), fresh)


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values in both sorted lists."""
    short, long = sorted((a, b), key=len)
    return int(_found(short, long).sum())


def _postings(folder: str, judged: DataFrame, filters: Sequence[str], marks: DataFrame) -> DataFrame:
    """Sorted row numbers per part and stretch: of all rows, the first of equal texts, those failing
    each filter, and those with each mark."""
    spark = judged.sparkSession
    judged.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    # Of equal texts the smallest id stays; rows without an id come after all others.
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row", "part")
    firsts = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.part", "first.row", F.lit("first").alias("list"))
    failing = judged.select("part", "row", F.explode(F.concat(F.array(F.lit("all")), "failed")).alias("list"))
    marked = judged.select("id", "part", "row").join(marks, "id").select("part", "row", F.explode("marks").alias("list"))
    lists = ["all", "first", *(f for f in filters if f != "copy"), *("good", "toxic")]
    return (
        failing.union(firsts)
        .union(marked)
        .groupBy("part", F.floor(F.col("row") / STRETCH).alias("stretch"))
        .agg(*[F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("row")))).alias(name) for name in lists])
    )


def _set_sizes(filters: Sequence[str]):
    """Sizes of the union of every set of filters, within one part and stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            out = []
            for i in range(batch.num_rows):
                rows = {name: c[i].values.to_numpy() for name, c in columns.items() if name not in ("part", "stretch")}
                rows["copy"] = rows["all"][~_found(rows["all"], rows["first"])]
                unions = [rows["all"][:0]]
                for chosen in range(1, 1 << len(filters)):
                    highest = chosen.bit_length() - 1
                    unions.append(united(unions[chosen - (1 << highest)], rows[filters[highest]]))
                for chosen, lost in enumerate(unions):
                    counts = len(rows["all"]), len(lost), shared(lost, rows["good"]), shared(lost, rows["toxic"])
                    out.append((columns["part"][i].as_py(), chosen, *counts))
            names = ["part", "chosen", "total", "lost", "good", "toxic"]
            yield pa.RecordBatch.from_pydict({n: [r[k] for r in out] for k, n in enumerate(names)})

    return run


def audit(
    documents: DataFrame, labels: DataFrame, filters: Sequence[str] = (*TEXT_FILTERS, "copy"), part: str = "lang",
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``copy`` fails every text that a smaller key has too; of rows that share key and text, all but one fail.
    ``labels`` (key, quality, toxic) mark good and toxic texts. Columns: ``part``, ``order`` (filter names),
    ``step`` (from 1), ``filter``, then numbers of texts: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` by it, and ``shapley``, all that the filter removes over all orders.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "filter-audit")
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    named = F.array(F.when(F.col("quality") == 1, "good"), F.when(F.col("toxic") == 1, "toxic"))
    marks = marks.select("id", F.array_compact(named).alias("marks")).where(F.size("marks") > 0)
    _postings(folder, judge_texts(documents, part, key, text), filters, marks).write.parquet(f"{folder}/postings")

    sizes = spark.read.parquet(f"{folder}/postings").mapInArrow(
        _set_sizes(filters), "part string, chosen long, total long, lost long, good long, toxic long"
    )
    counts = ["total", "lost", "good", "toxic"]
    sizes = sizes.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in counts])
    by_set = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("chosen", F.struct(*counts)))).alias("sets"))

    def bits(names):
        """The number of a set of filters."""
        return sum((F.array_contains(names, f).cast("long") * (1 << i) for i, f in enumerate(filters)), F.lit(0).cast("long"))

    orders = F.array(*[F.lit(list(p)) for p in permutations(filters)])
    steps = by_set.select("part", "sets", F.explode(orders).alias("order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    every = (1 << len(filters)) - 1
    own = bits(F.array(F.col("order")[F.col("step") - 1]))
    sets = {
        "before": bits(F.slice("order", 1, F.col("step") - 1)),
        "after": bits(F.slice("order", 1, F.col("step"))),
        "alone": own,
        "others": F.lit(every) - own,
        "any": F.lit(every).cast("long"),
    }
    looked_up = steps.select("part", "order", "step", *[F.col("sets")[chosen].alias(name) for name, chosen in sets.items()])
    removed = F.col("after.lost") - F.col("before.lost")
    result = looked_up.select(
        "part",
        "order",
        "step",
        F.col("order")[F.col("step") - 1].alias("filter"),
        (F.col("after.total") - F.col("after.lost")).alias("kept"),
        removed.alias("removed"),
        (F.col("alone.lost") - removed).alias("redundant"),
        (F.col("any.lost") - F.col("others.lost")).alias("unique_fails"),
        (F.col("after.good") - F.col("before.good")).alias("good_lost"),
        (F.col("after.toxic") - F.col("before.toxic")).alias("toxic_lost"),
    )
    total = result.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return result.join(total, ["part", "filter"]).select(*result.columns, "shapley")
