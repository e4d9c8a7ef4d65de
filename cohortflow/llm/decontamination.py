"""Finding benchmark passages in a corpus through a positional inverted index.

The index is split by documents: each row of the stored table is a segment, the
postings of some neighbouring documents. A term's postings are the places where
it stands, counted in words from the segment's start, so a phrase is a set of
posting lists that meet once each is moved back by the term's place in the phrase.

A search takes all windows of the given items at once. Windows with a term that a
segment lacks are out; for the others the lists are met from the rarest term to
the most frequent one, by counts over the whole corpus. With ``slack`` the terms
may stand that many words away from their places (proximity instead of a phrase).

Definitions for odd rows: missing texts and texts without a word have no windows
and no hits; repeated rows are separate documents, also when they share an id;
items that share an id count as one; items without an id mark words, but are not
listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.row_filter import without_rows
from cohortflow.llm.textbuffers import ALPHANUMERIC, TextSlice, find_words, hash_spans, lower_ascii, text_slices
from cohortflow.sources.storage import new_run_dir

#: Items searched in one pass over the index; more are taken in further passes.
ITEMS_PER_PASS = 50_000
#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 1 << 20
#: Candidate places that are compared together.
BLOCK = 1 << 20


def _hashed_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's words, A-Z lower-cased, and where each row's words begin."""
    data = lower_ascii(part.data)
    words = find_words(TextSlice(part.first, data, part.offsets), ALPHANUMERIC)
    return hash_spans(data, words.starts, words.ends), words.rows


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of every word of every document; one row per segment.

    ``documents`` and ``n_words`` list the segment's documents and their lengths.
    ``terms`` are sorted word hashes; the postings of term i are
    ``places[begins[i]:begins[i + 1]]``, ascending (little-endian integers).
    """
    source = documents.select(key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch.column(1), SEGMENT_BYTES):
                hashes, rows = _hashed_words(part)
                codes, terms = pd.factorize(hashes)
                order = np.argsort(terms)
                rank = np.empty(len(terms), np.int64)
                rank[order] = np.arange(len(terms))
                postings = np.sort(rank[codes] << 32 | np.arange(len(codes)))
                begins = np.searchsorted(postings, np.arange(len(terms) + 1) << 32)
                segment += 1
                whole = pa.array([0, part.rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment]),
                        pa.ListArray.from_arrays(whole, batch.column(0).slice(part.first, part.rows)),
                        pa.ListArray.from_arrays(whole, pa.array(np.diff(rows))),
                        pa.array([terms[order].astype("<u8").tobytes()], pa.binary()),
                        pa.array([begins.astype("<u4").tobytes()], pa.binary()),
                        pa.array([postings.astype("<u4").tobytes()], pa.binary()),
                    ],
                    schema.names,
                )

    schema = (
        T.StructType()
        .add("segment", "long")
        .add("documents", T.ArrayType(source.schema[0].dataType))
        .add("n_words", T.ArrayType(T.LongType()))
        .add("terms", "binary")
        .add("begins", "binary")
        .add("places", "binary")
    )
    path = new_run_dir(documents.sparkSession, "word-index")
    # Rows are about as large as a page should be: its size is checked after each of them. Zstandard
    # works in small buffers, where the default codec holds whole pages outside the heap.
    pages = {"compression": "zstd", "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    source.mapInArrow(run, schema).write.options(**pages).parquet(path)
    return documents.sparkSession.read.parquet(path)


class Windows:
    """All windows of some items: hashes of their words, and the distinct words' numbers."""

    def __init__(self, items: list[Row], size: int):
        texts = pa.array([r[1] for r in items], pa.string())
        terms, owners = [], []
        for part in text_slices(texts):
            hashes, rows = _hashed_words(part)
            for i, (first, last) in enumerate(zip(rows[:-1], rows[1:]), part.first):
                for at in range(first, max(last - size, first) + 1 if last > first else first):
                    window = np.zeros(size, np.uint64)
                    window[: last - at] = hashes[at : min(at + size, last)]
                    terms.append(window)
                    owners.append((i, min(size, last - at)))
        self.owner, self.length = np.array(owners, np.int64).reshape(-1, 2).T
        flat = np.array(terms, np.uint64).reshape(-1, size)
        used = np.arange(size) < self.length[:, None]
        self.vocabulary = np.unique(flat[used])
        self.term = np.where(used, np.searchsorted(self.vocabulary, flat), -1)

    def rank(self, counts: np.ndarray) -> None:
        """Order each window's places from its rarest term to its most frequent one."""
        self.order = np.argsort(np.where(self.term >= 0, counts[self.term], np.iinfo(np.int64).max), axis=1, kind="stable")


def _lookup(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in the sorted terms; -1 if it doesn't."""
    if not len(terms):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return np.where(terms[at] == wanted, at, -1)


def _term_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each term of the vocabulary occurs in the whole index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, begins in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                at = _lookup(np.frombuffer(terms, "<u8"), vocabulary)
                begins = np.frombuffer(begins, "<u4").astype(np.int64)
                total[at >= 0] += np.diff(begins)[at[at >= 0]]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    found = index.select("terms", "begins").mapInArrow(run, "term long, n long")
    for term, n in found.groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def _matches(windows: Windows, slack: int, rows, terms, begins, places) -> tuple[np.ndarray, np.ndarray]:
    """Windows found in a segment, and the word each begins at."""
    local = _lookup(terms, windows.vocabulary)
    alive = np.flatnonzero(np.concatenate((local >= 0, [True]))[windows.term].all(1))
    if not len(alive):
        return alive, alive
    postings = np.repeat(np.arange(len(terms)), np.diff(begins)) << 32 | places
    anchor = windows.order[alive, 0]
    first = begins[local[windows.term[alive, anchor]]]
    times = begins[local[windows.term[alive, anchor]] + 1] - first
    found = []
    for some in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(np.cumsum(times) // BLOCK)) + 1):
        n = times[some]
        window = np.repeat(alive[some], n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = places[np.repeat(first[some], n) + nth] - np.repeat(anchor[some], n)
        for k in range(1, windows.term.shape[1]):
            place = windows.order[window, k]
            term = windows.term[window, place]
            base = local[term] << 32
            least = base + np.maximum(at + place - slack, 0)
            near = postings[np.minimum(np.searchsorted(postings, least), len(postings) - 1)]
            good = (term < 0) | ((near >= least) & (near <= base + at + place + slack))
            window, at = window[good], at[good]
        found.append((window, at))
    window, at = (np.concatenate(x) for x in zip(*found))
    ends = rows[np.minimum(np.searchsorted(rows, at, "right"), len(rows) - 1)]
    inside = (at >= 0) & (at + windows.length[window] <= ends)
    return window[inside], at[inside]


def find_items(
    index: DataFrame, items: DataFrame, size: int = 10, slack: int = 0, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Where windows of ``size`` words of the items stand in the indexed documents.

    One row per matched stretch: ``segment`` and ``place`` (the document's position
    in the segment's list), ``item`` (the item's id as text), ``first`` word and the
    word after the ``last`` one. An item with fewer words, but not none, is one window.
    """
    chosen = items.select(F.col(key).cast("string"), text).where(F.col(text).isNotNull()).distinct()
    passes = max(1, -(-chosen.count() // ITEMS_PER_PASS))
    found = [
        _search(index, chosen.where(F.pmod(F.xxhash64(text), F.lit(passes)) == i).orderBy(text, key).collect(), size, slack)
        for i in range(passes)
    ]
    return reduce(DataFrame.union, found)


def _search(index: DataFrame, items: list[Row], size: int, slack: int) -> DataFrame:
    windows = Windows(items, size)
    windows.rank(_term_counts(index, windows.vocabulary))
    names = pa.array([r[0] for r in items], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, n_words, *lists in zip(*(c.to_pylist() for c in batch.columns)):
                rows = np.concatenate(([0], np.cumsum(n_words, dtype=np.int64)))
                terms, begins, places = (np.frombuffer(x, k) for x, k in zip(lists, ("<u8", "<u4", "<u4")))
                window, at = _matches(windows, slack, rows, terms, begins.astype(np.int64), places.astype(np.int64))
                row, item = np.searchsorted(rows, at, "right") - 1, windows.owner[window]
                order = np.lexsort((at, item, row))
                row, item, first = row[order], item[order], at[order]
                last = first + windows.length[window[order]]
                # Overlapping windows of one item make one stretch.
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(row))[: len(begin)] - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(begin), segment)),
                        pa.array(row[begin]),
                        names.take(pa.array(item[begin])),
                        pa.array(first[begin] - rows[row[begin]]),
                        pa.array(last[end] - rows[row[begin]]),
                    ],
                    ["segment", "place", "item", "first", "last"],
                )

    source = index.select("segment", "n_words", "terms", "begins", "places")
    return source.mapInArrow(run, "segment long, place long, item string, first long, last long")


def contamination(documents: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``n_words``, ``n_hit`` (words inside matches) and the sorted ids of matched ``items``."""
    index = build_index(documents, key, text)
    reached = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    matches = (
        find_items(index, items, size)
        .groupBy("segment", "place")
        .agg(
            F.array_sort(F.collect_set("item")).alias("items"),
            F.aggregate(
                F.array_sort(F.collect_list(F.struct("first", "last"))),
                reached,
                lambda so_far, x: F.struct(
                    (so_far.hit + F.greatest(F.lit(0), x.last - F.greatest(x.first, so_far.end))).alias("hit"),
                    F.greatest(so_far.end, x.last).alias("end"),
                ),
                lambda so_far: so_far.hit,
            ).alias("n_hit"),
        )
    )
    listed = index.select("segment", F.posexplode(F.arrays_zip("documents", "n_words")).alias("place", "document"))
    return listed.join(matches, ["segment", "place"], "left").select(
        F.col("document.documents").alias(key),
        F.col("document.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def keep_uncontaminated(documents: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, with all their columns, that hold no window of any item."""
    # Equal texts are judged alike, so the id and a hash of the text name a row's verdict
    # even where ids are missing or repeated.
    name = [F.col(key), F.xxhash64(text)]
    named = documents.select(F.struct(name[0].alias("id"), name[1].alias("text")).alias("name"), F.col(text).alias("text"))
    dirty = contamination(named, items, size, "name", "text").where("n_hit > 0")
    return without_rows(documents, name, dirty.select("name.id", "name.text"))
