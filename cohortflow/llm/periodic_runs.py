"""Stretches of a text that repeat one passage over and over, word for word.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal)
that holds its period at least four times and can't be made longer. Looking at every
period would take quadratic time, so candidates come from string synchronising sets.

For each scale ``t`` = 1, 2, 4, ... a few positions are chosen by hashes of the ``t``
words that begin there, such that

* equal surroundings of ``2 t`` words are chosen alike, and
* every stretch of ``t`` positions has a chosen one, unless a short period of ``t / 4``
  or less rules there.

A run whose period lies between ``t`` and ``2 t`` therefore has chosen positions exactly
one period apart with equal surroundings: neighbours in a sorted list of surroundings.
They propose the run, which then grows by fewer than ``t`` words at either end. Stretches
ruled by a short period are left out at a scale, since smaller scales have reported them.
The work is about n log n for n words; memory is in proportion to a slice of texts, or to
the longest text.

Words and surroundings are compared by 64-bit hashes. A missing text and one without a
word have no runs and collapse to an empty text. Rows are judged one by one, so repeated
rows and missing keys change nothing; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.textbuffers import TextSlice, Words, find_words, hash_spans, mix, text_slices

#: A run holds its period at least this often.
LEAST_REPEATS = 4
NOWHERE = np.uint64(2**64 - 1)
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _matching(words: np.ndarray, places: np.ndarray, periods: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each row of places, how many from the first on equal the word one period later."""
    places = np.where(inside, places, 0)
    same = inside & (words[places] == words[np.where(inside, places + periods[:, None], 0)])
    return np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))


def _ruled(origin: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Places where the next ``scale`` words lie in a run of a much shorter period."""
    start, length, period = runs[:, (runs[2] <= scale // LEAST_REPEATS) & (runs[1] >= scale)]
    first = np.searchsorted(origin, start)
    here = first < len(origin)
    here[here] = origin[first[here]] == start[here]
    change = np.zeros(len(origin) + 1, np.int64)
    np.add.at(change, first[here], 1)
    np.add.at(change, (first + length - scale + 1)[here], -1)
    return np.cumsum(change[:-1]) > 0


def find_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All runs as (start, length, period) by (number, run), in order of start and period.

    ``words`` are word hashes of consecutive texts and ``rows`` where each text begins;
    starts count from the first word of all.
    """
    runs = np.zeros((3, 0), np.int64)
    origin, names, scale = np.arange(len(words)), words, 1
    while True:
        sizes = np.diff(rows)
        long = sizes >= LEAST_REPEATS * scale
        if not long.any():
            break
        if not long.all():
            kept = np.repeat(long, sizes)
            words, names, origin = words[kept], names[kept], origin[kept]
            rows = np.concatenate(([0], np.cumsum(sizes[long])))
        begins, ends = np.repeat(rows[:-1], np.diff(rows)), np.repeat(rows[1:], np.diff(rows))

        ranks = np.where(_ruled(origin, runs, scale), NOWHERE, names)
        n = len(words) - 2 * scale + 1
        least = _window_minimum(ranks, scale + 1)[:n]
        chosen = (least != NOWHERE) & ((least == ranks[:n]) | (least == ranks[scale : scale + n]))
        at = np.flatnonzero(chosen & (np.arange(n) + 2 * scale <= ends[:n]))

        # From here on, names stand for twice as many words.
        names = mix(names + np.uint64(3) * mix(np.concatenate((names[scale:], names[:scale])) + np.uint64(scale)))
        key = mix(names[at] + begins[at].astype(np.uint64))
        at = at[np.argsort(key, kind="stable")]
        apart = np.diff(at)
        pairs = (names[at[1:]] == names[at[:-1]]) & (ends[at[1:]] == ends[at[:-1]]) & (apart >= scale) & (apart < 2 * scale)
        first, period = at[:-1][pairs], apart[pairs]
        if len(first):
            order = np.lexsort((first, period))
            first, period = first[order], period[order]
            fresh = np.ones(len(first), bool)
            fresh[1:] = (period[1:] != period[:-1]) | (first[1:] > first[:-1] + 2 * scale)
            last = first[np.append(np.flatnonzero(fresh)[1:], len(first)) - 1] + 2 * scale
            first, period = first[fresh], period[fresh]
            steps = np.arange(scale)
            before = first[:, None] - 1 - steps
            after = last[:, None] + steps
            start = first - _matching(words, before, period, before >= begins[first][:, None])
            stop = last + period + _matching(words, after, period, after + period[:, None] < ends[first][:, None])
            enough = stop - start >= LEAST_REPEATS * period
            found = np.array([origin[start], stop - start, period])[:, enough]
            runs = np.concatenate((runs, found), axis=1)
        scale *= 2
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(part: TextSlice, words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without repeats: of each run only the first period stays; words are joined by one space."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[0] + runs[1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = words.row_of()[kept]
    spaces = words.ends[kept[:-1][row[1:] == row[:-1]]]
    edges = np.zeros(len(part.data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    wanted = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    wanted[spaces] = True
    data = part.data.copy()
    data[spaces] = 32
    offsets = np.concatenate(([0], np.cumsum(wanted)))[part.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), part.rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[wanted])]
    )


def collapse_runs(documents: DataFrame, least_words: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``runs`` and the text ``collapsed`` to one period of each run.

    ``runs`` lists start (word number, from 0), length and period in words of every run of
    ``least_words`` or more, in order of start, then period.
    """
    source = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", source.schema["id"].dataType)])
    schema = schema.add("runs", T.ArrayType(RUN)).add("collapsed", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = find_words(part)
                runs = find_runs(hash_spans(part.data, words.starts, words.ends), words.rows)
                runs = runs[:, runs[1] >= least_words]
                bounds = np.searchsorted(runs[0], words.rows)
                begins = np.repeat(words.rows[:-1], np.diff(bounds))
                values = pa.StructArray.from_arrays([pa.array(runs[0] - begins), pa.array(runs[1]), pa.array(runs[2])], RUN.names)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.rows),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                        _collapsed(part, words, runs).cast(pa.string()),
                    ],
                    ["id", "runs", "collapsed"],
                )

    return source.mapInArrow(run, schema).withColumnRenamed("id", key)
