"""Quality scores from a factorisation machine over words, structure and metadata.

A text is a sparse vector: hashed words weighted by the root of their share of the
text, and one feature for the range that each structure statistic falls into.
Numeric metadata columns can be added in the same way. The machine adds to the linear terms
the interaction of every pair of features as the product of two short vectors; the
sum over all pairs is half the difference between the squared sum and the sum of
squares, so a text is scored in time proportional to its features.

Training reads a bounded sample of labelled rows. Missing and empty texts have
structure features only and are scored like any other; missing metadata has a range
of its own. Repeated rows get equal scores; labels and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.sampling import sample_per_class
from cohortflow.llm.textbuffers import TextSlice, byte_table, find_words, hash_spans, lower_ascii, mix, row_sums, text_slices

WORD_BUCKETS = 1 << 15
#: Ranges per structure statistic or metadata column.
RANGES = 32

#: Shares of a text's bytes that describe its structure.
BYTE_KINDS = {
    "upper case": byte_table(bytes(range(65, 91))),
    "digits": byte_table(b"0123456789"),
    "symbols": byte_table(b"#*$%&|<>{}[]\\^~=+_@"),
    "sentence marks": byte_table(b".,;:"),
    "exclamation": byte_table(b"!?"),
    "line ends": byte_table(b"\n"),
    "non-ASCII": byte_table(bytes(range(128, 256))),
}
STATISTICS = [*BYTE_KINDS, "length", "word length", "distinct words"]


@dataclass
class Features:
    """Sparse rows: feature numbers and values; row i has those from ``rows[i]`` to ``rows[i + 1]``."""

    numbers: np.ndarray
    values: np.ndarray
    rows: np.ndarray


def _ranges(share: np.ndarray) -> np.ndarray:
    """Ranges that double in width: shares below 1/1000, 2/1000, 4/1000 and so on."""
    return np.clip(np.floor(2 * np.log2(1 + 1000 * np.maximum(share, 0))), 0, RANGES - 2).astype(np.int64)


def text_features(part: TextSlice, metadata: np.ndarray) -> Features:
    """Features of a slice of texts; ``metadata`` has a column per metadata value, NaN where missing."""
    data = lower_ascii(part.data)
    words = find_words(TextSlice(part.first, data, part.offsets))
    buckets = (hash_spans(data, words.starts, words.ends) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(words.row_of() * WORD_BUCKETS + buckets, return_counts=True)
    row, number = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    n_words, size = np.diff(words.rows), np.maximum(np.diff(part.offsets), 1)
    distinct = np.bincount(row, minlength=part.rows)

    shares = [row_sums(kind[part.data].astype(np.uint8), part.offsets) / size for kind in BYTE_KINDS.values()]
    ranges = [_ranges(s) for s in shares]
    ranges.append(np.minimum(np.log2(1 + n_words), RANGES - 2).astype(np.int64))
    ranges.append(np.minimum(size / np.maximum(n_words, 1), RANGES - 2).astype(np.int64))
    ranges.append((10 * distinct / np.maximum(n_words, 1)).astype(np.int64))
    for column in metadata.T:
        known = np.clip(np.log2(1 + np.maximum(np.nan_to_num(column), 0)), 0, RANGES - 2).astype(np.int64)
        ranges.append(np.where(np.isnan(column), RANGES - 1, known))
    dense = np.stack(ranges, 1) + WORD_BUCKETS + np.arange(len(ranges)) * RANGES

    every = np.concatenate((row, np.repeat(np.arange(part.rows), len(ranges))))
    order = np.argsort(every, kind="stable")
    values = np.concatenate((np.sqrt(counts / n_words[row]), np.full(dense.size, len(ranges) ** -0.5)))
    return Features(
        np.concatenate((number, dense.ravel()))[order],
        values[order].astype(np.float32),
        np.concatenate(([0], np.cumsum(distinct + len(ranges)))),
    )


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Per row: the sum of the features' vectors, and the raw score."""
        weighted = self.factors[x.numbers] * x.values[:, None]
        first = x.rows[:-1]
        total = np.add.reduceat(weighted, first)
        pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((weighted**2).sum(1), first))
        return total, self.bias + np.add.reduceat(self.linear[x.numbers] * x.values, first) + pairs

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[1].astype(np.float64), -30, 30)))

    def gradients(self, x: Features, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted logistic loss."""
        total, raw = self._sums(x)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) * weight
        row = np.repeat(np.arange(len(label)), np.diff(x.rows))
        push = error[row] * x.values
        linear, factors = np.zeros_like(self.linear), np.zeros_like(self.factors)
        np.add.at(linear, x.numbers, push)
        np.add.at(factors, x.numbers, push[:, None] * (total[row] - self.factors[x.numbers] * x.values[:, None]))
        return [error.sum(keepdims=True), linear, factors]


def _metadata(batch: pa.RecordBatch, first_column: int) -> np.ndarray:
    columns = [c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[first_column:]]
    return np.stack(columns, 1) if columns else np.empty((batch.num_rows, 0))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    metadata: tuple[str, ...] = (),
    rows_per_class: int = 2_000,
    rank: int = 8,
    passes: int = 12,
) -> FactorisationMachine:
    """Learn the 0/1 column ``label`` of ``labels``, which names documents by ``key``.

    About ``rows_per_class`` rows of each value are read at most. Their texts become
    features on the executors; only those go to the driver.
    """
    # The sample's size is bounded, so every task can hold it.
    sample = F.broadcast(sample_per_class(labels.select(key, label), label, key, rows_per_class))
    source = documents.select(key, text, *metadata).join(sample, key).select(text, F.col(label).cast("double"), *(F.col(c).cast("double") for c in metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _metadata(batch, 2)
            for part in text_slices(batch.column(0)):
                x = text_features(part, known[part.first : part.first + part.rows])
                rows = pa.array(x.rows, pa.int32())
                lists = [pa.ListArray.from_arrays(rows, pa.array(v)) for v in (x.numbers.astype(np.int32), x.values)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(part.first, part.rows), *lists], ["label", "numbers", "shares"])

    found = source.mapInArrow(run, "label double, numbers array<int>, shares array<float>").toArrow()
    size = WORD_BUCKETS + RANGES * (len(STATISTICS) + len(metadata))
    rng = np.random.default_rng(5)
    model = FactorisationMachine(
        np.zeros(1, np.float32), np.zeros(size, np.float32), (rng.standard_normal((size, rank)) * 0.05).astype(np.float32), tuple(metadata)
    )
    if found.num_rows:
        numbers, values = (found[c].combine_chunks() for c in ("numbers", "shares"))
        x = Features(numbers.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate(([0], np.cumsum(numbers.value_lengths()))))
        fit(model, x, found["label"].to_numpy(), passes)
    return model


def _some(x: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(x.rows)[rows]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) + np.repeat(x.rows[rows] - (ends - sizes), sizes)
    return Features(x.numbers[at], x.values[at], np.concatenate(([0], ends)))


def fit(model: FactorisationMachine, x: Features, label: np.ndarray, passes: int, rate: float = 0.1, batch: int = 128) -> None:
    """Adjust the model with adaptive gradient steps; both labels weigh the same in total."""
    rng = np.random.default_rng(3)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(label > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    weights = [model.bias, model.linear, model.factors]
    history = [np.full_like(w, 1e-3) for w in weights]
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(label)), -(-len(label) // batch)):
            for w, g, h in zip(weights, model.gradients(_some(x, rows), label[rows], weight[rows] / len(rows)), history):
                h += g * g
                w -= rate * g / np.sqrt(h)


def score(documents: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, its ``score`` (0 to 1, higher: label 1 is likelier) and the label ``predicted`` from it."""
    source = documents.select(key, text, *(F.col(c).cast("double") for c in model.metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _metadata(batch, 2)
            for part in text_slices(batch.column(1)):
                scores = model.score(text_features(part, known[part.first : part.first + part.rows]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    [key, "score", "predicted"],
                )

    return source.mapInArrow(run, T.StructType([source.schema[0]]).add("score", "double").add("predicted", "integer"))
