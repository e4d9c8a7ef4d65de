"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each run of letters byte by byte in both directions and gives
every position a probability for each language; a document's probabilities are
the mean over all its positions. State starts afresh at each run, so equal runs
get equal labels and each distinct one is read once per slice of a task's rows.

Training runs in numpy by backpropagation through time, on the words of a
bounded sample of labelled rows.

Documents without a letter, and missing texts, are ``und`` with score 0.
Repeated rows are labelled alike; other columns are never read.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.sampling import sample_per_class
from cohortflow.llm.textbuffers import TextSlice, byte_table, find_words, lower_ascii, text_slices

UNDETERMINED = "und"
#: ASCII letters and all bytes of non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalpha()))
#: Longer runs of letters are read in pieces of this many bytes.
RUN_BYTES = 24
SLICE_BYTES = 8 << 20
#: Bytes that are decoded together when looking for a letter.
PIECE_BYTES = 1024
#: Words that are read together, so that their states stay in the processor's cache.
BLOCK = 4096


def _has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter; read piece by piece up to the first one."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    return any(any(map(str.isalpha, decoder.decode(data[at : at + PIECE_BYTES].tobytes()))) for at in range(0, len(data), PIECE_BYTES))


@dataclass
class ByteTagger:
    """Weights: ``inputs[d]`` has a row per byte, ``states[d]`` the recurrence, d being the direction."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, seed: int = 7) -> "ByteTagger":
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            languages,
            draw(0.3, 2, 256, 3 * hidden),
            draw(hidden**-0.5, 2, hidden, 3 * hidden),
            draw(0.2, 2, hidden, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.output, self.bias]

    def _read(self, codes: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """States after each byte of equally long runs, as (position, run, unit)."""
        n, length = codes.shape
        width = self.states.shape[1]
        h = np.zeros((n, width), np.float32)
        out = np.empty((length, n, width), np.float32)
        for t in range(length) if direction == 0 else range(length - 1, -1, -1):
            given = self.inputs[direction][codes[:, t]]
            recurrent = h @ self.states[direction]
            gates = 1 / (1 + np.exp(-(given[:, : 2 * width] + recurrent[:, : 2 * width])))
            keep, reset = gates[:, :width], gates[:, width:]
            fresh = np.tanh(given[:, 2 * width :] + reset * recurrent[:, 2 * width :])
            if trace is not None:
                trace.append((t, h, keep, reset, fresh, recurrent[:, 2 * width :]))
            h = fresh + keep * (h - fresh)
            out[t] = h
        return out

    def label(self, codes: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Probabilities (position, run, language) of equally long runs, and both directions' states."""
        both = [self._read(codes, d, traces and traces[d]) for d in (0, 1)]
        logits = both[0] @ self.output[0] + both[1] @ self.output[1] + self.bias
        odds = np.exp(logits - logits.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True), both

    def gradients(self, codes: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted cross-entropy over all positions, by backpropagation through time."""
        traces = ([], [])
        given, both = self.label(codes, traces)
        error = (given - wanted) * (weight / len(given))[:, None]
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3] += error.sum((0, 1))
        width = self.states.shape[1]
        for d in (0, 1):
            grads[2][d] = np.einsum("tnh,tnc->hc", both[d], error)
            above = error @ self.output[d].T
            later = np.zeros_like(above[0])
            for t, before, keep, reset, fresh, inner in reversed(traces[d]):
                dh = above[t] + later
                d_fresh = dh * (1 - keep) * (1 - fresh**2)
                d_keep = dh * (before - fresh) * keep * (1 - keep)
                d_reset = d_fresh * inner * reset * (1 - reset)
                through = np.concatenate((d_keep, d_reset, d_fresh * reset), 1)
                grads[1][d] += before.T @ through
                np.add.at(grads[0][d], codes[:, t], np.concatenate((d_keep, d_reset, d_fresh), 1))
                later = dh * keep + through @ self.states[d].T
        return grads

    def run_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each run of letters, its positions' probabilities added up."""
        lengths = np.diff(offsets)
        sums = np.zeros((len(lengths), len(self.languages)), np.float32)
        for length in np.unique(lengths):
            of_length = np.flatnonzero(lengths == length)
            for at in range(0, len(of_length), BLOCK):
                some = of_length[at : at + BLOCK]
                codes = data[offsets[some][:, None] + np.arange(length)]
                sums[some] = self.label(codes)[0].sum(0)
        return sums

    def document_scores(self, part: TextSlice) -> np.ndarray:
        """Mean probabilities over the positions of each row; zeros where it has no letter."""
        words = find_words(part, LETTERS)
        lengths = words.ends - words.starts
        pieces = -(-lengths // RUN_BYTES)
        cuts = np.concatenate(([0], np.cumsum(pieces)))
        within = np.arange(cuts[-1]) - np.repeat(cuts[:-1], pieces)
        sizes = np.minimum(np.repeat(lengths, pieces) - within * RUN_BYTES, RUN_BYTES)
        letters = lower_ascii(part.data[LETTERS[part.data]])
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        runs = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        ).dictionary_encode()
        _, spans, distinct = runs.dictionary.buffers()
        if distinct is None or not len(sizes):
            return np.zeros((part.rows, len(self.languages)))
        spans = np.frombuffer(spans, np.int32)[: len(runs.dictionary) + 1]
        scores = self.run_scores(np.frombuffer(distinct, np.uint8), spans)
        order = runs.indices.to_numpy()
        rows = cuts[words.rows]
        totals = np.zeros((part.rows, len(self.languages)))
        filled = np.flatnonzero(rows[1:] > rows[:-1])
        for c in range(len(self.languages)):
            totals[filled, c] = np.add.reduceat(scores[order, c].astype(np.float64), rows[filled])
        totals /= np.maximum(totals.sum(1, keepdims=True), 1e-9)
        for row in filled:
            # Rows with bytes of non-ASCII characters only may hold symbols but no letter.
            if not _has_letter(part.data[part.offsets[row] : part.offsets[row + 1]]):
                totals[row] = 0
        return totals


def train(
    documents: DataFrame,
    label: str = "lang",
    key: str = "doc_id",
    text: str = "text",
    documents_per_language: int = 300,
    words_per_language: int = 3_000,
    hidden: int = 16,
    passes: int = 8,
) -> ByteTagger:
    """Learn the values of ``label`` from labelled rows.

    At most about ``documents_per_language`` rows of each language are read, and of the
    distinct words of each the ``words_per_language`` most frequent go to the driver. Every
    language has a share of its own, so one whose words are long and rare, as in scripts
    without spaces, is learned as well. Longer words are cut as they are when predicting.
    Without any labelled row nothing is learned, and no text's language is recognised.
    """
    sample = sample_per_class(documents.select(key, label, text), label, key, documents_per_language)
    pieces = F.expr(f"transform(sequence(0, octet_length(word) - 1, {RUN_BYTES}), i -> substring(encode(word, 'UTF-8'), i + 1, {RUN_BYTES}))")
    counts = (
        sample.select(label, F.explode(F.split(F.lower(text), r"[\x00-@\[-`{-\x7f]+")).alias("word"))
        .where("word != ''")
        .select(label, F.explode(pieces).alias("word"))
        .groupBy(label, "word")
        .count()
    )
    most_frequent = Window.partitionBy(label).orderBy(F.desc("count"), "word")
    seen = counts.withColumn("rank", F.row_number().over(most_frequent)).where(F.col("rank") <= words_per_language).drop("rank").collect()
    seen.sort(key=lambda r: (-r[2], r[1], r[0]))
    languages = sorted({r[0] for r in seen})
    if not languages:
        return ByteTagger.fresh([UNDETERMINED], 1)
    totals = dict.fromkeys(languages, 0)
    for language, _, n in seen:
        totals[language] += n
    shares: dict[bytes, np.ndarray] = {}
    for language, word, n in seen:
        row = shares.setdefault(bytes(word), np.zeros(len(languages), np.float32))
        row[languages.index(language)] += n / totals[language]
    return fit(ByteTagger.fresh(languages, hidden), shares, passes)


def fit(model: ByteTagger, shares: dict[bytes, np.ndarray], passes: int, rate: float = 0.01, batch: int = 256) -> ByteTagger:
    """Adjust a model to words and their shares of each language's text (Adam steps)."""
    rng = np.random.default_rng(11)
    groups = []
    for length in sorted({len(w) for w in shares}):
        some = [w for w in shares if len(w) == length]
        counts = np.stack([shares[w] for w in some])
        weight = np.sqrt(counts.sum(1))
        groups.append((np.frombuffer(b"".join(some), np.uint8).reshape(-1, length), counts / counts.sum(1, keepdims=True), weight))
    mean = np.concatenate([g[2] for g in groups]).mean()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    step = 0
    for turn in range(passes):
        batches = [(g, some) for g in groups for some in np.array_split(rng.permutation(len(g[0])), -(-len(g[0]) // batch))]
        for i in rng.permutation(len(batches)):
            (codes, wanted, weight), some = batches[i]
            grads = model.gradients(codes[some], wanted[some], (weight[some] / mean / len(some)).astype(np.float32))
            step += 1
            pace = rate * (1 - turn / passes) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for w, g, (m, v) in zip(model.weights(), grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * m / (np.sqrt(v) + 1e-7)
    return model


def _predictions(model: ByteTagger, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The best language's number (-1: none) and its probability for each text."""
    if model.languages == [UNDETERMINED]:  # nothing was learned
        return np.full(len(texts), -1), np.zeros(len(texts))
    scores = [model.document_scores(part) for part in text_slices(texts, SLICE_BYTES)]
    scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
    best = scores.max(1, initial=0)
    return np.where(best > 0, scores.argmax(1), -1), np.minimum(best, 1)


def predict(documents: DataFrame, model: ByteTagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``lang_pred`` and the ``score`` (0 to 1) of that language."""
    names = [key, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            best, score = _predictions(model, batch.column(1))
            best = np.where(best < 0, len(languages) - 1, best)
            yield pa.RecordBatch.from_arrays([batch.column(0), languages.take(pa.array(best)), pa.array(score)], names)

    rows = documents.select(key, text)
    return rows.mapInArrow(run, T.StructType([rows.schema[0]]).add("lang_pred", "string").add("score", "double"))


def keep_identified(documents: DataFrame, model: ByteTagger, least: float = 0.35, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose language is recognised with a score of at least ``least``."""
    column = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predictions(model, batch.column(column))
            yield batch.filter(pa.array((best >= 0) & (score >= least)))

    return documents.mapInArrow(run, documents.schema)
