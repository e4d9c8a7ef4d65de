"""Byte-pair encoding and decoding of whole corpora by forced boundaries.

A token can only span two neighbouring bytes if some vocabulary entry holds that
pair inside. Where none does, every encoding has a token boundary, so the text is
cut there and each fragment is encoded on its own. Fragments repeat far more
often than texts do: each distinct one is encoded once per slice of a task's
rows, and the ids are then laid out by fragment number.

Cuts are taken only where the tokenizer's split pattern sees the same pieces on
both sides, that is, not after white space and not beside an apostrophe.
Strings of added tokens (such as an end-of-text mark) are fragments of their own.

Missing texts count as empty ones and give no ids; repeated rows are encoded
alike; every input row gives one output row.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortflow.llm.textbuffers import TextSlice, text_slices

SLICE_BYTES = 1 << 20
#: Distinct fragments whose ids a task's process remembers from one slice to the next.
KNOWN_FRAGMENTS = 300_000
#: Fragments given to the tokenizer at once; its results are far larger than the ids in them.
ENCODED_TOGETHER = 2_000
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

ASCII_SPACES = (*range(0x09, 0x0E), *range(0x1C, 0x21))
#: White space outside ASCII.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pairs inside contractions, which the split pattern keeps together.
CONTRACTION_PAIRS = (b"re", b"ve", b"ll")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters: those that are
    printable in Latin-1 as themselves, the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _places(raw: bytes, wanted: bytes) -> Iterator[int]:
    """Where ``wanted`` begins in ``raw``."""
    at = raw.find(wanted)
    while at >= 0:
        yield at
        at = raw.find(wanted, at + len(wanted))


def _ends_of_wide_spaces(data: np.ndarray) -> np.ndarray:
    """Positions right after white space characters outside ASCII."""
    spaces = [c.encode() for c in WIDE_SPACES]
    leads = np.zeros(256, bool)
    leads[[s[0] for s in spaces]] = True
    at = np.flatnonzero(leads[data])
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.int64)
    two = padded[at] << 8 | padded[at + 1]
    three = two << 8 | padded[at + 2]
    return np.concatenate(
        [at[np.isin(code, [int.from_bytes(s) for s in spaces if len(s) == n])] + n for n, code in ((2, two), (3, three))]
    )


class FragmentMemory:
    """Ids of the distinct fragments met so far, numbered in order of appearance."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids = np.empty(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each (distinct) piece; new ones are encoded and remembered."""
        if len(self.known) > KNOWN_FRAGMENTS:
            self.forget()
        found = pc.index_in(pieces, value_set=self.known)
        numbers = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = pieces.filter(found.is_null())
        if len(new):
            numbers[numbers < 0] = np.arange(len(self.known), len(self.known) + len(new))
            ids, lengths = [self.ids], []
            for at in range(0, len(new), ENCODED_TOGETHER):
                encoded = self.encode(new.slice(at, ENCODED_TOGETHER).cast(pa.string()).to_pylist())
                lengths += map(len, encoded)
                ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            self.ids = np.concatenate(ids)
            self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(lengths)))
            self.known = pa.concat_arrays([self.known, new])
        return numbers


@dataclass
class Codec:
    """A loaded vocabulary: token bytes by id, cut table, added tokens, known fragments."""

    token_bytes: pa.Array
    cuts: np.ndarray
    added: list[bytes]
    memory: FragmentMemory

    def fragments(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets of the fragments (with the end of the data), and each row's first fragment."""
        data = part.data
        n = len(data)
        cut = np.zeros(n + 1, bool)
        if n:
            cut[1:n] = self.cuts.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
            cut[_ends_of_wide_spaces(data)] = False
            raw = data.tobytes() if self.added else b""
            for token in self.added:
                for at in _places(raw, token):
                    if at + len(token) <= part.offsets[np.searchsorted(part.offsets, at, "right")]:
                        cut[at : at + len(token)] = False
                        cut[[at, at + len(token)]] = True
        cut[part.offsets] = True
        starts = np.flatnonzero(cut)
        return starts, np.searchsorted(starts, part.offsets)

    def encode(self, part: TextSlice) -> "Encoded":
        """Encode a slice of texts."""
        starts, rows = self.fragments(part)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(part.data)]
        ).dictionary_encode()
        order = self.memory.numbers(pieces.dictionary)[pieces.indices.to_numpy()]
        return Encoded(self.memory.ids, self.memory.begins, order, rows)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each row of ids; bytes that are no valid UTF-8 become U+FFFD."""
        joined = self.token_bytes.take(pa.array(ids))
        _, ends, data = joined.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(joined) + 1][offsets] if len(joined) else np.zeros(len(offsets), np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())


@dataclass
class Encoded:
    """Texts as fragment numbers in ``order``; fragment f has the ids from ``begins[f]`` to ``begins[f + 1]``.

    ``rows`` tells where each row begins in ``order``.
    """

    ids: np.ndarray
    begins: np.ndarray
    order: np.ndarray
    rows: np.ndarray

    def counts(self, size: int) -> np.ndarray:
        """How often each id below ``size`` occurs."""
        times = np.bincount(self.order, minlength=len(self.begins) - 1)
        return np.bincount(self.ids, np.repeat(times, np.diff(self.begins)), size).astype(np.int64)

    def row_offsets(self) -> np.ndarray:
        """Where each row's ids begin in ``all_ids``."""
        sums = np.concatenate(([0], np.cumsum(np.diff(self.begins)[self.order])))
        return sums[self.rows]

    def all_ids(self) -> np.ndarray:
        """The ids of all rows, one row after the other."""
        lengths = np.diff(self.begins)[self.order]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.begins[:-1][self.order] - (ends - lengths), lengths)
        return self.ids[np.arange(len(shift)) + shift]


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """Read a byte-level BPE vocabulary (a JSON file of the tokenizers library)."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("a byte-level BPE vocabulary without normalizer and prefix space is needed")
    alphabet = _byte_alphabet()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
    merged = [ranks[bytes(alphabet[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids must follow the order of the merges")

    by_id = [b""] * (max([*ranks.values(), *added.values()]) + 1)
    for token, i in ranks.items():
        by_id[i] = token
    inside = np.zeros((256, 256), bool)
    for token in ranks:
        codes = np.frombuffer(token, np.uint8)
        inside[codes[:-1], codes[1:]] = True
    for pair in CONTRACTION_PAIRS:
        inside[pair[0], pair[1]] = True
    cuts = ~inside
    cuts[:, np.arange(256) >> 6 == 2] = False  # inside a character
    cuts[[*ASCII_SPACES, ord("'")], :] = False
    cuts[:, ord("'")] = False

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for token, i in added.items():
        by_id[i] = token.encode()

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return Codec(pa.array(by_id, pa.large_binary()), cuts, [t.encode() for t in added], FragmentMemory(encode))


def encode_and_decode(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, its token ``ids``, and the text ``decoded`` from them.

    Other columns are not read. A missing text gives no ids and an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                encoded = codec.encode(part)
                ids, offsets = encoded.all_ids(), encoded.row_offsets()
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                texts = codec.decode(ids, offsets).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), lists, texts], names)

    names = [key, "ids", "decoded"]
    rows = documents.select(key, text)
    schema = T.StructType(
        [rows.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    )
    return rows.mapInArrow(run, schema)
