"""Token ids of a corpus in compact binary files, in ascending document order.

Ids are written with one canonical Huffman code for the whole corpus, made from
global counts and limited to 20 bits, so a decoder is a single table lookup per id.
Files are made of independent blocks of whole documents. A block notes the bit
offset of every 256th id, and all stretches between these checkpoints are decoded
side by side.

The corpus is tokenised once. Its plain ids, two bytes each for vocabularies of up to
65,536, are stored in between: they are counted first, then sorted and written. The files are Parquet
tables with one block per row, so that Spark commits them whole or not at all and
any store that Spark can write to will do.

Missing texts count as empty ones: they hold the end id alone. Documents without a
key come first. Repeated rows are written as often as they occur; their order among
each other is open. An empty table gives files without blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.bpe import load_codec
from cohortflow.llm.textbuffers import text_slices
from cohortflow.sources.storage import new_run_dir

MOST_BITS = 20
CHECKPOINT = 256
BLOCK_IDS = 1 << 20
SLICE_BYTES = 4 << 20


def code_lengths(counts: dict[int, int], most: int = MOST_BITS) -> dict[int, int]:
    """Huffman code lengths of at most ``most`` bits for ids with the given counts."""
    if len(counts) > 1 << most:
        raise ValueError("too many ids for the longest code")
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    order = count()
    # Heap entries: count, order of arrival, and an id or the complement of a node's number.
    heap = [(n, next(order), i) for i, n in sorted(counts.items())]
    heapq.heapify(heap)
    parents: list[tuple[int, int]] = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        parents.append((a[2], b[2]))
        heapq.heappush(heap, (a[0] + b[0], next(order), ~(len(parents) - 1)))
    lengths, depths = {}, {len(parents) - 1: 0}
    for node in range(len(parents) - 1, -1, -1):
        for child in parents[node]:
            if child < 0:
                depths[~child] = depths[node] + 1
            else:
                lengths[child] = min(depths[node] + 1, most)
    # Shortened codes take too much room: lengthen the rarest of the others.
    room = (1 << most) - sum(1 << (most - n) for n in lengths.values())
    for i in sorted(lengths, key=lambda i: (counts[i], i)):
        while room < 0 and lengths[i] < most:
            lengths[i] += 1
            room += 1 << (most - lengths[i])
    for i in sorted(lengths, key=lambda i: (-counts[i], i)):
        while lengths[i] > 1 and room >= 1 << (most - lengths[i]):
            room -= 1 << (most - lengths[i])
            lengths[i] -= 1
    return lengths


@dataclass
class Code:
    """A canonical code: ids in the order of their codes, and the codes' lengths."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lengths: dict[int, int]) -> "Code":
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        return cls(np.array(order, np.int64), np.array([lengths[i] for i in order], np.int64))

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by id."""
        steps = 1 << (MOST_BITS - self.lengths)
        codes, lengths = (np.zeros(self.ids.max(initial=0) + 1, np.uint64) for _ in range(2))
        codes[self.ids] = (np.cumsum(steps) - steps) >> (MOST_BITS - self.lengths)
        lengths[self.ids] = self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length by the next ``MOST_BITS`` bits."""
        steps = 1 << (MOST_BITS - self.lengths)
        pad = (1 << MOST_BITS) - int(steps.sum())
        table = [np.concatenate((np.repeat(a, steps), np.zeros(pad, np.int64))) for a in (self.ids, self.lengths)]
        return table[0].astype(np.uint32), table[1].astype(np.uint8)


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits in big-endian 64-bit words, and the bit offset of every checkpoint."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    code, length = codes[ids], lengths[ids].astype(np.int64)
    ends = np.cumsum(length)
    begins = ends - length
    word, over = begins >> 6, (begins & 63) + length - 64
    inside = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
    words = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] = np.bitwise_or.reduceat(inside, first)
    split = np.flatnonzero(over > 0)
    words[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    return words.astype(">u8").tobytes(), begins[::CHECKPOINT]


def unpack(bits: bytes, checkpoints: np.ndarray, n: int, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; every stretch between checkpoints advances by one id per step."""
    words = np.frombuffer(bits, ">u8").astype(np.uint64)
    at = checkpoints.astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    last = len(words) - 2
    for step in range(CHECKPOINT if len(at) else 0):
        word, bit = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
        ahead = (words[word] << bit) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit))
        code = (ahead >> np.uint64(64 - MOST_BITS)).astype(np.int64)
        out[step] = ids[code]
        at = at + lengths[code]
    return out.T.ravel()[:n]


def encode_texts(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per (id, text) row: ``id``, ``n_tokens`` and its ``ids``, ``end_id`` last, in as few bytes each as the vocabulary needs."""
    schema = T.StructType([documents.schema["id"]]).add("n_tokens", "long").add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer)
        width = 2 if max(len(codec.token_bytes) - 1, end_id) < 1 << 16 else 4
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                encoded = codec.encode(part)
                offsets = encoded.row_offsets()
                ids = np.insert(encoded.all_ids(), offsets[1:], end_id).astype(f"<u{width}")
                bounds = pa.py_buffer((width * (offsets + np.arange(len(offsets)))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.rows),
                        pa.array(np.diff(offsets) + 1),
                        pa.Array.from_buffers(pa.binary(), part.rows, [None, bounds, pa.py_buffer(ids)]),
                    ],
                    schema.names,
                )

    return documents.select("id", "text").mapInArrow(run, schema)


def _plain_ids(column: pa.Array, n: int) -> np.ndarray:
    """The ids of all rows of an ``ids`` column, which are ``n`` together."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(f"<u{(ends[-1] - ends[0]) // n}")


def count_ids(encoded: DataFrame) -> dict[int, int]:
    """How often each id occurs in all texts. Only one row per id comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = np.bincount(_plain_ids(batch.column(1), pc.sum(batch.column(0)).as_py()), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    found = encoded.select("n_tokens", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n"))
    return {i: n for i, n in found.collect()}


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every document, each followed by ``end_id``, to a new ``folder``."""
    spark = documents.sparkSession
    source = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    between = new_run_dir(spark, "plain-token-ids")
    encode_texts(source, tokenizer, end_id).write.parquet(between)
    encoded = spark.read.parquet(between)
    code = Code.of(code_lengths({end_id: 1} | count_ids(encoded)))
    codebook = pa.table({"id": code.ids, "length": code.lengths})
    spark.createDataFrame(codebook).coalesce(1).write.parquet(f"{folder}/codebook")

    schema = (
        T.StructType()
        .add("part", "integer")
        .add("block", "integer")
        .add("documents", T.ArrayType(source.schema["id"].dataType))
        .add("n_tokens", T.ArrayType(T.LongType()))
        .add("checkpoints", "binary")
        .add("bits", "binary")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = code.encoder()
        part, block = TaskContext.get().partitionId(), count()
        for batch in batches:
            ends = np.concatenate(([0], np.cumsum(batch.column(1).to_numpy())))
            first = 0
            while first < batch.num_rows:
                # Whole documents up to a block's size, or one that is longer.
                last = max(int(np.searchsorted(ends, ends[first] + BLOCK_IDS, "right")) - 1, first + 1)
                rows = batch.slice(first, last - first)
                bits, checkpoints = pack(_plain_ids(rows.column(2), int(ends[last] - ends[first])), codes, lengths)
                whole = pa.array([0, last - first], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([next(block)], pa.int32()),
                        pa.ListArray.from_arrays(whole, rows.column(0)),
                        pa.ListArray.from_arrays(whole, rows.column(1)),
                        pa.array([checkpoints.astype("<i8").tobytes()], pa.binary()),
                        pa.array([bits], pa.binary()),
                    ],
                    schema.names,
                )
                first = last

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document's key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    as little-endian unsigned 32-bit integers."""
    codebook = spark.read.parquet(f"{folder}/codebook").orderBy("length", "id").toArrow()
    code = Code(codebook["id"].to_numpy(), codebook["length"].to_numpy())
    blocks = spark.read.parquet(f"{folder}/blocks")
    field = T.StructField("id", blocks.schema["documents"].dataType.elementType)
    schema = T.StructType([field]).add("start", "long").add("n_tokens", "long").add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = code.decoder()
        for batch in batches:
            for i in range(batch.num_rows):
                start, documents, sizes, checkpoints, bits = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack(bits.as_py(), np.frombuffer(checkpoints.as_py(), "<i8"), int(ends[-1]), *tables).astype("<u4")
                offsets = pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        documents.values,
                        pa.array(start.as_py() + ends - sizes),
                        pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    schema.names,
                )

    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per file, then one window per file.
    files = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("files_before"))
    starts = sizes.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("blocks_before")).join(files, "part")
    start = (F.col("files_before") + F.col("blocks_before")).alias("start")
    placed = blocks.join(starts, ["part", "block"]).select(start, "documents", "n_tokens", "checkpoints", "bits")
    return placed.mapInArrow(run, schema).withColumnRenamed("id", key)
