"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard verification.

A document is its set of distinct word shingles. All signature coordinates come
from two permutations of a fixed range: one scatters the shingles, the other is
read at circularly shifted places, one shift per coordinate. Documents that agree
in a whole band of coordinates are candidates, and a candidate counts as a link
only after the two full sets have been compared.

Work stays in proportion to the table however large a group of copies is:

1. Documents with equal sets are linked outright; one of them goes on.
2. In each band bucket every document is compared with the smallest one, its centre.
3. Documents that are not linked with their centre get a new centre among themselves,
   a few times over.
4. What is left are pairs around one centre that are in different components so far,
   and of which at least one isn't linked with the centre. Each set has a parity
   sketch: one bit per slot, set if an odd number of its shingles fall there. Two
   sketches differ in no more bits than the sets differ in shingles, so most pairs are
   ruled out by counting bits. Only the others have their differences from the centre
   compared. The documents around a large centre are dealt to several tasks.

Definitions for odd rows: a missing text, or one without a word, has an empty set
and is linked with nothing; a text shorter than a shingle is one shingle; rows
that share an id are one document; a missing id is reported with no component and
kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.components import connected_components
from cohortflow.llm.row_filter import only_rows, without_rows
from cohortflow.llm.textbuffers import TextSlice, find_words, hash_spans, lower_ascii, mix, shingle_hashes, text_slices
from cohortflow.sources.storage import new_run_dir

#: Times that documents are given a centre to be compared with.
CENTRES = 3
#: Bytes of text that a task looks at together.
SLICE_BYTES = 1 << 20
#: Unlinked documents around one centre that one task compares with the others around it.
SHARE = 256
#: Words of 64 bits in a parity sketch.
SKETCH_WORDS = 8
#: Size of the range that is permuted.
RANGE_BITS = 18


@dataclass(frozen=True)
class Settings:
    """Shingle length, least similarity, and banding.

    With 24 bands of 5, a pair of similarity 0.8 misses all bands with
    probability (1 - 0.8**5)**24 = 7e-5; the links of a group overlap, so a lost
    one seldom parts a group.
    """

    words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5


def shingle_sets(part: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin."""
    data = lower_ascii(part.data)
    found = find_words(TextSlice(part.first, data, part.offsets))
    hashes, rows = shingle_hashes(hash_spans(data, found.starts, found.ends), found.rows, words)
    for first, last in zip(rows[:-1], rows[1:]):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[rows[:-1][rows[:-1] < len(hashes)]] = True
    kept = np.concatenate(([0], np.cumsum(new)))
    return hashes[new], kept[rows]


@lru_cache(maxsize=1)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the shifted one with its beginning repeated at the end."""
    rng = np.random.default_rng(20_240_229)
    size = 1 << RANGE_BITS
    scatter, shifted = (rng.permutation(size).astype(np.uint32) for _ in range(2))
    return scatter, np.concatenate((shifted, shifted[:coordinates]))


def band_keys(hashes: np.ndarray, rows: np.ndarray, settings: Settings) -> np.ndarray:
    """One 64-bit key per band for each row that has shingles, as (band, row)."""
    scatter, shifted = _permutations(settings.bands * settings.rows)
    places = scatter[hashes >> np.uint64(64 - RANGE_BITS)]
    filled = rows[:-1][np.diff(rows) > 0]
    keys = np.zeros((settings.bands, len(filled)), np.uint64)
    for band in range(settings.bands):
        keys[band] = band + 1
        for k in range(band * settings.rows, (band + 1) * settings.rows):
            keys[band] = mix(keys[band] + np.minimum.reduceat(shifted[k:].take(places), filled) + np.uint64(1))
    return keys


def parity_sketches(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per row and slot, whether an odd number of the row's hashes fall there; as 64-bit words."""
    sketches = np.zeros((len(rows) - 1, SKETCH_WORDS), np.uint64)
    filled = np.flatnonzero(np.diff(rows))
    if len(filled):
        slots = hashes % np.uint64(64 * SKETCH_WORDS)
        bits = np.uint64(1) << (slots % np.uint64(64))
        for word in range(SKETCH_WORDS):
            here = np.where(slots // np.uint64(64) == word, bits, np.uint64(0))
            sketches[filled, word] = np.bitwise_xor.reduceat(here, rows[filled])
    return sketches


def _signatures(settings: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                hashes, rows = shingle_sets(part, settings.words)
                sizes = np.diff(rows)
                filled = np.flatnonzero(sizes)
                keys = np.zeros((part.rows, settings.bands), np.uint64)
                sums = np.zeros((2, part.rows), np.uint64)
                if len(filled):
                    keys[filled] = band_keys(hashes, rows, settings).T
                    sums[0, filled] = np.add.reduceat(hashes, rows[filled])
                    sums[1, filled] = np.add.reduceat(mix(hashes), rows[filled])
                counts = np.where(sizes > 0, settings.bands, 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(keys[filled].ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists],
                    ["id", "n_shingles", "sum1", "sum2", "bands"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                hashes, rows = shingle_sets(part, words)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(hashes.view(np.int64)))
                words_of_rows = pa.array(np.arange(part.rows + 1) * SKETCH_WORDS, pa.int32())
                sketches = pa.ListArray.from_arrays(words_of_rows, pa.array(parity_sketches(hashes, rows).ravel().view(np.int64)))
                ids = batch.column(0).slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([ids, lists, sketches], ["id", "shingles", "sketch"])

    return run


def _compared(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare documents with their centres: sizes, whether they are ``linked``, and how they differ.

    ``differences`` lists shingles that the centre lacks, then those that only the centre has;
    it is missing where a centre has one document only.
    """
    of_centres = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("of_centre"))
    both = stars.join(of_centres, "centre").join(sets.withColumnRenamed("shingles", "of_id"), "id")
    split = both.select(
        "centre",
        "id",
        "around",
        "sketch",
        F.size("of_centre").alias("n_centre"),
        F.size("of_id").alias("n_id"),
        F.array_except("of_id", "of_centre").alias("added"),
        F.array_except("of_centre", "of_id").alias("removed"),
    )
    return split.select(
        "centre",
        "id",
        "sketch",
        "n_id",
        (100 * (F.col("n_id") - F.size("added")) >= percent * (F.col("n_centre") + F.size("added"))).alias("linked"),
        F.when(F.col("around") > 1, F.concat("added", "removed")).alias("differences"),
    )


def _compared_anew(compared: DataFrame, percent: int) -> DataFrame:
    """Compare documents that are not linked with their centre with the smallest of them instead.

    Two sets differ where exactly one of them differs from the old centre, so the stored
    differences are enough and no full set is needed again.
    """
    apart = compared.where("NOT linked AND differences IS NOT NULL").select("centre", "id", "sketch", "n_id", "differences")
    chosen = apart.groupBy("centre").agg(F.min("id").alias("next"), F.min_by(F.struct("n_id", "differences"), "id").alias("of_next"))
    split = (
        apart.join(chosen, "centre")
        .where("id != next")
        .select(
            F.col("next").alias("centre"),
            "id",
            "sketch",
            "n_id",
            F.col("of_next.n_id").alias("n_centre"),
            F.concat(F.array_except("differences", "of_next.differences"), F.array_except("of_next.differences", "differences")).alias(
                "differences"
            ),
        )
        .dropDuplicates(["centre", "id"])
    )
    both, apart_by = F.col("n_id") + F.col("n_centre"), F.size("differences")
    return split.select("centre", "id", "sketch", "n_id", (100 * (both - apart_by) >= percent * (both + apart_by)).alias("linked"), "differences")


def _links_around_centres(compared: DataFrame, components: DataFrame, percent: int, others: str) -> DataFrame:
    """Components ``(a, b)`` that similar documents around one centre link: one document
    is not linked with the centre, and the other meets the condition ``others``."""
    # Only centres with unlinked documents matter, and those alone decide over how many tasks they are dealt.
    shares = F.ceil(F.count_if(~F.col("linked")) / SHARE).cast("int").alias("shares")
    unsettled = compared.where("differences IS NOT NULL").groupBy("centre").agg(shares).where("shares > 0")
    rows = (
        compared.where("differences IS NOT NULL")
        .join(unsettled, "centre")
        .join(components, "id", "left")
        .withColumn("part", F.coalesce("component", "id"))
    )
    x = rows.where("NOT linked").withColumn("share", F.expr("pmod(hash(id), shares)")).alias("x")
    y = rows.where(others).withColumn("share", F.explode(F.expr("sequence(0, shares - 1)"))).alias("y")
    # Similar sets differ in at most this many shingles, over 100 + percent.
    most = (100 - percent) * (F.col("x.n_id") + F.col("y.n_id"))
    bits = reduce(Column.__add__, [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS)])
    # The centre and the differences make up the full sets, so this is the exact number.
    apart = F.expr("size(x.differences) + size(y.differences) - 2 * size(array_intersect(x.differences, y.differences))")
    near = ((100 + percent) * bits <= most) & ((100 + percent) * apart <= most)
    return (
        x.join(y, F.expr("x.centre = y.centre AND x.share = y.share AND x.part != y.part") & near)
        .select(F.least("x.part", "y.part").alias("a"), F.greatest("x.part", "y.part").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, settings: Settings = Settings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_shingles``, ``component_id`` (the smallest id it is linked with,
    directly or through others, itself included) and ``kept`` (whether that is its own)."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    source = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_field = T.StructField("id", source.schema["id"].dataType)
    long, longs = T.LongType(), T.ArrayType(T.LongType())
    schema = T.StructType([id_field]).add("n_shingles", long).add("sum1", long).add("sum2", long).add("bands", longs)
    source.mapInArrow(_signatures(settings), schema).write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    # Equal sets: two independent sums and the size stand for the set.
    filled = signatures.where("n_shingles > 0 AND id IS NOT NULL")
    same = ["n_shingles", "sum1", "sum2"]
    first = filled.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    first.write.parquet(f"{folder}/distinct")
    first = spark.read.parquet(f"{folder}/distinct")
    equal = filled.select("id", *same).join(first.select("first", *same), same).where("id != first").select("id", "first")

    buckets = first.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = buckets.join(centres, "bucket").where("id != centre").select("centre", "id").distinct()

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Store a table and read it again: Spark then knows its size, and moves no wide side to a small one."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    stars = stored(stars, "stars")
    candidates = stars.select("id").union(stars.select("centre"))
    field = T.StructType([id_field]).add("shingles", longs).add("sketch", longs)
    only_rows(source, [F.col("id")], candidates).mapInArrow(_sets(settings.words), field).dropDuplicates(["id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = equal.toDF("a", "b")
    rounds = []
    sizes = stars.groupBy("centre").agg(F.count("*").alias("around"))
    comparison = _compared(stored(stars.join(sizes, "centre"), "sized-stars"), sets, settings.percent)
    for turn in range(CENTRES):
        compared = stored(comparison, f"compared-{turn}")
        links = links.union(compared.where("linked").select("centre", "id"))
        # Pairs of which neither is linked go on to the next centre, the last time they stay.
        rounds.append((compared, "linked" if turn < CENTRES - 1 else "true"))
        comparison = _compared_anew(compared, settings.percent)
    components = connected_components(links).toDF("id", "component")
    found = [_links_around_centres(compared, components, settings.percent, others) for compared, others in rounds]
    reduce(DataFrame.union, found).distinct().write.parquet(f"{folder}/links")
    joined = connected_components(spark.read.parquet(f"{folder}/links")).toDF("component", "joined")
    return (
        signatures.join(components, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .join(joined, "component", "left")
        .withColumn("component_id", F.coalesce("joined", "component"))
        .select(
            F.col("id").alias(key),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(documents: DataFrame, settings: Settings = Settings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, with all their columns, without the near duplicates of a smaller id.

    Rows that share an id but not their text are different documents here, as are those without an id.
    """
    # The id and a hash of the text name a row.
    name = [F.col(key), F.xxhash64(text)]
    named = documents.select(F.struct(name[0].alias("id"), name[1].alias("text")).alias("name"), F.col(text).alias("text"))
    dropped = near_duplicates(named, settings, "name", "text").where("NOT kept")
    return without_rows(documents, name, dropped.select("name.id", "name.text"))
