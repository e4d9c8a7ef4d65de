"""Dropping or picking a part of a table's wide rows without moving the others.

The rows in question are named by a narrow table. Its names are hashed into a bitmap of a
fixed size, which every task gets. Rows whose bit isn't set are certainly not named and
stay where they are; only the others are shuffled and compared by their whole names. The
bitmap has 2^25 bits, so up to some millions of names it spares nearly all needless moves;
with many more it fills up, and the result is that of a plain join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.storage import new_run_dir

#: Places in the bitmap: 1,024 pieces of 4 KB.
PLACES = 1 << 25


def _place(parts: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(PLACES)) + 1


def _split(rows: DataFrame, name: list[Column], wanted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Rows that are certainly not named, those that may be, the stored names, and the condition that a row has one."""
    spark = rows.sparkSession
    folder = new_run_dir(spark, "row-names")
    wanted.toDF(*(f"__name_{i}" for i in range(len(name)))).distinct().write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names")
    place = _place([F.col(c) for c in names.columns])
    pieces = names.groupBy(F.bitmap_bucket_number(place).alias("__piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))
    pieces.write.parquet(f"{folder}/bitmap")
    at = F.bitmap_bit_position(_place(name))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # The bitmap's size is fixed, so it always fits.
    looked_up = rows.join(F.broadcast(spark.read.parquet(f"{folder}/bitmap")), F.bitmap_bucket_number(_place(name)) == F.col("__piece"), "left")
    maybe = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    same = reduce(Column.__and__, (part.eqNullSafe(F.col(c)) for part, c in zip(name, names.columns)))
    return looked_up.where(~maybe).select(*rows.columns), looked_up.where(maybe).select(*rows.columns), names, same


def without_rows(rows: DataFrame, name: list[Column], unwanted: DataFrame) -> DataFrame:
    """``rows`` without those whose ``name``, some expressions over their columns, is a row of ``unwanted``.

    Missing values are equal to each other. All columns are kept, and repeated rows stay repeated.
    """
    others, maybe, names, same = _split(rows, name, unwanted)
    return others.union(maybe.join(names, same, "left_anti"))


def only_rows(rows: DataFrame, name: list[Column], wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``name`` is a row of ``wanted``, under the same rules."""
    _, maybe, names, same = _split(rows, name, wanted)
    return maybe.join(names, same, "left_semi")
