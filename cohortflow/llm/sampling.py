"""Bounded, repeatable samples of labelled rows for training models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC32 of the key, as text, falls into the held-out fold; a missing key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key.

    The labels are counted first, so the share taken shrinks as the table grows.
    Only one row per label comes to the driver.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.where(F.lit(False))
    scale = 1 << 40
    wanted = F.lit(False)
    for value, n in sorted(counts.items(), key=str):
        share = min(1.0, per_class / n)
        wanted |= (F.col(label) == F.lit(value)) & (
            F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(scale)) < F.lit(int(share * scale))
        )
    return rows.where(wanted)
