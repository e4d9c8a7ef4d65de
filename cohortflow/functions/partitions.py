"""Dealing rows into a given number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` into so many partitions; None leaves them to Spark."""
    return df if partitions is None else df.repartition(partitions, *keys)
