"""Reading the source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortflow.schemas import SOURCE_SCHEMAS
from cohortflow.sources.storage import files_version, stored_bytes

#: Stored bytes of a source table that one task sorts and hashes at a time, some hundred MB in memory.
PARTITION_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema (no inference, no footer merge)."""
    return spark.read.schema(schema).parquet(location)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known source table or lookup list from ``data_dir``."""
    return scan_source(spark, table_path(data_dir, name), SOURCE_SCHEMAS[name])


def source_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Identifies the present files of some source tables."""
    return files_version(spark, [table_path(data_dir, name) for name in names])


def source_partitions(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Partitions for work on a source table's shuffled rows; None if it is small enough for Spark's own choice.

    Adaptive execution merges partitions by their compressed size. Rows of few small columns
    take many times that in sorts and hash maps, so large tables get a number that grows with them.
    """
    wanted = -(-stored_bytes(spark, table_path(data_dir, name)) // PARTITION_BYTES)
    return wanted if wanted > spark.sparkContext.defaultParallelism else None
