"""Catalogue of stored tables: columns with positions and types, row counts and sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.storage import stored_bytes

COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("column_position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def table_stats(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Row count and total stored bytes of one Parquet table."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(stored_bytes(spark, path)).cast("long").alias("size_bytes")
    )


def table_catalog(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per (table, column) with position, simple type, row count and size."""
    column_rows = []
    stats = None
    for name, path in tables.items():
        schema = spark.read.parquet(path).schema
        for pos, field in enumerate(schema.fields, start=1):
            column_rows.append((name, field.name, pos, field.dataType.simpleString()))
        s = table_stats(spark, name, path)
        stats = s if stats is None else stats.unionByName(s)
    columns = spark.createDataFrame(column_rows, COLUMNS_SCHEMA)
    return columns.join(stats, "table_name").select(
        "table_name", "column_name", "column_position", "data_type", "row_count", "size_bytes"
    )
