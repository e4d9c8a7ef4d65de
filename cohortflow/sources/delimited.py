"""Delimited-text exports of subscription periods: write with a header, read back typed.

Dates are written as ``yyyy-MM-dd`` and timestamps as ISO-8601 in UTC with
microseconds; NULL is an empty field. Reading declares the schema, so no
inference pass scans the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as delimited text with a header line."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            in_utc = F.to_utc_timestamp(field.name, zone)
            df = df.withColumn(field.name, F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read delimited text with a header; declared types when given, inferred otherwise."""
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
