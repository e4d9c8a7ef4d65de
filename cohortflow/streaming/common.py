"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    """Process what has arrived and stop, or run continuously at ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def write_batch_dir(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output folder, then note it as finished."""
    rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    spark = rows.sparkSession
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_finished/{batch_id}")
    note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(note, True).close()


def batch_dirs(spark: SparkSession, root: str, prefix: str = "batch=") -> list[tuple[int, str]]:
    """``(batch_id, path)`` of per-batch output folders under ``root`` that finished writing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(path, f"_finished/{name[len(prefix):]}")
        if st.isDirectory() and name.startswith(prefix) and fs.exists(done):
            out.append((int(name[len(prefix) :]), st.getPath().toString()))
    return sorted(out)
