"""Streaming staging: each arriving period goes to the staged table or the quarantine.

Rows are judged one by one with the batch staging rule, so the two outputs
together hold every input row exactly once. Both sinks are Parquet file sinks,
whose metadata log makes their appends exactly-once across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.staging import STAGED_ACTIVITY_COLUMNS, quarantine_invalid_periods, stage_activity
from cohortflow.schemas import RAW_ACTIVITY
from cohortflow.streaming.common import read_stream, with_trigger

STAGED_STREAM_COLUMNS = (*STAGED_ACTIVITY_COLUMNS, "loaded_at")


@dataclass
class StagingStreamPaths:
    source: str
    staged: str
    quarantine: str
    checkpoint: str


def start_stage_activity_stream(
    spark: SparkSession,
    paths: StagingStreamPaths,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the staged and quarantine queries over the raw activity arriving in ``paths.source``."""
    raw = read_stream(spark, paths.source, RAW_ACTIVITY, max_files_per_trigger)
    staged = stage_activity(raw, keep_loaded_at=True).select(*STAGED_STREAM_COLUMNS)
    rejected = quarantine_invalid_periods(raw)
    queries = []
    for df, target, name in ((staged, paths.staged, "staged"), (rejected, paths.quarantine, "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .option("path", target)
            .option("checkpointLocation", f"{paths.checkpoint}/{name}")
            .outputMode("append")
        )
        queries.append(with_trigger(writer, available_now, interval).start())
    return queries


def read_staged(spark: SparkSession, paths: StagingStreamPaths) -> DataFrame:
    """Rows the staging stream has committed so far."""
    schema = stage_activity(spark.createDataFrame([], RAW_ACTIVITY), keep_loaded_at=True).schema
    return spark.read.schema(schema).parquet(paths.staged).select(*STAGED_STREAM_COLUMNS)


def read_quarantine(spark: SparkSession, paths: StagingStreamPaths) -> DataFrame:
    """Rejected rows the staging stream has committed so far."""
    schema = quarantine_invalid_periods(spark.createDataFrame([], RAW_ACTIVITY)).schema
    return spark.read.schema(schema).parquet(paths.quarantine)
