"""Streaming distinct active customers per month, updated by late rows.

Valid periods with a customer are expanded into months, deduplicated on
(month, customer) in state (so repeated rows and overlapping periods count a
customer once), and counted per month. No month is ever final, so the state has
no watermark; the RocksDB state store keeps it on disk. Each micro-batch writes
the complete counts to its own folder and readers take the latest finished
one, so a replayed batch simply rewrites its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.activity import expand_months
from cohortflow.operators.staging import valid_periods
from cohortflow.schemas import RAW_ACTIVITY
from cohortflow.streaming.common import batch_dirs, read_stream, with_trigger, write_batch_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def monthly_active_counts(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per month covered by a valid period (batch or stream)."""
    months = expand_months(valid_periods(raw).where(F.col("customer_id").isNotNull()))
    return (
        months.select("activity_month", "customer_id")
        .dropDuplicates(["activity_month", "customer_id"])
        .groupBy("activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def start_monthly_active_counts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the counting query over raw activity arriving in ``source``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    counts = monthly_active_counts(read_stream(spark, source, RAW_ACTIVITY, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_dir(batch, output, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete monthly counts written by the stream."""
    done = batch_dirs(spark, output)
    if not done:
        return spark.createDataFrame([], "activity_month date, active_customers bigint")
    return spark.read.parquet(done[-1][1]).select("activity_month", F.col("active_customers").cast("long"))
