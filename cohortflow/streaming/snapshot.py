"""Streaming maintenance of the acquisition-group history.

Extract rows may arrive in several pieces, but never before all rows of an
earlier extract. Each micro-batch joins the rows still pending from earlier
batches; every extract older than the newest one seen is then complete and is
applied to the history store (which logs applied extracts, so a replayed batch
applies nothing twice). Rows of the newest extract are written back as the
pending set of this batch. When the stream ends, ``flush`` applies the last
pending extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.history import TIME
from cohortflow.plans.history import SnapshotStore, advance_snapshot
from cohortflow.schemas import ACQ_ORDER_EXTRACTS
from cohortflow.streaming.common import batch_dirs, read_stream, with_trigger, write_batch_dir


class HistoryStreamSink:
    """``foreachBatch`` sink applying completed extracts to a history store."""

    def __init__(self, store: SnapshotStore, pending_root: str):
        self.store = store
        self.pending_root = pending_root.rstrip("/")

    def _pending(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        done = [(i, p) for i, p in batch_dirs(spark, self.pending_root) if before is None or i < before]
        if not done:
            return None
        return spark.read.schema(ACQ_ORDER_EXTRACTS).parquet(done[-1][1])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*ACQ_ORDER_EXTRACTS.fieldNames())
        pending = self._pending(spark, before=batch_id)
        if pending is not None:
            rows = pending.unionByName(rows)
        newest = rows.agg(F.max(TIME)).first()[0]
        if newest is None:
            write_batch_dir(rows, self.pending_root, batch_id)
            return
        advance_snapshot(spark, self.store, rows.where(F.col(TIME) < F.lit(newest)))
        write_batch_dir(rows.where(F.col(TIME) == F.lit(newest)), self.pending_root, batch_id)

    def flush(self, spark: SparkSession) -> DataFrame:
        """Apply the extract still pending once the stream has ended; returns the history."""
        pending = self._pending(spark)
        if pending is not None:
            advance_snapshot(spark, self.store, pending)
        return self.store.latest(spark)


def start_history_stream(
    spark: SparkSession,
    source: str,
    sink: HistoryStreamSink,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the history query over extract rows arriving in ``source``."""
    extracts = read_stream(spark, source, ACQ_ORDER_EXTRACTS, max_files_per_trigger)
    writer = extracts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()
