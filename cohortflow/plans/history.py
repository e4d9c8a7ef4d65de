"""Acquisition-group history jobs: build, resume, list, look up and count changes.

The history lives in a store folder. Each applied extract adds one folder with the versions
it closed and all versions that are open after it. Closed versions never change again, so
their files stay as they are; the history is the closed versions of all folders and the open
ones of the latest. The extract counts as applied once a row in the store's log names its
folder. A run that stops before that leaves a folder nobody reads, and a restart continues
from the last logged extract without loss or repeats.

The history can be queried as ``scd_acq_orders``; listing, lookups and trends read that.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.operators import history
from cohortflow.operators.activity import customer_activity_monthly
from cohortflow.plans.concurrency import run_together
from cohortflow.plans.marts import stage_all
from cohortflow.schemas import SCD_ACQ_ORDERS
from cohortflow.sources import new_run_dir, read_source, source_partitions, source_version
from cohortflow.sources.sinks import is_built_from, write_table
from cohortflow.sources.storage import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampType(), False),
        T.StructField("extract", T.StringType(), False),
        T.StructField("skipped_path", T.StringType(), False),
    ]
)

HISTORY_NAME = "scd_acq_orders"
AS_OF = "2025-03-20T00:00:00Z"


class SnapshotStore:
    """A folder holding versions by extract and state, and the log of applied extracts."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/applied_extracts"
        self.versions_path = f"{self.root}/versions"

    def applied(self, spark: SparkSession) -> list[tuple[datetime, str]]:
        """Applied extract times with the names of their folders, oldest first (one row per extract)."""
        if not path_exists(spark, self.log_path):
            return []
        rows = spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        return sorted((r.extracted_at, r.extract) for r in rows)

    def _current(self, extracts: list[str]) -> str:
        """SQL condition for the versions that make up the history."""
        names = ", ".join(f"'{e}'" for e in extracts)
        return f"(state = 'closed' AND extract IN ({names})) OR (state = 'open' AND extract = '{extracts[-1]}')"

    def latest(self, spark: SparkSession, only_open: bool = False) -> DataFrame:
        """The history after the last applied extract (empty before the first), or its open versions."""
        done = [name for _, name in self.applied(spark)]
        if not done:
            return history.empty_history(spark)
        stored = spark.read.schema(T.StructType([*SCD_ACQ_ORDERS.fields]).add("extract", "string").add("state", "string"))
        rows = stored.parquet(self.versions_path).where(self._current(done))
        return (rows.where("state = 'open'") if only_open else rows).select(*SCD_ACQ_ORDERS.fieldNames())

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Customers skipped for conflicting groups, per applied extract."""
        schema = "extracted_at timestamp, customer_id bigint, distinct_groups bigint"
        if not path_exists(spark, self.log_path):
            return spark.createDataFrame([], schema)
        paths = [r.skipped_path for r in spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()]
        return spark.read.schema(schema).parquet(*paths)

    def commit(self, spark: SparkSession, t: datetime, versions: DataFrame, skipped: DataFrame) -> None:
        """Store the versions an extract closed or left open and its skipped list, then log it as applied."""
        extract = f"x{uuid.uuid4().hex[:12]}"
        skip_path = f"{self.root}/skipped-{extract}"
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        rows = versions.select(*SCD_ACQ_ORDERS.fieldNames(), state.alias("state"))
        run_together(
            [
                lambda: rows.write.mode("errorifexists").partitionBy("state").parquet(f"{self.versions_path}/extract={extract}"),
                lambda: skipped.write.mode("errorifexists").parquet(skip_path),
            ]
        )
        spark.createDataFrame([(t, extract, skip_path)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def publish(self, spark: SparkSession, version: str) -> None:
        """Let ``scd_acq_orders`` show the history as it is now, noting the version of its extracts."""
        done = [name for _, name in self.applied(spark)]
        if done:
            spark.sql(
                f"CREATE OR REPLACE VIEW {HISTORY_NAME} TBLPROPERTIES ('built_from' = '{version}', 'stored_at' = '{self.root}') AS "
                f"SELECT {', '.join(SCD_ACQ_ORDERS.fieldNames())} FROM parquet.`{self.versions_path}` WHERE {self._current(done)}"
            )


def extract_times(extracts: DataFrame) -> list[datetime]:
    """Distinct extract times, oldest first (one value per extract, a short list)."""
    return sorted(r[0] for r in extracts.select(history.TIME).distinct().collect())


def advance_snapshot(spark: SparkSession, store: SnapshotStore, extracts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Apply, one at a time, every extract later than the last one the store applied."""
    done = store.applied(spark)
    last = done[-1][0] if done else None
    for t in extract_times(extracts):
        if last is not None and t <= last:
            continue
        # Stored, not cached: a cached table keeps every shuffle partition, and each would then write a file for every other.
        observed = history.batch_observations(extracts.where(F.col(history.TIME) == F.lit(t)))
        observations = write_table(observed, f"{store.root}/observations-{uuid.uuid4().hex[:12]}").read(spark)
        versions = history.apply_observations(store.latest(spark, only_open=True), history.usable_from(observations), partitions)
        store.commit(spark, t, versions, history.conflicts_from(observations))
        last = t
    return store.latest(spark)


def _advance_and_publish(spark: SparkSession, data_dir: str, store: SnapshotStore) -> DataFrame:
    version = source_version(spark, data_dir, "acq_order_extracts")
    current = advance_snapshot(spark, store, read_source(spark, data_dir, "acq_order_extracts"), source_partitions(spark, data_dir, "acq_order_extracts"))
    store.publish(spark, version)
    return current


def acq_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of acquisition groups: every extract replayed into a new store."""
    return _advance_and_publish(spark, data_dir, SnapshotStore(new_run_dir(spark, "acq_orders_snapshot")))


def resume_snapshot(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Continue a stored history with the extracts it has not applied yet."""
    return _advance_and_publish(spark, data_dir, SnapshotStore(store_root))


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history as last stored; built and stored first if there is none of the present extracts."""
    if not is_built_from(spark, HISTORY_NAME, source_version(spark, data_dir, "acq_order_extracts")):
        return acq_orders_snapshot(spark, data_dir)
    return spark.table(HISTORY_NAME)


def snapshot_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """History by customer, newest version first, with ``is_closed``."""
    return history.snapshot_history(stored_history(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's acquisition group as recorded at 2025-03-20 00:00 UTC."""
    return history.snapshot_as_of(stored_history(spark, data_dir), AS_OF)


def group_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of group changes per extract and transition."""
    return history.group_change_counts(stored_history(spark, data_dir))


def group_trend_as_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active customers per business group, as recorded at the time and as grouped today."""
    st = stage_all(spark, data_dir)
    return history.group_trend(customer_activity_monthly(st.activity, st.partitions), stored_history(spark, data_dir), st.partitions)
