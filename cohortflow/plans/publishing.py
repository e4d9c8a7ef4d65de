"""Publishing, partition expiry, incremental refresh and text ingestion of the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.docs import COLUMN_DOCS, TABLE_DOCS
from cohortflow.operators import cohorts, dimension, monthly, retention
from cohortflow.plans.concurrency import run_together
from cohortflow.plans.marts import (
    build_fact,
    counted_fact,
    stage_all,
    store_fact,
    store_marts,
)
from cohortflow.schemas import (
    FCT_COHORT_RETENTION,
    FCT_CUSTOMER_RETENTION,
    FCT_MONTHLY_METRICS,
    RAW_ACTIVITY,
    SEGMENT,
)
from cohortflow.sources import StoredTable, new_run_dir, read_source, source_partitions
from cohortflow.sources.delimited import scan_csv
from cohortflow.sources.sinks import publish_table, shuffle_partitions, write_table

EXPIRY_DAYS = 20000
EXPIRY_AS_OF = "2025-07-01"
INCREMENT_SINCE = "2025-01-01T00:00:00Z"

MART_LAYOUT = {
    "fct_customer_retention": (FCT_CUSTOMER_RETENTION, "activity_month", ("cohort_month", *SEGMENT)),
    "fct_cohort_retention": (FCT_COHORT_RETENTION, "cohort_month", SEGMENT),
    "fct_monthly_metrics": (FCT_MONTHLY_METRICS, "activity_month", SEGMENT),
}


def expire_rows(df: DataFrame, month_col: str, days: int, as_of: str) -> DataFrame:
    """Rows whose month is fewer than ``days`` days before ``as_of`` (later months kept)."""
    return df.where(F.datediff(F.lit(as_of).cast("date"), F.col(month_col)) < days)


def expire_partitions(spark: SparkSession, stored: StoredTable, days: int, as_of: str) -> list[str]:
    """Delete partition folders of a table this run wrote whose month is ``days`` or more before ``as_of``.

    Only partition metadata is listed; the NULL partition has no age and stays.
    """
    cutoff = date.fromisoformat(as_of)
    removed = []
    for value, path in stored.partition_dirs(spark):
        try:
            month = date.fromisoformat(value)
        except ValueError:
            continue
        if (cutoff - month).days >= days:
            stored.delete_partition(spark, path)
            removed.append(value)
    return removed


def build_marts(spark: SparkSession, data_dir: str, run: str) -> dict[str, StoredTable]:
    """Store the fact, then both marts from the stored fact."""
    fact = store_fact(spark, build_fact(spark, data_dir), run)
    cohort, month = store_marts(spark, fact, source_partitions(spark, data_dir, "raw_activity"), run)
    return {"fct_customer_retention": fact, "fct_cohort_retention": cohort, "fct_monthly_metrics": month}


def expire_mart_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, delete their partitions older than 20,000 days before 2025-07-01; return the fact."""
    run = new_run_dir(spark, "expire_mart_partitions")
    marts = build_marts(spark, data_dir, run)
    for stored in marts.values():
        expire_partitions(spark, stored, EXPIRY_DAYS, EXPIRY_AS_OF)
    return marts["fct_customer_retention"].read(spark)


CATALOG_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("column_position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("has_comment", T.BooleanType(), False),
        T.StructField("table_has_comment", T.BooleanType(), False),
    ]
)


def publish_marts(spark: SparkSession, data_dir: str, run: str) -> dict[str, StoredTable]:
    """Write the three marts as catalogued tables with table and column descriptions."""
    fact_df = build_fact(spark, data_dir)
    out = {}
    schema, month, cluster = MART_LAYOUT["fct_customer_retention"]
    out["fct_customer_retention"] = publish_table(
        spark,
        fact_df,
        "fct_customer_retention",
        f"{run}/fct_customer_retention",
        schema=schema,
        partition_by=(month,),
        sort_by=cluster,
        column_comments=COLUMN_DOCS["fct_customer_retention"],
        table_comment=TABLE_DOCS["fct_customer_retention"],
    )
    counts = counted_fact(spark, out["fct_customer_retention"], source_partitions(spark, data_dir, "raw_activity"), run)

    def publish(name: str, mart: DataFrame) -> StoredTable:
        schema, month, cluster = MART_LAYOUT[name]
        return publish_table(
            spark,
            mart,
            name,
            f"{run}/{name}",
            schema=schema,
            partition_by=(month,),
            sort_by=cluster,
            column_comments=COLUMN_DOCS[name],
            table_comment=TABLE_DOCS[name],
            writers=shuffle_partitions(spark),
        )

    cohort, month_mart = run_together(
        [
            lambda: publish("fct_cohort_retention", cohorts.cohort_retention(counts)),
            lambda: publish("fct_monthly_metrics", monthly.monthly_metrics(counts)),
        ]
    )
    out["fct_cohort_retention"] = cohort
    out["fct_monthly_metrics"] = month_mart
    return out


def catalog_description(spark: SparkSession, names) -> DataFrame:
    """Columns of catalogued tables as the catalog stores them, with comment presence."""
    rows = []
    for name in names:
        table = spark.catalog.getTable(name)
        declared = MART_LAYOUT[name][0].fieldNames()
        for col in spark.catalog.listColumns(name):
            rows.append(
                (
                    name,
                    col.name,
                    declared.index(col.name) + 1,
                    col.dataType,
                    bool(col.description),
                    bool(table.description),
                )
            )
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def publish_documented_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts with descriptions; return their catalogued columns."""
    run = new_run_dir(spark, "publish_documented_marts")
    published = publish_marts(spark, data_dir, run)
    return catalog_description(spark, published)


def _affected(increment: DataFrame) -> DataFrame:
    return increment.select(F.col("customer_id").alias("__affected_id")).distinct()


def apply_activity_increment(
    spark: SparkSession, data_dir: str, stored_fact: StoredTable, loaded_since: str, run: str
) -> dict[str, StoredTable]:
    """Replace the stored fact rows of every customer with activity loaded since ``loaded_since``.

    Affected customers (NULL id counts as one) are recomputed from all their
    valid periods; other customers' stored rows are kept as they are. The
    merged fact is written as a new table (Parquet has no MERGE), and both
    marts are rebuilt from it. A late period can move a customer's cohort, so
    all of an affected customer's rows are replaced, not only new months.
    """
    raw = read_source(spark, data_dir, "raw_activity")
    affected = _affected(raw.where(F.col("loaded_at") >= F.lit(loaded_since).cast("timestamp")))
    st = stage_all(spark, data_dir)
    periods = st.activity.join(affected, st.activity["customer_id"].eqNullSafe(affected["__affected_id"]), "left_semi")
    dim = dimension.dim_customers(st.customers, st.acq_orders)
    recomputed = retention.customer_retention_fact(periods, dim, st.partitions)
    current = stored_fact.read(spark)
    kept = current.join(affected, current["customer_id"].eqNullSafe(affected["__affected_id"]), "left_anti")
    merged = store_fact(spark, kept.unionByName(recomputed.select(*current.columns)), run)
    cohort, month = store_marts(spark, merged, st.partitions, run)
    return {"fct_customer_retention": merged, "fct_cohort_retention": cohort, "fct_monthly_metrics": month}


def incremental_retention_upsert(spark: SparkSession, data_dir: str, stored_fact: StoredTable) -> DataFrame:
    """Merge activity loaded from 2025-01-01 into a stored fact; returns the merged fact."""
    run = new_run_dir(spark, "incremental_retention_upsert")
    return apply_activity_increment(spark, data_dir, stored_fact, INCREMENT_SINCE, run)["fct_customer_retention"].read(
        spark
    )


def ingest_delimited(spark: SparkSession, path: str, target: str, schema: T.StructType = RAW_ACTIVITY) -> StoredTable:
    """Read a delimited export with a header and declared types, and land it as a Parquet table."""
    return write_table(scan_csv(spark, path, schema), target, schema=schema)
