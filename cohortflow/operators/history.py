"""Type-2 change history of each customer's acquisition group.

Parquet has no MERGE, so a batch is applied by rebuilding only what can
change: the open versions. Closed versions pass through untouched (no shuffle),
or stay where they are stored; open versions and the new observations are shuffled together by
``customer_id`` and one window ordered by observation time finds where the
group changes, NULL-safely. The same window applies one batch or many, so a
replay of several missed extracts costs one shuffle, and it gives the same
versions as applying them one at a time.

Rules: in a batch, exact repeats count once and a customer with two different
groups (NULL is a value) is absent from that batch; a new customer opens a
version; a changed group closes the open version at the batch time and opens
another; an equal group or an absent customer changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions import spread, utc_midnight
from cohortflow.schemas import SCD_ACQ_ORDERS

KEY = "customer_id"
VALUE = "taxonomy_business_category_group"
TIME = "extracted_at"


def version_id(key: Column, valid_from: Column) -> Column:
    """Stable id of a version: md5 of the key and the version start in microseconds."""
    return F.md5(F.concat_ws("|", key.cast("string"), F.unix_micros(valid_from).cast("string")))


def empty_history(spark: SparkSession) -> DataFrame:
    """A history with no versions yet."""
    return spark.createDataFrame([], SCD_ACQ_ORDERS)


def batch_observations(extracts: DataFrame, key: str = KEY, value: str = VALUE, time: str = TIME) -> DataFrame:
    """One row per (batch time, key) with the number of distinct values (NULL counted) and the value."""
    return extracts.groupBy(time, key).agg(
        (F.countDistinct(value) + F.max(F.col(value).isNull().cast("int"))).alias("n_values"),
        F.max(value).alias(value),
    )


def usable_from(observations: DataFrame) -> DataFrame:
    """Of ``batch_observations``, customers with exactly one value in their batch."""
    return observations.where(F.col("n_values") == 1).select(KEY, VALUE, F.col(TIME).alias("t"))


def conflicts_from(observations: DataFrame) -> DataFrame:
    """Of ``batch_observations``, customers skipped because they carry two different groups."""
    return observations.where(F.col("n_values") > 1).select(
        F.col(TIME).alias("extracted_at"), KEY, F.col("n_values").alias("distinct_groups")
    )


def usable_observations(extracts: DataFrame) -> DataFrame:
    """Observations of customers with exactly one value in their batch."""
    return usable_from(batch_observations(extracts))


def conflicting_customers(extracts: DataFrame) -> DataFrame:
    """Customers skipped in a batch because they carry two different groups."""
    return conflicts_from(batch_observations(extracts))


def apply_batches(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """The history after applying every batch in ``extracts`` in time order.

    Every batch must be later than all batches already in ``history``.
    """
    return apply_observations(history, usable_observations(extracts))


def apply_observations(history: DataFrame, usable: DataFrame, partitions: int | None = None) -> DataFrame:
    """The history after applying usable observations (``usable_from``) in time order.

    Version ids follow from key and start, so they are computed afterwards rather than moved.
    ``partitions`` is the number of tasks that share the customers of a large table.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    open_now = history.where(F.col("valid_to").isNull()).select(
        KEY, VALUE, F.col("valid_from").alias("t"), "change_type", F.lit(True).alias("stored")
    )
    observed = usable.select(
        KEY,
        VALUE,
        "t",
        F.lit(None).cast("string").alias("change_type"),
        F.lit(False).alias("stored"),
    )
    timeline = spread(open_now.unionByName(observed), partitions, KEY)
    w = Window.partitionBy(KEY).orderBy("t")
    marked = timeline.select(
        "*",
        F.lag(VALUE).over(w).alias("previous_value"),
        F.row_number().over(w).alias("position"),
    )
    starts = marked.where((F.col("position") == 1) | ~F.col(VALUE).eqNullSafe(F.col("previous_value")))
    versions = starts.select(
        KEY,
        VALUE,
        F.col("t").alias("valid_from"),
        F.lead("t").over(w).alias("valid_to"),
        F.when(F.col("stored"), F.col("change_type"))
        .when(F.col("position") == 1, F.lit("insert"))
        .otherwise(F.lit("update"))
        .alias("change_type"),
        version_id(F.col(KEY), F.col("t")).alias("version_id"),
    )
    return closed.select(*SCD_ACQ_ORDERS.fieldNames()).unionByName(versions.select(*SCD_ACQ_ORDERS.fieldNames()))


def snapshot_history(history: DataFrame) -> DataFrame:
    """Versions by customer, newest first, with ``is_closed`` for versions a later extract ended."""
    return history.withColumn("is_closed", F.col("valid_to").isNotNull()).orderBy(
        F.asc_nulls_last(KEY), F.desc("valid_from")
    )


def snapshot_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Each customer's group as the history recorded it at ``as_of`` (UTC)."""
    t = F.lit(as_of).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))).select(
        KEY, VALUE, "valid_from"
    )


def group_change_counts(history: DataFrame) -> DataFrame:
    """Changes per extract and transition (old group to new group), NULL a value of its own."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    paired = history.select(
        "*",
        F.lag(VALUE).over(w).alias("previous_group"),
        F.lag("valid_to").over(w).alias("previous_valid_to"),
    )
    changes = paired.where((F.col("change_type") == "update") & (F.col("previous_valid_to") == F.col("valid_from")))
    return changes.groupBy(F.col("valid_from").alias("changed_at"), "previous_group", F.col(VALUE).alias("new_group")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def group_trend(months: DataFrame, history: DataFrame, partitions: int | None = None) -> DataFrame:
    """Active customers per month and group, as recorded by the month's end and as grouped today.

    A month before a customer's first version counts under that version's group. The few versions
    of a customer travel as one list, so months are never multiplied by them. ``partitions`` is the
    number of tasks that ``months`` are dealt into by customer, if they are.
    """
    version = F.struct("valid_from", "valid_to", F.col(VALUE).alias("group"))
    versions = spread(history.select(KEY, VALUE, "valid_from", "valid_to"), partitions, KEY).groupBy(KEY).agg(F.sort_array(F.collect_list(version)).alias("versions"))
    month_end = utc_midnight(F.add_months("activity_month", 1))
    then = F.filter("versions", lambda v: (v["valid_from"] < month_end) & (v["valid_to"].isNull() | (v["valid_to"] >= month_end)))
    now = F.filter("versions", lambda v: v["valid_to"].isNull())
    recorded = F.coalesce(F.get(then, F.lit(0)), F.get("versions", F.lit(0)))["group"]
    counted = lambda group, at_the_time, today: F.struct(
        group.alias("business_group"), F.lit(at_the_time).alias("recorded"), F.lit(today).alias("current")
    )
    return (
        months.where(F.col(KEY).isNotNull())
        .join(versions, KEY, "left")
        .select("activity_month", F.explode(F.array(counted(recorded, 1, 0), counted(F.get(now, F.lit(0))["group"], 0, 1))).alias("c"))
        .groupBy("activity_month", "c.business_group")
        .agg(F.sum("c.recorded").alias("recorded_customers"), F.sum("c.current").alias("current_customers"))
    )


# DuckDB reference SQL: the history replayed over all extracts at once.
SNAPSHOT_CTE = """
batch_values AS (
    SELECT extracted_at, customer_id,
           count(DISTINCT taxonomy_business_category_group)
             + max(CASE WHEN taxonomy_business_category_group IS NULL THEN 1 ELSE 0 END) AS n_values,
           max(taxonomy_business_category_group) AS grp
    FROM acq_order_extracts
    GROUP BY extracted_at, customer_id
),
observed AS (
    SELECT *, lag(grp) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS previous_grp,
           row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS position
    FROM batch_values WHERE n_values = 1
),
scd_acq_orders AS (
    SELECT customer_id, grp AS taxonomy_business_category_group,
           timezone('UTC', extracted_at) AS valid_from,
           timezone('UTC', lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at)) AS valid_to,
           CASE WHEN position = 1 THEN 'insert' ELSE 'update' END AS change_type,
           md5(CAST(customer_id AS VARCHAR) || '|' || CAST(epoch_us(extracted_at) AS VARCHAR)) AS version_id
    FROM observed
    WHERE position = 1 OR previous_grp IS DISTINCT FROM grp
)"""

ACQ_ORDERS_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM scd_acq_orders"

SNAPSHOT_HISTORY_LISTING_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT *, valid_to IS NOT NULL AS is_closed FROM scd_acq_orders
ORDER BY customer_id, valid_from DESC"""

SNAPSHOT_AS_OF_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT customer_id, taxonomy_business_category_group, valid_from FROM scd_acq_orders
WHERE valid_from <= TIMESTAMP '2025-03-20 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-03-20 00:00:00' < valid_to)"""

GROUP_CHANGE_COUNTS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT n.valid_from AS changed_at, p.taxonomy_business_category_group AS previous_group,
       n.taxonomy_business_category_group AS new_group, count(*) AS customers
FROM scd_acq_orders n
JOIN scd_acq_orders p ON p.customer_id = n.customer_id AND p.valid_to = n.valid_from
WHERE n.change_type = 'update'
GROUP BY ALL"""
