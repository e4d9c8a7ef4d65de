"""The customer dimension: country and acquisition group per customer row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import default_label, spread


def dim_customers(customers: DataFrame, acq: DataFrame, partitions: int | None = None) -> DataFrame:
    """Left join of staged customers to staged acquisitions on equal non-NULL id.

    Every matching pair gives a row (two customer rows and two acquisition rows
    give four), an unmatched customer row gives one; a missing or NULL group
    becomes ``'Unknown'``. The join shuffles both sides on ``customer_id``;
    adaptive execution broadcasts the acquisition side only when its measured
    size is under the broadcast threshold. ``partitions`` is the number of tasks that
    share the customers of a large table.
    """
    c = spread(customers, partitions, "customer_id").alias("c")
    a = spread(acq, partitions, "customer_id").alias("a")
    return c.join(a, F.col("c.customer_id") == F.col("a.customer_id"), "left").select(
        F.col("c.customer_id").alias("customer_id"),
        F.col("c.customer_country").alias("customer_country"),
        default_label(F.col("a.taxonomy_business_category_group")).alias("business_group"),
    )


def segment_copies(customers: DataFrame, acq: DataFrame, partitions: int | None = None) -> DataFrame:
    """The customer dimension as (customer_id, country, group, copies), without its fan-out.

    ``copies`` is the number of ``dim_customers`` rows with those three values.
    Both sides are counted per (id, value) before the join, so a customer with
    many repeated rows in either table becomes a few counted rows instead of the
    product of its copies. NULL ids never match and are left out. ``partitions`` is the
    number of tasks that share the customers of a large table.
    """
    c = (
        spread(customers.where(F.col("customer_id").isNotNull()), partitions, "customer_id")
        .groupBy("customer_id", "customer_country")
        .agg(F.count(F.lit(1)).alias("n_customer"))
    )
    a = (
        spread(acq.where(F.col("customer_id").isNotNull()), partitions, "customer_id")
        .groupBy(F.col("customer_id").alias("__acq_id"), "taxonomy_business_category_group")
        .agg(F.count(F.lit(1)).alias("n_acq"))
    )
    joined = c.join(a, c["customer_id"] == a["__acq_id"], "left")
    return joined.groupBy(
        "customer_id", "customer_country", default_label(F.col("taxonomy_business_category_group")).alias("business_group")
    ).agg(F.sum(F.col("n_customer") * F.coalesce(F.col("n_acq"), F.lit(1))).cast("long").alias("copies"))


def count_copies(dim: DataFrame) -> DataFrame:
    """(customer_id, country, group, copies) of a dimension given row by row."""
    if "copies" in dim.columns:
        return dim.select("customer_id", "customer_country", "business_group", "copies")
    return dim.groupBy("customer_id", "customer_country", "business_group").agg(
        F.count(F.lit(1)).alias("copies")
    )


DIM_CUSTOMERS_CTE = """
dim_customers AS (
    SELECT c.customer_id, c.customer_country,
           COALESCE(a.taxonomy_business_category_group, 'Unknown') AS business_group
    FROM raw_customers c
    LEFT JOIN raw_acq_orders a ON c.customer_id = a.customer_id
)"""

DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_CTE}\nSELECT * FROM dim_customers"
