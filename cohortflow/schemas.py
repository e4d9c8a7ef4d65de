"""Declared schemas of the source tables, the lookup lists and the marts.

Source columns are all nullable: constraints are checked after loading, by the
data-quality checks, never assumed by the reader.
"""

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_country", T.StringType(), True),
    ]
)

RAW_ACQ_ORDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("taxonomy_business_category_group", T.StringType(), True),
    ]
)

RAW_ACTIVITY = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("subscription_id", T.LongType(), True),
        T.StructField("from_date", T.DateType(), True),
        T.StructField("to_date", T.DateType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

ACQ_ORDER_EXTRACTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("taxonomy_business_category_group", T.StringType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
)

CUSTOMER_COUNTRY = T.StructType([T.StructField("customer_country", T.StringType(), True)])

TAXONOMY_BUSINESS_CATEGORY = T.StructType([T.StructField("business_group", T.StringType(), True)])

SOURCE_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_acq_orders": RAW_ACQ_ORDERS,
    "raw_activity": RAW_ACTIVITY,
    "acq_order_extracts": ACQ_ORDER_EXTRACTS,
    "customer_country": CUSTOMER_COUNTRY,
    "taxonomy_business_category": TAXONOMY_BUSINESS_CATEGORY,
}

FCT_CUSTOMER_RETENTION = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("activity_month", T.DateType(), True),
        T.StructField("cohort_month", T.DateType(), True),
        T.StructField("cohort_year", T.DateType(), True),
        T.StructField("first_activity_date", T.DateType(), True),
        T.StructField("customer_country", T.StringType(), True),
        T.StructField("business_group", T.StringType(), True),
        T.StructField("months_since_cohort", T.LongType(), True),
        T.StructField("is_active", T.LongType(), True),
        T.StructField("is_cohort_month", T.LongType(), True),
        T.StructField("is_retained_from_previous_month", T.LongType(), True),
        T.StructField("is_reactivation", T.LongType(), True),
    ]
)

FCT_COHORT_RETENTION = T.StructType(
    [
        T.StructField("cohort_month", T.DateType(), True),
        T.StructField("customer_country", T.StringType(), True),
        T.StructField("business_group", T.StringType(), True),
        T.StructField("months_since_cohort", T.LongType(), True),
        T.StructField("cohort_size", T.LongType(), True),
        T.StructField("active_customers", T.LongType(), True),
        T.StructField("retained_customers", T.LongType(), True),
        T.StructField("reactivated_customers", T.LongType(), True),
        T.StructField("retention_rate", T.DoubleType(), True),
        T.StructField("mom_retention_rate", T.DoubleType(), True),
        T.StructField("churn_rate", T.DoubleType(), True),
        T.StructField("cumulative_active_customers", T.LongType(), True),
        T.StructField("previous_retention_rate", T.DoubleType(), True),
        T.StructField("previous_churn_rate", T.DoubleType(), True),
    ]
)

FCT_MONTHLY_METRICS = T.StructType(
    [
        T.StructField("activity_month", T.DateType(), True),
        T.StructField("customer_country", T.StringType(), True),
        T.StructField("business_group", T.StringType(), True),
        T.StructField("active_customers", T.LongType(), True),
        T.StructField("new_customers", T.LongType(), True),
        T.StructField("retained_customers", T.LongType(), True),
        T.StructField("reactivated_customers", T.LongType(), True),
        T.StructField("previous_month_active", T.LongType(), True),
        T.StructField("churned_customers", T.LongType(), True),
        T.StructField("retention_rate", T.DoubleType(), True),
        T.StructField("previous_month_retention_rate", T.DoubleType(), True),
        T.StructField("retention_rate_mom_change", T.DoubleType(), True),
        T.StructField("churn_rate", T.DoubleType(), True),
        T.StructField("growth_rate", T.DoubleType(), True),
        T.StructField("acquisition_rate", T.DoubleType(), True),
    ]
)

KPI_CUBE = T.StructType(
    [
        T.StructField("level", T.StringType(), True),
        *[f for f in FCT_MONTHLY_METRICS.fields if f.name != "previous_month_retention_rate"],
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_country", T.StringType(), True),
        T.StructField("business_group", T.StringType(), True),
    ]
)

SCD_ACQ_ORDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("taxonomy_business_category_group", T.StringType(), True),
        T.StructField("valid_from", T.TimestampType(), True),
        T.StructField("valid_to", T.TimestampType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("version_id", T.StringType(), True),
    ]
)

SEGMENT = ("customer_country", "business_group")
