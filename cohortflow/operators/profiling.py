"""Profiling of the raw tables: counts, value frequencies, medians, duplicates, pivots.

These read raw data, invalid periods included. Joins of periods to acquisition
groups first aggregate the periods per customer and key (a busy account becomes
one row per key and map task), then join, then weight by the per-key count, so
the join never sees one customer's raw rows. Exact medians use a histogram
(distinct value, count) and cumulative positions instead of gathering every
value of a group into one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import default_label, flag_same_day, month_start, safe_divide

ACQ_GROUP = "taxonomy_business_category_group"


def since_month(df: DataFrame, date_col: str, month: str) -> DataFrame:
    """Rows whose date's month is ``month`` or later; compares the bare column so Parquet can skip."""
    first = F.trunc(F.lit(month).cast("date"), "month")
    return df.where(F.col(date_col) >= first)


def filter_groups(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (byte-exact)."""
    return df.where(F.col(column).isin(list(values)))


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort on ``(column, ascending)`` keys with NULLs last, stated explicitly."""
    return df.orderBy(*[F.asc_nulls_last(c) if up else F.desc_nulls_last(c) for c, up in keys])


def row_count(df: DataFrame, label: str, label_col: str = "table_name") -> DataFrame:
    """One row: ``label`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(label_col), "row_count")


def value_counts(df: DataFrame, column: str, count_col: str = "record_count") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), F.asc(column))
    )


def multi_valued_keys(df: DataFrame, key: str, column: str, label: str) -> DataFrame:
    """How many non-NULL keys carry more than one distinct non-NULL value, and whether any do."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct(column).alias("n"))
    return per_key.agg(F.count(F.when(F.col("n") > 1, True)).alias("customers_with_several")).select(
        F.lit(label).alias("table_name"),
        "customers_with_several",
        (F.col("customers_with_several") > 0).alias("any_several"),
    )


def exact_median(histogram: DataFrame, value: str, count: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median per ``by`` group from a histogram of (value, count) rows.

    The mean of the two middle values for an even total. The histogram holds
    one row per distinct value, so it stays small when the data grows.
    """
    w_total = Window.partitionBy(*by) if by else Window.partitionBy()
    w_cum = w_total.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = histogram.select(
        *by,
        value,
        F.sum(count).over(w_cum).alias("last_pos"),
        F.sum(count).over(w_total).alias("total"),
        count,
    ).withColumn("first_pos", F.col("last_pos") - F.col(count) + 1)
    lower = F.floor((F.col("total") + 1) / 2)
    upper = F.floor(F.col("total") / 2) + 1

    def value_at(p: Column) -> Column:
        return F.max(F.when((F.col("first_pos") <= p) & (p <= F.col("last_pos")), F.col(value)))

    return pos.groupBy(*by).agg(
        ((value_at(lower) + value_at(upper)) / 2.0).alias("median"),
        F.max("total").cast("long").alias("total"),
    )


def median_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Number of non-NULL keys and the exact median of rows per key."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hist = per_key.groupBy("n").agg(F.count(F.lit(1)).alias("keys"))
    return exact_median(hist, "n", "keys").select(
        F.coalesce("total", F.lit(0)).alias("customers"), F.col("median").cast("double").alias("median_records")
    )


def invalid_period_count(raw: DataFrame) -> DataFrame:
    """Rows with both dates present and the end before the start."""
    return raw.agg(F.count_if(F.col("to_date") < F.col("from_date")).alias("invalid_records"))


def key_uniqueness(df: DataFrame, column: str) -> DataFrame:
    """Totals, distinct values (NULL one value), uniqueness and repeat count of a column."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    agg = per_value.agg(
        F.sum("n").cast("long").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(column).alias("distinct_non_null"),
        F.max("n").alias("max_n"),
    )
    return agg.select(
        F.coalesce("total_records", F.lit(0)).alias("total_records"),
        "distinct_ids",
        (F.col("distinct_non_null") == F.coalesce("total_records", F.lit(0))).alias("is_unique"),
        F.coalesce(F.col("max_n") > 1, F.lit(False)).alias("has_duplicates"),
        (F.coalesce("total_records", F.lit(0)) - F.col("distinct_ids")).alias("duplicate_count"),
    )


def duplicate_rows(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``column`` value occurs more than once, with ``occurrences``, sorted by it.

    Repeated values are found with a grouped count (partial aggregation absorbs
    a hot value) and joined back; the sort also uses ``tie_breakers`` so a
    value with very many rows can still be split across range partitions.
    """
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return df.join(repeated, column, "inner").select(*df.columns, "occurrences").orderBy(column, *tie_breakers)


def activity_with_group(raw: DataFrame, acq: DataFrame) -> DataFrame:
    """Each raw period with its acquisition group; one row per match, NULL when none."""
    a = acq.select(F.col("customer_id").alias("__acq_id"), ACQ_GROUP)
    joined = raw.join(a, raw["customer_id"] == a["__acq_id"], "left")
    return joined.select(*raw.columns, ACQ_GROUP)


def _keyed_counts(raw: DataFrame, key: Column, key_name: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Periods pre-aggregated per (customer, key) before any join."""
    aggs = [F.count(F.lit(1)).alias("n")] + [v.alias(k) for k, v in (extra or {}).items()]
    return raw.groupBy("customer_id", key.alias(key_name)).agg(*aggs)


def _with_groups(counts: DataFrame, acq: DataFrame, weighted: Sequence[str] = ("n",)) -> DataFrame:
    """Left join of pre-aggregated counts to acquisition groups on equal non-NULL id.

    Acquisition rows are counted per (id, group) first and the ``weighted``
    counts multiplied by that number, which equals joining every repeated row
    without ever producing the repeats.
    """
    a = (
        acq.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("__acq_id"), ACQ_GROUP)
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    joined = counts.join(a, counts["customer_id"] == a["__acq_id"], "left")
    copies = F.coalesce(F.col("__copies"), F.lit(1))
    for c in weighted:
        joined = joined.withColumn(c, F.col(c) * copies)
    return joined.drop("__acq_id", "__copies")


def group_activity_by_month(raw: DataFrame, acq: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Period counts per start month for chosen groups, a missing group shown as Unknown."""
    counts = _keyed_counts(raw, month_start("from_date"), "first_activity_month")
    joined = _with_groups(counts, acq).withColumn("business_group", default_label(ACQ_GROUP))
    return (
        filter_groups(joined, "business_group", groups)
        .groupBy("business_group", "first_activity_month")
        .agg(F.sum("n").cast("long").alias("activity_count"))
        .orderBy(F.asc("business_group"), F.asc_nulls_last("first_activity_month"))
    )


def pivot_column_name(group: str) -> str:
    """Column name of a taxonomy group in the pivots: lower case, blanks as underscores."""
    return group.lower().replace(" ", "_")


UNKNOWN_COLUMN = "unknown_group"
OTHER_COLUMN = "other_groups"


def group_pivot(raw: DataFrame, acq: DataFrame, key: Column, key_name: str, since: str, taxonomy: Sequence[str]) -> DataFrame:
    """Key by business group matrix of period counts since a month, zero-filled.

    One column per taxonomy group (byte-exact match), ``unknown_group`` for an
    unmatched or NULL group and ``other_groups`` for any other value. Pivot
    values are passed explicitly, so no discovery job runs.
    """
    kept = since_month(raw, "from_date", since)
    counts = _keyed_counts(kept, key, key_name)
    joined = _with_groups(counts, acq)
    names = {g: pivot_column_name(g) for g in taxonomy}
    bucket = F.when(F.col(ACQ_GROUP).isNull(), F.lit(UNKNOWN_COLUMN))
    for g, name in names.items():
        bucket = bucket.when(F.col(ACQ_GROUP) == F.lit(g), F.lit(name))
    bucket = bucket.otherwise(F.lit(OTHER_COLUMN))
    columns = [*names.values(), UNKNOWN_COLUMN, OTHER_COLUMN]
    pivoted = joined.withColumn("bucket", bucket).groupBy(key_name).pivot("bucket", columns).agg(F.sum("n"))
    return pivoted.select(key_name, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])


def monthly_group_pivot(raw: DataFrame, acq: DataFrame, taxonomy: Sequence[str], since: str = "2024-01-01") -> DataFrame:
    """Start month by business group matrix of raw period counts."""
    return group_pivot(raw, acq, month_start("from_date"), "activity_month", since, taxonomy)


def daily_group_pivot(raw: DataFrame, acq: DataFrame, taxonomy: Sequence[str], since: str = "2024-07-01") -> DataFrame:
    """Start day by business group matrix of raw period counts."""
    return group_pivot(raw, acq, F.col("from_date"), "from_date", since, taxonomy)


def same_day_share(raw: DataFrame, acq: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Per start month: joined periods, same-day periods and their share."""
    kept = since_month(raw, "from_date", since)
    counts = _keyed_counts(
        kept, month_start("from_date"), "month", {"same": F.count_if(flag_same_day("from_date", "to_date"))}
    )
    joined = _with_groups(counts, acq, ("n", "same"))
    return (
        joined.groupBy("month")
        .agg(F.sum("n").cast("long").alias("total_records"), F.sum("same").cast("long").alias("same_count"))
        .withColumn("pct_same", safe_divide("same_count", "total_records"))
    )


def customer_timeline(raw: DataFrame, customer_id: int) -> DataFrame:
    """All raw periods of one customer by start date, NULL starts last."""
    return raw.where(F.col("customer_id") == F.lit(customer_id)).orderBy(
        F.asc_nulls_last("from_date"), F.asc_nulls_last("to_date"), "loaded_at", "subscription_id"
    )


PREVIEW_ORDER = ("loaded_at", "subscription_id", "customer_id", "from_date", "to_date")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in a fixed order (NULLs first); a top-n, not a full sort."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_profile(raw: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Per load month: rows loaded, rows arriving more than a month after their start, share, max lag."""
    load_date = utc_date(F.col("loaded_at"))
    lag_days = F.datediff(load_date, F.col("from_date")).cast("long")
    return (
        raw.select(month_start(load_date).alias("load_month"), lag_days.alias("lag_days"))
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .select(
            "load_month",
            "rows_loaded",
            "late_rows",
            safe_divide("late_rows", "rows_loaded").alias("late_share"),
            "max_lag_days",
        )
    )


# DuckDB reference SQL of the profiling queries, over the raw tables.
SOURCE_ROW_COUNTS_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_acq_orders', count(*) FROM raw_acq_orders
UNION ALL SELECT 'raw_activity', count(*) FROM raw_activity
UNION ALL SELECT 'acq_order_extracts', count(*) FROM acq_order_extracts"""

GROUP_VALUE_COUNTS_SQL = """
SELECT taxonomy_business_category_group, count(*) AS record_count
FROM raw_acq_orders WHERE taxonomy_business_category_group IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC"""

COUNTRY_VALUE_COUNTS_SQL = """
SELECT customer_country, count(*) AS record_count
FROM raw_customers WHERE customer_country IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC"""

MULTI_VALUED_KEY_SUMMARY_SQL = """
WITH a AS (
    SELECT customer_id, count(DISTINCT taxonomy_business_category_group) AS n
    FROM raw_acq_orders WHERE customer_id IS NOT NULL GROUP BY 1
), c AS (
    SELECT customer_id, count(DISTINCT customer_country) AS n
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT 'raw_acq_orders' AS table_name, count(*) FILTER (WHERE n > 1) AS customers_with_several,
       count(*) FILTER (WHERE n > 1) > 0 AS any_several FROM a
UNION ALL
SELECT 'raw_customers', count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE n > 1) > 0 FROM c"""

MEDIAN_PERIODS_PER_CUSTOMER_SQL = """
SELECT count(*) AS customers, CAST(median(n) AS DOUBLE) AS median_records
FROM (SELECT customer_id, count(*) AS n FROM raw_activity WHERE customer_id IS NOT NULL GROUP BY 1)"""

INVALID_PERIOD_COUNT_SQL = """
SELECT count(*) FILTER (WHERE to_date < from_date) AS invalid_records FROM raw_activity"""

SUBSCRIPTION_ID_UNIQUENESS_SQL = """
WITH v AS (SELECT subscription_id, count(*) AS n FROM raw_activity GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS total_records, count(*) AS distinct_ids,
       count(subscription_id) = sum(n) AS is_unique, max(n) > 1 AS has_duplicates,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_count
FROM v"""

DUPLICATE_SUBSCRIPTION_ROWS_SQL = """
SELECT a.customer_id, a.subscription_id, a.from_date, a.to_date, timezone('UTC', a.loaded_at) AS loaded_at,
       r.occurrences
FROM raw_activity a
JOIN (SELECT subscription_id, count(*) AS occurrences FROM raw_activity
      WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r
  ON a.subscription_id = r.subscription_id
ORDER BY a.subscription_id"""

_ACTIVITY_WITH_GROUP_CTE = """
activity_with_group AS (
    SELECT a.customer_id, a.subscription_id, a.from_date, a.to_date, timezone('UTC', a.loaded_at) AS loaded_at,
           o.taxonomy_business_category_group
    FROM raw_activity a LEFT JOIN raw_acq_orders o ON a.customer_id = o.customer_id
)"""

ACTIVITY_WITH_GROUP_SQL = f"WITH {_ACTIVITY_WITH_GROUP_CTE}\nSELECT * FROM activity_with_group"

GROUP_ACTIVITY_BY_MONTH_SQL = f"""WITH {_ACTIVITY_WITH_GROUP_CTE}
SELECT COALESCE(taxonomy_business_category_group, 'Unknown') AS business_group,
       CAST(date_trunc('month', from_date) AS DATE) AS first_activity_month,
       count(*) AS activity_count
FROM activity_with_group
WHERE COALESCE(taxonomy_business_category_group, 'Unknown') IN ('Unknown', 'Fertility Group')
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST"""


def _pivot_sql(key_sql: str, key_name: str, since: str) -> str:
    groups = [
        ("Skin Care Group", "skin_care_group"),
        ("Allergy Group", "allergy_group"),
        ("Nutrition Group", "nutrition_group"),
        ("Vision Group", "vision_group"),
        ("Dental Group", "dental_group"),
        ("Fertility Group", "fertility_group"),
        ("General Group", "general_group"),
    ]
    cols = ",\n       ".join(
        f"count(*) FILTER (WHERE taxonomy_business_category_group = '{g}') AS {c}" for g, c in groups
    )
    known = ", ".join(f"'{g}'" for g, _ in groups)
    return f"""WITH {_ACTIVITY_WITH_GROUP_CTE}
SELECT {key_sql} AS {key_name},
       {cols},
       count(*) FILTER (WHERE taxonomy_business_category_group IS NULL) AS unknown_group,
       count(*) FILTER (WHERE taxonomy_business_category_group NOT IN ({known})) AS other_groups
FROM activity_with_group
WHERE from_date >= DATE '{since}'
GROUP BY 1"""


MONTHLY_GROUP_PIVOT_SQL = _pivot_sql("CAST(date_trunc('month', from_date) AS DATE)", "activity_month", "2024-01-01")

DAILY_GROUP_PIVOT_SQL = _pivot_sql("from_date", "from_date", "2024-07-01")

SAME_DAY_SHARE_SQL = f"""WITH {_ACTIVITY_WITH_GROUP_CTE}
SELECT CAST(date_trunc('month', from_date) AS DATE) AS month, count(*) AS total_records,
       count(*) FILTER (WHERE to_date = from_date) AS same_count,
       (count(*) FILTER (WHERE to_date = from_date)) / count(*) AS pct_same
FROM activity_with_group
WHERE from_date >= DATE '2024-01-01'
GROUP BY 1"""

CUSTOMER_TIMELINE_SQL = """
SELECT customer_id, subscription_id, from_date, to_date, timezone('UTC', loaded_at) AS loaded_at
FROM raw_activity WHERE customer_id = 7777777
ORDER BY from_date NULLS LAST"""

ACTIVITY_PREVIEW_SQL = """
SELECT customer_id, subscription_id, from_date, to_date, timezone('UTC', loaded_at) AS loaded_at
FROM raw_activity
ORDER BY loaded_at NULLS FIRST, subscription_id NULLS FIRST, customer_id NULLS FIRST,
         from_date NULLS FIRST, to_date NULLS FIRST
LIMIT 5"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, from_date FROM raw_activity
)
SELECT CAST(date_trunc('month', load_date) AS DATE) AS load_month, count(*) AS rows_loaded,
       count(*) FILTER (WHERE load_date - from_date > 31) AS late_rows,
       (count(*) FILTER (WHERE load_date - from_date > 31)) / count(*) AS late_share,
       CAST(max(load_date - from_date) AS BIGINT) AS max_lag_days
FROM r GROUP BY 1"""

LOAD_SEEDS_SQL = """
SELECT 'customer_country' AS list_name, customer_country AS value FROM customer_country
UNION ALL
SELECT 'taxonomy_business_category', business_group FROM taxonomy_business_category"""
