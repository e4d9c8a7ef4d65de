"""Lookup lists: accepted countries and accepted business groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_seed(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a one-column lookup list from Parquet or from a CSV file with a header."""
    schema = T.StructType([T.StructField(column, T.StringType(), True)])
    if path.endswith(".csv"):
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(path)


# Display order of the accepted business groups in reports.
TAXONOMY_DISPLAY_ORDER = (
    "Skin Care Group",
    "Allergy Group",
    "Nutrition Group",
    "Vision Group",
    "Dental Group",
    "Fertility Group",
    "General Group",
)

# Display order of the accepted countries in reports.
COUNTRY_DISPLAY_ORDER = ("Portugal", "Ireland", "México")


def seed_values(seed: DataFrame, column: str, display_order: tuple[str, ...] = ()) -> list[str]:
    """Distinct non-NULL entries of a lookup list (a handful of values) in display order.

    Entries named in ``display_order`` come first in that order, any others
    follow alphabetically; the stored row order plays no part.
    """
    values = {r[0] for r in seed.select(column).where(F.col(column).isNotNull()).distinct().collect()}
    rank = {v: i for i, v in enumerate(display_order)}
    return sorted(values, key=lambda v: (rank.get(v, len(rank)), v))
