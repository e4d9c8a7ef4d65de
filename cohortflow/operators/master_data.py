"""Conformed master data: free-text values brought to the spelling of an accepted list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import default_label


def spelling_key(text: str) -> str:
    """What is left of a text without case, accents and white space at either end.

    Composed and decomposed forms of a letter give the same key.
    """
    plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(c for c in plain if not unicodedata.category(c).startswith("M")).strip()


def _spelling_keys(texts: pd.Series) -> pd.Series:
    return texts.map(spelling_key, na_action="ignore")


def conformed(value: Column, accepted: list[str]) -> Column:
    """The entry of a short list that a value stands for, or NULL.

    An equal entry wins; otherwise the only entry with the same ``spelling_key``. Spark has no
    function that takes accents off, so values without an equal entry go through Python.
    """
    by_key: dict[str, set[str]] = {}
    for entry in accepted:
        by_key.setdefault(spelling_key(entry), set()).add(entry)
    certain = [F.lit(x) for key, entries in by_key.items() if len(entries) == 1 for x in (key, *entries)]
    equal = value.isin(accepted)
    key = F.pandas_udf(_spelling_keys, "string")(F.when(~equal, value))
    return F.when(equal, value).otherwise(F.try_element_at(F.create_map(*certain), key) if certain else F.lit(None).cast("string"))


def with_conformed(rows: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """``customer_id``, the value ``as_read`` and the list entry it ``stands_for``."""
    return rows.select("customer_id", F.col(column).alias("as_read"), conformed(F.col(column), accepted).alias("stands_for"))


def conformed_customers(countries: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per customer with its only country and only business group.

    Both inputs come from ``with_conformed``. A customer whose rows stand for several entries
    gets none of them, and the number of entries tells so. A customer's repeated rows are
    reduced to its few entries before they are shuffled.
    """

    def entries(rows: DataFrame, name: str, count: str) -> DataFrame:
        found = rows.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set("stands_for").alias("found"))
        only = F.when(F.size("found") == 1, F.col("found")[0])
        return found.select("customer_id", only.alias(name), F.size("found").cast("long").alias(count))

    customers = entries(countries, "customer_country", "country_values")
    return customers.join(entries(groups, "business_group", "group_values"), "customer_id", "left").select(
        "customer_id",
        "customer_country",
        "country_values",
        default_label(F.col("business_group")).alias("business_group"),
        F.coalesce("group_values", F.lit(0).cast("long")).alias("group_values"),
    )


def unrecognised(countries: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose value stands for no list entry, with the value as read."""
    parts = [("customer_country", countries), ("business_group", groups)]
    first, second = (
        rows.where("as_read IS NOT NULL AND stands_for IS NULL").select(F.lit(name).alias("attribute"), "customer_id", "as_read")
        for name, rows in parts
    )
    return first.union(second)
