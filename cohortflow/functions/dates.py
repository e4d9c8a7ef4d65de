"""Date helpers over DateType columns.

Month and year starts are dates (``trunc``), never timestamps, so they compare
and partition as calendar days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end``; 0 for a same-day period."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def year_start(d: ColumnOrName) -> Column:
    """1 January of the date's year, as a date."""
    return F.trunc(_col(d), "year")


def months_since(month: ColumnOrName, cohort: ColumnOrName) -> Column:
    """Whole calendar months from ``cohort``'s month to ``month``'s month."""
    return F.months_between(month_start(month), month_start(cohort)).cast("long")


def month_before(d: ColumnOrName) -> Column:
    """The same day one calendar month earlier."""
    return F.add_months(_col(d), -1)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Inclusive array of month starts from ``start``'s month to ``end``'s month.

    Both bounds are truncated first, so 31 January to 1 February gives two
    months. The caller must have dropped reversed or NULL bounds.
    """
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))


def utc_date(t: ColumnOrName) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(t)) / 86_400).cast("int"))


def utc_midnight(d: ColumnOrName) -> Column:
    """The moment a date begins in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def parse_dates(df: DataFrame, columns: Iterable[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Convert text columns to dates; empty text becomes NULL."""
    for c in columns:
        df = df.withColumn(c, F.to_date(F.nullif(F.col(c), F.lit("")), fmt))
    return df
