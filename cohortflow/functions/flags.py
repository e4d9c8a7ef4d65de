"""0/1 flags of the customer retention fact and the same-day flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.dates import ColumnOrName, _col, month_before


def flag_cohort_month(month: ColumnOrName, cohort: ColumnOrName) -> Column:
    """1 when the activity month is the cohort month, else 0 (also when NULL)."""
    return F.when(_col(month) == _col(cohort), 1).otherwise(0).cast("long")


def flag_retained(month: ColumnOrName, previous: ColumnOrName) -> Column:
    """1 when the previous active month is exactly one calendar month back."""
    return F.when(_col(previous) == month_before(month), 1).otherwise(0).cast("long")


def flag_reactivated(month: ColumnOrName, previous: ColumnOrName) -> Column:
    """1 when a previous active month exists and lies further back than one month."""
    return F.when(_col(previous) < month_before(month), 1).otherwise(0).cast("long")


def flag_same_day(start: ColumnOrName, end: ColumnOrName) -> Column:
    """True when both dates are present and equal; false when one is missing."""
    return F.coalesce(_col(start) == _col(end), F.lit(False))
