"""NULL-safe arithmetic: division that never raises, labels and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.dates import ColumnOrName, _col

UNKNOWN = "Unknown"


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Floating division; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def default_label(c: ColumnOrName, label: str = UNKNOWN) -> Column:
    """Replace NULL with a label."""
    return F.coalesce(_col(c), F.lit(label))


def pct_change(current: ColumnOrName, previous: ColumnOrName, digits: int = 2) -> Column:
    """Percent change rounded half away from zero; NULL without a previous value."""
    ratio = safe_divide(_col(current) - _col(previous), previous)
    return F.round(ratio * 100, digits)
