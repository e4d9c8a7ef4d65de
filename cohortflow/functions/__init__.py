"""Column helpers: dates, flags and safe arithmetic, all built-in Spark expressions."""

from cohortflow.functions.arithmetic import default_label, pct_change, safe_divide
from cohortflow.functions.dates import (
    days_between,
    month_before,
    month_range,
    month_start,
    months_since,
    parse_dates,
    utc_date,
    utc_midnight,
    year_start,
)
from cohortflow.functions.flags import (
    flag_cohort_month,
    flag_reactivated,
    flag_retained,
    flag_same_day,
)
from cohortflow.functions.partitions import spread

__all__ = [
    "days_between",
    "default_label",
    "flag_cohort_month",
    "flag_reactivated",
    "flag_retained",
    "flag_same_day",
    "month_before",
    "month_range",
    "month_start",
    "months_since",
    "parse_dates",
    "pct_change",
    "safe_divide",
    "spread",
    "utc_date",
    "utc_midnight",
    "year_start",
]
