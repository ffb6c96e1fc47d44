"""Calendar attributes for the time dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofweek,
    get,
    hour,
    lit,
    month,
    year,
)

# English month and day names. Dashboards expect them right-padded with spaces to the width of the longest name.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
NAME_WIDTH = 9

SUNDAY, SATURDAY = 0, 6


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def is_weekend(timestamp: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null timestamp."""
    return coalesce(day_of_week(timestamp).isin(SUNDAY, SATURDAY), lit(False))


def calendar_attributes(timestamp: Column) -> dict[str, Column]:
    """Return all calendar attributes of ``timestamp``, keyed by column name."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "day_of_week": day_of_week(timestamp),
        "is_weekend": is_weekend(timestamp),
        "month_name": _padded_name(MONTH_NAMES, month(timestamp) - 1),
        "day_name": _padded_name(DAY_NAMES, day_of_week(timestamp)),
    }


def _padded_name(names: Sequence[str], index: Column) -> Column:
    return get(lit([name.ljust(NAME_WIDTH) for name in names]), index)
