"""Calendar parts of a sale date. A null date gives null, except ``is_weekend``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(date) -> Column:
    return F.col(date) if isinstance(date, str) else date


def year_month(date="date") -> tuple[Column, Column]:
    """Calendar year and month number (1 to 12), both integers."""
    d = _c(date)
    return F.year(d), F.month(d)


def day_of_week(date="date") -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_c(date))


def quarter(date="date") -> Column:
    return F.quarter(_c(date))


def is_weekend(date="date") -> Column:
    """1 on Saturday or Sunday, else 0; a null date gives 0."""
    return F.when(F.dayofweek(_c(date)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def month_start(date="date") -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_c(date), "month")
