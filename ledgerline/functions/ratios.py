"""Per-bottle ratios. Division by zero gives null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def unit_price(amount="sale_dollars", quantity="bottles_sold") -> Column:
    """Amount per bottle, unrounded."""
    return F.try_divide(_c(amount).cast("double"), _c(quantity))


def unit_volume(volume="volume_sold_liters", quantity="bottles_sold") -> Column:
    """Litres per bottle, unrounded."""
    return F.try_divide(_c(volume).cast("double"), _c(quantity))
