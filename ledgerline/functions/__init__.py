"""Column expressions: calendar parts, unit ratios, text normalisation, hashing and sums."""

from ledgerline.functions.calendar import (
    day_of_week,
    is_weekend,
    month_start,
    quarter,
    year_month,
)
from ledgerline.functions.ratios import unit_price, unit_volume
from ledgerline.functions.sums import exact_avg, exact_sum, total_order_desc
from ledgerline.functions.text import change_kind, city_key, category_code

__all__ = [
    "day_of_week",
    "is_weekend",
    "month_start",
    "quarter",
    "year_month",
    "unit_price",
    "unit_volume",
    "exact_avg",
    "exact_sum",
    "total_order_desc",
    "change_kind",
    "city_key",
    "category_code",
]
