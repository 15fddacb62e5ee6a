"""Money sums that do not depend on row order or partitioning.

A double sum changes in its last bits with the order rows are added, so the
same report can differ between two runs of one job. ``exact_sum`` adds the
finite values as decimals, which is exact for amounts with up to ``scale``
decimal places, and only then converts to double. A group with an amount that
such a decimal cannot hold, tiny or huge, gets the plain double sum. Non-finite values keep IEEE
meaning: any NaN, or both infinities, give NaN; otherwise an infinity wins.
Nulls are skipped, and a group of nulls only sums to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
INF = float("inf")

# Relative error up to which a decimal stands for an amount: prices and ratios keep
# their order-free sum although their last bits lie beyond the scale.
HELD_TO = 1e-6


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_sum(x, scale: int = 6) -> Column:
    v = _c(x).cast("double")
    finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(INF)), v)
    any_nan = F.max(F.isnan(v))
    any_pos = F.max(v == F.lit(INF))
    any_neg = F.max(v == F.lit(-INF))
    decimal = finite.try_cast(f"decimal(38,{scale})")
    off = F.abs(decimal.cast("double") - finite) > F.abs(finite) * HELD_TO
    held = ~F.coalesce(F.max(off | (decimal.isNull() & finite.isNotNull())), F.lit(False))
    decimal_sum = F.coalesce(F.when(held, F.try_sum(decimal).cast("double")), F.sum(finite))
    return (
        F.when(any_nan | (any_pos & any_neg), F.lit(NAN))
        .when(any_pos, F.lit(INF))
        .when(any_neg, F.lit(-INF))
        .otherwise(decimal_sum)
    )


def total_order_desc(x) -> Column:
    """Descending order where NaN ranks above every number and null comes last."""
    return _c(x).desc_nulls_last()


def exact_avg(x, scale: int = 6) -> Column:
    """Mean of the non-null values from ``exact_sum``, so it does not depend on row order."""
    return exact_sum(x, scale) / F.count(_c(x))
