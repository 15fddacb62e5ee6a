"""Forecasts of several months for many series from their level and the common season.

A series' level is its sales over the latest twelve trading months against what the
season would give a series of level one. The season is how each calendar month compares
with its year, averaged over up to three years of all sales. Averages of many months vary
far less than a single month a year ago, so they beat repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.sums import exact_sum
from ledgerline.functions.text import category_code

YEARS = 3


def season(totals: dict[int, float], last: int) -> dict[int, float]:
    """The weight of each trading month of the year up to month ``last``, and of every calendar month by its number 0 to 11.

    Months are numbered 12 * year + month - 1. Those of the year have their own numbers, which can't be 0 to 11.
    """
    ratios: dict[int, list[float]] = {}
    for year in range(YEARS):
        block = [n for n in range(last - 12 * year - 11, last - 12 * year + 1) if n in totals]
        mean = sum(totals[n] for n in block) / len(block) if block else 0
        for n in block if mean > 0 else []:
            ratios.setdefault(n % 12, []).append(totals[n] / mean)
    by_month = {m: sum(ratios[m]) / len(ratios[m]) if m in ratios else 1.0 for m in range(12)}
    return by_month | {n: by_month[n % 12] for n in range(last - 11, last + 1) if n in totals}


def multi_month_forecast(gold: DataFrame, horizon: int = 12) -> DataFrame:
    """Sales of every store and category for the ``horizon`` months before and after the latest one's end.

    Rows of kind 'backtest' are forecast from earlier months only and have the actual
    sales beside them; those of kind 'future' are forecast from all. Lines without a date
    and NaN amounts are left out. A series without sales in its last year is forecast as 0.
    """
    number = (F.year("date") * 12 + F.month("date") - 1).alias("n")
    amount = F.when(~F.isnan("sale_dollars"), F.col("sale_dollars"))
    cells = gold.where("date IS NOT NULL").groupBy(F.col("store_number").alias("store"), category_code("category").alias("category"), number).agg(
        F.coalesce(exact_sum(amount), F.lit(0.0)).alias("sales")
    ).persist()
    totals = {r["n"]: r["sales"] for r in cells.groupBy("n").agg(F.sum("sales").alias("sales")).collect()}  # a row per calendar month
    latest = max(totals, default=0)
    series = lambda kind: cells.groupBy(F.lit(kind).alias("series_type"), F.col(kind).alias("series"), "n").agg(F.sum("sales").alias("sales"))
    monthly = series("store").union(series("category"))

    kinds = {"backtest": latest - horizon, "future": latest}
    seasons = {kind: season(totals, last) for kind, last in kinds.items()}
    recent = {kind: [n for n in seasons[kind] if n > 11] for kind in kinds}
    sold = [F.sum(F.when(F.col("n").isin(recent[k]), F.col("sales"))).alias(f"sold_{k}") for k in kinds]
    held = F.collect_list(F.when(F.col("n") > latest - horizon, F.struct("n", "sales")))  # horizon entries at most
    each = monthly.groupBy("series_type", "series").agg(F.min("n").alias("first"), *sold, F.map_from_entries(held).alias("actual"))

    def forecasts(kind: str) -> DataFrame:
        weights = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(seasons[kind][n]).alias("w")) for n in recent[kind] or [0]))
        # A series counts from its first month on.
        since = F.aggregate(F.filter(weights, lambda x: x["n"] >= F.col("first")), F.lit(0.0), lambda total, x: total + x["w"])
        level = F.greatest(F.coalesce(F.try_divide(F.col(f"sold_{kind}"), since), F.lit(0.0)), F.lit(0.0))
        months = F.array(*(F.struct(F.lit(kinds[kind] + k).alias("n"), F.lit(seasons[kind][(kinds[kind] + k) % 12]).alias("w")) for k in range(1, horizon + 1)))
        rows = each.select("series_type", "series", "actual", level.alias("level"), F.explode(months).alias("m"))
        actual = F.coalesce(F.try_element_at("actual", F.col("m.n")), F.lit(0.0)) if kind == "backtest" else F.lit(None).cast("double")
        month = F.make_date(F.floor(F.col("m.n") / 12).cast("int"), F.col("m.n") % 12 + 1, F.lit(1))
        return rows.select("series_type", "series", F.lit(kind).alias("kind"), month.alias("month"), actual.alias("actual"), (F.col("level") * F.col("m.w")).alias("forecast"))

    return forecasts("backtest").union(forecasts("future"))
