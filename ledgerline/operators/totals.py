"""Grouped totals, rankings and time series.

Every grouping keeps null as its own group and compares keys exactly as
stored. Money is summed with ``exact_sum``. Rankings are a group-by (with
map-side partial sums, so a hot store or category never ships its raw rows)
followed by a top-n sort that Spark plans as ``TakeOrderedAndProject``, with
tie-breakers so the answer does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar
from ledgerline.functions.sums import exact_avg, exact_sum

PREVIEW_COLUMNS = ("date", "store_number", "city", "category", "item_number", "sale_dollars", "bottles_sold")


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def group_totals(df: DataFrame, keys: Sequence[str], amount: str = "sale_dollars", count_name: str | None = "tx", sales_name: str = "sales") -> DataFrame:
    """Sum of ``amount`` and row count per group of ``keys``."""
    aggs = [exact_sum(amount).alias(sales_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def top_by(df: DataFrame, measure: str, ties: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the highest ``measure`` (NaN first, null last), ties by ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *_asc(ties)).limit(n)


def category_totals(df: DataFrame) -> DataFrame:
    return group_totals(df, ["category"])


def store_city_totals(df: DataFrame) -> DataFrame:
    return group_totals(df, ["store_number", "city"])


def top_categories(df: DataFrame, n: int = 10) -> DataFrame:
    return top_by(category_totals(df), "sales", ["category"], n).select("category", "sales", "tx")


def top_stores(df: DataFrame, n: int = 10) -> DataFrame:
    t = group_totals(df, ["store_number", "city"], count_name=None)
    return top_by(t, "sales", ["store_number", "city"], n).select("store_number", "city", "sales")


def top_items(df: DataFrame, n: int = 10) -> DataFrame:
    t = df.groupBy("item_number").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.sum("bottles_sold").alias("bottles"),
        F.count(F.lit(1)).alias("tx"),
    )
    return top_by(t, "sales", ["item_number"], n).select("item_number", "sales", "bottles", "tx")


def ranked_totals(df: DataFrame, key: str = "category", n: int = 10) -> DataFrame:
    """The top-n table as published: ranks 1..n and a total row over those n rows."""
    top = top_by(category_totals(df) if key == "category" else group_totals(df, [key]), "sales", [key], n)
    w = Window.orderBy(F.col("sales").desc_nulls_last(), F.col(key).asc_nulls_last())
    # The window runs over at most n rows that the top-n sort already produced.
    ranked = top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key),
        "sales",
        "tx",
        F.lit(False).alias("is_total"),
    )
    total = top.agg(
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias(key),
        _sum_of_sums("sales").alias("sales"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("bigint").alias("tx"),
        F.lit(True).alias("is_total"),
    )
    return ranked.unionByName(total)


def _sum_of_sums(c: str) -> Column:
    # The ten sums are doubles already; NaN propagates through a plain sum.
    return F.sum(F.col(c))


def latest_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent rows reduced to the preview columns; null dates last."""
    preview = df.select(*PREVIEW_COLUMNS)
    ties = ["store_number", "item_number", "category", "city", "sale_dollars", "bottles_sold"]
    return preview.orderBy(F.col("date").desc_nulls_last(), *_asc(ties)).limit(n)


def preview_sample(df: DataFrame, percent: float = 0.001, n: int = 5, seed: int | None = None) -> DataFrame:
    from ledgerline.operators.clean import sample_rows

    return sample_rows(df.select(*PREVIEW_COLUMNS), percent, n, seed)


def monthly_totals(df: DataFrame, date: str = "date") -> DataFrame:
    """Sales and rows per calendar month (a DATE, the first of the month); null dates group together."""
    return df.groupBy(calendar.month_start(date).alias("month")).agg(
        exact_sum("sale_dollars").alias("sales"),
        F.count(F.lit(1)).alias("tx"),
    )


def recent_months(df: DataFrame, n: int = 36, date: str = "date") -> DataFrame:
    """The latest ``n`` months that have rows, ascending."""
    m = (
        df.where(F.col(date).isNotNull())
        .groupBy(calendar.month_start(date).alias("month"))
        .agg(exact_sum("sale_dollars").alias("sales"))
    )
    return m.orderBy(F.col("month").desc()).limit(n).orderBy("month")


# Gold reports ---------------------------------------------------------------


def gold_monthly_totals(gold: DataFrame) -> DataFrame:
    return gold.groupBy("year", "month").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.count(F.lit(1)).alias("tx"),
        F.sum("bottles_sold").alias("bottles"),
    )


def weekday_totals(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("day_of_week")
        .agg(exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("tx"))
        .select(
            "day_of_week",
            F.when(F.col("day_of_week").isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
            "sales",
            "tx",
            F.try_divide(F.col("sales"), F.col("tx")).alias("avg_sale"),
        )
    )


def quarterly_totals(gold: DataFrame) -> DataFrame:
    return gold.groupBy("year", "quarter").agg(
        exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("tx")
    )


def yearly_totals(gold: DataFrame) -> DataFrame:
    """Sales per year and growth against calendar year - 1 (null when that year is absent or 0)."""
    y = gold.where(F.col("year").isNotNull()).groupBy("year").agg(
        exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("tx")
    )
    # One row per calendar year present: a small, calendar-bounded frame.
    prev = y.select((F.col("year") + 1).alias("year"), F.col("sales").alias("_prev"))
    growth = F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0),
        (F.col("sales") - F.col("_prev")) / F.col("_prev"),
    )
    return y.join(prev, "year", "left").select("year", "sales", "tx", growth.alias("growth"))


def category_unit_prices(gold: DataFrame) -> DataFrame:
    """Row-weighted mean, min and max price per bottle per category, with bottles and sales.

    min skips NaN unless every price is NaN; max and mean are NaN when any price is.
    """
    p = F.col("price_per_bottle")
    finite_min = F.min(F.when(~F.isnan(p), p))
    return gold.groupBy("category").agg(
        F.avg(p).alias("avg_price"),
        F.coalesce(finite_min, F.min(p)).alias("min_price"),
        F.max(p).alias("max_price"),
        F.sum("bottles_sold").alias("bottles"),
        exact_sum("sale_dollars").alias("sales"),
    )


def category_price_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("price_per_bottle"), [0.5, 0.9], accuracy)
    return gold.groupBy("category").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("rows")
    ).select("category", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price"), "rows")


def monthly_category_totals(gold: DataFrame) -> DataFrame:
    return (
        gold.where(F.col("date").isNotNull())
        .groupBy(calendar.month_start("date").alias("month"), "category")
        .agg(
            exact_sum("sale_dollars").alias("sales"),
            F.sum("bottles_sold").alias("bottles"),
            F.count(F.lit(1)).alias("tx"),
        )
    )


def store_item_daily_totals(gold: DataFrame) -> DataFrame:
    return gold.groupBy("store_number", "item_number", "date").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.sum("bottles_sold").alias("bottles"),
        exact_sum("volume_sold_liters").alias("liters"),
        F.count(F.lit(1)).alias("lines"),
    )


def large_ticket_share(gold: DataFrame, threshold: float = 300.0) -> DataFrame:
    big = F.col("sale_dollars") > F.lit(threshold)  # NaN counts as above
    return gold.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(big).alias("large_lines")
    ).withColumn("share", F.col("large_lines") / F.col("lines"))


def gold_summary(gold: DataFrame, since: int = 2022) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_if(F.col("date").isNull()).alias("null_date_rows"),
        F.count_if(F.col("is_weekend") == 1).alias("weekend_rows"),
        F.count_if(F.col("year") >= since).alias("rows_since_2022"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        exact_sum("sale_dollars").alias("total_sales"),
        F.sum("bottles_sold").alias("total_bottles"),
    )


def family_totals(gold: DataFrame, codes: DataFrame) -> DataFrame:
    """Sales, rows and distinct codes per product family, via the category list.

    The list is joined on the normalised code. It is a fixed list of codes, so
    it is broadcast once its row count is confirmed to be small.
    """
    from ledgerline.functions.text import category_code
    from ledgerline.operators.joins import small_side

    fam = codes.select(F.col("category").alias("_code"), "family")
    g = gold.select("sale_dollars", category_code("category").alias("_code"))
    j = g.join(small_side(fam), "_code", "left")
    return j.groupBy("family").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.count(F.lit(1)).alias("tx"),
        F.count_distinct("_code").alias("categories"),
    )


def county_family_shares(gold: DataFrame, codes: DataFrame) -> DataFrame:
    """Sales, rows and share of each product family per county (as stored) and year; null dates left out.

    Sums by stored category come first, so that the category list meets few rows.
    """
    from ledgerline.functions.text import category_code
    from ledgerline.operators.joins import small_side

    dated = gold.where(F.col("date").isNotNull())
    sums = dated.groupBy("county", "year", "category").agg(exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("tx"))
    families = small_side(codes.select(F.col("category").alias("_code"), "family"))
    mix = (
        sums.withColumn("_code", category_code("category")).join(families, "_code", "left")
        .groupBy("county", "year", "family").agg(exact_sum("sales").alias("sales"), F.sum("tx").alias("tx"))
    )
    # One row per family: a window over few rows.
    return mix.withColumn("share", F.col("sales") / F.sum("sales").over(Window.partitionBy("county", "year")))


def vendor_totals(gold: DataFrame) -> DataFrame:
    """Sales, bottles, rows and distinct items per vendor number."""
    return gold.groupBy("vendor_number").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.sum("bottles_sold").alias("bottles"),
        F.count(F.lit(1)).alias("tx"),
        F.count_distinct("item_number").alias("items"),
    )


def county_month_totals(gold: DataFrame) -> DataFrame:
    """Sales and rows per county (as stored) and calendar month; null dates left out."""
    return (
        gold.where(F.col("date").isNotNull())
        .groupBy("county", calendar.month_start("date").alias("month"))
        .agg(exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("tx"))
    )


def item_price_history(gold: DataFrame) -> DataFrame:
    """Each item's unit retail price per month and its change from the item's previous month.

    The window runs over one row per month of an item, so its size is bounded
    by the calendar however many lines an item has.
    """
    monthly = (
        gold.where(F.col("date").isNotNull())
        .groupBy("item_number", calendar.month_start("date").alias("month"))
        .agg(
            exact_avg("state_bottle_retail").alias("avg_retail"),
            F.min("state_bottle_retail").alias("min_retail"),
            F.max("state_bottle_retail").alias("max_retail"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    prev = F.lag("avg_retail").over(Window.partitionBy("item_number").orderBy("month"))
    return monthly.withColumn("prev_avg_retail", prev).withColumn(
        "price_change", F.col("avg_retail") - F.col("prev_avg_retail")
    )


def return_lines(lines: DataFrame) -> DataFrame:
    """Returns (negative quantities) per store and month: lines, bottles and dollars given back."""
    returns = lines.where(F.col("bottles_sold") < 0)
    return returns.groupBy("store_number", calendar.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("returned_lines"),
        (-F.sum("bottles_sold")).alias("returned_bottles"),
        (-exact_sum("sale_dollars")).alias("refund_dollars"),
    )


def vendor_share_by_category(gold: DataFrame) -> DataFrame:
    """Each vendor's share of its category's sales per year (category as stored).

    Two partial aggregates joined on (year, category): the category totals
    have one row per year and category, however many lines they hold.
    """
    dated = gold.where(F.col("year").isNotNull())
    by_vendor = dated.groupBy("year", "category", "vendor_number").agg(exact_sum("sale_dollars").alias("sales"))
    by_category = dated.groupBy("year", "category").agg(exact_sum("sale_dollars").alias("category_sales"))
    # a null category is one group, so the keys are matched null-safely
    cond = (by_vendor.year == by_category.year) & by_vendor.category.eqNullSafe(by_category.category)
    joined = by_vendor.join(by_category, cond).select(
        by_vendor.year, by_vendor.category, "vendor_number", "sales", "category_sales"
    )
    share = F.when(F.col("category_sales") != 0, F.col("sales") / F.col("category_sales"))
    return joined.withColumn("share", share)


def store_activity_gaps(gold: DataFrame) -> DataFrame:
    """Stores with trading months without orders between their first and last month.

    Trading months are the months with any sale in the table, so a month
    missing everywhere (an outage) is not a gap. Each trading month gets its
    ordinal from a map of at most one entry per calendar month; the missing
    months of a store are listed by expanding its span, which is bounded by
    the calendar.
    """
    store_months = (
        gold.where(F.col("date").isNotNull())
        .select("store_number", calendar.month_start("date").alias("month"))
        .distinct()
    )
    trading = sorted(r["month"] for r in store_months.select("month").distinct().collect())
    if not trading:
        schema = (
            "store_number string, first_month date, last_month date, active_months bigint, "
            "span_months bigint, missing_months array<date>"
        )
        return gold.sparkSession.createDataFrame([], schema)
    ordinal = F.create_map(*[x for i, m in enumerate(trading) for x in (F.lit(m), F.lit(i))])
    spans = store_months.groupBy("store_number").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("active_months")
    )
    spans = spans.withColumn(
        "span_months",
        (F.element_at(ordinal, F.col("last_month")) - F.element_at(ordinal, F.col("first_month")) + 1).cast("bigint"),
    ).where(F.col("span_months") > F.col("active_months"))
    calendar_months = F.array(*[F.lit(m) for m in trading])
    candidates = spans.select(
        "store_number",
        F.explode(F.filter(calendar_months, lambda m: (m >= F.col("first_month")) & (m <= F.col("last_month")))).alias("month"),
    )
    missing = candidates.join(store_months, ["store_number", "month"], "left_anti").groupBy("store_number").agg(
        F.sort_array(F.collect_list("month")).alias("missing_months")
    )
    return spans.join(missing, "store_number").select(
        "store_number", "first_month", "last_month", "active_months", "span_months", "missing_months"
    )
