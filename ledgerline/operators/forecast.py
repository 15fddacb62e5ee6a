"""Monthly sales forecasts per series (category or store) with seasonality.

The monthly series of every key is built on the calendar of months that have
any sale at all, so a month missing from the whole table (an outage) is
skipped instead of being read as zero sales; a month in that calendar in
which a key sold nothing is zero for that key. Features per key and month:
the previous three months, the same month a year earlier (seasonality), the
mean of the previous three, and the month of the year. One boosted-trees
model is fitted on all keys' history before the evaluation window; the
latest ``horizon`` months are forecast one step ahead from their actual
history and compared with the seasonal naive forecast (last year's value),
and the month after the last is forecast as well.

Every per-key window runs over at most one row per calendar month, so its
size is bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar
from ledgerline.functions.sums import exact_sum
from ledgerline.functions.text import category_code
from ledgerline.operators.joins import small_side

FORECAST_FEATURES = ("lag1", "lag2", "lag3", "lag12", "mean3", "month_of_year")


def monthly_series(gold: DataFrame, key: str = "category") -> DataFrame:
    """(key, month, sales) for every month with rows of that key.

    Lines without a date, and lines whose amount is NaN (a broken record, whose
    sum would be NaN for the whole month), are left out of the series. Category
    series use the normalised code, so '1031100.0' and '1031100' are one series.
    """
    series_key = category_code(key) if key == "category" else F.col(key)
    return (
        gold.where(F.col("date").isNotNull() & ~F.isnan("sale_dollars"))
        .groupBy(series_key.alias("series_key"), calendar.month_start("date").alias("month"))
        .agg(exact_sum("sale_dollars").alias("sales"))
    )


def _month_number(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def filled_series(series: DataFrame) -> DataFrame:
    """Every key on every trading month from its first month to the last trading month."""
    trading = series.select("month").distinct()
    last_month = trading.agg(F.max("month")).first()[0]
    spans = series.groupBy("series_key").agg(F.min("month").alias("first_month"))
    spine = spans.select(
        "series_key",
        F.explode(F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    ).join(small_side(trading), "month", "left_semi")
    return spine.join(series, ["series_key", "month"], "left").withColumn("sales", F.coalesce("sales", F.lit(0.0)))


def with_features(filled: DataFrame) -> DataFrame:
    by_key = Window.partitionBy("series_key").orderBy("month")
    by_month_number = Window.partitionBy("series_key").orderBy(_month_number(F.col("month"))).rangeBetween(-12, -12)

    def lag(k: int):
        return F.coalesce(F.lag("sales", k).over(by_key), F.lit(0.0))

    df = filled.withColumns(
        {
            "lag1": lag(1),
            "lag2": lag(2),
            "lag3": lag(3),
            "_same_month_last_year": F.max("sales").over(by_month_number),
            "month_of_year": F.month("month").cast("double"),
            "_t": F.row_number().over(by_key),
        }
    )
    return df.withColumns(
        {
            "lag12": F.coalesce(F.col("_same_month_last_year"), F.col("lag1")),
            "mean3": (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3.0,
        }
    )


def forecast(gold: DataFrame, key: str = "category", horizon: int = 6, seed: int = 42) -> DataFrame:
    series = monthly_series(gold, key)
    feats = with_features(filled_series(series)).persist()
    months = [r["month"] for r in feats.select("month").distinct().orderBy("month").collect()]  # calendar-bounded
    if len(months) <= horizon:
        raise ValueError(f"need more than {horizon} trading months to evaluate, have {len(months)}")
    cutoff = months[-horizon]
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    train = assembler.transform(feats.where((F.col("month") < F.lit(cutoff)) & (F.col("_t") > 12)))
    model = GBTRegressor(featuresCol="features", labelCol="sales", maxIter=30, maxDepth=4, stepSize=0.1, seed=seed).fit(train)
    holdout = feats.where(F.col("month") >= F.lit(cutoff))
    # The month after the last: features from the last three months and last year's value.
    last = feats.where(F.col("month") == F.lit(months[-1]))
    by_month_number = _month_number(F.add_months(F.col("month"), 1))
    next_year_ago = feats.select(
        "series_key", _month_number(F.add_months("month", 12)).alias("_mn"), F.col("sales").alias("_ly")
    )
    future = (
        last.select(
            "series_key",
            F.add_months("month", 1).alias("month"),
            F.lit(None).cast("double").alias("sales"),
            F.col("sales").alias("lag1"),
            F.col("lag1").alias("lag2"),
            F.col("lag2").alias("lag3"),
            F.month(F.add_months("month", 1)).cast("double").alias("month_of_year"),
            by_month_number.alias("_mn"),
        )
        .join(next_year_ago, ["series_key", "_mn"], "left")
        .withColumn("lag12", F.coalesce("_ly", "lag1"))
        .withColumn("mean3", (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3.0)
    )
    cols = ["series_key", "month", "sales", *FORECAST_FEATURES]
    scoring = holdout.select(*cols).withColumn("kind", F.lit("holdout")).unionByName(
        future.select(*cols).withColumn("kind", F.lit("future"))
    )
    scored = model.transform(assembler.transform(scoring))
    return scored.select(
        F.lit(key).alias("series"),
        "series_key",
        "month",
        "kind",
        "sales",
        F.col("prediction").alias("forecast"),
        F.col("lag12").alias("seasonal_naive"),
        F.abs(F.col("sales") - F.col("prediction")).alias("abs_error"),
    )
