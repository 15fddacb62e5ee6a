"""Model jobs over gold: fit, score held-out rows, report, export predictions.

A job reads gold (with ``year``/``month`` recovered from folder names), keeps
the training rows with their line identifiers, draws a seeded 80/20 split as a
column, fits on the train side and returns one report row computed in a single
aggregate over the scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import clean, models
from ledgerline.sources import sinks

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_records", T.LongType()),
        T.StructField("test_records", T.LongType()),
        T.StructField("features_used", T.ArrayType(T.StringType())),
        T.StructField("year_filter", T.StringType()),
        T.StructField("data_percentage", T.StringType()),
        T.StructField("r2_score", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("max_iterations", T.IntegerType()),
    ]
)
GBT_REPORT_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields
    + [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("subsampling_rate", T.DoubleType()),
    ]
)
PREDICTION_COLUMNS = ["invoice_line_id", "date", "store_number", "item_number", "sale_dollars", "prediction", "residual"]


@dataclass
class JobResult:
    report: DataFrame
    scored: DataFrame
    model: object


def split_rows(gold: DataFrame, seed: int = 42) -> DataFrame:
    """Training rows with identifiers and the seeded random ``is_train`` flag.

    They aren't persisted: gold's few columns are read again sooner than copies of all rows from disk.
    """
    rows = models.bounded_partitions(models.training_rows(gold, keep=models.ID_COLUMNS))
    # The split flag is a seeded hash of each row, so the fit, the metrics and
    # any export see the same sides, on this run and every rerun.
    return models.random_split_flag(rows, seed)


def _report(scored: DataFrame, constants: dict, schema: T.StructType) -> DataFrame:
    r = models.split_report(scored)
    cols = []
    for f in schema.fields:
        if f.name in r.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
    return r.select(*cols)


def linear_job(gold: DataFrame, seed: int = 42, max_iter: int = 10) -> JobResult:
    data = split_rows(gold, seed)
    fit = models.fit_linear(data.where(F.col("is_train")), max_iter=max_iter)
    scored = models.predict(fit, data)
    report = _report(
        scored,
        {
            "features_used": list(models.FEATURES),
            "year_filter": "none",
            "data_percentage": "100%",
            "model_type": "Linear Regression",
            "max_iterations": max_iter,
        },
        REPORT_SCHEMA,
    )
    return JobResult(report, scored, fit)


def gbt_job(gold: DataFrame, mode: str = "subset", min_year: int = 2022, seed: int = 42, model=None) -> JobResult:
    """The boosted-trees job; ``model``, if given, is a model already fitted on this job's train side."""
    subset = mode == "subset"
    # Both counts come from the year folders: no column of the files is read.
    share = gold.agg(F.round(F.try_divide(100 * F.count_if(F.col("year") >= min_year), F.count(F.lit(1))))).first()[0] if subset else None
    rows = clean.since_year(gold, min_year, mode)
    data = split_rows(rows, seed)
    if model is None:
        model = models.fit_gbt(data.where(F.col("is_train")))
    scored = models.predict(model, data, keep=())
    s = models.GBT_SETTINGS
    report = _report(
        scored,
        {
            "features_used": list(models.FEATURES),
            "year_filter": f"year >= {min_year}" if subset else "none",
            "data_percentage": f"~{share or 0:.0f}%" if subset else "100%",
            "model_type": "Gradient Boosted Trees",
            "max_iterations": s["maxIter"],
            "max_depth": s["maxDepth"],
            "step_size": s["stepSize"],
            "subsampling_rate": s["subsamplingRate"],
        },
        GBT_REPORT_SCHEMA,
    )
    return JobResult(report, scored, model)


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Compute the one-row report once, write it as JSON, and return that row."""
    row = report.first()
    sinks.write_report(report.sparkSession, row.asDict(recursive=True), path)
    return report.sparkSession.createDataFrame([row], report.schema)


def export_predictions(result: JobResult, path: str | None = None, table: str | None = None) -> DataFrame:
    """Held-out rows with identifiers, prediction and residual.

    Written to the Parquet folder ``path`` or, with ``table``, to that catalog
    table, replacing earlier contents; the rows are returned read back.
    """
    test = result.scored.where(~F.col("is_train")).select(
        "invoice_line_id",
        "date",
        "store_number",
        "item_number",
        "sale_dollars",
        "prediction",
        (F.col("sale_dollars") - F.col("prediction")).alias("residual"),
    )
    spark = result.scored.sparkSession
    if table:
        sinks.materialize_table(test, table)
        return spark.table(table).select(*PREDICTION_COLUMNS)
    sinks.export_parquet(test, path)
    return spark.read.parquet(path).select(*PREDICTION_COLUMNS)


def keyed_rows(gold: DataFrame, seed: int = 42, train_pct: int = 80) -> DataFrame:
    """Training rows with identifiers and the hash-keyed ``is_train`` flag."""
    rows = models.bounded_partitions(models.training_rows(gold, keep=models.ID_COLUMNS))
    return models.keyed_split(rows, seed=seed, train_pct=train_pct)


def keyed_linear(gold: DataFrame) -> tuple[DataFrame, models.LinearFit]:
    rows = keyed_rows(gold)
    return rows, models.fit_linear(rows.where(F.col("is_train")))


def coefficients_frame(spark: SparkSession, fit: models.LinearFit) -> DataFrame:
    schema = "position INT, term STRING, coefficient DOUBLE"
    return spark.createDataFrame(models.coefficient_rows(fit), schema)


GRAIN_FEATURES = ("bottles", "liters", "lines", "avg_retail", "day_of_week", "month_of_year", "is_weekend")


def store_item_date_rows(gold: DataFrame) -> DataFrame:
    """Gold rolled up to store, item and date, with features known at that grain."""
    from ledgerline.functions import calendar
    from ledgerline.functions.sums import exact_sum

    daily = gold.where(F.col("date").isNotNull()).groupBy("store_number", "item_number", "date").agg(
        exact_sum("sale_dollars").alias("sales"),
        F.sum("bottles_sold").cast("double").alias("bottles"),
        exact_sum("volume_sold_liters").alias("liters"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.avg("state_bottle_retail").alias("avg_retail"),
    )
    return daily.withColumns(
        {
            "day_of_week": calendar.day_of_week("date").cast("double"),
            "month_of_year": F.month("date").cast("double"),
            "is_weekend": calendar.is_weekend("date").cast("double"),
        }
    )


def store_item_date_regression(gold: DataFrame, seed: int = 42) -> DataFrame:
    """One boosted-trees model of daily store-item sales; split keyed on (store, item, date)."""
    rows = store_item_date_rows(gold)
    rows = rows.where(models.usable(GRAIN_FEATURES) & F.col("sales").isNotNull() & ~F.isnan("sales"))
    key = F.concat_ws("|", "store_number", "item_number", F.col("date").cast("string"))
    rows = rows.withColumn("_key", key).withColumn("is_train", models.split_bucket("_key", seed) < 80).persist()
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    assembler = VectorAssembler(inputCols=list(GRAIN_FEATURES), outputCol="features")
    params = {**models.GBT_SETTINGS}
    model = GBTRegressor(featuresCol="features", labelCol="sales", **params).fit(assembler.transform(rows.where("is_train")))
    scored = model.transform(assembler.transform(rows)).drop("features")
    r = models.split_report(scored, label="sales")
    return r.select(
        "train_records",
        "test_records",
        "r2_score",
        "rmse",
        "mae",
        F.array(*[F.lit(f) for f in GRAIN_FEATURES]).alias("features_used"),
        F.lit("Gradient Boosted Trees").alias("model_type"),
    )


def saved_gbt(spark: SparkSession, gold: DataFrame, path: str, stamp: str, mode: str = "subset", min_year: int = 2022, seed: int = 42):
    """The boosted-trees model of the job, fitted once and kept at ``path``.

    ``stamp`` names the data it was fitted on (the gold run); a model saved
    for another stamp is refitted and replaced.
    """
    from pyspark.ml.regression import GBTRegressionModel

    from ledgerline.sources import storage

    marker = storage.join(path, "_fitted_on")
    if storage.read_text(spark, marker) == stamp:
        return GBTRegressionModel.load(path)
    data = split_rows(clean.since_year(gold, min_year, mode), seed)
    model = models.fit_gbt(data.where(F.col("is_train")))
    model.write().overwrite().save(path)
    storage.write_text(spark, marker, stamp)
    return model


def compare_models(gold: DataFrame, predictions_path: str, report_path: str) -> DataFrame:
    """Least squares, boosted trees and the train rows' mean on the same held-out lines.

    The held-out lines are written with their identifiers and all three predictions; the
    figures are computed from what was written, and are written as a report, too.
    """
    rows = keyed_rows(gold)
    train = rows.where(F.col("is_train"))
    mean = train.agg(F.avg(models.LABEL), F.count(F.lit(1))).first()
    linear, boosted = models.fit_linear(train), models.fit_gbt(train)
    test = models.predict(boosted, rows.where(~F.col("is_train"))).withColumnRenamed("prediction", "boosted")
    guesses = {"mean": F.lit(mean[0]).cast("double"), "linear": linear.prediction()}
    sinks.export_parquet(test.withColumns(guesses).select(*models.ID_COLUMNS, models.LABEL, *guesses, "boosted"), predictions_path)
    written = gold.sparkSession.read.parquet(predictions_path)
    figures = [F.lit(mean[1]).alias("train_records"), F.count(F.lit(1)).alias("test_records")]
    for name in ("mean", "linear", "boosted"):
        found = dict(zip(("r2", "rmse", "mae"), models.error_metrics(prediction=name)))
        figures += [c.alias(f"{name}_{m}") for m, c in found.items() if (name, m) != ("mean", "r2")]
    return save_report(written.agg(*figures), report_path)
