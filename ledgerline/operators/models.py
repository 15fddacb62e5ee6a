"""Training rows, splits, model fits, scoring and evaluation.

The features are the seven numeric gold columns in a fixed order and the
label is the sale amount. Fitting uses MLlib; scoring a linear model is a
plain column expression, so it stays in generated code and keeps any
identifying columns of the rows. Evaluation is one aggregate that returns
split sizes and all held-out metrics together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import split_bucket
from ledgerline.operators.joins import stored_bytes

FEATURES = (
    "bottles_sold",
    "volume_sold_liters",
    "day_of_week",
    "quarter",
    "is_weekend",
    "price_per_bottle",
    "volume_per_bottle",
)
LABEL = "sale_dollars"
ID_COLUMNS = ("invoice_line_id", "date", "store_number", "item_number")


def usable(features: Sequence[str] = FEATURES) -> Column:
    """No feature null or NaN (infinities are kept, as the vector assembler does)."""
    return reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in features],
    )


# Input of one partition of rows that iterative fits read many times, and the partitions a core gets in any case.
PARTITION_BYTES = 8 << 20
PARTITIONS_PER_CORE = 4


def bounded_partitions(df: DataFrame, size: int = PARTITION_BYTES) -> DataFrame:
    """At most one partition for each ``size`` bytes of input or a few for each core, merged without a shuffle.

    Boosted trees and L-BFGS pass over their input once per iteration, and each pass pays
    a cost per partition. The number follows the input, so a table keeps partitions that fit
    into memory however few executors are there at the moment.
    """
    limit = max(PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, -(-stored_bytes(df) // size))
    return df.coalesce(limit) if df.rdd.getNumPartitions() > limit else df


def training_rows(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with every feature present, as doubles, plus the label and ``keep`` columns."""
    return df.where(usable(features)).select(
        *keep, *[F.col(c).cast("double").alias(c) for c in features], F.col(LABEL)
    )


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """``features`` vector (in order) and the label; rows with a null or NaN feature dropped."""
    rows = training_rows(df, features, keep)
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(rows).select(
        *keep, "features", LABEL
    )


def features_as_array(assembled: DataFrame) -> DataFrame:
    return assembled.select(vector_to_array("features").alias("features"), LABEL)


def keyed_split(df: DataFrame, key: str = "invoice_line_id", seed: int = 42, train_pct: int = 80) -> DataFrame:
    """Adds ``is_train`` from a hash of ``key``: the same on every run and layout."""
    return df.withColumn("is_train", split_bucket(key, seed) < F.lit(train_pct))


# Resolution of the per-row uniform draw.
UNIFORM_STEPS = 1 << 30


def row_uniform(df: DataFrame, seed: int = 42) -> Column:
    """A seeded pseudo-random number in [0, 1) per row, from a hash of all its columns.

    Unlike ``rand(seed)``, the draw does not depend on how rows are spread over
    partitions or files, so a rerun on rewritten data gives the same split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(UNIFORM_STEPS)).cast("double") / F.lit(float(UNIFORM_STEPS))


def random_split_flag(df: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Adds ``is_train``: a seeded random draw per row, about ``train_share`` true."""
    return df.withColumn("is_train", row_uniform(df, seed) < F.lit(train_share))


def train_test_split(
    df: DataFrame, train: float = 0.8, seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sides, about ``train`` and ``1 - train`` of the rows.

    With ``key`` the side follows a hash of that column (rows sharing a key stay
    together); without it, a seeded hash of the whole row. Either way the
    split is the same on every run and layout.
    """
    if key is not None:
        flagged = keyed_split(df, key=key, seed=seed, train_pct=round(train * 100))
    else:
        flagged = random_split_flag(df, seed, train)
    return flagged.where(F.col("is_train")).drop("is_train"), flagged.where(~F.col("is_train")).drop("is_train")


# Linear least squares ----------------------------------------------------------


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = FEATURES

    def prediction(self) -> Column:
        terms = [F.lit(c) * F.col(f).cast("double") for c, f in zip(self.coefficients, self.features)]
        return reduce(lambda a, b: a + b, terms, F.lit(self.intercept))


def fit_linear(train: DataFrame, features: Sequence[str] = FEATURES, max_iter: int = 10) -> LinearFit:
    """Ordinary least squares with intercept and no penalty.

    MLlib solves the normal equations from one distributed pass that sums the
    Gram matrix; only the 8 x 8 statistics reach the driver.
    """
    assembled = assemble_features(train, features)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="auto")
    m = lr.fit(assembled)
    return LinearFit(float(m.intercept), tuple(float(x) for x in m.coefficients), tuple(features))


def coefficient_rows(fit: LinearFit) -> list[tuple[int, str, float]]:
    return [(0, "intercept", fit.intercept)] + [
        (i + 1, f, c) for i, (f, c) in enumerate(zip(fit.features, fit.coefficients))
    ]


def standardized_weights(train: DataFrame, fit: LinearFit) -> DataFrame:
    """Per feature: coefficient and coefficient * sd(feature) / sd(label), ranked by size."""
    stats = train.agg(
        F.stddev_samp(F.col(LABEL)).alias("_sy"),
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"_s{i}") for i, f in enumerate(fit.features)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i).alias("_pos"),
                F.lit(c).alias("coefficient"),
                F.when((F.col(f"_s{i}") == 0) | F.col(f"_s{i}").isNull(), F.lit(0.0))
                .otherwise(F.lit(c) * F.col(f"_s{i}") / F.col("_sy"))
                .alias("weight"),
            )
            for i, (f, c) in enumerate(zip(fit.features, fit.coefficients))
        ]
    )
    per_feature = stats.select(F.inline(rows))
    return rank_rows(per_feature, F.abs(F.col("weight"))).select("feature", "coefficient", "weight", "rank")


def rank_rows(df: DataFrame, size: Column) -> DataFrame:
    """Rank 1 for the largest ``size``; ties to the smaller ``_pos``. For small frames only."""
    from pyspark.sql import Window

    w = Window.orderBy(size.desc_nulls_last(), F.col("_pos"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


# Boosted trees ---------------------------------------------------------------------

GBT_SETTINGS = dict(maxIter=20, maxDepth=5, stepSize=0.1, subsamplingRate=0.8, seed=42, maxBins=32, lossType="squared")


# Training input per core above which it is read in parts of at most ``SCAN_BYTES``, or of one row group.
LARGE_PER_CORE = 4 << 20
SCAN_BYTES = 16 << 20


@contextmanager
def smaller_scans(df: DataFrame) -> Iterator[None]:
    """Read the files of a large ``df`` in small partitions meanwhile.

    Boosted trees keep a partition's rows in several forms and read all of them in each
    pass, which takes many times the size of the files. No row is shuffled for it.
    """
    spark, setting = df.sparkSession, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    if stored_bytes(df) > LARGE_PER_CORE * spark.sparkContext.defaultParallelism:
        spark.conf.set(setting, str(SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def fit_gbt(train: DataFrame, features: Sequence[str] = FEATURES, **settings):
    """Stochastic gradient boosting of regression trees (MLlib)."""
    params = {**GBT_SETTINGS, **settings}
    assembled = assemble_features(train, features)
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, **params)
    with smaller_scans(train):
        return gbt.fit(assembled)


def predict(model, df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``prediction``; ``model`` is a ``LinearFit`` or a fitted MLlib model."""
    if isinstance(model, LinearFit):
        return df.withColumn("prediction", model.prediction())
    cols = [c for c in df.columns if c != "features"]
    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(
        df.select(*cols)
    )
    return model.transform(assembled).drop("features")


def importance_rows(model, features: Sequence[str] = FEATURES) -> list[tuple[str, int, float]]:
    imp = model.featureImportances.toArray()
    return [(f, i, float(imp[i])) for i, f in enumerate(features)]


# Evaluation -------------------------------------------------------------------------


def error_metrics(label: str = LABEL, prediction: str = "prediction", where: Column | None = None) -> list[Column]:
    """R² (1 - SSE/SST about the mean, null at zero variance), RMSE and MAE of the rows in ``where``."""
    cond = where if where is not None else F.lit(True)
    e = F.col(label) - F.col(prediction)
    mse = F.avg(F.when(cond, e * e))
    var = F.var_pop(F.when(cond, F.col(label)))
    r2 = F.when(var.isNotNull() & (var != 0), F.lit(1.0) - mse / var)
    return [r2.alias("r2_score"), F.sqrt(mse).alias("rmse"), F.avg(F.when(cond, F.abs(e))).alias("mae")]


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: R², RMSE and MAE of every row of ``scored``."""
    return scored.agg(*error_metrics(label, prediction))


def r2(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float | None:
    return regression_metrics(scored, label, prediction).first()["r2_score"]


def rmse(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float | None:
    return regression_metrics(scored, label, prediction).first()["rmse"]


def mae(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float | None:
    return regression_metrics(scored, label, prediction).first()["mae"]


def split_report(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: train and test sizes and held-out metrics, from one pass over ``scored``."""
    test = ~F.col("is_train")
    return scored.agg(
        F.count_if(F.col("is_train")).alias("train_records"),
        F.count_if(test).alias("test_records"),
        *error_metrics(label, "prediction", test),
    )


def classification_report(scored: DataFrame, label: str = "label") -> DataFrame:
    """Held-out accuracy, precision, recall and F1 for class 1; null where undefined."""
    test = ~F.col("is_train")
    y, p = F.col(label) == 1, F.col("prediction") == 1
    c = scored.agg(
        F.count_if(F.col("is_train")).alias("train_records"),
        F.count_if(test).alias("test_records"),
        F.count_if(test & y & p).alias("_tp"),
        F.count_if(test & ~y & p).alias("_fp"),
        F.count_if(test & y & ~p).alias("_fn"),
        F.count_if(test & ~y & ~p).alias("_tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("_tp", "_fp", "_fn", "_tn"))
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), tp + fn)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return c.select(
        "train_records",
        "test_records",
        F.try_divide((tp + fn).cast("double"), F.col("test_records")).alias("positive_share"),
        F.try_divide((tp + tn).cast("double"), F.col("test_records")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def fit_logistic(train: DataFrame, features: Sequence[str] = FEATURES, label: str = "label", max_iter: int = 100) -> LinearFit:
    """Logistic regression with intercept and no penalty; returns the fitted margin.

    A row is class 1 when its probability is at least 0.5, that is when the
    margin ``intercept + w . x`` is at least 0.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(
        train.select(*features, label)
    )
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=0.0, fitIntercept=True)
    m = lr.fit(assembled)
    return LinearFit(float(m.intercept), tuple(float(x) for x in m.coefficients), tuple(features))


def classify(fit: LinearFit, df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.when(fit.prediction() >= 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def residual_zscores(scored: DataFrame, by: str = "store_number", threshold: float = 3.0) -> DataFrame:
    """Rows whose residual is more than ``threshold`` sample deviations from their group's mean.

    Group statistics come from a partial aggregate (a hot store never ships its
    rows whole); they are joined back through a size-checked broadcast.
    """
    from ledgerline.operators.joins import small_side

    with_res = scored.withColumn("residual", F.col(LABEL) - F.col("prediction"))
    stats = with_res.groupBy(by).agg(
        F.avg("residual").alias("_m"), F.stddev_samp("residual").alias("_s"), F.count(F.lit(1)).alias("_n")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    joined = with_res.join(small_side(stats), by)
    z = (F.col("residual") - F.col("_m")) / F.col("_s")
    return joined.withColumn("z", z).where(F.abs(F.col("z")) > F.lit(threshold)).drop("_m", "_s", "_n")
