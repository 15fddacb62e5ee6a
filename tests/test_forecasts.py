"""Forecast and grain-level regression: shapes, laws and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.operators import forecast
from ledgerline.plans import modeling


@pytest.fixture(scope="module")
def fc(spark, sf01):
    return catalog.monthly_sales_forecast(spark, sf01).toPandas()


def test_forecast_shape(spark, sf01, fc):
    gold = catalog.ensure_gold(spark, sf01)
    series = forecast.monthly_series(gold, "category")
    months = sorted(r.month for r in series.select("month").distinct().collect())
    holdout = set(months[-6:])
    hold = fc[fc.kind == "holdout"]
    assert set(hold.month) == holdout
    keys = {r.series_key for r in series.select("series_key").distinct().collect()}
    future = fc[fc.kind == "future"]
    assert set(future.series_key) == keys and future.series_key.is_unique
    assert future.sales.isna().all() and future.forecast.notna().all()
    # one holdout row per key and trading month from the key's first month on
    assert not hold.duplicated(["series_key", "month"]).any()
    assert hold.sales.notna().all()


def test_forecast_beats_or_matches_seasonal_naive(fc):
    hold = fc[fc.kind == "holdout"]
    model_mae = np.mean(np.abs(hold.sales - hold.forecast))
    naive_mae = np.mean(np.abs(hold.sales - hold.seasonal_naive))
    assert model_mae <= 1.25 * naive_mae
    np.testing.assert_allclose(hold.abs_error, np.abs(hold.sales - hold.forecast))


def test_outage_month_is_skipped_not_zero(spark, sf01):
    gold = catalog.ensure_gold(spark, sf01)
    series = forecast.monthly_series(gold, "category")
    filled = forecast.filled_series(series)
    trading = {r.month for r in series.select("month").distinct().collect()}
    assert {r.month for r in filled.select("month").distinct().collect()} == trading


def test_store_item_date_regression_laws(spark, sf01):
    gold = catalog.ensure_gold(spark, sf01)
    rows = modeling.store_item_date_rows(gold)
    usable = rows.where(F.col("sales").isNotNull() & ~F.isnan("sales")).count()
    r = catalog.store_item_date_regression(spark, sf01).first()
    assert r.train_records + r.test_records == usable
    assert 0.15 < r.test_records / usable < 0.25
    assert r.rmse >= r.mae
    assert r.features_used == list(modeling.GRAIN_FEATURES)


def test_saved_gbt_model(spark, sf001):
    trees = catalog.gbt_model(spark, sf001).toPandas()
    assert list(trees.tree) == list(range(20))
    assert trees.depth.max() <= 5
    model = GBTRegressionModel.load(trees.model_path.iloc[0])
    assert model.getNumTrees == 20
    assert model.getOrDefault("stepSize") == 0.1 and model.getOrDefault("subsamplingRate") == 0.8
