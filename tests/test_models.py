"""Model reports against independent NumPy solutions and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.operators import models
from ledgerline.plans import modeling


@pytest.fixture(scope="module")
def keyed(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    rows = modeling.keyed_rows(gold).toPandas()
    return gold, rows


def _design(pdf):
    x = pdf[list(models.FEATURES)].to_numpy(dtype=float)
    return np.column_stack([np.ones(len(x)), x]), pdf["sale_dollars"].to_numpy(dtype=float)


def test_linear_coefficients_match_least_squares(spark, sf001, keyed):
    _, rows = keyed
    x, y = _design(rows[rows.is_train])
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = catalog.linear_coefficients(spark, sf001).orderBy("position").toPandas()
    assert list(got.term) == ["intercept", *models.FEATURES]
    assert list(got.position) == list(range(8))
    np.testing.assert_allclose(got.coefficient.to_numpy(), expected, rtol=1e-6, atol=1e-6)


def test_linear_holdout_metrics_recomputed(spark, sf001, keyed):
    _, rows = keyed
    coef = catalog.linear_coefficients(spark, sf001).orderBy("position").toPandas().coefficient.to_numpy()
    test = rows[~rows.is_train]
    x, y = _design(test)
    e = y - x @ coef
    got = catalog.linear_holdout_metrics(spark, sf001).first()
    assert got.train_records == int(rows.is_train.sum())
    assert got.test_records == len(test)
    assert got.rmse == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-9)
    assert got.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
    assert got.r2_score == pytest.approx(1 - np.sum(e**2) / np.sum((y - y.mean()) ** 2), rel=1e-9)
    assert got.rmse >= got.mae


def test_keyed_split_laws(spark, sf001, keyed):
    gold, rows = keyed
    # one side per id, about 80% train, and the same answer under another layout
    assert rows.groupby("invoice_line_id").is_train.nunique().max() == 1
    assert 0.7 < rows.is_train.mean() < 0.9
    shuffled = modeling.keyed_rows(gold.repartition(3, "store_number")).select("invoice_line_id", "is_train")
    again = dict(shuffled.distinct().collect())
    assert all(again[i] == t for i, t in zip(rows.invoice_line_id, rows.is_train))
    counts = catalog.split_counts(spark, sf001).first()
    assert counts.train_records + counts.test_records == len(rows)


def test_linear_feature_importance(spark, sf001, keyed):
    _, rows = keyed
    train = rows[rows.is_train]
    coef = catalog.linear_coefficients(spark, sf001).orderBy("position").toPandas().coefficient.to_numpy()[1:]
    sd = train[list(models.FEATURES)].std(ddof=1).to_numpy()
    weights = np.where(sd == 0, 0.0, coef * sd / train.sale_dollars.std(ddof=1))
    got = catalog.linear_feature_importance(spark, sf001).toPandas().set_index("feature")
    for f, w in zip(models.FEATURES, weights):
        assert got.loc[f, "weight"] == pytest.approx(w, rel=1e-6, abs=1e-9)
    order = sorted(range(7), key=lambda i: (-abs(weights[i]), i))
    assert [got.loc[models.FEATURES[i], "rank"] for i in order] == list(range(1, 8))


def test_linear_predictions_residuals(spark, sf001):
    p = catalog.linear_predictions(spark, sf001).toPandas()
    np.testing.assert_allclose(p.residual, p.sale_dollars - p.prediction)


def test_run_linear_report(spark, sf001, keyed):
    _, rows = keyed
    r = catalog.run_linear(spark, sf001).first()
    assert r.train_records + r.test_records == len(rows)
    assert r.features_used == list(models.FEATURES)
    assert (r.year_filter, r.data_percentage, r.model_type, r.max_iterations) == ("none", "100%", "Linear Regression", 10)
    assert r.rmse >= r.mae


def test_export_predictions_reproduce_report(spark, sf001):
    out = catalog.export_predictions(spark, sf001).toPandas()
    report = catalog.run_linear(spark, sf001).first()
    assert len(out) == report.test_records
    np.testing.assert_allclose(out.residual, out.sale_dollars - out.prediction)
    assert np.sqrt(np.mean(out.residual**2)) == pytest.approx(report.rmse, rel=1e-9)
    assert np.mean(np.abs(out.residual)) == pytest.approx(report.mae, rel=1e-9)


def test_gbt_reports_and_importance(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    kept = models.training_rows(gold.where(F.col("year") >= 2022)).count()
    share = round(100 * gold.where(F.col("year") >= 2022).count() / gold.count())
    r = catalog.run_gbt_subset(spark, sf001).first()
    assert r.train_records + r.test_records == kept
    assert (r.year_filter, r.data_percentage, r.max_depth, r.step_size, r.subsampling_rate) == (
        "year >= 2022", f"~{share}%", 5, 0.1, 0.8
    )
    assert r.rmse >= r.mae
    imp = catalog.gbt_feature_importance(spark, sf001).toPandas()
    assert sorted(imp.feature) == sorted(models.FEATURES)
    assert imp.importance.min() >= 0
    assert imp.importance.sum() == pytest.approx(1.0)
    assert sorted(imp["rank"]) == list(range(1, 8))
    full = catalog.run_gbt_full(spark, sf001).first()
    assert full.train_records + full.test_records == models.training_rows(gold).count()
    assert (full.year_filter, full.data_percentage) == ("none", "100%")


def _newton_logistic(x, y, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        g = x.T @ (y - p)
        h = x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(x.shape[1])
        w = w + np.linalg.solve(h, g)
    return w


def test_large_ticket_classifier_close_to_newton_fit(spark, sf001, keyed):
    _, rows = keyed
    x, amount = _design(rows)
    scale = np.r_[1.0, x[:, 1:].std(axis=0) + 1e-12]
    xs = x / scale
    y = (amount > 300).astype(float)
    train, test = rows.is_train.to_numpy(), ~rows.is_train.to_numpy()
    w = _newton_logistic(xs[train], y[train])
    pred = (xs[test] @ w >= 0).astype(float)
    yt = y[test]
    tp = float(((pred == 1) & (yt == 1)).sum())
    acc = float((pred == yt).mean())
    precision = tp / max(pred.sum(), 1)
    recall = tp / max(yt.sum(), 1)
    got = catalog.large_ticket_classifier(spark, sf001).first()
    assert got.train_records == int(train.sum()) and got.test_records == int(test.sum())
    assert got.positive_share == pytest.approx(yt.mean())
    assert abs(got.accuracy - acc) <= 0.05
    assert abs(got.precision - precision) <= 0.05
    assert abs(got.recall - recall) <= 0.05


def test_sales_anomalies_brute_force(spark, sf001, keyed):
    _, rows = keyed
    coef = catalog.linear_coefficients(spark, sf001).orderBy("position").toPandas().coefficient.to_numpy()
    x, y = _design(rows)
    rows = rows.assign(residual=y - x @ coef)
    g = rows.groupby("store_number").residual
    rows = rows.assign(m=g.transform("mean"), s=g.transform(lambda r: r.std(ddof=1)), n=g.transform("size"))
    ok = (rows.n >= 2) & (rows.s > 0)
    z = (rows.residual - rows.m) / rows.s
    expected = sorted(rows[ok & (z.abs() > 3)].invoice_line_id)
    got = catalog.sales_anomalies(spark, sf001).toPandas()
    assert sorted(got.invoice_line_id) == expected


def test_score_revisions_brute_force(spark, data_dir):
    import pandas as pd

    src = f"{data_dir}/odd"
    coef = catalog.linear_coefficients(spark, src).orderBy("position").toPandas().coefficient.to_numpy()
    revs = pd.read_parquet(f"{src}/invoice_line_revisions.parquet").drop_duplicates("revision_id")
    kind = revs.change_kind.str.strip().str.lower()
    # pandas reads a NaN amount as invalid here while Spark keeps it; such rows
    # then have a NaN unit price and are dropped by the feature rule either way.
    valid = (revs.sale_dollars > 0) & (revs.bottles_sold > 0) & (revs.volume_sold_liters > 0)
    r = revs[(kind == "upsert") & valid.fillna(False)].copy()
    r = r[r.sale_dollars.notna() & r.bottles_sold.notna() & r.volume_sold_liters.notna()]
    d = pd.to_datetime(r.date)
    r["day_of_week"] = (d.dt.dayofweek + 1) % 7 + 1
    r["quarter"] = d.dt.quarter
    r["is_weekend"] = r.day_of_week.isin([1, 7]).astype(float)
    r["price_per_bottle"] = r.sale_dollars / r.bottles_sold
    r["volume_per_bottle"] = r.volume_sold_liters / r.bottles_sold
    x = r[list(models.FEATURES)].astype(float)
    r = r[x.notna().all(axis=1)]
    x = r[list(models.FEATURES)].to_numpy(dtype=float)
    expected = dict(zip(r.revision_id, coef[0] + x @ coef[1:]))
    got = catalog.score_revisions(spark, src).toPandas()
    assert got.revision_id.is_unique
    assert set(got.revision_id) == set(expected)
    for rid, pred in zip(got.revision_id, got.prediction):
        assert pred == pytest.approx(expected[rid], rel=1e-9, abs=1e-6)


def test_assemble_features_drops_null_and_nan(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    got = catalog.assemble_features(spark, sf001)
    assert got.count() == models.training_rows(gold).count()
    first = got.first()
    assert len(first.features) == 7


def test_random_split_survives_a_rewrite_of_gold(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    first = modeling.linear_job(gold).report.first()
    again = modeling.linear_job(gold.repartition(5)).report.first()
    assert (first.train_records, first.test_records) == (again.train_records, again.test_records)
    assert first.rmse == pytest.approx(again.rmse, rel=1e-9)
    share = first.test_records / (first.train_records + first.test_records)
    n = first.train_records + first.test_records
    assert abs(share - 0.2) <= 3 * np.sqrt(0.16 / n) + 1e-9


def test_export_predictions_to_a_table(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    result = modeling.linear_job(gold)
    first = modeling.export_predictions(result, table="linear_predictions_export").count()
    assert first == result.report.first().test_records
    # a second export replaces the rows instead of adding to them
    assert modeling.export_predictions(result, table="linear_predictions_export").count() == first
    spark.sql("DROP TABLE linear_predictions_export")


def test_gbt_export_reproduces_the_report_with_one_fit(spark, sf001):
    report = catalog.run_gbt_subset(spark, sf001).first()
    out = catalog.export_gbt_predictions(spark, sf001).toPandas()
    assert len(out) == report.test_records
    assert np.sqrt(np.mean(out.residual**2)) == pytest.approx(report.rmse, rel=1e-9)
    assert np.mean(np.abs(out.residual)) == pytest.approx(report.mae, rel=1e-9)
    trees = catalog.gbt_model(spark, sf001).toPandas()
    from pyspark.ml.regression import GBTRegressionModel

    saved = GBTRegressionModel.load(trees.model_path.iloc[0])
    imp = catalog.gbt_feature_importance(spark, sf001).toPandas().set_index("feature")
    for f, w in zip(models.FEATURES, saved.featureImportances.toArray()):
        assert imp.loc[f, "importance"] == pytest.approx(w)
