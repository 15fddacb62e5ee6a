"""Named tables, forecasts of several months and the comparison of models."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.operators import models
from ledgerline.operators.affinity import item_affinities
from ledgerline.operators.seasonal import multi_month_forecast
from ledgerline.plans import modeling, warehouse
from ledgerline.sources import tables
from tests.frames import spark_rows

NAMES = ("t_bronze", "t_gold", "t_predictions")


def test_publishing_replaces_every_table(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.invoice_lines(spark, sf001)
    lines.write.mode("overwrite").option("path", f"{root}/source").saveAsTable("t_source")
    spark.range(3).write.mode("overwrite").saveAsTable("t_gold")  # other rows and columns than gold has
    publish = lambda: warehouse.publish_tables(spark, "t_source", *NAMES, root)
    with monkeypatch.context() as m:
        m.setattr(warehouse.modeling, "keyed_linear", lambda gold: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            publish()
    first = publish()
    want = spark_rows(first)
    assert spark_rows(publish()) == want and first.columns == ["layer", "records", "first_date", "last_date", "sales"]
    assert spark_rows(spark.table("t_gold").select(catalog.ensure_gold(spark, sf001).columns)) == spark_rows(catalog.ensure_gold(spark, sf001))
    counts = {r.layer: r.records for r in first.collect()}
    assert counts["bronze"] == lines.count() == spark.table("t_source").count()
    assert counts["predictions"] == catalog.split_counts(spark, sf001).first().test_records
    assert spark.table("t_predictions").columns == modeling.PREDICTION_COLUMNS
    partitions = {c.name for c in spark.catalog.listColumns("t_gold") if c.isPartition}
    assert partitions == {"year", "month"}


def test_publishing_stops_before_gold(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.invoice_lines(spark, sf001).createOrReplaceTempView("t_lines")
    spark.range(3).write.mode("overwrite").option("path", f"{root}/old").saveAsTable("t_old_gold")
    publish = warehouse._publish
    monkeypatch.setattr(warehouse, "_publish", lambda rows, *a, **b: publish(rows.limit(5), *a, **b))
    with pytest.raises(RuntimeError, match="left as they are"):
        warehouse.publish_tables(spark, "t_lines", "t_short", "t_old_gold", "t_none", root)
    assert spark.table("t_old_gold").count() == 3 and not spark.catalog.tableExists("t_none")
    with pytest.raises(ValueError, match="source"):
        warehouse.publish_tables(spark, "t_lines", "t_lines", "g", "p", root)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_year(spark, data_dir, scale):
    gold = catalog.ensure_gold(spark, f"{data_dir}/{scale}")
    got = multi_month_forecast(gold).toPandas()
    latest = got[got.kind == "backtest"].month.max()
    assert (got.groupby(["series_type", "series"], dropna=False).size() == 24).all() and (got.forecast >= 0).all() and np.isfinite(got.forecast).all()
    assert got[got.kind == "future"].month.min() > latest and got[got.kind == "future"].actual.isna().all()
    gold = gold.where("date IS NOT NULL AND NOT isnan(sale_dollars)").withColumn("month", F.trunc("date", "month"))
    assert latest == gold.agg(F.max("month")).first()[0]
    key = {"store": F.col("store_number"), "category": F.regexp_replace(F.trim("category"), r"\.0$", "")}
    for kind, column in key.items():
        sales = {(r.s, r.month): r.x for r in gold.groupBy(column.alias("s"), "month").agg(F.sum("sale_dollars").alias("x")).collect()}
        back = got[(got.series_type == kind) & (got.kind == "backtest")]
        series = [None if s != s else s for s in back.series]
        actual = np.array([sales.get((s, m), 0.0) for s, m in zip(series, back.month)])
        naive = np.array([sales.get((s, m.replace(year=m.year - 1)), 0.0) for s, m in zip(series, back.month)])
        np.testing.assert_allclose(back.actual, actual, atol=1e-4)
        assert np.abs(back.forecast - actual).sum() <= np.abs(naive - actual).sum()
        for part in (back, got[(got.series_type == kind) & (got.kind == "future")]):
            assert 0.5 * actual.sum() <= part.forecast.sum() <= 1.5 * actual.sum()


def test_forecast_does_not_look_ahead(spark, sf01):
    gold = catalog.ensure_gold(spark, sf01)
    latest = gold.agg(F.add_months(F.trunc(F.max("date"), "month"), -11)).first()[0]
    changed = gold.withColumn("sale_dollars", F.when(F.col("date") >= F.lit(latest), F.col("sale_dollars") * 7).otherwise(F.col("sale_dollars")))
    keep = lambda df: spark_rows(df.where("kind = 'backtest'").select("series_type", "series", "month", "forecast"))
    assert keep(multi_month_forecast(gold)) == keep(multi_month_forecast(changed))
    assert multi_month_forecast(gold.limit(0)).count() == 0


def test_comparison_reproduces_the_written_predictions(spark, sf001):
    r = catalog.model_comparison(spark, sf001).first()
    counts = catalog.split_counts(spark, sf001).first()
    assert (r.train_records, r.test_records) == (counts.train_records, counts.test_records)
    linear = catalog.linear_holdout_metrics(spark, sf001).first()
    np.testing.assert_allclose([r.linear_r2, r.linear_rmse, r.linear_mae], [linear.r2_score, linear.rmse, linear.mae], rtol=1e-9)
    written = spark.read.parquet(catalog.workspace(spark, sf001).path("predictions", "comparison_main")).toPandas()
    e = written.sale_dollars - written.boosted
    np.testing.assert_allclose([r.boosted_rmse, r.boosted_mae], [np.sqrt((e**2).mean()), e.abs().mean()], rtol=1e-9)
    assert r.boosted_mae < r.mean_mae <= r.mean_rmse and len(written) == r.test_records


def test_boosted_trees_job_is_near_a_separate_fit(spark, sf01):
    gold = catalog.ensure_gold(spark, sf01).where("year >= 2022")
    data = models.random_split_flag(models.training_rows(gold, keep=models.ID_COLUMNS))
    fit = models.fit_gbt(data.where("is_train").repartition(3))
    test = models.predict(fit, data.where("NOT is_train")).toPandas()
    r2 = 1 - ((test.sale_dollars - test.prediction) ** 2).mean() / test.sale_dollars.var(ddof=0)
    report = catalog.run_gbt_subset(spark, sf01).first()
    assert report.test_records == len(test) and report.r2_score == pytest.approx(r2, rel=0.05)


def test_pairs_of_a_small_table(spark):
    # Made-up invoices: A1 has three items, A2 two, A3 one; a copy and a second line of an item count once.
    rows = [("A101", "x"), ("A102", "y"), ("A103", "z"), ("A103", "z"), ("A201", "y"), ("A202", "x"), ("A203", "x"), ("A301", "x")]
    got = {(r.item_a, r.item_b): (r.invoices, r.lift) for r in item_affinities(spark.createDataFrame(rows, "invoice_line_id string, item_number string"), 0.5).collect()}
    assert got == {("x", "y"): (2, pytest.approx((2 / 3) / (2 / 3)))}
    assert item_affinities(spark.createDataFrame([], "invoice_line_id string, item_number string")).count() == 0
