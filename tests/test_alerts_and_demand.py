"""Alerts on a stream of deliveries, and demand predicted from earlier days."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.operators import models, revisions, totals
from ledgerline.plans import modeling
from ledgerline.sources import tables
from tests.frames import spark_rows


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    """A source folder whose changes arrive one file after another; the last file sends old records again."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(f"{sf001}/invoice_lines.parquet", f"{folder}/invoice_lines.parquet")
    revs = tables.revisions(spark, sf001).toPandas()
    part = np.arange(len(revs)) % 3
    parts = [revs[part == 0], revs[part == 1], revs[part != 1]]

    def deliver(k):
        name = f"{folder}/invoice_line_revisions{k or ''}.parquet"
        spark.createDataFrame(parts[k], tables.revisions(spark, sf001).schema).coalesce(1).write.parquet(name)

    return folder, deliver


def expected_alerts(spark, sf001, threshold):
    """All deliveries judged at once, by the definition of a deviation."""
    rows, fit = modeling.keyed_linear(catalog.ensure_gold(spark, sf001))
    history = models.predict(fit, rows).toPandas()
    history["residual"] = history.sale_dollars - history.prediction
    new = catalog.score_revisions(spark, sf001).join(revisions.distinct_revisions(tables.revisions(spark, sf001)).select("revision_id", "store_number", "item_number"), "revision_id").toPandas()
    new["residual"] = new.sale_dollars - new.prediction
    for name, key in (("store_z", "store_number"), ("item_z", "item_number")):
        usual = history.groupby(key).residual.agg(["mean", "std"])
        usual = usual[usual["std"] > 0]
        new[name] = (new.residual - new[key].map(usual["mean"])) / new[key].map(usual["std"])
    return new[(new.store_z.abs() > threshold) | (new.item_z.abs() > threshold)].set_index("revision_id")


def test_alerts_neither_lost_nor_repeated(spark, sf001, deliveries, monkeypatch):
    from ledgerline.streaming import alerts

    folder, deliver = deliveries
    deliver(0)
    first = catalog.stream_anomaly_alerts(spark, folder, 1.5).count()
    deliver(1)
    with monkeypatch.context() as m:  # stops in the middle of a batch
        m.setattr(alerts, "unusual", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            catalog.stream_anomaly_alerts(spark, folder, 1.5)
    assert catalog.stream_anomaly_alerts(spark, folder, 1.5).count() > first > 0
    deliver(2)
    got = catalog.stream_anomaly_alerts(spark, folder, 1.5).toPandas()
    want = expected_alerts(spark, sf001, 1.5)
    assert sorted(got.revision_id) == sorted(want.index)
    want = want.loc[got.revision_id]
    for column in ("residual", "store_z", "item_z"):
        np.testing.assert_allclose(got[column], want[column], rtol=1e-6, atol=1e-6)
    assert spark_rows(catalog.stream_anomaly_alerts(spark, folder, 1.5).select("revision_id")) == spark_rows(spark.createDataFrame([(i,) for i in want.index.tolist()], "revision_id long"))


def test_demand_beats_the_mean_and_covers_the_last_year(spark, sf01):
    got = catalog.daily_bottle_demand(spark, sf01).toPandas()
    daily = totals.store_item_daily_totals(catalog.ensure_gold(spark, sf01)).where("date IS NOT NULL").toPandas()
    test = daily.date > daily.date.max() - dt.timedelta(days=365)
    keys = ["store_number", "item_number", "date", "bottles"]
    assert sorted(map(tuple, got[keys].values.tolist())) == sorted(map(tuple, daily[test][keys].values.tolist()))
    assert np.isfinite(got.prediction).all()
    error = np.abs(got.bottles - got.prediction).mean()
    assert error < np.abs(got.bottles - daily[~test].bottles.mean()).mean()
    report = json.loads(spark.read.text(catalog.workspace(spark, sf01).report("bottle_demand_365")).first()[0])
    assert report["mae"] == pytest.approx(error) and report["test_records"] == len(got)
