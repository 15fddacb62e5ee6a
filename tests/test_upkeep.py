"""Models and gold kept up to date by changes, against doing everything anew."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import clean, least_squares, models, revisions
from ledgerline.plans import incremental, layers, modeling
from ledgerline.plans.model_upkeep import update_linear_model
from ledgerline.sources import tables
from ledgerline.sources.schemas import GOLD_COLUMNS, LINE_COLUMNS
from tests.frames import spark_rows


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    lines, revs = tables.invoice_lines(spark, sf001).persist(), tables.revisions(spark, sf001).persist()
    gold = clean.gold_rows(layers.bronze_rows(lines)).select(*GOLD_COLUMNS).persist()
    return lines, revs, gold


def refit(lines, revs):
    """The model fitted anew on the gold rows of the current lines."""
    current = revisions.apply_revisions(lines, revs).select(*LINE_COLUMNS)
    _, fit = modeling.keyed_linear(clean.gold_rows(layers.bronze_rows(current)))
    return [fit.intercept, *fit.coefficients]


def coefficients(df, column="coefficient"):
    return [r[column] for r in df.orderBy("position").collect()]


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_updated_model_equals_a_refit_whatever_the_batches(spark, ledger):
    lines, revs, gold = ledger
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = update_linear_model(spark, gold, revs, f"{out}/once")
    want = refit(lines, revs)
    np.testing.assert_allclose(coefficients(once), want, rtol=1e-7)
    _, first = modeling.keyed_linear(gold)
    np.testing.assert_allclose(coefficients(once, "old_coefficient"), [first.intercept, *first.coefficients], rtol=1e-7)
    before = files(f"{out}/once")
    assert coefficients(update_linear_model(spark, gold, revs.union(revs), f"{out}/once")) == coefficients(once) and files(f"{out}/once") == before
    # Later changes first, then all of them.
    late = revs.where(F.col("revision_id") % 3 == 0)
    part = update_linear_model(spark, gold, late, f"{out}/parts")
    np.testing.assert_allclose(coefficients(part), refit(lines, late), rtol=1e-7)
    np.testing.assert_allclose(coefficients(update_linear_model(spark, gold, revs, f"{out}/parts")), want, rtol=1e-7)


def test_stopped_update_applies_no_change_twice(spark, ledger, monkeypatch):
    from ledgerline.plans import applied_changes

    lines, revs, gold = ledger
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    update_linear_model(spark, gold, revs.limit(0), out)
    with monkeypatch.context() as m:
        m.setattr(applied_changes.storage, "write_text", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            update_linear_model(spark, gold, revs, out)
    np.testing.assert_allclose(coefficients(update_linear_model(spark, gold, revs, out)), refit(lines, revs), rtol=1e-7)


def test_merge_reads_and_writes_only_what_is_new(spark, ledger):
    lines, revs, gold = ledger
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layers.build_gold(layers.bronze_rows(lines), f"{out}/gold")
    top = revs.where("lower(trim(change_kind)) = 'upsert' AND sale_dollars > 0 AND bottles_sold > 0 AND volume_sold_liters > 0 AND date IS NOT NULL")
    last = top.join(revisions.last_changes(revs).select("revision_id"), "revision_id").agg(F.max("revision_id")).first()[0]
    incremental.merge_revisions_into_gold(spark, f"{out}/gold", revs.where(F.col("revision_id") != last), f"{out}/work")
    before = files(f"{out}/gold")
    assert incremental.merge_revisions_into_gold(spark, f"{out}/gold", revs.where(F.col("revision_id") != last), f"{out}/work")["rewritten_months"] == []
    assert files(f"{out}/gold") == before
    state = incremental.merge_revisions_into_gold(spark, f"{out}/gold", revs, f"{out}/work")
    months = {f"year={m['year']}/month={m['month']}" for m in state["rewritten_months"]}
    changed = {p for p, t in files(f"{out}/gold").items() if before.get(p) != t} | (set(before) - set(files(f"{out}/gold")))
    assert 1 <= len(months) <= 3 and changed and all(any(m in p for m in months) for p in changed)
    current = revisions.apply_revisions(lines, revs).select(*LINE_COLUMNS)
    want = clean.gold_rows(layers.bronze_rows(current)).select(*GOLD_COLUMNS)
    assert spark_rows(layers.read_gold(spark, f"{out}/gold")) == spark_rows(want)


def test_yearly_backtest_equals_separate_fits(spark, ledger):
    rows = models.training_rows(ledger[2], keep=["year"])
    found = {r.year: r for r in least_squares.yearly_backtest(rows).collect()}
    data = rows.toPandas()
    years = sorted(data.year.unique())
    assert sorted(found) == years[1:]
    for year in years[1:]:
        old, new = data[data.year < year], data[data.year == year]
        x = lambda d: np.column_stack([np.ones(len(d)), d[list(models.FEATURES)].to_numpy(float)])
        spread = x(old)[:, 1:].std(0)
        if (spread < 1e-9).any() or np.linalg.matrix_rank((x(old)[:, 1:] - x(old)[:, 1:].mean(0)) / spread, tol=1e-4) < len(spread):
            assert found[year].rmse is None  # as in a first year without weekends
            continue
        w = np.linalg.lstsq(x(old), old.sale_dollars.to_numpy(), rcond=None)[0]
        e, r = new.sale_dollars.to_numpy() - x(new) @ w, found[year]
        assert (r.train_records, r.test_records) == (len(old), len(new))
        np.testing.assert_allclose([r.rmse, r.mae, r.bias], [np.sqrt((e**2).mean()), np.abs(e).mean(), e.mean()], rtol=1e-6)
        assert r.r2_score == pytest.approx(1 - (e**2).mean() / new.sale_dollars.var(ddof=0), rel=1e-6)


def test_dependent_features_give_no_figures(spark, ledger):
    rows = models.training_rows(ledger[2].where("is_weekend = 0"), keep=["year"])
    found = least_squares.yearly_backtest(rows).collect()
    assert found and all(r.train_records and r.rmse is None and r.r2_score is None and r.bias is None for r in found)
    assert least_squares.yearly_backtest(rows.limit(0)).collect() == []
