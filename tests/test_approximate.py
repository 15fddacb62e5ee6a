"""Approximate reports checked against exact answers computed with pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from ledgerline import catalog


def _lines(src):
    return pd.read_parquet(f"{src}/invoice_lines.parquet")


def _rank_ok(values: np.ndarray, got: float, q: float, slack: int) -> bool:
    """``got`` is a value of ``values`` whose ascending rank is within ``slack`` of ceil(q * n)."""
    v = np.sort(values)  # NaN sorts last, above every number
    n = len(v)
    want = max(1, math.ceil(q * n))
    if np.isnan(got):
        hits = np.flatnonzero(np.isnan(v))
    else:
        hits = np.flatnonzero(v == got)
    if hits.size == 0:
        return False
    lo, hi = hits.min() + 1, hits.max() + 1
    return lo - slack <= want <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_profile_quantiles_within_one_percent(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    amounts = _lines(src).sale_dollars.dropna().to_numpy()
    got = catalog.profile_raw_sales(spark, src).first()
    slack = max(1, int(0.01 * len(amounts)))
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(amounts, getattr(got, name), q, slack), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_counts_exact(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    p = _lines(src)
    got = catalog.profile_raw_sales(spark, src).first()
    assert got.row_count == len(p)
    assert got.stores == p.store_number.nunique()
    assert got.cities == p.city.nunique()
    assert got.items == p.item_number.nunique()
    assert got.categories == p.category.nunique()
    assert got.sale_nulls == p.sale_dollars.isna().sum() - np.isnan(p.sale_dollars.dropna()).sum()
    assert got.cat_nulls == p.category.isna().sum()
    assert got.city_nulls == p.city.isna().sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_cardinalities_within_five_percent(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    p = _lines(src)
    got = catalog.approx_cardinalities(spark, src).first()
    for name, col in [("stores", "store_number"), ("cities", "city"), ("items", "item_number"), ("categories", "category")]:
        exact = p[col].nunique()
        assert abs(getattr(got, name) - exact) <= 0.05 * exact, name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_top_items_law(spark, data_dir, scale):
    src = f"{data_dir}/{scale}"
    p = _lines(src)
    n = len(p)
    counts = p.item_number.value_counts()
    tenth = counts.iloc[min(9, len(counts) - 1)]
    got = catalog.approx_top_items(spark, src).toPandas()
    assert len(got) == min(10, len(counts))
    for item, lines in zip(got.item_number, got.lines):
        assert abs(lines - counts[item]) <= 0.001 * n
        assert counts[item] >= tenth - 0.002 * n
    must = set(counts[counts > tenth + 0.002 * n].index)
    assert must <= set(got.item_number)


def test_category_price_quantiles_rank_law(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001).select("category", "price_per_bottle").toPandas()
    got = catalog.category_price_quantiles(spark, sf001).toPandas()
    assert len(got) == gold.category.nunique(dropna=False)
    for r in got.itertuples():
        grp = gold[gold.category.isna()] if r.category is None else gold[gold.category == r.category]
        v = grp.price_per_bottle.to_numpy(dtype=float)
        assert r.rows == len(v)
        slack = max(1, int(0.01 * len(v)))
        assert _rank_ok(v, r.p50_price, 0.5, slack)
        assert _rank_ok(v, r.p90_price, 0.9, slack)


def test_sample_rows_law(spark, sf001):
    preview_cols = ["date", "store_number", "city", "category", "item_number", "sale_dollars", "bottles_sold"]
    got = catalog.sample_rows(spark, sf001).toPandas()
    assert list(got.columns) == preview_cols
    assert len(got) <= 5
    from ledgerline.operators import totals
    from ledgerline.sources import tables

    big = totals.preview_sample(tables.invoice_lines(spark, sf001), percent=50.0, n=5, seed=7).toPandas()
    assert len(big) == 5
    pool = pd.Series([_key(r) for r in _lines(sf001)[preview_cols].itertuples(index=False)]).value_counts()
    drawn = pd.Series([_key(r) for r in big.itertuples(index=False)]).value_counts()
    for row, k in drawn.items():
        assert pool.get(row, 0) >= k


def _key(row) -> tuple:
    out = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
            out.append(None)
        elif isinstance(v, (int, float, np.integer, np.floating)):
            out.append(float(v))
        else:
            out.append(str(v))
    return tuple(out)
