"""The profile kept by month, against exact figures of all rows up to each month."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.sources import tables


def check(rows, lines):
    """Every row of a profile against the lines up to its month."""
    lines = lines.assign(month=[d and d.replace(day=1) for d in lines.date])
    assert sorted(m for m in rows if m) == sorted({m for m in lines.month if m}) and None in rows
    for month, r in rows.items():
        part = lines if month is None else lines[[m is not None and m <= month for m in lines.month]]
        assert r.row_count == len(part)
        assert (r.sale_nulls, r.cat_nulls, r.city_nulls) == tuple(sum(v is None for v in part[c]) for c in ("sale_dollars", "category", "city"))
        for name, column in (("stores", "store_number"), ("cities", "city"), ("items", "item_number"), ("categories", "category")):
            assert getattr(r, name) == pytest.approx(part[column].nunique(), rel=0.05)
        amounts = np.sort([v for v in part.sale_dollars if v is not None])
        for q in (0.5, 0.9, 0.99):
            found = getattr(r, f"p{round(q * 100)}")
            if not len(amounts):
                assert found is None
                continue
            low, high = (np.searchsorted(amounts, found, side) for side in ("left", "right"))
            slack, wanted = max(1, 0.01 * len(amounts)), math.ceil(q * len(amounts))
            assert low < high and low + 1 - slack <= wanted <= high + slack


def collected(df):
    return {r.month: r for r in df.collect()}


def plain(lines):
    """The profile's columns as Python objects; missing amounts are None, NaN stays."""
    import pandas as pd

    rows = lines.select("date", "sale_dollars", "category", "city", "store_number", "item_number").collect()
    return pd.DataFrame({c: pd.Series([r[c] for r in rows], dtype=object) for c in lines.columns if c in rows[0]})


def test_profile_of_each_month(spark, sf01):
    check(collected(catalog.update_profile(spark, sf01)), plain(tables.invoice_lines(spark, sf01)))
