"""Properties of the cleaning rules over generated lines."""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import clean
from ledgerline.sources.schemas import INVOICE_LINE_SCHEMA, LINE_COLUMNS

NAN = float("nan")
amounts = st.sampled_from([None, NAN, 0.0, -3.5, 4.25, 10.0, 120.75])
bottles = st.sampled_from([None, 0, -2, 1, 6])
litres = st.sampled_from([None, 0.0, -1.0, 0.75, 1.5])
dates = st.sampled_from([None, dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2024, 2, 29)])
ids = st.sampled_from(["INV-1", "INV-2", "INV-3"])
cities = st.sampled_from([None, "ALDER", "alder", " ALDER"])


@st.composite
def lines(draw):
    base = draw(
        st.lists(st.tuples(ids, dates, cities, amounts, bottles, litres), min_size=0, max_size=25)
    )
    # repeat some rows so copies are common
    repeats = draw(st.lists(st.integers(min_value=0, max_value=max(len(base) - 1, 0)), max_size=10)) if base else []
    return base + [base[i] for i in repeats]


def _row(t):
    i, d, city, amount, qty, vol = t
    values = {c: None for c in LINE_COLUMNS}
    values.update(
        invoice_line_id=i, date=d, city=city, store_number="7", store_name="S", item_number="1",
        sale_dollars=amount, bottles_sold=qty, volume_sold_liters=vol,
    )
    return tuple(values[c] for c in LINE_COLUMNS)


def _valid(x) -> bool:
    # NaN is greater than every number in Spark, so it passes "> 0".
    return x is not None and (isinstance(x, float) and math.isnan(x) or x > 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=lines())
def test_cleaning_laws(spark, data):
    df = spark.createDataFrame([_row(t) for t in data], INVOICE_LINE_SCHEMA)
    kept = [t for t in data if _valid(t[3]) and _valid(t[4]) and _valid(t[5])]
    # pandas treats NaN as equal to NaN in drop_duplicates, as Spark's grouping does
    expected_distinct = len(pd.DataFrame(kept, columns=list("abcdef"), dtype=object).astype(str).drop_duplicates())
    valid = clean.keep_valid(df)
    assert valid.count() == len(kept)
    assert clean.keep_valid(valid).count() == len(kept)
    r = clean.removal_breakdown(df).first()
    assert r.records_read == len(data)
    assert r.invalid_rows == len(data) - len(kept)
    assert r.records_cleaned == expected_distinct
    assert r.records_read == r.invalid_rows + r.duplicates_removed + r.records_cleaned
    reasons = clean.invalid_rows(df).collect()
    assert len(reasons) == r.invalid_rows and all(row.reasons for row in reasons)
