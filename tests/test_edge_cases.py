"""Hand-built rows for the cleaning rules, features, rankings and empty inputs."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import clean, models, quality, totals
from ledgerline.plans import layers
from ledgerline.sources.schemas import INVOICE_LINE_SCHEMA, LINE_COLUMNS, SchemaMismatch

NAN = float("nan")


def line(i, date, amount, bottles, litres, store="100", city="ALDER", category="1031100", item="5001"):
    values = {c: None for c in LINE_COLUMNS}
    values.update(
        invoice_line_id=f"INV-{i}",
        date=date,
        store_number=store,
        store_name="STORE",
        city=city,
        category=category,
        item_number=item,
        bottles_sold=bottles,
        sale_dollars=amount,
        volume_sold_liters=litres,
    )
    return tuple(values[c] for c in LINE_COLUMNS)


D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        line(1, D(2024, 1, 8), 30.0, 3, 2.25),  # Monday
        line(1, D(2024, 1, 8), 30.0, 3, 2.25),  # exact copy
        line(2, D(2024, 1, 8), 30.0, 3, 2.25),  # same values, another id
        line(3, D(2022, 1, 1), 8.0, 1, 1.0),  # Saturday on the year bound
        line(4, D(2021, 12, 31), 8.0, 1, 1.0),  # Friday before it
        line(5, D(2024, 3, 31), 10.0, 3, 1.0),  # Sunday
        line(6, D(2024, 1, 8), None, 3, 1.0),
        line(7, D(2024, 1, 8), 0.0, 3, 1.0),
        line(8, D(2024, 1, 8), -5.0, -3, 1.0),
        line(9, D(2024, 1, 8), 5.0, None, 1.0),
        line(10, D(2024, 1, 8), 5.0, 0, 1.0),
        line(11, D(2024, 1, 8), 5.0, 1, None),
        line(12, D(2024, 1, 8), 5.0, 1, 0.0),
        line(13, D(2024, 2, 29), 5.0, 1, 0.5, city=None, category=None),
        line(14, None, 5.0, 1, 0.5),  # null date
        line(15, D(2024, 1, 8), NAN, 1, 0.5),  # NaN amount
    ]
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_cleaning_rules(edge):
    valid = clean.keep_valid(edge)
    ids = sorted(r.invoice_line_id for r in valid.collect())
    assert ids == sorted(["INV-1", "INV-1", "INV-2", "INV-3", "INV-4", "INV-5", "INV-13", "INV-14", "INV-15"])
    bad = {r.invoice_line_id: r.reasons for r in clean.invalid_rows(edge).collect()}
    assert bad == {
        "INV-6": ["sale_dollars"],
        "INV-7": ["sale_dollars"],
        "INV-8": ["sale_dollars", "bottles_sold"],
        "INV-9": ["bottles_sold"],
        "INV-10": ["bottles_sold"],
        "INV-11": ["volume_sold_liters"],
        "INV-12": ["volume_sold_liters"],
    }
    assert clean.keep_valid(clean.keep_valid(edge)).count() == valid.count()


def test_gold_features_and_copies(edge):
    gold = {r.invoice_line_id: r for r in clean.gold_rows(clean.add_calendar(edge)).collect()}
    assert len(gold) == 8 and clean.gold_rows(clean.add_calendar(edge)).count() == 8
    monday = gold["INV-1"]
    assert (monday.day_of_week, monday.quarter, monday.is_weekend) == (2, 1, 0)
    assert monday.price_per_bottle == 10.0 and monday.volume_per_bottle == 0.75
    assert (gold["INV-3"].day_of_week, gold["INV-3"].is_weekend) == (7, 1)
    assert (gold["INV-4"].day_of_week, gold["INV-4"].quarter) == (6, 4)
    assert (gold["INV-5"].day_of_week, gold["INV-5"].is_weekend) == (1, 1)
    assert gold["INV-5"].price_per_bottle == 10.0 / 3
    nd = gold["INV-14"]
    assert (nd.year, nd.month, nd.day_of_week, nd.quarter, nd.is_weekend) == (None, None, None, None, 0)
    assert math.isnan(gold["INV-15"].price_per_bottle)
    since = {r.invoice_line_id for r in clean.since_year(clean.gold_rows(clean.add_calendar(edge)), 2022).collect()}
    assert "INV-3" in since and "INV-4" not in since and "INV-14" not in since
    kept = models.training_rows(clean.gold_rows(clean.add_calendar(edge)), keep=["invoice_line_id"]).collect()
    assert {"INV-14", "INV-15"}.isdisjoint({r.invoice_line_id for r in kept})


def test_removal_breakdown_law(edge):
    r = clean.removal_breakdown(edge).first()
    assert r.records_read == 16 and r.invalid_rows == 7 and r.duplicates_removed == 1 and r.records_cleaned == 8
    assert r.bad_sale_dollars == 3 and r.bad_bottles_sold == 3 and r.bad_volume == 2
    assert r.records_read == r.invalid_rows + r.duplicates_removed + r.records_cleaned


def test_null_groups_and_nan_sums(edge):
    t = {r.category: r for r in totals.category_totals(edge).collect()}
    assert t[None].tx == 1 and t[None].sales == 5.0
    assert math.isnan(t["1031100"].sales)


def test_tie_at_rank_ten(spark):
    rows = [line(i, D(2024, 1, 1), 10.0, 1, 1.0, category=f"C{i:02d}") for i in range(12)]
    rows.append(line(99, D(2024, 1, 1), 50.0, 1, 1.0, category=None))
    top = totals.top_categories(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)).collect()
    assert [r.category for r in top] == [None] + [f"C{i:02d}" for i in range(9)]
    ranked = totals.ranked_totals(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)).collect()
    assert [r.rank for r in ranked] == list(range(1, 11)) + [None]
    assert ranked[-1].is_total and ranked[-1].sales == 50.0 + 9 * 10.0 and ranked[-1].tx == 10


def test_store_in_two_cities(spark):
    rows = [
        line(1, D(2024, 1, 1), 10.0, 1, 1.0, store="7", city="ALDER"),
        line(2, D(2024, 1, 1), 10.0, 1, 1.0, store="7", city=" alder "),
        line(3, D(2024, 1, 1), 10.0, 1, 1.0, store="7", city="BIRCH"),
        line(4, D(2024, 1, 1), 10.0, 1, 1.0, store="8", city="Alder"),
    ]
    df = spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
    multi = quality.store_multi_city(df).collect()
    assert [(r.store_number, r.cities, r.city_count) for r in multi] == [("7", ["ALDER", "BIRCH"], 2)]
    variants = {r.city_key: (r.spellings, r.rows) for r in quality.city_spelling_variants(df).collect()}
    assert variants == {"ALDER": ([" alder ", "ALDER", "Alder"], 3)}
    assert len(totals.top_stores(df).collect()) == 4


def test_recent_months_with_gaps(spark):
    # 40 months with a sale every other month, then a gap year
    rows = [line(i, D(2015 + (i * 2) // 12, (i * 2) % 12 + 1, 1), 1.0 + i, 1, 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
    got = totals.recent_months(df, 36).collect()
    assert len(got) == 36
    months = [r.month for r in got]
    assert months == sorted(months) and months[-1] == D(2021, 7, 1)
    assert len(totals.recent_months(df, 5).collect()) == 5


def test_constant_label_gives_null_r2(spark):
    scored = spark.createDataFrame(
        [(5.0, 4.0, False), (5.0, 6.0, False), (5.0, 5.0, True)], "sale_dollars double, prediction double, is_train boolean"
    )
    r = models.split_report(scored).first()
    assert r.r2_score is None and r.rmse == 1.0 and r.mae == 1.0
    empty = models.split_report(scored.where(F.col("is_train"))).first()
    assert (empty.test_records, empty.rmse, empty.mae, empty.r2_score) == (0, None, None, None)


def test_gold_input_check_names_the_problem(spark):
    wrong = spark.createDataFrame([("x", 1)], "invoice_line_id string, sale_dollars int")
    with pytest.raises(SchemaMismatch) as err:
        layers.build_gold(wrong, "/unused")
    assert "missing" in str(err.value) and "sale_dollars is int" in str(err.value)


def test_heavy_copies_and_a_hot_store(spark):
    # a third of the rows are copies of one line, and one store has most lines
    base = [line(i, D(2020, 1 + i % 12, 1 + i % 28), 10.0 + i, 1 + i % 5, 1.0, store="9001" if i % 3 else str(i)) for i in range(600)]
    copies = [base[1]] * 300
    df = spark.createDataFrame(base + copies, INVOICE_LINE_SCHEMA).repartition(6)
    gold = clean.gold_rows(clean.add_calendar(df))
    assert gold.count() == 600
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = layers.build_gold(clean.add_calendar(df), f"{out}/gold", rows_per_file=40)
    assert (report["records_read"], report["records_cleaned"], report["records_removed"]) == (900, 600, 300)
    top = totals.top_stores(layers.read_gold(spark, f"{out}/gold"), 1).first()
    assert top.store_number == "9001"
    restated = quality.restated_lines(df).collect()
    assert restated == []


def test_forecast_series_leave_out_nan_amounts(spark):
    from ledgerline.operators import forecast

    rows = [line(i, D(2020, 1 + i % 12, 1), 10.0, 1, 1.0) for i in range(24)]
    rows.append(line(99, D(2020, 3, 5), NAN, 1, 1.0))
    gold = clean.gold_rows(clean.add_calendar(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)))
    series = forecast.monthly_series(gold).collect()
    assert len(series) == 12 and all(not math.isnan(r.sales) for r in series)


def test_audit_percentage_rounds_half_up():
    assert layers.cleaning_audit_row(800, 791)["removal_percentage"] == 1.13  # 1.125
    assert layers.cleaning_audit_row(0, 0)["removal_percentage"] is None


def test_null_date_rows_get_their_own_buckets(spark):
    rows = [line(i, None, 1.0 + i, 1, 1.0) for i in range(30)] + [line(99, D(2024, 1, 1), 5.0, 1, 1.0)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layers.build_gold(clean.add_calendar(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)), f"{out}/g", rows_per_file=10)
    import os

    null_files = [f for f in os.listdir(f"{out}/g/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__") if f.endswith(".parquet")]
    assert len(null_files) >= 2
    assert layers.read_gold(spark, f"{out}/g").count() == 31


def test_county_item_mix_laws(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline import catalog

    gold, mix = catalog.ensure_gold(spark, sf001), catalog.county_item_mix(spark, sf001)
    assert mix.columns == ["county", "year", "family", "sales", "tx", "share"]
    assert mix.agg(F.sum("tx")).first()[0] == gold.where("date IS NOT NULL").count()
    off = mix.groupBy("county", "year").agg(F.sum("share").alias("s")).where("NOT isnan(s) AND abs(s - 1) > 1e-9")
    assert off.count() == 0 and mix.select("county", "year", "family").distinct().count() == mix.count()


def test_item_anomalies_are_unusual_for_their_item(spark, sf001):
    from ledgerline import catalog

    rows = catalog.item_sales_anomalies(spark, sf001, threshold=2.0).collect()
    assert rows and all(abs(r.z) > 2 and abs(r.residual - (r.sale_dollars - r.prediction)) < 1e-6 for r in rows)


def test_store_that_moves_and_returns(spark):
    from datetime import date

    from ledgerline.operators.history import store_history

    day = lambda d: date(2024, 1, d)
    lines = [(day(1), "1 Main St", 2), (day(1), "9 Typo", 1), (day(3), " 1 main st ", 1), (day(5), "2 Oak", 1), (day(9), "1 Main St", 1), (None, "3 Elm", 1), (day(9), None, 5)]
    rows = [("7", d, "Shop", a, "Ames") for d, a, n in lines for _ in range(n)]
    got = store_history(spark.createDataFrame(rows, "store_number string, date date, store_name string, address string, city string"))
    assert [(r.valid_from, r.valid_to, r.address, r.days) for r in got.orderBy("valid_from").collect()] == [
        (day(1), day(4), "1 MAIN ST", 2), (day(5), day(8), "2 OAK", 1), (day(9), None, "1 MAIN ST", 1)
    ]
