"""Named reports over a source folder.

Each function takes a session and the folder holding the ledger tables
(``invoice_lines.parquet``, ``invoice_line_revisions.parquet``,
``category_codes.parquet``) and returns a DataFrame. Reports over cleaned
data read the gold dataset of that folder, building bronze and gold first
when they are absent; the outputs live in the session's work folder (see
``ledgerline.sources.workspace``).
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clean, profile, quality, totals
from ledgerline.plans import layers
from ledgerline.sources import sinks, storage, tables
from ledgerline.sources.schemas import LINE_COLUMNS
from ledgerline.sources.workspace import Workspace


# Layers ---------------------------------------------------------------------

_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def _exclusive(path: str):
    """Serialise builds of one output path among threads of this process, so
    reports run side by side never build the same dataset twice at once."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(path, threading.Lock())
    with lock:
        yield


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """Paths of everything derived from this source folder."""
    return Workspace(spark, source_dir)


def ensure_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze of the source folder, landed first when absent."""
    ws = workspace(spark, source_dir)
    with _exclusive(ws.bronze):
        if not storage.is_complete(spark, ws.bronze):
            layers.build_bronze(tables.invoice_lines(spark, source_dir), ws.bronze, ws.report("bronze"))
    return layers.read_bronze(spark, ws.bronze)


def ensure_gold(spark: SparkSession, source_dir: str, label: str = "main") -> DataFrame:
    """Gold of ``label``, built when absent.

    A label other than 'main' is a working copy (for incremental upkeep or a
    second run); it starts as a file-for-file copy of the main gold when that
    exists, which needs no shuffle because every main file holds one month.
    """
    ws = workspace(spark, source_dir)
    path = ws.gold(label)
    if label != "main":
        ensure_gold(spark, source_dir, "main")
    with _exclusive(path):
        if _unbuilt(spark, ws, label):
            main = ws.gold("main")
            main_report = storage.read_text(spark, storage.join(ws.report("gold_main"), "report.json"))
            if label != "main" and storage.is_complete(spark, main) and main_report:
                sinks.write_partitioned(layers.read_gold(spark, main), path)
                _report_start(spark, ws, label)
            else:
                bronze = ensure_bronze(spark, source_dir)
                layers.build_gold(bronze, path, ws.report(f"gold_{label}"), label=label)
    return layers.read_gold(spark, path)


def _unbuilt(spark: SparkSession, ws: Workspace, label: str) -> bool:
    return not (storage.is_complete(spark, ws.gold(label)) and storage.is_complete(spark, ws.report(f"gold_{label}")))


def _report_start(spark: SparkSession, ws: Workspace, label: str) -> None:
    """Report that the gold of ``label`` is there and started from the main one."""
    main = json.loads(storage.read_text(spark, storage.join(ws.report("gold_main"), "report.json")))
    sinks.write_report(spark, {**main, "run_label": label, "copied_from": ws.gold("main")}, ws.report(f"gold_{label}"))


def build_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw lines as flat Parquet with year and month; return it read back."""
    ws = workspace(spark, source_dir)
    with _exclusive(ws.bronze):
        layers.build_bronze(tables.invoice_lines(spark, source_dir), ws.bronze, ws.report("bronze"))
    return layers.read_bronze(spark, ws.bronze)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild gold from bronze (replacing it) and return it read back."""
    ws = workspace(spark, source_dir)
    bronze = ensure_bronze(spark, source_dir)
    with _exclusive(ws.gold("main")):
        layers.build_gold(bronze, ws.gold("main"), ws.report("gold_main"), label="main")
    return layers.read_gold(spark, ws.gold("main"))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaning audit recorded in the gold run report."""
    ws = workspace(spark, source_dir)
    ensure_gold(spark, source_dir)
    report = spark.read.schema(layers.AUDIT_SCHEMA).json(ws.report("gold_main"))
    return report.select(*layers.AUDIT_SCHEMA.fieldNames())


def cleaning_audit_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept and removed by the gold cleaning per year and month."""
    return clean.cleaning_audit_by_month(ensure_bronze(spark, source_dir))


# Raw-line reports -------------------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.spread_if_narrow(tables.invoice_lines(spark, source_dir))


def profile_raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the raw lines: rows, date range, exact cardinalities, amount quantiles, nulls."""
    return profile.profile(_lines(spark, source_dir))


def update_profile(spark: SparkSession, source_dir: str, months: Sequence[date] = ()) -> DataFrame:
    """Approximate profile of the raw lines up to each month, and of the whole table (null month).

    When the table has changed, only the rows of ``months`` (given by their first days) are
    read, so name all that are new or were delivered again. Without ``months``, all rows are read.
    """
    from ledgerline.plans import profile_upkeep

    folder, current = Workspace(spark, source_dir, ()), workspace(spark, source_dir).base
    path, seen = folder.path("profile", "months"), folder.path("profile", "source.txt")
    lines = tables.invoice_lines(spark, source_dir)
    with _exclusive(path):
        last = storage.read_text(spark, seen)
        if months and last:
            within = [(F.col("date") >= F.lit(m)) & (F.col("date") < F.add_months(F.lit(m), 1)) for m in months]
            profile_upkeep.save_months(lines.where(reduce(or_, within)), path)
        elif last != current:
            profile_upkeep.save_months(tables.spread_if_narrow(lines), path, anew=True)
        storage.write_text(spark, seen, current)
    return profile_upkeep.cumulative_profile(profile_upkeep.read_months(spark, path))


def approx_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct-count estimates of stores, cities, items and categories (HyperLogLog++, 1% error)."""
    return profile.approx_cardinalities(_lines(spark, source_dir))


def approx_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten items with the most lines. Exact counts: the per-item partial counts are
    small, so exact is as cheap as a sketch here."""
    counts = _lines(spark, source_dir).groupBy("item_number").agg(F.count(F.lit(1)).alias("lines"))
    return totals.top_by(counts, "lines", ["item_number"], 10)


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest raw sales, with their line counts."""
    return totals.top_categories(_lines(spark, source_dir))


def top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten store and city pairs with the highest raw sales."""
    return totals.top_stores(_lines(spark, source_dir))


def latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recent raw lines, seven preview columns."""
    return totals.latest_rows(_lines(spark, source_dir))


def recent_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of the latest 36 months that have raw lines, ascending."""
    return totals.recent_months(_lines(spark, source_dir), n=36)


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """A small random preview: each raw line drawn with probability 0.001 percent, at most five."""
    return totals.preview_sample(_lines(spark, source_dir), percent=0.001, n=5)


def category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales and line count per category as stored."""
    return totals.category_totals(_lines(spark, source_dir))


def store_city_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales and line count per store and city pair."""
    return totals.store_city_totals(_lines(spark, source_dir))


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales and line count per calendar month."""
    return totals.monthly_totals(_lines(spark, source_dir))


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null share of amount, category and city, and their summed share."""
    return profile.completeness(_lines(spark, source_dir))


def ranked_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-ten category table with ranks and a total row."""
    return totals.ranked_totals(_lines(spark, source_dir), "category", 10)


def date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sale date and the history length in years."""
    return profile.date_span(_lines(spark, source_dir))


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, weekday, quarter, weekend flag and month start of every raw line."""
    from ledgerline.functions import calendar

    y, m = calendar.year_month("date")
    return _lines(spark, source_dir).select(
        "invoice_line_id",
        "date",
        y.alias("year"),
        m.alias("month"),
        calendar.day_of_week("date").alias("day_of_week"),
        calendar.quarter("date").alias("quarter"),
        calendar.is_weekend("date").alias("is_weekend"),
        calendar.month_start("date").alias("month_start"),
    )


def unit_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price per bottle and litres per bottle of every raw line."""
    from ledgerline.functions import ratios

    return _lines(spark, source_dir).select(
        "invoice_line_id",
        "sale_dollars",
        "bottles_sold",
        "volume_sold_liters",
        ratios.unit_price().alias("price_per_bottle"),
        ratios.unit_volume().alias("volume_per_bottle"),
    )


def keep_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines whose amount, quantity and volume are present and positive."""
    return clean.keep_valid(_lines(spark, source_dir))


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct raw line (all columns compared)."""
    return clean.dedupe(_lines(spark, source_dir))


def invalid_rows_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines with their failed measures, written beside gold and read back."""
    ws = workspace(spark, source_dir)
    path = ws.path("quarantine", "invoice_lines")
    sinks.export_parquet(clean.invalid_rows(_lines(spark, source_dir)), path)
    return spark.read.parquet(path).select(*LINE_COLUMNS, "reasons")


def removal_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why lines leave the cleaning: per-measure failures, invalid rows, copies, kept rows."""
    return clean.removal_breakdown(_lines(spark, source_dir))


def restated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids stored with more than one different version."""
    return quality.restated_lines(_lines(spark, source_dir))


def store_multi_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores naming two or more cities once case and outer spaces are ignored."""
    return quality.store_multi_city(_lines(spark, source_dir))


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated periods of each store's name and address."""
    from ledgerline.operators import history

    return history.store_history(_lines(spark, source_dir))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities stored in several spellings differing only in case or outer spaces."""
    return quality.city_spelling_variants(_lines(spark, source_dir))


def category_code_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored category values that are not listed codes, and whether they match once normalised."""
    return quality.category_code_check(_lines(spark, source_dir), tables.category_codes(spark, source_dir))


# Gold reports -------------------------------------------------------------------


def gold_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest sales after cleaning, with line counts."""
    return totals.top_categories(ensure_gold(spark, source_dir))


def gold_top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten store and city pairs with the highest sales after cleaning."""
    return totals.top_stores(ensure_gold(spark, source_dir))


def gold_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and bottles per year and month of gold."""
    return totals.gold_monthly_totals(ensure_gold(spark, source_dir))


def gold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row check figures of gold: rows, null dates, weekend rows, date range, totals."""
    return totals.gold_summary(ensure_gold(spark, source_dir))


def gold_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw-line profile computed on gold, to compare before and after cleaning."""
    return profile.profile(ensure_gold(spark, source_dir))


def weekday_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and mean sale per day of week after cleaning."""
    return totals.weekday_totals(ensure_gold(spark, source_dir))


def quarterly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lines per year and quarter after cleaning."""
    return totals.quarterly_totals(ensure_gold(spark, source_dir))


def yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per year after cleaning with growth against the previous calendar year."""
    return totals.yearly_totals(ensure_gold(spark, source_dir))


def category_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, lowest and highest price per bottle per category, with bottles and sales."""
    return totals.category_unit_prices(ensure_gold(spark, source_dir))


def category_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per bottle per category."""
    return totals.category_price_quantiles(ensure_gold(spark, source_dir))


def top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten items with the highest sales after cleaning, with bottles and lines."""
    return totals.top_items(ensure_gold(spark, source_dir))


def monthly_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, bottles and lines per month and category after cleaning."""
    return totals.monthly_category_totals(ensure_gold(spark, source_dir))


def store_item_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rolled up to store, item and date."""
    return totals.store_item_daily_totals(ensure_gold(spark, source_dir))


def large_ticket_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of gold lines above 300 dollars per year and month."""
    return totals.large_ticket_share(ensure_gold(spark, source_dir), 300.0)


def family_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and codes per product family, via the category list."""
    return totals.family_totals(ensure_gold(spark, source_dir), tables.category_codes(spark, source_dir))


def county_item_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each product family in a county's sales per year."""
    return totals.county_family_shares(ensure_gold(spark, source_dir), tables.category_codes(spark, source_dir))


def gold_since_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows from 2022 on, read from those year folders only."""
    return clean.since_year(ensure_gold(spark, source_dir), 2022, "subset")


def compare_gold_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold of the main run against a second, independent run over the same bronze."""
    ws = workspace(spark, source_dir)
    a = ensure_gold(spark, source_dir, "main")
    bronze = ensure_bronze(spark, source_dir)
    with _exclusive(ws.gold("second")):
        if not storage.is_complete(spark, ws.gold("second")):
            layers.build_gold(bronze, ws.gold("second"), ws.report("gold_second"), label="second")
    b = layers.read_gold(spark, ws.gold("second"))
    return quality.compare_datasets(a, b)


# Models -----------------------------------------------------------------------------


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows: the seven features in order and the sale amount."""
    from ledgerline.operators import models

    return models.features_as_array(models.assemble_features(ensure_gold(spark, source_dir)))


def keyed_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train or test side of every training row from a hash of its line id."""
    from ledgerline.plans import modeling

    return modeling.keyed_rows(ensure_gold(spark, source_dir)).select("invoice_line_id", "date", "sale_dollars", "is_train")


def split_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes of the two sides of the keyed split."""
    from ledgerline.plans import modeling

    rows = modeling.keyed_rows(ensure_gold(spark, source_dir))
    return rows.agg(
        F.count_if(F.col("is_train")).alias("train_records"),
        F.count_if(~F.col("is_train")).alias("test_records"),
    )


def linear_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients of least squares on the keyed train side."""
    from ledgerline.plans import modeling

    _, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    return modeling.coefficients_frame(spark, fit)


def linear_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out R², RMSE and MAE of the keyed least-squares model."""
    from ledgerline.operators import models
    from ledgerline.plans import modeling

    rows, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    return models.split_report(models.predict(fit, rows))


def linear_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed test rows with prediction and residual."""
    from ledgerline.operators import models
    from ledgerline.plans import modeling

    rows, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    return (
        models.predict(fit, rows.where(~F.col("is_train")))
        .withColumn("residual", F.col("sale_dollars") - F.col("prediction"))
        .select("invoice_line_id", "date", "sale_dollars", "prediction", "residual")
    )


def linear_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by their standardised least-squares coefficients."""
    from ledgerline.operators import models
    from ledgerline.plans import modeling

    rows, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    return models.standardized_weights(rows.where(F.col("is_train")), fit)


def run_linear(spark: SparkSession, source_dir: str, gold_label: str = "main") -> DataFrame:
    """The least-squares job: seeded 80/20 split, fit, held-out metrics, report JSON."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    result = modeling.linear_job(ensure_gold(spark, source_dir, gold_label))
    return modeling.save_report(result.report, ws.report("model_linear"))


def _gold_stamp(spark: SparkSession, source_dir: str, gold_label: str = "main") -> str:
    """When this gold was built."""
    report = storage.read_text(spark, storage.join(workspace(spark, source_dir).report(f"gold_{gold_label}"), "report.json"))
    return json.loads(report).get("completed_at", "") if report else ""


def _gbt(spark: SparkSession, source_dir: str, mode: str = "subset", min_year: int = 2022, gold_label: str = "main"):
    """The job's boosted-trees model, fitted once per gold build and reused."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    gold = ensure_gold(spark, source_dir, gold_label)
    label = f"gbt_{'subset' if mode == 'subset' else 'full'}_{min_year}_{gold_label}"
    stamp = _gold_stamp(spark, source_dir, gold_label)
    path = ws.path("models", label)
    with _exclusive(path):
        return gold, modeling.saved_gbt(spark, gold, path, f"{stamp}|{mode}|{min_year}", mode, min_year), path


def run_gbt(spark: SparkSession, source_dir: str, mode: str = "subset", min_year: int = 2022, gold_label: str = "main") -> DataFrame:
    """The boosted-trees job in 'subset' mode (years from ``min_year``) or any other mode (all years)."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    gold, model, _ = _gbt(spark, source_dir, mode, min_year, gold_label)
    result = modeling.gbt_job(gold, mode=mode, min_year=min_year, model=model)
    return modeling.save_report(result.report, ws.report(f"model_gbt_{'subset' if mode == 'subset' else 'full'}"))


def run_gbt_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The boosted-trees job on gold from 2022 on."""
    return run_gbt(spark, source_dir, "subset", 2022)


def run_gbt_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The boosted-trees job on all gold years."""
    return run_gbt(spark, source_dir, "full")


def gbt_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the boosted trees as the subset job does, keep the saved model, and describe its trees."""
    _, model, path = _gbt(spark, source_dir, "subset", 2022)
    trees = [
        (i, float(w), int(t.numNodes), int(t.depth), path)
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(trees, "tree INT, weight DOUBLE, nodes INT, depth INT, model_path STRING")


def gbt_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gain-based importance of the seven features in the subset boosted-trees model, ranked."""
    from ledgerline.operators import models

    _, model, _ = _gbt(spark, source_dir, "subset", 2022)
    rows = spark.createDataFrame(models.importance_rows(model), "feature STRING, _pos INT, importance DOUBLE")
    return models.rank_rows(rows, F.col("importance")).select("feature", "importance", "rank")


def export_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out least-squares predictions with line identifiers, written and read back."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    result = modeling.linear_job(ensure_gold(spark, source_dir))
    modeling.save_report(result.report, ws.report("model_linear"))
    return modeling.export_predictions(result, ws.path("predictions", "linear"))


def export_gbt_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out boosted-trees predictions with line identifiers, written and read back."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    gold, model, _ = _gbt(spark, source_dir, "subset", 2022)
    result = modeling.gbt_job(gold, mode="subset", min_year=2022, model=model)
    modeling.save_report(result.report, ws.report("model_gbt_subset"))
    return modeling.export_predictions(result, ws.path("predictions", "gbt_subset"))


def model_comparison(spark: SparkSession, source_dir: str, gold_label: str = "main") -> DataFrame:
    """Both regression models and a constant guess, measured on the same held-out lines of one gold run."""
    from ledgerline.plans import modeling

    ws = workspace(spark, source_dir)
    gold = ensure_gold(spark, source_dir, gold_label)
    return modeling.compare_models(gold, ws.path("predictions", f"comparison_{gold_label}"), ws.report(f"model_comparison_{gold_label}"))


def linear_backtest_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least-squares model of all earlier years, measured on each year."""
    from ledgerline.operators import least_squares, models

    return least_squares.yearly_backtest(models.training_rows(ensure_gold(spark, source_dir), keep=["year"]))


def update_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least-squares model before and after the delivered changes, updated without a refit."""
    from ledgerline.plans import model_upkeep

    gold = ensure_gold(spark, source_dir)
    stamp = "".join(c for c in _gold_stamp(spark, source_dir) if c.isdigit())
    path = workspace(spark, source_dir).path("models", f"linear_{stamp}")
    with _exclusive(path):
        return model_upkeep.update_linear_model(spark, gold, _revisions(spark, source_dir), path)


def large_ticket_classifier(spark: SparkSession, source_dir: str, threshold: float = 300.0) -> DataFrame:
    """Logistic classifier of lines above ``threshold`` dollars: held-out accuracy, precision, recall, F1."""
    from ledgerline.operators import models
    from ledgerline.plans import modeling

    rows = modeling.keyed_rows(ensure_gold(spark, source_dir)).withColumn(
        "label", F.when(F.col("sale_dollars") > F.lit(threshold), 1.0).otherwise(0.0)
    ).persist()
    fit = models.fit_logistic(rows.where(F.col("is_train")))
    scored = models.classify(fit, rows)
    return models.classification_report(scored)


def _unusual_lines(spark: SparkSession, source_dir: str, key: str, threshold: float) -> DataFrame:
    from ledgerline.operators import models
    from ledgerline.plans import modeling

    rows, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    flagged = models.residual_zscores(models.predict(fit, rows), key, threshold)
    return flagged.select(
        "invoice_line_id", "store_number", "item_number", "date", "sale_dollars", "prediction", "residual", "z"
    )


def sales_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Lines whose least-squares residual is more than ``threshold`` deviations from their store's mean."""
    return _unusual_lines(spark, source_dir, "store_number", threshold)


def item_sales_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Lines whose least-squares residual is more than ``threshold`` deviations from their item's mean."""
    return _unusual_lines(spark, source_dir, "item_number", threshold)


# Export check and the whole chain ------------------------------------------------------


def validate_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze checked against its source: counts, readable files, schema. Raises an error if it fails."""
    from ledgerline.plans import checks

    ensure_bronze(spark, source_dir)
    found = checks.validate_export(spark, _lines(spark, source_dir), workspace(spark, source_dir).bronze)
    checks.require_passed(found)
    return found


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    label: str = "refresh",
    model_gold_label: str = "",
    gbt_mode: str = "subset",
) -> DataFrame:
    """The whole chain under run label ``label``; the models read ``model_gold_label``'s gold if given."""
    from ledgerline.plans.refresh import full_refresh as chain

    return chain(spark, source_dir, label=label, model_gold_label=model_gold_label or None, gbt_mode=gbt_mode)


# Line changes ---------------------------------------------------------------------------


def _revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.revisions(spark, source_dir)


def _changes_workspace(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace(spark, source_dir, ("invoice_lines", "invoice_line_revisions"))


def deliveries_glob(source_dir: str) -> str:
    """Delivery files of the change table: the table itself and any later files beside it."""
    return storage.join(source_dir, "invoice_line_revisions*.parquet")


def apply_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every line after the delivered upserts and deletes."""
    from ledgerline.operators import revisions

    return revisions.apply_revisions(_lines(spark, source_dir), _revisions(spark, source_dir))


def revision_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery month: changes by kind, delay from sale to delivery, lines new to the table."""
    from ledgerline.operators import revisions

    return revisions.revision_lag_stats(_revisions(spark, source_dir), _lines(spark, source_dir))


def merge_revisions_into_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered changes into a gold copy kept for incremental upkeep."""
    from ledgerline.plans import incremental

    ensure_gold(spark, source_dir)
    gold = workspace(spark, source_dir)
    path = gold.gold("merged")
    with _exclusive(path):
        start = gold.gold("main") if _unbuilt(spark, gold, "merged") else None
        # What was applied is kept inside the gold it was applied to: both go when gold is rebuilt.
        incremental.merge_revisions_into_gold(spark, path, _revisions(spark, source_dir), storage.join(path, "_changes"), start)
        if start:
            _report_start(spark, gold, "merged")
    return layers.read_gold(spark, path)


def refresh_gold_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the touched months of a gold copy kept for month refreshes."""
    from ledgerline.plans import incremental

    ws, gold = _changes_workspace(spark, source_dir), workspace(spark, source_dir)
    ensure_gold(spark, source_dir)
    path = gold.gold("refreshed")
    with _exclusive(path):
        start = gold.gold("main") if _unbuilt(spark, gold, "refreshed") else None
        lines, revs = _lines(spark, source_dir), _revisions(spark, source_dir)
        incremental.refresh_gold_months(spark, path, lines, revs, ws.path("refresh"), start)
        if start:
            _report_start(spark, gold, "refreshed")
    return layers.read_gold(spark, path)


def score_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted amount of every valid delivered upsert, from the keyed least-squares model."""
    from ledgerline.operators import models, revisions
    from ledgerline.plans import modeling

    _, fit = modeling.keyed_linear(ensure_gold(spark, source_dir))
    upserts = revisions.valid_upserts(_revisions(spark, source_dir))
    featured = clean.add_gold_features(upserts).where(models.usable())
    return models.predict(fit, featured).select("revision_id", "invoice_line_id", "sale_dollars", "prediction")


def _stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    # Named by the folder alone: deliveries added to it continue the stream.
    ws = Workspace(spark, source_dir, ())
    return ws.path("streams", name), ws.checkpoint(name)


@contextmanager
def _one_run(spark: SparkSession, source_dir: str, name: str):
    """One run at a time per stream checkpoint within this process."""
    with _exclusive(_stream_paths(spark, source_dir, name)[1]):
        yield


def land_revisions(spark: SparkSession, source_dir: str, files_per_batch: int = 0) -> DataFrame:
    """Land deliveries into the bronze change log, exactly once; record the highest id landed."""
    import json

    from ledgerline.streaming import revisions as streams

    log, ckpt = _stream_paths(spark, source_dir, "revision_log")
    with _one_run(spark, source_dir, "revision_log"):
        landed = streams.land_stream(spark, deliveries_glob(source_dir), log, ckpt, files_per_batch=files_per_batch or None)
    top = landed.agg(F.max("revision_id")).first()[0]
    storage.write_text(spark, log + "_state.json", json.dumps({"max_revision_id": top}))
    return landed


def stream_dedupe_revisions(spark: SparkSession, source_dir: str, files_per_batch: int = 0) -> DataFrame:
    """Delivered change records, each revision once, from the stream."""
    from ledgerline.streaming import revisions as streams

    sink, ckpt = _stream_paths(spark, source_dir, "unique_revisions")
    with _one_run(spark, source_dir, "unique_revisions"):
        return streams.dedupe_stream(spark, deliveries_glob(source_dir), sink, ckpt, files_per_batch=files_per_batch or None)


def stream_monthly_totals(spark: SparkSession, source_dir: str, files_per_batch: int = 0) -> DataFrame:
    """Running sales per sale month of the delivered valid upserts."""
    from ledgerline.streaming import revisions as streams

    sink, ckpt = _stream_paths(spark, source_dir, "monthly_totals")
    with _one_run(spark, source_dir, "monthly_totals"):
        return streams.monthly_totals_stream(spark, deliveries_glob(source_dir), sink, ckpt, files_per_batch=files_per_batch or None)


def stream_delivery_daily_counts(spark: SparkSession, source_dir: str, files_per_batch: int = 0) -> DataFrame:
    """Change records per delivery day, in event-time windows."""
    from ledgerline.streaming import revisions as streams

    sink, ckpt = _stream_paths(spark, source_dir, "delivery_daily_counts")
    with _one_run(spark, source_dir, "delivery_daily_counts"):
        return streams.delivery_daily_counts_stream(spark, deliveries_glob(source_dir), sink, ckpt, files_per_batch=files_per_batch or None)


def stream_gold_lines(spark: SparkSession, source_dir: str, files_per_batch: int = 0) -> DataFrame:
    """Delivered valid upserts in gold form, appended by year and month."""
    from ledgerline.streaming import revisions as streams

    sink, ckpt = _stream_paths(spark, source_dir, "gold_lines")
    with _one_run(spark, source_dir, "gold_lines"):
        return streams.gold_lines_stream(spark, deliveries_glob(source_dir), sink, ckpt, files_per_batch=files_per_batch or None)


def stream_late_window_totals(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Weekly sales by sale date from the stream, late changes dropped by the watermark."""
    from ledgerline.streaming import revisions as streams

    sink, ckpt = _stream_paths(spark, source_dir, "late_window_totals")
    with _one_run(spark, source_dir, "late_window_totals"):
        return streams.late_window_totals_stream(spark, deliveries_glob(source_dir), sink, ckpt, files_per_batch=files_per_batch or None)


def stream_anomaly_alerts(spark: SparkSession, source_dir: str, threshold: float = 3.0, files_per_batch: int = 0) -> DataFrame:
    """Delivered lines whose amount is unusual for their store or item in the cleaned history, raised as they arrive."""
    from ledgerline.streaming import alerts

    # A changed history judges all deliveries anew.
    ws = workspace(spark, source_dir)
    history, name = ws.path("alerts", "history"), f"anomaly_alerts_{threshold:g}"
    with _exclusive(history):
        if alerts.saved_history(spark, history) is None:
            alerts.save_history(ensure_gold(spark, source_dir), history)
        return alerts.alerts_stream(
            spark, deliveries_glob(source_dir), history, ws.path("alerts", name), ws.checkpoint(name), threshold, files_per_batch or None
        )


# Forecasts and grain-level regression ------------------------------------------------------


def monthly_sales_forecast(spark: SparkSession, source_dir: str, by: str = "category", horizon: int = 6) -> DataFrame:
    """Forecast of next months' sales per category (or ``by``), evaluated on the latest months."""
    from ledgerline.operators import forecast

    return forecast.forecast(ensure_gold(spark, source_dir), key=by, horizon=horizon)


def multi_month_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Sales of every store and category in each of the next ``horizon`` months, with a backtest on the latest."""
    from ledgerline.operators import seasonal

    return seasonal.multi_month_forecast(ensure_gold(spark, source_dir), horizon)


def store_item_date_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """One boosted-trees model of daily store-item sales, with held-out metrics."""
    from ledgerline.plans import modeling

    return modeling.store_item_date_regression(ensure_gold(spark, source_dir))


def daily_bottle_demand(spark: SparkSession, source_dir: str, test_days: int = 365) -> DataFrame:
    """Bottles ordered per store, item and day of the last ``test_days`` days, predicted from earlier days; errors go to a report."""
    from ledgerline.operators import demand, models

    ws = workspace(spark, source_dir)
    path = ws.path("predictions", f"bottle_demand_{test_days}")
    with _exclusive(path):
        features = ws.path("predictions", f"staging-{uuid.uuid4().hex}")
        daily = totals.store_item_daily_totals(ensure_gold(spark, source_dir))
        sinks.export_parquet(demand.predict_demand(daily, test_days, features), path)
        storage.remove_own_folder(spark, features)
        written = spark.read.parquet(path)
        errors = written.agg(F.count(F.lit(1)).alias("test_records"), *models.error_metrics("bottles")[1:]).first()
        sinks.write_report(spark, errors.asDict(), ws.report(f"bottle_demand_{test_days}"))
    return written


# Supplier, region, price and returns views ------------------------------------------------


def vendor_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, bottles, lines and items per vendor after cleaning."""
    return totals.vendor_totals(ensure_gold(spark, source_dir))


def county_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lines per county and month after cleaning."""
    return totals.county_month_totals(ensure_gold(spark, source_dir))


def item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's unit retail price per month and its change from the previous month."""
    return totals.item_price_history(ensure_gold(spark, source_dir))


def return_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per store and month: lines, bottles and dollars given back."""
    return totals.return_lines(_lines(spark, source_dir))


def vendor_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's share of its category's sales per year after cleaning."""
    return totals.vendor_share_by_category(ensure_gold(spark, source_dir))


def store_activity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with trading months without orders between their first and last month."""
    return totals.store_activity_gaps(ensure_gold(spark, source_dir))


def item_affinities(spark: SparkSession, source_dir: str, min_share: float = 0.001) -> DataFrame:
    """Items often ordered on one invoice, and how far beyond chance."""
    from ledgerline.operators import affinity

    return affinity.item_affinities(ensure_gold(spark, source_dir), min_share)


# Named tables -------------------------------------------------------------------------------


def publish_warehouse_tables(
    spark: SparkSession, source_dir: str, source: str = "", bronze: str = "ledger_bronze", gold: str = "ledger_gold", predictions: str = "ledger_predictions",
) -> DataFrame:
    """Publish bronze, gold and held-out predictions of the table ``source`` under these names.

    Without ``source``, the folder's lines are read through a view of this session.
    """
    from ledgerline.plans import warehouse

    if not source:
        source = "ledger_invoice_lines"
        tables.invoice_lines(spark, source_dir).createOrReplaceTempView(source)
    with _exclusive(gold):
        return warehouse.publish_tables(spark, source, bronze, gold, predictions, workspace(spark, source_dir).path("tables"))
