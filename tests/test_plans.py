"""Physical plans: pushdown, partition pruning, partial aggregation, no Python in the hot path."""

import contextlib
import io

import pytest

from ledgerline import catalog
from ledgerline.operators import clean
from ledgerline.plans import layers


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_valid_filter_reaches_the_scan(spark, sf001):
    p = plan(catalog.keep_valid(spark, sf001))
    for f in ("IsNotNull(sale_dollars)", "GreaterThan(sale_dollars,0.0)", "GreaterThan(bottles_sold,0)", "GreaterThan(volume_sold_liters,0.0)"):
        assert f in p.split("PushedFilters: ")[1].split("\n")[0]


def test_year_filter_prunes_partitions(spark, sf001):
    p = plan(catalog.gold_since_year(spark, sf001))
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p and ">= 2022)" in p


def test_projection_reads_only_needed_columns(spark, sf001):
    p = plan(catalog.top_categories(spark, sf001))
    assert "ReadSchema: struct<category:string,sale_dollars:double>" in p
    assert "TakeOrderedAndProject" in p


def test_dedupe_aggregates_before_the_shuffle(spark, sf001):
    bronze = catalog.ensure_bronze(spark, sf001)
    p = plan(clean.gold_rows(bronze))
    tree = p.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    # partial aggregate below the exchange, final above it
    assert tree.count("HashAggregate (") == 2
    assert tree.index("HashAggregate (") < tree.index("Exchange (") < tree.rindex("HashAggregate (")


def test_last_change_is_a_partial_aggregate(spark, sf001):
    from ledgerline.operators import revisions
    from ledgerline.sources import tables

    p = plan(revisions.last_changes(revisions.distinct_revisions(tables.revisions(spark, sf001))))
    assert "Window" not in p
    assert "partial_max" in p or "partial_first" in p


@pytest.mark.parametrize(
    "name",
    [
        "profile_raw_sales",
        "gold_top_categories",
        "apply_revisions",
        "restated_lines",
        "family_totals",
        "linear_predictions",
        "cleaning_audit_by_month",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(catalog, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_gold_read_recovers_partition_columns(spark, sf001):
    gold = catalog.ensure_gold(spark, sf001)
    assert gold.columns == layers.GOLD_COLUMNS
    assert dict(gold.dtypes)["year"] == "int" and dict(gold.dtypes)["month"] == "int"
