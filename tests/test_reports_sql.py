"""Each report against its DuckDB statement of the same result."""

import pytest

from ledgerline import catalog
from ledgerline import catalog_sql as q
from tests.frames import duck_rows, spark_rows, table_views

CASES = {
    "top_categories": q.TOP_CATEGORIES_SQL,
    "top_stores": q.TOP_STORES_SQL,
    "category_totals": q.CATEGORY_TOTALS_SQL,
    "store_city_totals": q.STORE_CITY_TOTALS_SQL,
    "monthly_totals": q.MONTHLY_TOTALS_SQL,
    "recent_months": q.RECENT_MONTHS_SQL,
    "latest_rows": q.LATEST_ROWS_SQL,
    "completeness": q.COMPLETENESS_SQL,
    "ranked_top_categories": q.RANKED_TOP_CATEGORIES_SQL,
    "date_span": q.DATE_SPAN_SQL,
    "calendar_features": q.CALENDAR_FEATURES_SQL,
    "unit_ratios": q.UNIT_RATIOS_SQL,
    "keep_valid": q.KEEP_VALID_SQL,
    "dedupe_rows": q.DEDUPE_ROWS_SQL,
    "invalid_rows_quarantine": q.INVALID_ROWS_QUARANTINE_SQL,
    "removal_breakdown": q.REMOVAL_BREAKDOWN_SQL,
    "restated_lines": q.RESTATED_LINES_SQL,
    "store_multi_city": q.STORE_MULTI_CITY_SQL,
    "store_history": q.STORE_HISTORY_SQL,
    "city_spelling_variants": q.CITY_SPELLING_VARIANTS_SQL,
    "category_code_check": q.CATEGORY_CODE_CHECK_SQL,
    "gold_top_categories": q.GOLD_TOP_CATEGORIES_SQL,
    "gold_top_stores": q.GOLD_TOP_STORES_SQL,
    "gold_monthly_totals": q.GOLD_MONTHLY_TOTALS_SQL,
    "gold_summary": q.GOLD_SUMMARY_SQL,
    "weekday_totals": q.WEEKDAY_TOTALS_SQL,
    "quarterly_totals": q.QUARTERLY_TOTALS_SQL,
    "yearly_totals": q.YEARLY_TOTALS_SQL,
    "category_unit_prices": q.CATEGORY_UNIT_PRICES_SQL,
    "top_items": q.TOP_ITEMS_SQL,
    "monthly_category_totals": q.MONTHLY_CATEGORY_TOTALS_SQL,
    "store_item_daily_totals": q.STORE_ITEM_DAILY_TOTALS_SQL,
    "large_ticket_share": q.LARGE_TICKET_SHARE_SQL,
    "family_totals": q.FAMILY_TOTALS_SQL,
    "gold_since_year": q.GOLD_SINCE_YEAR_SQL,
    "build_gold": q.BUILD_GOLD_SQL,
    "build_bronze": q.BUILD_BRONZE_SQL,
    "cleaning_audit": q.CLEANING_AUDIT_SQL,
    "cleaning_audit_by_month": q.CLEANING_AUDIT_BY_MONTH_SQL,
    "keyed_split": q.KEYED_SPLIT_SQL,
    "split_counts": q.SPLIT_COUNTS_SQL,
    "apply_revisions": q.APPLY_REVISIONS_SQL,
    "merge_revisions_into_gold": q.MERGE_REVISIONS_INTO_GOLD_SQL,
    "refresh_gold_months": q.REFRESH_GOLD_MONTHS_SQL,
    "revision_lag_stats": q.REVISION_LAG_STATS_SQL,
    "land_revisions": q.LAND_REVISIONS_SQL,
    "stream_dedupe_revisions": q.STREAM_DEDUPE_REVISIONS_SQL,
    "stream_monthly_totals": q.STREAM_MONTHLY_TOTALS_SQL,
    "stream_delivery_daily_counts": q.STREAM_DELIVERY_DAILY_COUNTS_SQL,
    "stream_gold_lines": q.STREAM_GOLD_LINES_SQL,
    "validate_export": q.VALIDATE_EXPORT_SQL,
    "compare_gold_runs": q.COMPARE_GOLD_RUNS_SQL,
    "vendor_totals": q.VENDOR_TOTALS_SQL,
    "county_month_totals": q.COUNTY_MONTH_TOTALS_SQL,
    "item_price_history": q.ITEM_PRICE_HISTORY_SQL,
    "return_lines": q.RETURN_LINES_SQL,
    "vendor_share_by_category": q.VENDOR_SHARE_BY_CATEGORY_SQL,
    "store_activity_gaps": q.STORE_ACTIVITY_GAPS_SQL,
    "item_affinities": q.ITEM_AFFINITIES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, name, scale):
    src = f"{data_dir}/{scale}"
    df = getattr(catalog, name)(spark, src)
    cols, expected = duck_rows(CASES[name], table_views(src))
    assert df.columns == cols
    assert spark_rows(df) == expected


# sf0.1 holds gold rows with a NaN amount, which the smaller tables lack.
NAN_SENSITIVE = ["gold_summary", "gold_top_categories", "category_unit_prices", "top_categories", "weekday_totals"]


@pytest.mark.parametrize("name", NAN_SENSITIVE)
def test_nan_amounts_propagate(spark, data_dir, name):
    src = f"{data_dir}/sf0.1"
    df = getattr(catalog, name)(spark, src)
    cols, expected = duck_rows(CASES[name], table_views(src))
    assert df.columns == cols
    assert spark_rows(df) == expected
