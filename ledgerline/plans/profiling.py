"""The profiling job: every raw-data report in one run, written to one folder.

The one-row profile (counts, date range, cardinalities, amount quantiles,
nulls) is computed alongside the rankings, the latest rows, the recent
monthly series and a small random preview, all over the uncleaned lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators import profile, totals
from ledgerline.sources import sinks, storage


def profile_reports(lines: DataFrame, sample_percent: float = 0.001) -> dict[str, DataFrame]:
    return {
        "profile": profile.profile(lines),
        "completeness": profile.completeness(lines),
        "date_span": profile.date_span(lines),
        "top_categories": totals.top_categories(lines),
        "ranked_top_categories": totals.ranked_totals(lines),
        "top_stores": totals.top_stores(lines),
        "latest_rows": totals.latest_rows(lines),
        "recent_months": totals.recent_months(lines, 36),
        "sample_rows": totals.preview_sample(lines, sample_percent, 5),
    }


def run_profile(lines: DataFrame, out_dir: str, sample_percent: float = 0.001) -> dict[str, str]:
    """Write each report as Parquet under ``out_dir``; returns report name to path."""
    paths = {}
    for name, df in profile_reports(lines, sample_percent).items():
        path = storage.join(out_dir, name)
        sinks.export_parquet(df.coalesce(1), path)
        paths[name] = path
    return paths
