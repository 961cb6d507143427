"""Each query against its reference SQL statement, at two scales and on odd rows.

The odd tables hold nulls, repeated rows and repeated keys on purpose.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tillroll.plans import analysis, clicks, jobs, lines, reports

CASES = {
    "daily_country": (lines.daily_country, lines.DAILY_COUNTRY_SQL),
    "total_revenue": (lines.total_revenue, lines.TOTAL_REVENUE_SQL),
    "order_count": (lines.order_count, lines.ORDER_COUNT_SQL),
    "line_count": (lines.line_count, lines.LINE_COUNT_SQL),
    "drop_null_keys": (lines.drop_null_keys, lines.DROP_NULL_KEYS_SQL),
    "drop_cancelled": (lines.drop_cancelled, lines.DROP_CANCELLED_SQL),
    "positive_quantity": (lines.positive_quantity, lines.POSITIVE_QUANTITY_SQL),
    "clean_lines": (lines.clean_lines, lines.CLEAN_LINES_SQL),
    "normalize_lines": (lines.normalize_lines, lines.NORMALIZE_LINES_SQL),
    "parse_datetime": (lines.parse_datetime, lines.PARSE_DATETIME_SQL),
    "to_number": (lines.to_number, lines.TO_NUMBER_SQL),
    "format_datetime": (lines.format_datetime, lines.FORMAT_DATETIME_SQL),
    "starts_with": (lines.starts_with, lines.STARTS_WITH_SQL),
    "multiply": (lines.multiply, lines.MULTIPLY_SQL),
    "country_count": (reports.country_count, reports.COUNTRY_COUNT_SQL),
    "safe_sum": (reports.safe_sum, reports.SAFE_SUM_SQL),
    "kpis": (reports.kpis, reports.KPIS_SQL),
    "null_key_counts": (reports.null_key_counts, reports.NULL_KEY_COUNTS_SQL),
    "negative_revenue_count": (reports.negative_revenue_count, reports.NEGATIVE_REVENUE_COUNT_SQL),
    "duplicate_key_count": (reports.duplicate_key_count, reports.DUPLICATE_KEY_COUNT_SQL),
    "quality_snapshot": (reports.quality_snapshot, reports.QUALITY_SNAPSHOT_SQL),
    "conform_curated": (reports.conform_curated, reports.CONFORM_CURATED_SQL),
    "distinct_countries": (reports.distinct_countries, reports.DISTINCT_COUNTRIES_SQL),
    "default_countries": (reports.default_countries, reports.DEFAULT_COUNTRIES_SQL),
    "filter_bounds": (reports.filter_bounds, reports.FILTER_BOUNDS_SQL),
    "revenue_by_country": (reports.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    "daily_revenue_trend": (reports.daily_revenue_trend, reports.DAILY_REVENUE_TREND_SQL),
    "top_countries": (reports.top_countries, reports.TOP_COUNTRIES_SQL),
    "row_count": (reports.row_count, reports.ROW_COUNT_SQL),
    "safe_ratio": (reports.safe_ratio, reports.SAFE_RATIO_SQL),
    "filter_countries": (reports.filter_countries, reports.FILTER_COUNTRIES_SQL),
    "filter_date_range": (reports.filter_date_range, reports.FILTER_DATE_RANGE_SQL),
    "filter_revenue_range": (reports.filter_revenue_range, reports.FILTER_REVENUE_RANGE_SQL),
    "analysis_filters": (reports.analysis_filters, reports.ANALYSIS_FILTERS_SQL),
    "filtered_kpis": (reports.filtered_kpis, reports.FILTERED_KPIS_SQL),
    "filtered_top_countries": (reports.filtered_top_countries, reports.FILTERED_TOP_COUNTRIES_SQL),
    "filtered_daily_trend": (reports.filtered_daily_trend, reports.FILTERED_DAILY_TREND_SQL),
    "filtered_quality_snapshot": (
        reports.filtered_quality_snapshot,
        reports.FILTERED_QUALITY_SNAPSHOT_SQL,
    ),
    "sessions_24h": (clicks.sessions_24h, clicks.SESSIONS_24H_SQL),
    "page_views": (clicks.page_views, clicks.PAGE_VIEWS_SQL),
    "purchases": (clicks.purchases, clicks.PURCHASES_SQL),
    "purchase_revenue": (clicks.purchase_revenue, clicks.PURCHASE_REVENUE_SQL),
    "kpis_vs_prior_window": (clicks.kpis_vs_prior_window, clicks.KPIS_VS_PRIOR_WINDOW_SQL),
    "weekday_revenue": (clicks.weekday_revenue, clicks.WEEKDAY_REVENUE_SQL),
    "share_of_peak": (clicks.share_of_peak, clicks.SHARE_OF_PEAK_SQL),
    "percent_change": (clicks.percent_change, clicks.PERCENT_CHANGE_SQL),
    "to_date": (lines.to_date, lines.TO_DATE_SQL),
    "daily_country_job": (jobs.daily_country_batch, lines.DAILY_COUNTRY_SQL),
    "normalize_extract_job": (jobs.normalize_extract, jobs.NORMALIZE_EXTRACT_JOB_SQL),
    "retail_batch_run": (jobs.retail_batch, jobs.RETAIL_BATCH_RUN_SQL),
    "parquet_single_file_sink": (jobs.parquet_single_file_sink, jobs.CURATED_ROWS_SQL),
    "zone_publish": (jobs.zone_publish, jobs.ZONE_ROWS_SQL),
    "daily_clickstream_job": (jobs.daily_clickstream, jobs.DAILY_CLICKSTREAM_SQL),
    "frequently_bought_together": (analysis.frequently_bought_together, analysis.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    "customer_retention": (analysis.customer_retention, analysis.CUSTOMER_RETENTION_SQL),
    "customer_rfm_scores": (analysis.customer_rfm_scores, analysis.CUSTOMER_RFM_SCORES_SQL),
    "returns_matched_to_sales": (analysis.returns_matched_to_sales, analysis.RETURNS_MATCHED_TO_SALES_SQL),
    "merge_country_spellings": (analysis.merge_country_spellings, analysis.MERGE_COUNTRY_SPELLINGS_SQL),
    "rejected_lines_by_file": (jobs.rejected_lines_by_file, jobs.REJECTED_LINES_BY_FILE_SQL),
    "conversion_by_referrer": (clicks.conversion_by_referrer, clicks.CONVERSION_BY_REFERRER_SQL),
    "late_line_restatements": (analysis.late_line_restatements, analysis.LATE_LINE_RESTATEMENTS_SQL),
    "date_partitioned_landing": (jobs.date_partitioned_landing, jobs.LANDED_RANGE_SQL),
}

ORDERED = {"daily_revenue_trend", "top_countries", "filtered_daily_trend", "filtered_top_countries",
           "weekday_revenue", "share_of_peak", "percent_change"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    root_dir = os.environ.get("TEST_DATA_DIR")
    if not root_dir:
        pytest.skip("TEST_DATA_DIR is not set")
    root = os.path.join(root_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    query, sql = CASES[name]
    df = query(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)
