"""Dashboard reports over the curated per-country daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import read_table
from tillroll.operators import curated, filters

CURATED = "country_day_totals"

# Example selections a dashboard user starts from.
EXAMPLE_COUNTRIES = ["France", "Germany", "United Kingdom"]
EXAMPLE_DATE_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
EXAMPLE_REVENUE_RANGE = (0.0, 5000.0)


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CURATED)


def _filtered(spark: SparkSession, root: str) -> DataFrame:
    return filters.analysis_filters(_curated(spark, root))


def country_count(spark: SparkSession, root: str) -> DataFrame:
    return curated.country_count(_curated(spark, root))


def safe_sum(spark: SparkSession, root: str) -> DataFrame:
    return curated.safe_sums(_curated(spark, root))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return curated.kpis(_curated(spark, root))


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return curated.null_key_counts(_curated(spark, root))


def negative_revenue_count(spark: SparkSession, root: str) -> DataFrame:
    return curated.negative_revenue_count(_curated(spark, root))


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    return curated.duplicate_key_count(_curated(spark, root))


def quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return curated.quality_snapshot(_curated(spark, root))


def conform_curated(spark: SparkSession, root: str) -> DataFrame:
    return curated.conform_curated(_curated(spark, root))


def distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    return curated.distinct_countries(_curated(spark, root))


def default_countries(spark: SparkSession, root: str) -> DataFrame:
    return curated.default_countries(_curated(spark, root))


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    return curated.filter_bounds(_curated(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return curated.revenue_by_country(_curated(spark, root))


def daily_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return curated.daily_revenue_trend(_curated(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return curated.top_countries(_curated(spark, root))


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    return curated.sort_by_date(_curated(spark, root))


def sorted_preview(spark: SparkSession, root: str) -> DataFrame:
    return curated.sorted_preview(_curated(spark, root))


def limit_preview(spark: SparkSession, root: str) -> DataFrame:
    return curated.limit_preview(_curated(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    return curated.row_count(_curated(spark, root))


def safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return curated.revenue_per_order(_curated(spark, root))


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    return curated.format_metrics(_curated(spark, root))


def filter_countries(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_countries(_curated(spark, root), EXAMPLE_COUNTRIES)


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_date_range(_curated(spark, root), *EXAMPLE_DATE_RANGE)


def filter_revenue_range(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_revenue_range(_curated(spark, root), *EXAMPLE_REVENUE_RANGE)


def analysis_filters(spark: SparkSession, root: str) -> DataFrame:
    return _filtered(spark, root)


def filtered_sorted_preview(spark: SparkSession, root: str) -> DataFrame:
    """The rows left by the dashboard's default filters, by date, then country."""
    return curated.sorted_preview(_filtered(spark, root))


def filtered_kpis(spark: SparkSession, root: str) -> DataFrame:
    return curated.kpis(_filtered(spark, root))


def filtered_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return curated.top_countries(_filtered(spark, root))


def filtered_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return curated.daily_revenue_trend(_filtered(spark, root))


def filtered_quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return curated.quality_snapshot(_filtered(spark, root))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; the tests compare each query above with its statement.

_DATE_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$'"
CURATED_DATE_SQL = (
    f"CASE WHEN regexp_matches(trim(invoice_date), {_DATE_TEXT})"
    " THEN try_cast(substr(trim(invoice_date), 1, 10) AS DATE) END"
)

DATED_SQL = f"""
SELECT country, {CURATED_DATE_SQL} AS invoice_date, total_revenue, order_count, line_count
FROM country_day_totals
"""

COUNTRY_COUNT_SQL = "SELECT COUNT(DISTINCT country) AS countries FROM country_day_totals"

SAFE_SUM_SQL = """
SELECT COALESCE(SUM(total_revenue), 0.0) AS revenue,
       CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS orders
FROM country_day_totals
"""

_KPIS = """
SELECT row_count, countries, orders, revenue,
       CASE WHEN orders = 0 THEN 0.0 ELSE revenue / orders END AS avg_order_value
FROM (SELECT COUNT(*) AS row_count, COUNT(DISTINCT country) AS countries,
             CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS orders,
             COALESCE(SUM(total_revenue), 0.0) AS revenue
      FROM {src})
"""

KPIS_SQL = _KPIS.format(src="country_day_totals")

NULL_KEY_COUNTS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE country IS NULL) AS null_country,
       COUNT(*) FILTER (WHERE {CURATED_DATE_SQL} IS NULL) AS null_date
FROM country_day_totals
"""

NEGATIVE_REVENUE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE total_revenue < 0) AS negative_revenue FROM country_day_totals
"""

DUPLICATE_KEY_COUNT_SQL = f"""
SELECT (SELECT COUNT(*) FROM country_day_totals)
     - (SELECT COUNT(*) FROM (SELECT DISTINCT country, invoice_date FROM ({DATED_SQL})))
       AS duplicate_keys
"""

_QUALITY = """
SELECT COUNT(*) FILTER (WHERE country IS NULL) AS null_country,
       COUNT(*) FILTER (WHERE invoice_date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE total_revenue < 0) AS negative_revenue,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT country, invoice_date FROM ({src})))
         AS duplicate_keys
FROM ({src})
"""

QUALITY_SNAPSHOT_SQL = _QUALITY.format(src=DATED_SQL)

CONFORM_CURATED_SQL = DATED_SQL

DISTINCT_COUNTRIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country) AS INTEGER) AS position, country
FROM (SELECT DISTINCT country FROM country_day_totals WHERE country IS NOT NULL)
"""

DEFAULT_COUNTRIES_SQL = f"SELECT * FROM ({DISTINCT_COUNTRIES_SQL}) WHERE position <= 8"

FILTER_BOUNDS_SQL = f"""
SELECT MIN(invoice_date) AS min_date, MAX(invoice_date) AS max_date,
       MIN(total_revenue) AS min_revenue, MAX(total_revenue) AS max_revenue
FROM ({DATED_SQL})
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT country, COALESCE(SUM(total_revenue), 0.0) AS total_revenue
FROM country_day_totals WHERE country IS NOT NULL GROUP BY country
"""

_TREND = """
SELECT invoice_date, COALESCE(SUM(total_revenue), 0.0) AS total_revenue
FROM ({src}) WHERE invoice_date IS NOT NULL GROUP BY invoice_date ORDER BY invoice_date
"""

DAILY_REVENUE_TREND_SQL = _TREND.format(src=DATED_SQL)

_TOP = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, country) AS INTEGER) AS rank,
       country, total_revenue
FROM (SELECT country, COALESCE(SUM(total_revenue), 0.0) AS total_revenue
      FROM ({src}) WHERE country IS NOT NULL GROUP BY country)
ORDER BY rank LIMIT 15
"""

TOP_COUNTRIES_SQL = _TOP.format(src="country_day_totals")

ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count, COUNT(*) = 0 AS empty FROM country_day_totals"

SAFE_RATIO_SQL = """
SELECT country, invoice_date, total_revenue, order_count,
       CASE WHEN total_revenue IS NULL THEN NULL
            WHEN order_count = 0 THEN 0.0
            ELSE total_revenue / order_count END AS ratio
FROM country_day_totals
"""

FILTER_COUNTRIES_SQL = """
SELECT * FROM country_day_totals WHERE country IN ('France', 'Germany', 'United Kingdom')
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({DATED_SQL})
WHERE invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
   OR NOT EXISTS (SELECT 1 FROM ({DATED_SQL}) WHERE invoice_date IS NOT NULL)
"""

FILTER_REVENUE_RANGE_SQL = """
SELECT * FROM country_day_totals
WHERE total_revenue BETWEEN 0 AND 5000
   OR NOT COALESCE((SELECT MIN(total_revenue) < MAX(total_revenue) FROM country_day_totals), FALSE)
"""

ANALYSIS_FILTERS_SQL = f"""
WITH step1 AS (
  SELECT * FROM ({DATED_SQL})
  WHERE country IN (SELECT country FROM ({DEFAULT_COUNTRIES_SQL}))
), step2 AS (
  SELECT * FROM step1
  WHERE NOT EXISTS (SELECT 1 FROM step1 WHERE invoice_date IS NOT NULL)
     OR invoice_date BETWEEN (SELECT MIN(invoice_date) FROM step1)
                         AND (SELECT MAX(invoice_date) FROM step1)
)
SELECT * FROM step2
WHERE NOT COALESCE((SELECT MIN(total_revenue) < MAX(total_revenue) FROM step2), FALSE)
   OR total_revenue BETWEEN (SELECT MIN(total_revenue) FROM step2)
                        AND (SELECT MAX(total_revenue) FROM step2)
"""

FILTERED_KPIS_SQL = _KPIS.format(src=f"({ANALYSIS_FILTERS_SQL})")

FILTERED_TOP_COUNTRIES_SQL = _TOP.format(src=ANALYSIS_FILTERS_SQL)

FILTERED_DAILY_TREND_SQL = _TREND.format(src=ANALYSIS_FILTERS_SQL)

FILTERED_QUALITY_SNAPSHOT_SQL = _QUALITY.format(src=ANALYSIS_FILTERS_SQL)
