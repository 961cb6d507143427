"""Analyses of invoice lines beyond the daily figures: baskets, customers and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import read_table
from tillroll.operators import baskets, countries, customers, forecast, restatements, returns


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that at least 1 % of all invoices hold."""
    return baskets.frequent_pairs(read_table(spark, root, "invoice_lines"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue of every month after the first purchase."""
    return customers.customer_retention(read_table(spark, root, "invoice_lines"))


def late_line_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Country and day figures before and after lines that landed over a day late."""
    return restatements.late_line_restatements(read_table(spark, root, "invoice_lines"))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they buy."""
    return customers.rfm_scores(read_table(spark, root, "invoice_lines"))


def returns_matched_to_sales(spark: SparkSession, root: str) -> DataFrame:
    """Returned products with the sales that they take back."""
    return returns.match_returns(read_table(spark, root, "invoice_lines"))


def merge_country_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a country with the country's most common one."""
    return countries.merge_spellings(read_table(spark, root, "invoice_lines"))


def daily_orders_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Orders per country for the next four weeks, with the forecast of the last four beside what happened."""
    return forecast.forecast_orders(read_table(spark, root, "invoice_lines"))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; the tests compare the queries above with these.
_CLEAN = """
SELECT * FROM invoice_lines
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
  AND NOT starts_with(invoice_no, 'C') AND quantity > 0 AND NOT isnan(quantity)
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM ({_CLEAN})),
total AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM items),
products AS (SELECT stock_code, COUNT(*) AS k FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS code_a, b.stock_code AS code_b, COUNT(*) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY 1, 2)
SELECT code_a, code_b, baskets, baskets / n AS support, baskets / a.k AS confidence_ab,
       baskets / b.k AS confidence_ba, (baskets / n) / ((a.k / n) * (b.k / n)) AS lift
FROM pairs CROSS JOIN total
JOIN products a ON a.stock_code = code_a JOIN products b ON b.stock_code = code_b
WHERE baskets / n >= 0.01
"""

CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS month, line_revenue,
         date_trunc('month', MIN(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
  FROM ({_CLEAN}) WHERE customer_id IS NOT NULL),
sizes AS (SELECT cohort, COUNT(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / ANY_VALUE(cohort_size) AS retention, SUM(line_revenue) AS revenue
FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month
"""

LATE_LINE_RESTATEMENTS_SQL = f"""
WITH lines AS (SELECT *, CAST(landed_at AS DATE) - invoice_date <= 1 AS on_time FROM ({_CLEAN}))
SELECT country, invoice_date, SUM(line_revenue) FILTER (WHERE on_time) AS first_revenue,
       SUM(line_revenue) AS final_revenue,
       COUNT(DISTINCT invoice_no) FILTER (WHERE on_time) AS first_orders,
       COUNT(DISTINCT invoice_no) AS final_orders,
       COUNT(*) FILTER (WHERE on_time) AS first_lines, COUNT(*) AS final_lines
FROM lines GROUP BY country, invoice_date HAVING NOT bool_and(on_time)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id, MAX(invoice_date) AS last_day, COUNT(DISTINCT invoice_no) AS orders,
         COALESCE(SUM(line_revenue), 0.0) AS revenue
  FROM ({_CLEAN}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(MAX(last_day) OVER () - last_day AS INTEGER) AS recency_days, orders, revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_day) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY round(revenue, 4)) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER () AS id FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0),
m AS (
  SELECT r.id, s.invoice_no AS sale_no, CAST(s.invoice_datetime AS DATE) AS sale_date
  FROM r JOIN ({_CLEAN}) s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code
   AND s.invoice_datetime <= r.invoice_datetime AND s.quantity >= -r.quantity
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.invoice_datetime DESC, s.invoice_no) = 1)
SELECT invoice_no AS return_no, stock_code, customer_id, -quantity AS returned_units, -line_revenue AS refund,
       sale_no, sale_date, CAST(CAST(invoice_datetime AS DATE) - sale_date AS INTEGER) AS days_to_return
FROM r LEFT JOIN m USING (id)
"""

MERGE_COUNTRY_SPELLINGS_SQL = """
WITH s AS (
  SELECT country AS spelling, COUNT(*) AS lines, lower(strip_accents(replace(trim(country), '’', chr(39)))) AS plain
  FROM invoice_lines WHERE country IS NOT NULL GROUP BY country)
SELECT spelling, first_value(spelling) OVER (PARTITION BY plain ORDER BY lines DESC, spelling) AS country, lines FROM s
"""
