"""Queries over invoice lines: cleaning, the daily aggregate and line-level expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import functions as fx
from tillroll.catalog import case_sensitive, read_table
from tillroll.operators import aggregate, cleaning, normalize

INVOICE_LINES = "invoice_lines"
SOURCE_LINES = "source_lines"
CURATED = "country_day_totals"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INVOICE_LINES)


def _source(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SOURCE_LINES)


def daily_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and lines per country and day over clean invoice lines."""
    return aggregate.daily_country(_lines(spark, root))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country and day over clean lines."""
    return aggregate.daily_total_revenue(_lines(spark, root))


def order_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invoices per country and day over clean lines."""
    return aggregate.daily_order_count(_lines(spark, root))


def line_count(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines per country and day."""
    return aggregate.daily_line_count(_lines(spark, root))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with all three keys present."""
    return cleaning.drop_null_keys(_lines(spark, root))


def drop_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that are not cancellations."""
    return cleaning.drop_cancelled(_lines(spark, root))


def positive_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with a quantity above zero."""
    return cleaning.positive_quantity(_lines(spark, root))


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines that pass every cleaning rule."""
    return cleaning.clean_lines(_lines(spark, root))


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract turned into typed, normalized invoice lines."""
    return normalize.normalize_lines(_source(spark, root))


def parse_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Invoice time text of the raw extract next to its parsed timestamp."""
    return _source(spark, root).select(
        "InvoiceDate", fx.parse_datetime("InvoiceDate").alias("invoice_datetime")
    )


def to_number(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and price text of the raw extract next to their numbers.

    ``Quantity`` is the text and ``quantity`` its number, so the result
    belongs to a session that tells names apart by case.
    """
    return _source(case_sensitive(spark), root).select(
        "Quantity",
        "UnitPrice",
        fx.to_number("Quantity").alias("quantity"),
        fx.to_number("UnitPrice").alias("unit_price"),
    )


def format_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Invoice times as day text and minute text."""
    return _lines(spark, root).select(
        "invoice_datetime",
        fx.day_text("invoice_datetime").alias("day_text"),
        fx.minute_text("invoice_datetime").alias("minute_text"),
    )


def to_text(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers, customer ids and quantities as text."""
    return _lines(spark, root).select(
        fx.to_text("invoice_no").alias("invoice_no_text"),
        fx.to_text("customer_id").alias("customer_text"),
        fx.number_text("quantity").alias("quantity_text"),
    )


def starts_with(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice number flagged when it carries the cancellation prefix."""
    return _lines(spark, root).select(
        "invoice_no", fx.starts_with("invoice_no").alias("cancelled")
    )


def multiply(spark: SparkSession, root: str) -> DataFrame:
    """Quantity times unit price per line, unrounded."""
    return _lines(spark, root).select(
        "quantity", "unit_price", fx.multiply("quantity", "unit_price").alias("product")
    )


def to_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates read from curated date text and from invoice times."""
    curated = read_table(spark, root, CURATED).select(
        F.lit(CURATED).alias("source"),
        F.col("invoice_date").cast("string").alias("value"),
        fx.date_from_text("invoice_date").alias("date"),
    )
    lines = _lines(spark, root).select(
        F.lit(INVOICE_LINES).alias("source"),
        F.col("invoice_datetime").cast("string").alias("value"),
        F.to_date("invoice_datetime").alias("date"),
    )
    return curated.unionByName(lines)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names; the tests compare each query above with its statement.

CLEAN_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
  AND NOT starts_with(invoice_no, 'C')
  AND quantity > 0 AND NOT isnan(quantity)
"""

DAILY_COUNTRY_SQL = f"""
SELECT country, invoice_date,
       SUM(line_revenue) AS total_revenue,
       COUNT(DISTINCT invoice_no) AS order_count,
       COUNT(*) AS line_count
FROM ({CLEAN_LINES_SQL}) GROUP BY country, invoice_date
"""

TOTAL_REVENUE_SQL = f"""
SELECT country, invoice_date, SUM(line_revenue) AS total_revenue
FROM ({CLEAN_LINES_SQL}) GROUP BY country, invoice_date
"""

ORDER_COUNT_SQL = f"""
SELECT country, invoice_date, COUNT(DISTINCT invoice_no) AS order_count
FROM ({CLEAN_LINES_SQL}) GROUP BY country, invoice_date
"""

LINE_COUNT_SQL = f"""
SELECT country, invoice_date, COUNT(*) AS line_count
FROM ({CLEAN_LINES_SQL}) GROUP BY country, invoice_date
"""

DROP_NULL_KEYS_SQL = """
SELECT * FROM invoice_lines
WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
"""

DROP_CANCELLED_SQL = "SELECT * FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C')"

POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0 AND NOT isnan(quantity)"

_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DAY_FIRST = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-5][0-9]))?$'"
_ISO = r"'^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-5][0-9])(\.[0-9]{1,9})?)?$'"


def _number_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), {_NUMBER}) THEN try_cast(trim({col}) AS DOUBLE) END"


def _time_sql(col: str) -> str:
    t = f"trim({col})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, {p}, {i})"

    def text(p: str, y: int, m: int, d: int, h: int, mi: int, s: int, frac: str = "''") -> str:
        return (
            f"try_cast({g(p, y)} || '-' || lpad({g(p, m)}, 2, '0') || '-' || lpad({g(p, d)}, 2, '0')"
            f" || ' ' || lpad({g(p, h)}, 2, '0') || ':' || {g(p, mi)} || ':'"
            f" || coalesce(nullif({g(p, s)}, ''), '00') || {frac} AS TIMESTAMP)"
        )

    return (
        f"CASE WHEN regexp_matches({t}, {_DAY_FIRST}) THEN {text(_DAY_FIRST, 3, 2, 1, 4, 5, 7)}"
        f" WHEN regexp_matches({t}, {_ISO}) THEN {text(_ISO, 1, 2, 3, 4, 5, 7, g(_ISO, 8))} END"
    )


_CUSTOMER = _number_sql("CustomerID")

NORMALIZE_LINES_SQL = f"""
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
       q AS quantity, ts AS invoice_datetime, p AS unit_price,
       CASE WHEN c = floor(c) AND abs(c) < 9.2e18 THEN CAST(c AS BIGINT) END AS customer_id,
       Country AS country, CAST(ts AS DATE) AS invoice_date, q * p AS line_revenue
FROM (SELECT *, {_number_sql("Quantity")} AS q, {_number_sql("UnitPrice")} AS p,
             {_CUSTOMER} AS c, {_time_sql("InvoiceDate")} AS ts
      FROM source_lines)
"""

PARSE_DATETIME_SQL = f"SELECT InvoiceDate, {_time_sql('InvoiceDate')} AS invoice_datetime FROM source_lines"

TO_NUMBER_SQL = f"""
SELECT Quantity, UnitPrice, {_number_sql("Quantity")} AS quantity, {_number_sql("UnitPrice")} AS unit_price
FROM source_lines
"""

FORMAT_DATETIME_SQL = """
SELECT invoice_datetime, strftime(invoice_datetime, '%Y-%m-%d') AS day_text,
       strftime(invoice_datetime, '%Y-%m-%d %H:%M') AS minute_text
FROM invoice_lines
"""

STARTS_WITH_SQL = "SELECT invoice_no, starts_with(invoice_no, 'C') AS cancelled FROM invoice_lines"

MULTIPLY_SQL = "SELECT quantity, unit_price, quantity * unit_price AS product FROM invoice_lines"

TO_DATE_SQL = """
SELECT 'country_day_totals' AS source, CAST(invoice_date AS VARCHAR) AS value,
       CASE WHEN regexp_matches(trim(invoice_date),
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?$')
            THEN try_cast(substr(trim(invoice_date), 1, 10) AS DATE) END AS date
FROM country_day_totals
UNION ALL
SELECT 'invoice_lines' AS source, CAST(invoice_datetime AS VARCHAR) AS value,
       CAST(invoice_datetime AS DATE) AS date
FROM invoice_lines
"""
