"""Reports over the curated per-country daily table.

The curated table may come from this package's job (typed ``invoice_date``)
or from earlier loads that stored the date as text, so every report reads
the date through :func:`curated_date`. Reports tolerate absent columns the
way a dashboard panel does: a measure whose column is missing is 0 or NULL
instead of an error. Every report is one lazy aggregation; none collects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    count_where,
    decimal_text,
    integer_text,
    safe_ratio,
    safe_sum,
    whole_currency_text,
)
from tillroll.functions.parsing import date_of
from tillroll.operators.ordering import with_positions
from tillroll.schemas import CURATED_SCHEMA

TOP_COUNTRIES = 15
DEFAULT_COUNTRY_COUNT = 8
PREVIEW_ROWS = 10


def curated_date(df: DataFrame, name: str = "invoice_date") -> Column:
    """The curated date column read as a date, whatever type it is stored as."""
    return date_of(name, df.schema[name].dataType.typeName().lower().replace("_", ""))


def conform_curated(df: DataFrame) -> DataFrame:
    """Fix column order and types of a curated table.

    Columns come in the order country, invoice_date, total_revenue,
    order_count, line_count, with their declared types; an unreadable
    date becomes NULL. A column absent from the input is left out.
    """
    cols = []
    for field in CURATED_SCHEMA.fields:
        if field.name not in df.columns:
            continue
        if field.name == "invoice_date":
            cols.append(curated_date(df).alias("invoice_date"))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_curated_date(df: DataFrame) -> DataFrame:
    """Replace ``invoice_date`` by its value read as a date, if the column exists."""
    if "invoice_date" not in df.columns:
        return df
    return df.withColumn("invoice_date", curated_date(df))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, and whether the table is empty."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count"), (n == 0).alias("empty"))


def _countries_expr(df: DataFrame) -> Column:
    if "country" not in df.columns:
        return F.lit(0).cast("bigint")
    return F.count_distinct("country")


def country_count(df: DataFrame) -> DataFrame:
    """One row: distinct non-NULL countries as exact text; 0 without the column."""
    return df.agg(_countries_expr(df).alias("countries"))


def _revenue_sum(df: DataFrame) -> Column:
    if "total_revenue" not in df.columns:
        return F.lit(0.0)
    return safe_sum("total_revenue")


def _orders_sum(df: DataFrame) -> Column:
    if "order_count" not in df.columns:
        return F.lit(0).cast("bigint")
    return F.coalesce(F.sum(F.col("order_count").cast("bigint")), F.lit(0).cast("bigint"))


def safe_sums(df: DataFrame) -> DataFrame:
    """One row: revenue and orders summed; 0 when empty, all NULL or absent."""
    return df.agg(_revenue_sum(df).alias("revenue"), _orders_sum(df).alias("orders"))


def kpis(df: DataFrame) -> DataFrame:
    """Executive KPIs: rows, countries, orders, revenue, average order value.

    Orders add up the per-row distinct counts, so an invoice that spans two
    groups counts twice. The average is revenue over orders, 0 without orders.
    """
    base = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        _countries_expr(df).alias("countries"),
        _orders_sum(df).alias("orders"),
        _revenue_sum(df).alias("revenue"),
    )
    return base.withColumn("avg_order_value", safe_ratio("revenue", "orders"))


def format_metrics(df: DataFrame) -> DataFrame:
    """KPI values as report text: separators, two decimals, whole currency."""
    return kpis(df).select(
        integer_text("row_count").alias("rows_text"),
        integer_text("orders").alias("orders_text"),
        decimal_text("revenue").alias("revenue_text"),
        decimal_text("avg_order_value").alias("aov_text"),
        whole_currency_text("revenue").alias("revenue_whole"),
    )


def _null_country(df: DataFrame) -> Column:
    if "country" not in df.columns:
        return F.lit(None).cast("bigint")
    return count_where(F.col("country").isNull())


def _null_date(df: DataFrame) -> Column:
    if "invoice_date" not in df.columns:
        return F.lit(None).cast("bigint")
    return count_where(curated_date(df).isNull())


def _negative_revenue(df: DataFrame) -> Column:
    if "total_revenue" not in df.columns:
        return F.lit(None).cast("bigint")
    return count_where(F.col("total_revenue") < 0)


def _duplicate_keys(df: DataFrame) -> Column:
    if "country" not in df.columns or "invoice_date" not in df.columns:
        return F.lit(None).cast("bigint")
    # Counting a struct makes NULL keys equal to each other.
    key = F.struct(F.col("country"), curated_date(df))
    return F.count(F.lit(1)) - F.count_distinct(key)


def null_key_counts(df: DataFrame) -> DataFrame:
    """One row: rows with a NULL country and rows whose date is NULL or unreadable."""
    return df.agg(_null_country(df).alias("null_country"), _null_date(df).alias("null_date"))


def negative_revenue_count(df: DataFrame) -> DataFrame:
    """One row: rows whose revenue is strictly below zero."""
    return df.agg(_negative_revenue(df).alias("negative_revenue"))


def duplicate_key_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first for each (country, date), NULLs equal."""
    return df.agg(_duplicate_keys(df).alias("duplicate_keys"))


def quality_snapshot(df: DataFrame) -> DataFrame:
    """The data-quality panel in one row; a measure whose columns are absent is NULL."""
    return df.agg(
        _null_country(df).alias("null_country"),
        _null_date(df).alias("null_date"),
        _negative_revenue(df).alias("negative_revenue"),
        _duplicate_keys(df).alias("duplicate_keys"),
    )


#: The dashboard's charts with the columns that each one draws.
CHART_COLUMNS = {
    "top countries": ["country", "total_revenue"],
    "revenue trend": ["invoice_date", "total_revenue"],
}


def undrawable_charts(df: DataFrame) -> dict[str, list[str]]:
    """Charts that can't be drawn from ``df``, each with the columns it lacks."""
    lacking = {chart: [c for c in needed if c not in df.columns] for chart, needed in CHART_COLUMNS.items()}
    return {chart: columns for chart, columns in lacking.items() if columns}


def dashboard_summary(df: DataFrame) -> DataFrame:
    """The KPIs and the quality panel in one row, from one pass over the rows.

    The rows may come from any query. Where a column is absent, its sum is 0
    and its quality count NULL.
    """
    summed = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        _countries_expr(df).alias("countries"),
        _orders_sum(df).alias("orders"),
        _revenue_sum(df).alias("revenue"),
        _null_country(df).alias("null_country"),
        _null_date(df).alias("null_date"),
        _negative_revenue(df).alias("negative_revenue"),
        _duplicate_keys(df).alias("duplicate_keys"),
    )
    average = safe_ratio("revenue", "orders").alias("avg_order_value")
    return summed.select(*summed.columns[:4], average, *summed.columns[4:])


def distinct_countries(df: DataFrame) -> DataFrame:
    """Distinct non-NULL countries with their 1-based code-point order position."""
    countries = df.select("country").where(F.col("country").isNotNull()).distinct()
    return with_positions(countries, [F.col("country")]).select(
        F.col("position").cast("int").alias("position"), "country"
    )


def default_countries(df: DataFrame, k: int = DEFAULT_COUNTRY_COUNT) -> DataFrame:
    """The first ``k`` distinct countries in code-point order, with positions.

    Planned as a top-k (``TakeOrderedAndProject``), so at most ``k`` rows
    leave each task; the ranking window then runs over those ``k`` rows only.
    """
    first = (
        df.select("country")
        .where(F.col("country").isNotNull())
        .distinct()
        .orderBy("country")
        .limit(k)
    )
    return first.select(
        F.row_number().over(Window.orderBy("country")).cast("int").alias("position"), "country"
    )


def filter_bounds(df: DataFrame) -> DataFrame:
    """One row: smallest and largest date and revenue, NULL when none exists."""
    d = curated_date(df)
    return df.agg(
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.min("total_revenue").alias("min_revenue"),
        F.max("total_revenue").alias("max_revenue"),
    )


def revenue_by_country(df: DataFrame) -> DataFrame:
    """Total revenue per non-NULL country; 0 when all its revenue is NULL."""
    return (
        df.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(safe_sum("total_revenue").alias("total_revenue"))
    )


def daily_revenue_trend(df: DataFrame) -> DataFrame:
    """Revenue per calendar day over all countries, in ascending date order.

    Rows whose date is NULL or unreadable are left out; missing days are
    not filled.
    """
    return (
        df.select(curated_date(df).alias("invoice_date"), "total_revenue")
        .where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_date")
        .agg(safe_sum("total_revenue").alias("total_revenue"))
        .orderBy("invoice_date")
    )


def top_countries(df: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with the highest revenue; ties by country text."""
    top = revenue_by_country(df).orderBy(F.desc("total_revenue"), F.asc("country")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("country")))
    return top.select(rank.cast("int").alias("rank"), "country", "total_revenue")


def sort_by_date(df: DataFrame) -> DataFrame:
    """Rows with a readable date in ascending date order, with 1-based positions."""
    rows = df.select("country", curated_date(df).alias("invoice_date"), "total_revenue").where(
        F.col("invoice_date").isNotNull()
    )
    return with_positions(rows, [F.col("invoice_date")]).select(
        "position", "country", "invoice_date", "total_revenue"
    )


def sorted_preview(df: DataFrame) -> DataFrame:
    """All rows ordered by date, then country, NULLs last in both, with positions."""
    if "invoice_date" not in df.columns or "country" not in df.columns:
        positioned = with_positions(df, [F.lit(0)])
        return positioned.select("position", *df.columns)
    rows = conform_curated(df)
    order = [F.asc_nulls_last("invoice_date"), F.asc_nulls_last("country")]
    positioned = with_positions(rows, order)
    return positioned.select("position", *rows.columns)


def limit_preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of the table, unchanged; which rows is unspecified."""
    return df.limit(n)


def revenue_per_order(df: DataFrame) -> DataFrame:
    """Each row with ``ratio = total_revenue / order_count``; 0 without orders."""
    return df.select(
        "country",
        "invoice_date",
        "total_revenue",
        "order_count",
        safe_ratio("total_revenue", "order_count").alias("ratio"),
    )


__all__ = [
    "conform_curated",
    "country_count",
    "curated_date",
    "dashboard_summary",
    "daily_revenue_trend",
    "default_countries",
    "distinct_countries",
    "duplicate_key_count",
    "filter_bounds",
    "format_metrics",
    "kpis",
    "limit_preview",
    "negative_revenue_count",
    "null_key_counts",
    "quality_snapshot",
    "revenue_by_country",
    "revenue_per_order",
    "row_count",
    "safe_sums",
    "sort_by_date",
    "sorted_preview",
    "top_countries",
    "undrawable_charts",
    "with_curated_date",
]
