"""The dashboard's analysis filters over the curated table.

Filters apply in order: countries, then an inclusive date range, then an
inclusive revenue range. When a bound is not given, the dashboard's default
is used, derived lazily from the rows still left: the first eight countries
in code-point order, then the smallest and largest remaining date, then the
smallest and largest remaining revenue. Every value lies between the smallest
and the largest, so these two defaults only drop nulls. What depends on the
data comes from a broadcast semi join against at most eight rows and from one
scalar subquery, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.curated import DEFAULT_COUNTRY_COUNT, curated_date, default_countries

DateBound = dt.date | str | Column
NumberBound = float | int | Column


def _lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("date")
    return F.lit(value)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("invoice_date", curated_date(df))


def filter_countries(df: DataFrame, countries: list[str]) -> DataFrame:
    """Keep rows whose country equals one of ``countries`` as exact text.

    An empty list means no filter: every row is returned, NULL countries
    included. Otherwise NULL countries are dropped.
    """
    if not countries:
        return df
    return df.where(F.col("country").isin(list(countries)))


def filter_date_range(df: DataFrame, start: DateBound, end: DateBound) -> DataFrame:
    """Keep rows with ``start <= invoice_date <= end``; the date is read as a date.

    Rows with a NULL or unreadable date are dropped, unless no row has a
    date at all, in which case every row is returned.
    """
    rows = _dated(df)
    any_date = rows.select(F.count_if(F.col("invoice_date").isNotNull()) > 0).scalar()
    in_range = F.col("invoice_date").between(_lit(start), _lit(end))
    return rows.where(~any_date | F.coalesce(in_range, F.lit(False)))


def filter_revenue_range(df: DataFrame, lo: NumberBound, hi: NumberBound) -> DataFrame:
    """Keep rows with ``lo <= total_revenue <= hi``; NULL revenue is dropped.

    The filter is skipped, returning every row, unless the table's smallest
    revenue is below its largest.
    """
    spread = df.select(F.min("total_revenue") < F.max("total_revenue")).scalar()
    in_range = F.col("total_revenue").between(_lit(lo), _lit(hi))
    return df.where(~F.coalesce(spread, F.lit(False)) | F.coalesce(in_range, F.lit(False)))


def keep_default_countries(df: DataFrame, k: int = DEFAULT_COUNTRY_COUNT) -> DataFrame:
    """Keep rows of the first ``k`` countries in code-point order.

    The selection holds at most ``k`` rows, so broadcasting it is safe at
    any data size.
    """
    chosen = default_countries(df, k).select("country")
    return df.join(F.broadcast(chosen), "country", "left_semi")


def analysis_filters(
    df: DataFrame,
    countries: list[str] | None = None,
    date_range: tuple[DateBound, DateBound] | None = None,
    revenue_range: tuple[NumberBound, NumberBound] | None = None,
) -> DataFrame:
    """Apply the dashboard's three filters in order, with its defaults.

    ``None`` for a filter means the dashboard default for it; an empty
    country list means no country filter. A filter whose column is absent is
    skipped. The result keeps the input's columns, with ``invoice_date`` read
    as a date, and repeated rows.
    """
    rows = df
    if "country" in df.columns:
        rows = keep_default_countries(df) if countries is None else filter_countries(df, countries)
    in_days = in_money = F.lit(True)
    if "invoice_date" in df.columns:
        rows = _dated(rows)
        day = F.col("invoice_date")
        in_days = day.isNotNull() if date_range is None else day.between(*map(_lit, date_range))
        in_days = F.coalesce(in_days, F.lit(False))
        any_date = F.count("invoice_date") > 0
    else:
        any_date = F.lit(False)
    if "total_revenue" in df.columns:
        money = F.col("total_revenue")
        in_money = money.isNotNull() if revenue_range is None else money.between(*map(_lit, revenue_range))
        in_money = F.coalesce(in_money, F.lit(False))
        of_days = F.when(in_days, money)
        spread = F.when(any_date, F.min(of_days) < F.max(of_days)).otherwise(F.min(money) < F.max(money))
    else:
        spread = F.lit(False)
    # Which of the two ranges apply, from one pass over the countries' rows.
    applies = rows.agg(
        F.struct(any_date.alias("days"), F.coalesce(spread, F.lit(False)).alias("money"))
    ).scalar()
    kept = rows.where((~applies["days"] | in_days) & (~applies["money"] | in_money))
    return kept.select(*df.columns)
