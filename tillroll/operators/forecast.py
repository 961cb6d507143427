"""Forecast of daily orders per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.operators.aggregate import daily_order_count

WEEKS = 4
DAYS = 7 * WEEKS


def _expected(means: Column, day: Column) -> Column:
    """Orders to expect on ``day`` from the mean orders of each weekday.

    Means of few orders differ by chance alone, by about mean / WEEKS. The more
    of their spread that explains, the closer the forecast is to the mean day.
    """
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = total(means) / 7
    chance = mean / WEEKS
    spread = total(F.transform(means, lambda m: (m - mean) * (m - mean))) / 7
    real = F.greatest(spread - chance, F.lit(0.0))
    weight = F.when(spread > 0, real / (real + chance)).otherwise(0.0)
    return mean + weight * (F.get(means, F.weekday(day)) - mean)


def forecast_orders(lines: DataFrame) -> DataFrame:
    """Forecast each country's orders for the next four weeks, and for the last four as a check.

    The next weeks rest on the last four, and those on the four before, by
    weekday. Days without orders count as 0. Returns country, day,
    forecast_orders and actual_orders (null for days to come), for every
    country with a clean line.
    """
    orders = save(daily_order_count(lines), "daily-orders")
    last = orders.agg(F.max("invoice_date")).first()[0]
    if last is None:
        return orders.sparkSession.createDataFrame(
            [], "country string, day date, forecast_orders double, actual_orders long"
        )
    ahead = F.date_diff("invoice_date", F.lit(last))  # 0 for the last day, below for earlier ones

    def weekday_means(first: int) -> Column:
        """Mean orders of each weekday over the DAYS days from ``first`` on, Monday first."""
        of = lambda weekday: ahead.between(first, first + DAYS - 1) & (F.weekday("invoice_date") == weekday)
        return F.array(*[F.coalesce(F.sum(F.when(of(d), F.col("order_count"))), F.lit(0)) / WEEKS for d in range(7)])

    profiles = orders.groupBy("country").agg(
        weekday_means(1 - 2 * DAYS).alias("before"), weekday_means(1 - DAYS).alias("recent")
    )
    days = profiles.select("country", "before", "recent", F.explode(F.sequence(F.lit(1 - DAYS), F.lit(DAYS))).alias("n"))
    days = days.withColumn("day", F.date_add(F.lit(last), F.col("n")))
    actual = orders.select(F.col("country"), F.col("invoice_date").alias("day"), "order_count")
    return days.join(actual, ["country", "day"], "left").select(
        "country",
        "day",
        _expected(F.when(F.col("n") > 0, F.col("recent")).otherwise(F.col("before")), F.col("day")).alias("forecast_orders"),
        F.when(F.col("n") <= 0, F.coalesce("order_count", F.lit(0))).alias("actual_orders"),
    )
