"""What late invoice lines change in figures that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_sum_parts, merge_exact_sums
from tillroll.operators.cleaning import clean_lines

GRACE_DAYS = 1


def late_line_restatements(lines: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """First and final figures of each country and day that late lines changed.

    A clean line is on time if the calendar day of ``landed_at`` is at most
    ``grace_days`` after its invoice date; a line without an arrival time is
    late. The first figures count lines on time, the final ones all clean
    lines, as :func:`tillroll.operators.aggregate.daily_country` does.

    Both come from one pass. Lines are summed up per invoice first, which
    spreads a busy country-day over many tasks and turns the distinct count of
    invoices into a count of rows.
    """
    clean = clean_lines(lines)
    on_time = F.coalesce(F.date_diff(F.to_date("landed_at"), F.col("invoice_date")) <= grace_days, F.lit(False))
    invoices = (
        clean.withColumn("on_time", on_time)
        .withColumn("first_revenue", F.when(F.col("on_time"), F.col("line_revenue")))
        .groupBy("country", "invoice_date", "invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("on_time").alias("first_lines"),
            *exact_sum_parts("line_revenue", "exact", "special"),
            *exact_sum_parts("first_revenue", "first_exact", "first_special"),
        )
    )
    return (
        invoices.groupBy("country", "invoice_date")
        .agg(
            merge_exact_sums("first_exact", "first_special").alias("first_revenue"),
            merge_exact_sums("exact", "special").alias("final_revenue"),
            F.count_if(F.col("first_lines") > 0).alias("first_orders"),
            F.count(F.lit(1)).alias("final_orders"),
            F.sum("first_lines").alias("first_lines"),
            F.sum("lines").alias("final_lines"),
        )
        .where(F.col("first_lines") < F.col("final_lines"))
    )
