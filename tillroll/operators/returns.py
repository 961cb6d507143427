"""Which sale a returned product takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.functions import CANCELLATION_PREFIX, starts_with
from tillroll.operators.cleaning import clean_lines, typed_lines

PRODUCT = ["customer_id", "stock_code"]


def returned_lines(lines: DataFrame) -> DataFrame:
    """Lines of cancellation invoices with a quantity below zero."""
    return typed_lines(lines).where(starts_with("invoice_no", CANCELLATION_PREFIX) & (F.col("quantity") < 0))


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each returned line to the latest earlier sale that can have been taken back.

    That sale has the same customer and product, is not later than the return
    and has at least as many units. Of equally late ones, the first invoice
    number counts. A sale may serve several returns.

    Sales are searched day by day. A return first meets the sales of its own
    day. Only if none fits, the largest sale of each earlier day tells which
    day to look at. So a customer who buys one product all the time costs a
    return one row per day, not one per sale.

    Returns one row per returned line: return_no, stock_code, customer_id,
    returned_units, refund, sale_no, sale_date and days_to_return, the last
    three null where no sale fits.
    """
    day = F.to_date("invoice_datetime").alias("day")
    returns = save(
        returned_lines(lines).select(
            F.monotonically_increasing_id().alias("return_id"), F.col("invoice_no").alias("return_no"), *PRODUCT,
            (-F.col("quantity")).alias("returned_units"), (-F.col("line_revenue")).alias("refund"),
            F.col("invoice_datetime").alias("returned_at"), day,
        ),
        "returns",
    )
    known = clean_lines(lines).where("customer_id IS NOT NULL AND invoice_datetime IS NOT NULL")
    # Sales that share no product with a return are left out before the sort and joins.
    sales = save(
        known.select(*PRODUCT, day, "invoice_no", "invoice_datetime", "quantity").join(
            returns.select(*PRODUCT).distinct(), PRODUCT, "left_semi"
        ),
        "sales-of-returned-products",
    )

    def latest_of_day(wanted: DataFrame) -> DataFrame:
        fits = (F.col("quantity") >= F.col("returned_units")) & (F.col("invoice_datetime") <= F.col("returned_at"))
        latest = Window.partitionBy("return_id").orderBy(F.desc("invoice_datetime"), "invoice_no")
        found = wanted.join(sales, [*PRODUCT, "day"]).where(fits).withColumn("place", F.row_number().over(latest))
        return found.where("place = 1").select(
            "return_id", F.col("invoice_no").alias("sale_no"), F.col("day").alias("sale_date")
        )

    same_day = save(latest_of_day(returns), "same-day-sales")
    largest = sales.groupBy(*PRODUCT, F.col("day").alias("sale_day")).agg(F.max("quantity").alias("most"))
    earlier = (
        returns.join(same_day, "return_id", "left_anti")
        .join(largest, PRODUCT)
        .where("sale_day < day AND most >= returned_units")
        .groupBy("return_id", *PRODUCT, "returned_units", "returned_at")
        .agg(F.max("sale_day").alias("day"))
    )
    matched = same_day.unionByName(latest_of_day(earlier))
    return returns.join(matched, "return_id", "left").select(
        "return_no", "stock_code", "customer_id", "returned_units", "refund", "sale_no", "sale_date",
        F.date_diff("day", "sale_date").alias("days_to_return"),
    )
