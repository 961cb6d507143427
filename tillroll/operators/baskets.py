"""Products that are bought together: frequent pairs over invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines

MIN_SUPPORT = 0.01
# Products of a basket that one task pairs with all others of that basket.
PRODUCTS_PER_PART = 500


def basket_products(lines: DataFrame) -> DataFrame:
    """Each product of each invoice once, over clean lines; lines without a product count as no product."""
    return clean_lines(lines).select("invoice_no", "stock_code").distinct()


def frequent_pairs(
    lines: DataFrame, min_support: float = MIN_SUPPORT, products_per_part: int = PRODUCTS_PER_PART
) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all invoices hold both of.

    A pair is never more frequent than either product, so products below
    ``min_support`` are dropped before any pair is made. What is left of an
    invoice is at most the list of frequent products. Invoices with more than
    ``products_per_part`` of them are dealt over several tasks.

    The frequent products are broadcast. There are at most (mean number of
    products per invoice) / ``min_support`` of them, however many invoices
    there are: 2,000 for 20 products and 1 %.

    Returns code_a, code_b (code_a first in code-point order), baskets (with
    both), support, confidence_ab (share of the baskets with code_a that also
    hold code_b), confidence_ba and lift.
    """
    items = basket_products(lines)
    total = items.select(F.count_distinct("invoice_no")).scalar()
    products = (
        items.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("in_baskets"))
        .where(F.col("in_baskets") / total >= min_support)
    )
    frequent = items.join(F.broadcast(products.select("stock_code")), "stock_code")
    size = F.count(F.lit(1)).over(Window.partitionBy("invoice_no"))
    sized = frequent.withColumn("parts", F.ceil(size / products_per_part).cast("int"))
    part = F.pmod(F.xxhash64("stock_code"), F.col("parts")).cast("int")
    first = sized.select("invoice_no", part.alias("part"), F.col("stock_code").alias("code_a"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    second = sized.select("invoice_no", every_part.alias("part"), F.col("stock_code").alias("code_b"))
    pairs = (
        first.join(second, ["invoice_no", "part"])
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .withColumn("support", F.col("baskets") / total)
        .where(F.col("support") >= min_support)
    )
    of = lambda name: F.broadcast(products.select(F.col("stock_code").alias(f"code_{name}"), F.col("in_baskets").alias(f"in_{name}")))
    return pairs.join(of("a"), "code_a").join(of("b"), "code_b").select(
        "code_a",
        "code_b",
        "baskets",
        "support",
        (F.col("baskets") / F.col("in_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("in_b")).alias("confidence_ba"),
        (F.col("support") / ((F.col("in_a") / total) * (F.col("in_b") / total))).alias("lift"),
    )
