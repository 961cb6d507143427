"""How customers come back, and which of them matter most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.catalog import save
from tillroll.functions import exact_sum_parts, merge_exact_sums
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.ordering import with_positions

TOP_SCORE = 5


def monthly_purchases(lines: DataFrame) -> DataFrame:
    """One row per customer and calendar month with clean lines, with the parts of their revenue."""
    known = clean_lines(lines).where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(
        *exact_sum_parts("line_revenue", "revenue_exact", "revenue_special")
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """For each month of first purchase, the customers and revenue of that and every later month.

    A customer's cohort is the month of their earliest clean line. Lines
    without a customer are left out. Lines are first summed up per customer
    and month, so however many lines a customer has, the search for the first
    month sees one row per month.

    Returns cohort_month, months_since (0 for the cohort's own month),
    cohort_size, active_customers, retention (their quotient) and revenue
    (null where no line has one). Months without purchases have no row.
    """
    own = Window.partitionBy("customer_id")
    months = monthly_purchases(lines).withColumn("cohort_month", F.min("month").over(own))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        merge_exact_sums("revenue_exact", "revenue_special").alias("revenue"),
    )
    # At most one row per pair of months is left here.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def _score(customers: DataFrame, measure: Column, n: int) -> Column:
    """1 to TOP_SCORE by how many of the ``n`` customers do strictly worse in ``measure`` (more is better).

    A customer reaches score k + 1 if at least k / TOP_SCORE of all do worse,
    so the customers that stand at those places in the order settle every score.
    """
    places = [-(-k * n // TOP_SCORE) for k in range(1, TOP_SCORE)]
    ranked = with_positions(customers.select(measure.alias("measure")), [F.col("measure")])
    borders = {r.position: r.measure for r in ranked.where(F.col("position").isin(places)).collect()}
    return sum(((measure > borders[p]).cast("int") for p in places), F.lit(1))


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score customers by how recently, how often and for how much they buy.

    Each score is 1 plus the whole part of 5 * (share of customers that do
    strictly worse), so equals score alike and 5 is best. Recency counts days
    from a customer's last clean line to the last one of all; revenues are
    compared to 4 decimals. Lines without a customer are left out.

    Returns customer_id, recency_days, orders, revenue, recency_score,
    frequency_score and monetary_score.
    """
    known = clean_lines(lines).where(F.col("customer_id").isNotNull())
    # By invoice first: a customer with very many lines is spread over many tasks.
    invoices = known.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_day"), *exact_sum_parts("line_revenue", "revenue_exact", "revenue_special")
    )
    customers = save(
        invoices.groupBy("customer_id").agg(
            F.max("last_day").alias("last_day"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(merge_exact_sums("revenue_exact", "revenue_special"), F.lit(0.0)).alias("revenue"),
        ),
        "customers",
    )
    n, latest = customers.agg(F.count(F.lit(1)), F.max("last_day")).first()
    scores = {
        "recency_score": F.col("last_day"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.round("revenue", 4),
    }
    return customers.select(
        "customer_id",
        F.date_diff(F.lit(latest).cast("date"), "last_day").alias("recency_days"),
        "orders",
        "revenue",
        *[(_score(customers, measure, n) if n else F.lit(1)).alias(name) for name, measure in scores.items()],
    )
