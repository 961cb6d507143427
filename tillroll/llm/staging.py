"""What the corpus operators share: what a word is, and running totals over hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space as the corpus operators understand it, as a Java regular expression.
WHITE_SPACE = r"[\x20\x09-\x0D]"
#: A word: a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, key: str, slot: str, order: list[str], value: str) -> DataFrame:
    """Add ``through``: the sum of ``value`` within ``key`` up to and with each row.

    Rows are in the order of ``slot``, then ``order``. Tasks sum up single
    slots of a key, and only one number per slot is carried on to the next, so
    a key with a third of all rows needs no more room in a task than another.
    """
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(key, slot)
        .agg(F.sum(value).alias("slot_total"))
        .select(
            F.col(key).alias("start_key"),
            F.col(slot).alias("start_slot"),
            F.coalesce(F.sum("slot_total").over(earlier), F.lit(0)).alias("slot_start"),
        )
    )
    within = Window.partitionBy(key, slot).orderBy(*order)
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(starts, F.col(key).eqNullSafe(F.col("start_key")) & (F.col(slot) == F.col("start_slot")))
        .withColumn("through", F.col("slot_start") + F.sum(value).over(within))
        .drop("start_key", "start_slot", "slot_start")
    )
