"""Cleaning rules for invoice lines.

Each rule is a filter that Catalyst merges with its neighbours and pushes
into the Parquet scan where it can (``IsNotNull`` and comparisons become
``PushedFilters``). The rules commute, and applying them twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import CANCELLATION_PREFIX, date_from_text, to_number

KEY_COLUMNS = ["invoice_no", "invoice_date", "country"]


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop lines with a NULL invoice number, invoice date or country.

    Empty strings are not NULL, a NULL customer is kept, and the date is
    not filled from the invoice time.
    """
    return df.dropna(subset=KEY_COLUMNS)


def drop_cancelled(df: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Drop cancellation lines, whose invoice number starts with ``prefix``.

    The test is case-sensitive with no trimming; lines with a NULL invoice
    number are dropped too. Returns are not netted against the original sale.
    """
    return df.where(~F.col("invoice_no").startswith(prefix))


def positive_quantity(df: DataFrame) -> DataFrame:
    """Keep lines whose quantity is above zero; NULL and NaN fail.

    Price is not checked, so zero and negative revenue survive.
    """
    q = F.col("quantity")
    return df.where((q > 0) & ~F.isnan(q))


def typed_lines(df: DataFrame) -> DataFrame:
    """Cast the columns the rules test: date to a date, numbers to doubles.

    Columns that already have these types are left as they are.
    """
    casts = {}
    schema = df.schema
    if "invoice_date" in df.columns and not isinstance(schema["invoice_date"].dataType, T.DateType):
        dtype = schema["invoice_date"].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            casts["invoice_date"] = F.to_date("invoice_date")
        else:
            casts["invoice_date"] = date_from_text("invoice_date")
    for name in ("quantity", "line_revenue"):
        if name in df.columns and not isinstance(schema[name].dataType, T.DoubleType):
            if isinstance(schema[name].dataType, T.StringType):
                casts[name] = to_number(name)
            else:
                casts[name] = F.col(name).cast("double")
    return df.withColumns(casts) if casts else df


def clean_lines(df: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """All cleaning rules: non-NULL keys, not cancelled, positive quantity.

    Values are typed first, so an unreadable date or quantity drops its
    row instead of raising. Columns are otherwise unchanged and repeated
    rows are kept.
    """
    return (
        typed_lines(df)
        .transform(drop_null_keys)
        .transform(lambda d: drop_cancelled(d, prefix))
        .transform(positive_quantity)
    )


def with_reasons(df: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Add ``reasons``, the names of the rules by which :func:`clean_lines` drops a line; empty for clean ones."""
    q = F.col("quantity")
    broken = {
        "no_invoice": F.col("invoice_no").isNull(),
        "no_date": F.col("invoice_date").isNull(),
        "no_country": F.col("country").isNull(),
        "cancelled": F.col("invoice_no").startswith(prefix),
        "no_quantity": ~F.coalesce((q > 0) & ~F.isnan(q), F.lit(False)),
    }
    named = F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()])
    return typed_lines(df).withColumn("reasons", F.array_compact(named))


def rejections_by_file(reasoned: DataFrame) -> DataFrame:
    """Lines of each landing file, how many were rejected, and for which reasons."""
    names = ["no_invoice", "no_date", "no_country", "cancelled", "no_quantity"]
    return reasoned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
        *[F.count_if(F.array_contains("reasons", name)).alias(name) for name in names],
    )
