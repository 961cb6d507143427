"""Ingest transforms: source headers to snake case, text to typed columns.

These functions only rewrite the logical plan; none of them starts a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import (
    multiply,
    numeric_or_null,
    parse_datetime,
    to_number,
    to_whole_number,
)
from tillroll.schemas import REQUIRED_LINE_COLUMNS, SOURCE_HEADER_NAMES


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns that a job needs."""

    def __init__(self, missing: list[str], table: str = "invoice lines"):
        self.missing = list(missing)
        super().__init__(f"{table} lack these columns: {', '.join(self.missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim white space from column names, then rename the eight source headers.

    Exact, case-sensitive matches of ``InvoiceNo``, ``StockCode``, ...
    become ``invoice_no``, ``stock_code``, ...; other columns keep their
    trimmed names and pass through unchanged.
    """
    names = [c.strip() for c in df.columns]
    return df.toDF(*[SOURCE_HEADER_NAMES.get(n, n) for n in names])


def _type_name(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _as_number(df: DataFrame, name: str):
    dtype = _type_name(df, name)
    if isinstance(dtype, T.StringType):
        return to_number(name)
    return numeric_or_null(name)


def _as_factor(df: DataFrame, name: str):
    # Text is read as a plain number; a typed column is used as it is, so a
    # NaN factor gives a NaN product, as multiplying the stored values does.
    if isinstance(_type_name(df, name), T.StringType):
        return to_number(name)
    return F.col(name).cast("double")


def _as_whole(df: DataFrame, name: str):
    dtype = _type_name(df, name)
    if isinstance(dtype, T.StringType):
        return to_whole_number(name)
    if isinstance(dtype, T.IntegralType):
        return F.col(name).cast("bigint")
    x = numeric_or_null(name)
    return F.when(x == F.floor(x), x.cast("bigint"))


def _as_timestamp(df: DataFrame, name: str):
    dtype = _type_name(df, name)
    if isinstance(dtype, T.StringType):
        return parse_datetime(name)
    if isinstance(dtype, T.DateType):
        return F.col(name).cast("timestamp_ntz")
    return F.col(name).cast("timestamp_ntz")


def normalize_lines(df: DataFrame) -> DataFrame:
    """The whole ingest transform of a raw invoice extract; drops no rows.

    Renames the headers, reads quantity and price as plain numbers, the
    customer id as a whole number and the invoice time day first, then
    always recomputes ``invoice_date`` (the time's calendar date) and
    ``line_revenue`` (quantity times unit price).
    """
    df = normalize_headers(df)
    casts = {}
    for name in ("invoice_no", "stock_code", "description", "country"):
        if name in df.columns:
            casts[name] = F.col(name).cast("string")
    for name in ("quantity", "unit_price"):
        if name in df.columns:
            casts[name] = _as_number(df, name)
    if "customer_id" in df.columns:
        casts["customer_id"] = _as_whole(df, "customer_id")
    if "invoice_datetime" in df.columns:
        casts["invoice_datetime"] = _as_timestamp(df, "invoice_datetime")
    df = df.withColumns(casts)
    derived = {}
    if "invoice_datetime" in df.columns:
        derived["invoice_date"] = F.to_date("invoice_datetime")
    if "quantity" in df.columns and "unit_price" in df.columns:
        derived["line_revenue"] = multiply("quantity", "unit_price")
    return df.withColumns(derived)


def derive_invoice_date(df: DataFrame) -> DataFrame:
    """Add ``invoice_date`` from ``invoice_datetime`` only when the column is absent.

    An existing ``invoice_date`` column is returned unchanged, NULLs
    included; it is never back-filled.
    """
    if "invoice_date" in df.columns or "invoice_datetime" not in df.columns:
        return df
    return df.withColumn("invoice_date", F.to_date(_as_timestamp(df, "invoice_datetime")))


def derive_line_revenue(df: DataFrame) -> DataFrame:
    """Add ``line_revenue = quantity * unit_price`` only when the column is absent.

    A supplied revenue wins, even where it differs from the product.
    """
    if "line_revenue" in df.columns:
        return df
    if "quantity" not in df.columns or "unit_price" not in df.columns:
        return df
    return df.withColumn(
        "line_revenue", multiply(_as_factor(df, "quantity"), _as_factor(df, "unit_price"))
    )


def missing_columns(df: DataFrame, required: list[str] | None = None) -> list[str]:
    """Required columns absent from ``df``, in the order they are listed."""
    required = REQUIRED_LINE_COLUMNS if required is None else required
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Fail with one :class:`MissingColumnsError` naming every missing column.

    Only the schema is inspected, so the check runs before any row is read.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def prepare_lines(df: DataFrame) -> DataFrame:
    """Derive ``invoice_date`` and ``line_revenue`` where absent, then check columns."""
    return require_columns(derive_line_revenue(derive_invoice_date(df)))
