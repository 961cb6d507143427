"""Numeric column expressions that never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def multiply(a: Column | str, b: Column | str) -> Column:
    """Unrounded double product; NULL if either side is NULL, NaN if either is NaN."""
    return _col(a).cast("double") * _col(b).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; 0 when the denominator is 0, NULL for a NULL numerator."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(num.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(num, den), F.lit(0.0))
    )


def percent_change(current: Column | str, prior: Column | str) -> Column:
    """``(current - prior) / prior * 100``, and 0 when ``prior <= 0``."""
    cur = _col(current).cast("double")
    old = _col(prior).cast("double")
    return F.when(old <= 0, F.lit(0.0)).otherwise((cur - old) / old * 100.0)
