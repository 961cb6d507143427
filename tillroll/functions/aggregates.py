"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed at this decimal scale, exactly, so totals do not depend on
# row order, partitioning or file split.
MONEY_SCALE = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_parts(c: Column | str, scale: int) -> tuple[Column, Column]:
    x = _col(c).cast("double")
    # Larger values would leave no room for the sum of many rows.
    moderate = F.when(F.abs(x) < 1e18, x).cast(f"decimal(38,{scale})")
    rest = x - F.coalesce(moderate.cast("double"), F.lit(0.0))
    return F.sum(moderate), F.sum(rest)


def _joined(exact: Column, rest: Column) -> Column:
    return rest + F.coalesce(exact.cast("double"), F.lit(0.0))


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Order-independent sum of a double column, returned as double.

    Values are summed as ``DECIMAL(38, scale)``, which is exact and
    associative, so the result is the same for any partitioning. What such a
    decimal can't hold is summed as double beside it: digits beyond ``scale``,
    values of 1e18 and more, NaN and infinities, which keep IEEE semantics.
    NULLs are skipped; all NULL gives NULL.
    """
    return _joined(*_exact_parts(c, scale))


def exact_sum_parts(
    c: Column | str, exact_name: str, special_name: str, scale: int = MONEY_SCALE
) -> list[Column]:
    """The two partial sums of :func:`exact_sum`, to be stored and merged later.

    The decimal part sums what a decimal holds, the special part the rest;
    :func:`merge_exact_sums` combines partials of any split into the
    :func:`exact_sum` of all the values.
    """
    decimal_part, special_part = _exact_parts(c, scale)
    return [decimal_part.alias(exact_name), special_part.alias(special_name)]


def merge_exact_sums(exact: Column | str, special: Column | str) -> Column:
    """Aggregate partials made by :func:`exact_sum_parts` into the total, as double."""
    return _joined(F.sum(_col(exact)), F.sum(_col(special)))


def safe_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """:func:`exact_sum`, but 0 when there is no non-NULL value."""
    return F.coalesce(exact_sum(c, scale), F.lit(0.0))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
