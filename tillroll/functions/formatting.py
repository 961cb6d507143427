"""Report text for KPI values, computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_negative_zero(x: Column) -> Column:
    # Adding +0.0 turns -0.0 into 0.0 and leaves every other value unchanged.
    return x + F.lit(0.0)


def integer_text(c: Column | str) -> Column:
    """Integer with comma thousands separators: ``1,234``."""
    return F.format_number(_col(c).cast("bigint"), 0)


def decimal_text(c: Column | str, places: int = 2) -> Column:
    """Rounded half away from zero, comma separators, minus sign first."""
    rounded = _no_negative_zero(F.round(_col(c).cast("double"), places))
    return F.format_number(rounded, places)


def whole_currency_text(c: Column | str, symbol: str = "$") -> Column:
    """Currency rounded to a whole number: ``$1,235`` or ``-$1,235``."""
    rounded = _no_negative_zero(F.round(_col(c).cast("double"), 0))
    digits = F.format_number(F.abs(rounded), 0)
    return F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit("")), F.lit(symbol), digits)


def signed_percent_text(c: Column | str) -> Column:
    """``+50.0%`` for values at or above zero, ``-50.0%`` below it.

    One decimal, a half rounded away from zero (``-56.25`` gives ``-56.3%``).
    """
    x = _col(c).cast("double")
    return F.concat(
        F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", x), F.lit("%")
    )
