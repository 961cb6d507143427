"""Column expressions that produce or test text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation invoices start with this prefix (case-sensitive, no trimming).
CANCELLATION_PREFIX = "C"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c: Column | str) -> Column:
    """Any value as text; NULL stays NULL.

    Integers print as plain digits; for doubles see :func:`number_text`.
    """
    return _col(c).cast("string")


def number_text(c: Column | str) -> Column:
    """A double as the shortest decimal text that reads back as the same double.

    Java's own text has digits to spare for a few doubles, like 2e23. Text as
    long as that is checked against the same number rounded to 15, 16 and 17
    digits. The format is Java's: ``0.5``, ``1.0E7``, ``NaN``.
    """
    x = _col(c).cast("double")
    text = x.cast("string")

    def rounded(digits: int) -> Column:
        short = F.format_string(f"%.{digits - 1}e", x)
        plain = F.regexp_replace(short.cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
        scientific = F.regexp_replace(short, r"(\.\d+?)0*e\+?(-?)0*(\d+)$", "$1E$2$3")
        in_plain = (F.abs(x) >= 1e-3) & (F.abs(x) < 1e7)
        return F.when(short.cast("double") == x, F.when(in_plain, plain).otherwise(scientific))

    return F.when(F.length(text) >= 17, F.coalesce(*map(rounded, (15, 16, 17)))).otherwise(text)


def starts_with(c: Column | str, prefix: str = CANCELLATION_PREFIX) -> Column:
    """True when the text begins with exactly ``prefix``; NULL for NULL."""
    return _col(c).startswith(prefix)


def day_text(c: Column | str) -> Column:
    """A date or time as ``YYYY-MM-DD``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def minute_text(c: Column | str) -> Column:
    """A time as ``YYYY-MM-DD HH:MM`` on a 24-hour clock."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm")


def normalized_event_type(c: Column | str) -> Column:
    """Event type compared trimmed and ignoring case (``' View'`` is ``view``)."""
    return F.lower(F.trim(_col(c)))
