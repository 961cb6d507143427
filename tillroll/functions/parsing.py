"""Column expressions that read text into typed values.

All parsing stays in JVM expressions (regular expressions plus ``try_*``
constructors), so it runs inside whole-stage code generation and never
raises on bad input: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a leading point), and an optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first time text: D/M/YYYY H:MM with optional :SS, leading zeros optional.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-5][0-9]))?$"

# ISO time text: YYYY-MM-DD HH:MM with optional :SS and an optional fraction.
ISO_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-5][0-9])(\.[0-9]{1,9})?)?$"
)

# Curated date text: YYYY-MM-DD, optionally followed by a time of day.
DATE_TEXT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$"
)

_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def to_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL.

    Outer white space is ignored. Words, ``NaN``, ``inf``, comma decimals
    (``2,50``), type suffixes (``1d``) and empty text give NULL. A column
    that is already numeric is cast, with NaN turned into NULL.
    """
    text = strip_outer_space(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def numeric_or_null(c: Column | str) -> Column:
    """A double column with NaN replaced by NULL (missing, as in the source)."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def to_whole_number(c: Column | str) -> Column:
    """Text such as ``17850`` or ``17850.0`` to a bigint; NULL unless whole."""
    x = to_number(c)
    # Ids above 2^53 would lose digits as doubles.
    exact = strip_outer_space(_col(c).cast("string")).try_cast("decimal(38,10)")
    return F.when((x == F.floor(x)) & (exact == F.floor(exact)), exact.try_cast("bigint"))


def parse_datetime(c: Column | str) -> Column:
    """Invoice time text to ``timestamp_ntz``; day first for slash forms.

    Accepted after trimming: ``D/M/YYYY H:MM[:SS]`` (always day first, so
    ``05/03/2024`` is 5 March) and ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``.
    Impossible dates or times (``31/02/2024``) and other text give NULL.
    """
    text = strip_outer_space(_col(c).cast("string"))
    # Rewriting the text and casting it once costs a fraction of reading each part by its own expression.
    day_first = F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1 $4:$5$6").try_cast("timestamp_ntz")
    # A fraction is rounded to microseconds, where a cast would cut it.
    fraction = F.concat(F.lit("0"), F.regexp_extract(text, ISO_TIME_PATTERN, 8)).try_cast("decimal(16,6)")
    iso = F.substring(text, 1, 19).try_cast("timestamp_ntz") + F.make_dt_interval(secs=fraction)
    return F.when(text.rlike(DAY_FIRST_PATTERN), day_first).when(text.rlike(ISO_TIME_PATTERN), iso)


def date_from_text(c: Column | str) -> Column:
    """Curated ``invoice_date`` value to a date.

    Text ``YYYY-MM-DD``, optionally followed by a time of day, gives that
    date; impossible dates (``2023-02-30``), other text and NULL give NULL.
    Date and timestamp columns are reduced to their calendar date.
    """
    text = strip_outer_space(_col(c).cast("string"))
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def date_of(c: Column | str, data_type: str) -> Column:
    """Calendar date of a column whose Spark type name is ``data_type``."""
    if data_type in ("date",):
        return _col(c)
    if data_type.startswith("timestamp"):
        return F.to_date(_col(c))
    return date_from_text(c)
