"""Scalar and aggregate column expressions used across the operators."""

from tillroll.functions.aggregates import (
    count_where,
    exact_sum,
    exact_sum_parts,
    merge_exact_sums,
    safe_sum,
)
from tillroll.functions.arithmetic import multiply, percent_change, safe_ratio
from tillroll.functions.formatting import (
    decimal_text,
    integer_text,
    signed_percent_text,
    whole_currency_text,
)
from tillroll.functions.parsing import (
    date_from_text,
    numeric_or_null,
    parse_datetime,
    strip_outer_space,
    to_number,
    to_whole_number,
)
from tillroll.functions.text import (
    CANCELLATION_PREFIX,
    day_text,
    minute_text,
    normalized_event_type,
    number_text,
    starts_with,
    to_text,
)

__all__ = [
    "CANCELLATION_PREFIX",
    "count_where",
    "date_from_text",
    "day_text",
    "decimal_text",
    "exact_sum",
    "exact_sum_parts",
    "merge_exact_sums",
    "integer_text",
    "minute_text",
    "multiply",
    "normalized_event_type",
    "number_text",
    "numeric_or_null",
    "parse_datetime",
    "percent_change",
    "safe_ratio",
    "safe_sum",
    "signed_percent_text",
    "starts_with",
    "strip_outer_space",
    "to_number",
    "to_text",
    "to_whole_number",
    "whole_currency_text",
]
