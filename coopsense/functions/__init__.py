"""Column expressions: text parsing, label coercion and feature formulas."""

from coopsense.functions.parsing import (
    NULL_TOKENS,
    clean_text,
    parse_decimal,
    parse_integer,
    parse_label,
    parse_timestamp,
    parse_whole_number,
)
from coopsense.functions.features import (
    finite_or_null,
    heat_index,
    hour_of_day,
    is_finite,
    is_missing,
    seconds_between,
)

__all__ = [
    "NULL_TOKENS", "clean_text", "parse_decimal", "parse_integer", "parse_label",
    "parse_timestamp", "parse_whole_number", "finite_or_null", "heat_index",
    "hour_of_day", "is_finite", "is_missing", "seconds_between",
]
