"""Column expressions shared by every chartwell query."""

from chartwell.functions.arithmetic import percent, percent_hundredths, safe_divide, year_start_date
from chartwell.functions.numbers import (
    decimal_value,
    fits_decimal,
    fits_integer,
    fits_year,
    lenient_year,
    staged_whole,
    staged_year,
)
from chartwell.functions.text import (
    BYTE_ORDER_MARK,
    WHITESPACE,
    normalize_header,
    strip_bom,
    trim_text,
    variant_key,
)

__all__ = [
    "BYTE_ORDER_MARK", "WHITESPACE", "decimal_value", "fits_decimal", "fits_integer",
    "fits_year", "lenient_year", "normalize_header", "percent", "percent_hundredths",
    "safe_divide", "staged_whole", "staged_year", "strip_bom", "trim_text",
    "variant_key", "year_start_date",
]
