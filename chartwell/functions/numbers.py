"""Number parsing for landed text fields.

Landed book fields are text. Three readings of that text are used:

- *staged* (warehouse): the trimmed text counts only when it is a plain run of
  digits, optionally followed by '.' and zeros ('2019.0' is 2019, '2019.5'
  and '-3' are not numbers); a year must also lie in 1-9999;
- *lenient* (report): any optionally signed decimal number is read as a
  double, and a year must have a whole value;
- *strict* (typed load): untrimmed text must fit the declared type exactly.

Every parser is guarded by a pattern before casting, so text such as '12d'
(which a plain cast reads as 12.0) or '1,204' never turns into a number, and
nothing raises under ANSI casting. Patterns end in \\z, since $ also matches
before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwell.functions.text import col_of, trim_text

# An optionally signed decimal number: '4.7', '-3', '+0.5', '5.', '.5'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A decimal number whose fractional digits are all zeros: '2019', '-7.00'.
WHOLE_DECIMAL = r"^[+-]?[0-9]+(\.0*)?\z"
# A zero written without a digit before the point: '.0'.
BARE_ZERO = r"^[+-]?\.0+\z"
# Digits, optionally followed by '.' and zeros: '2019', '2019.0'.
UNSIGNED_WHOLE = r"^[0-9]+(\.0*)?\z"
# An optionally signed run of digits: '12', '-4', '+7'.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A plain run of digits.
DIGITS = r"^[0-9]+\z"
# A staged year: digits with a value in 1-9999, optionally followed by '.' and zeros.
STAGED_YEAR = r"^0*[1-9][0-9]{0,3}(\.0*)?\z"
# A strict year: digits with a value in 1-9999 (leading zeros allowed).
STRICT_YEAR = r"^0*[1-9][0-9]{0,3}\z"
# A strict year that may carry a sign; negative values are never in range.
STRICT_SIGNED_YEAR = r"^\+?0*[1-9][0-9]{0,3}\z"


def _integer_part(c: Column) -> Column:
    return F.substring_index(c, ".", 1).try_cast("long")


def _text(c: Column | str, trimmed: bool) -> Column:
    return col_of(c) if trimmed else trim_text(c)


def staged_whole(c: Column | str, trimmed: bool = False) -> Column:
    """Warehouse reading of a whole number (reviews, price).

    ``trimmed=True`` says the text is already trimmed, so it is not trimmed again.
    """
    t = _text(c, trimmed)
    return F.when(t.rlike(UNSIGNED_WHOLE), _integer_part(t))


def staged_year(c: Column | str, trimmed: bool = False) -> Column:
    """Warehouse reading of a list year: a staged whole number in 1-9999.

    The range is part of the pattern, so the expression holds one pattern
    test and one cast; a small expression keeps whole-stage code generation
    compact when filters repeat it.
    """
    t = _text(c, trimmed)
    return F.when(t.rlike(STAGED_YEAR), _integer_part(t))


def decimal_value(c: Column | str, trimmed: bool = False) -> Column:
    """Double value of trimmed text that is an optionally signed decimal number."""
    t = _text(c, trimmed)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def lenient_year(c: Column | str, trimmed: bool = False) -> Column:
    """Report reading of a year: a signed decimal number with a whole value."""
    t = _text(c, trimmed)
    return F.when(t.rlike(WHOLE_DECIMAL), _integer_part(F.regexp_replace(t, r"^\+", ""))).when(t.rlike(BARE_ZERO), 0)


def fits_decimal(c: Column | str) -> Column:
    """Strict check: null, or untrimmed text that is a signed decimal number."""
    c = col_of(c)
    return c.isNull() | c.rlike(DECIMAL_NUMBER)


def fits_integer(c: Column | str) -> Column:
    """Strict check: null, or untrimmed text that is a signed run of digits."""
    c = col_of(c)
    return c.isNull() | c.rlike(SIGNED_INTEGER)


def fits_year(c: Column | str, signed: bool = False) -> Column:
    """Strict check: null, or untrimmed digits whose value lies in 1-9999."""
    c = col_of(c)
    return c.isNull() | c.rlike(STRICT_SIGNED_YEAR if signed else STRICT_YEAR)
