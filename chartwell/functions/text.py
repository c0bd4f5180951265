"""Text expressions: trimming, header normalisation and spelling keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters removed by trimming: U+0009-000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's plain trim() removes only U+0020, which would leave tab- and
# no-break-space-padded authors unmatched.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"

# The same set as a Java regex character class body, for regexp_replace.
_WHITESPACE_CLASS = "".join(f"\\x{{{ord(ch):X}}}" for ch in WHITESPACE)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove outer Unicode white space, keeping case and inner spacing.

    Most values need no trimming, so the set-based trim only runs when the
    first or last character is white space; the check is two one-character
    lookups in a hash set, cheaper than scanning every value.
    """
    c = col_of(c)
    padded = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def strip_bom(c: Column | str) -> Column:
    """Drop one leading UTF-8 byte order mark."""
    c = col_of(c)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substr(c, F.lit(2))).otherwise(c)


def normalize_header(c: Column | str) -> Column:
    """Header names as the report reads them.

    Drops a byte order mark, splits on commas, strips each name, lower-cases
    it and turns every space into '_' (so 'User  Rating' becomes 'user__rating').
    """
    names = F.split(strip_bom(c), ",", -1)
    return F.array_join(
        F.transform(names, lambda n: F.replace(F.lower(trim_text(n)), F.lit(" "), F.lit("_"))),
        ",")


def variant_key(c: Column | str) -> Column:
    """Spelling key for near-identical authors: no white space or '.', simple lower case.

    The two letters whose full lower-casing depends on their place or adds a
    character are mapped first, so each letter has one lower-case form.
    """
    return F.lower(F.translate(F.regexp_replace(col_of(c), f"[{_WHITESPACE_CLASS}.]", ""), "İΣ", "iσ"))
