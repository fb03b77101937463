"""Text cleaning rules as native Column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that the export uses for "no value" (the default null
# markers of common CSV readers); the empty string counts too.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "NULL",
    "null",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Values that standardised text treats as missing after stripping.
TEXT_NULLS = ("None", "nan", "")

# Characters stripped from both ends of text: Unicode white space plus the
# ASCII separators \x1c-\x1f (the characters Python's str.isspace accepts).
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` alone removes only spaces)."""
    return F.btrim(c, F.lit(EDGE_SPACE_CHARS))


def std_text(c: Column) -> Column:
    """Strip, then null exactly ``None``, ``nan`` and the empty string (case-sensitive)."""
    s = strip(c)
    return F.when(~s.isin(*TEXT_NULLS), s)


def upper_key(c: Column) -> Column:
    """Upper-case and strip for a join key; only an empty result becomes null.

    Upper-casing comes first, so ``None`` and ``nan`` survive as ``NONE`` and
    ``NAN``.
    """
    s = strip(F.upper(c))
    return F.when(s != "", s)


def normalize_address(c: Column) -> Column:
    """Upper-case, delete everything but A-Z, 0-9 and space, collapse spaces, trim.

    Tabs, punctuation and accented letters are deleted rather than replaced,
    so ``A<tab>B`` becomes ``AB``.  Empty results become null.
    """
    s = F.regexp_replace(F.upper(c), r"[^A-Z0-9 ]+", "")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return F.when(s != "", s)


def has_edge_space(c: Column) -> Column:
    """True when the text starts or ends with white space."""
    return strip(c) != c
