"""Parsers from export text to typed values, all null-on-failure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.text import strip

# M/d/yyyy H:mm with one- or two-digit month, day and hour.  "$" would also
# match before a line break at the end.
_CREATED = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def parse_created_ts(c: Column) -> Column:
    """``M/d/yyyy H:mm`` to timestamp_ntz; junk and impossible dates give null.

    Built from the matched parts with ``try_make_timestamp_ntz`` so that the
    result never depends on the session time zone.
    """
    # Plain text functions: a split by pattern would compile the pattern for every part of every row.
    time = F.substring_index(c, "/", -1)  # yyyy H:mm
    clock = F.substring_index(time, " ", -1)
    month, day = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    parts = (F.substring(time, 1, 4), month, day, F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1))
    ts = F.try_make_timestamp_ntz(*[part.try_cast("int") for part in parts], F.lit(0))
    return F.when(c.rlike(_CREATED), ts)


def extract_zip(c: Column) -> Column:
    """First run of five consecutive digits, else null (``99104-0311`` -> ``99104``)."""
    z = F.regexp_substr(c, F.lit(r"[0-9]{5}"))
    return F.when(z != "", z)


def number_text(c: Column) -> Column:
    """Stripped text if it spells a plain decimal number, else null.

    Spark's cast alone accepts ``NaN``, ``Infinity`` and suffixes such as
    ``1d``; the regex rules those out before any cast.
    """
    s = strip(c)
    return F.when(s.rlike(_NUMBER), s)


def finite(d: Column) -> Column:
    """The double if finite, else null."""
    return F.when(F.abs(d) < F.lit(_INF), d)


def finite_double(c: Column) -> Column:
    """A finite number, surrounding white space allowed; anything else null."""
    return finite(number_text(c).try_cast("double"))


def whole(d: Column) -> Column:
    """A finite double that is a whole number, as bigint; else null."""
    return F.when(d == F.floor(d), d.try_cast("long"))


def whole_number(c: Column) -> Column:
    """A whole number as bigint (``3.0`` -> 3); fractions and junk give null."""
    return whole(finite_double(c))
