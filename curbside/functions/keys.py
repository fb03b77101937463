"""Natural keys of the star schema: location key and category key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.text import normalize_address, upper_key


def round_half_even(c: Column, places: int) -> Column:
    """Round like numpy: scale, round half to even, scale back."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def shortest_decimal(c: Column, places: int = 4) -> Column:
    """Text of a double already rounded to ``places`` decimals.

    Gives the shortest decimal that reads back as the value, with at least one
    digit after the point and no exponent (``47.705``, ``47.0``, ``-0.0``).
    A double nearest to k / 10**places is written exactly as that decimal,
    so going through a decimal of that scale and dropping trailing zeros
    yields the shortest form without depending on the JVM's double printer.
    """
    dec = F.rtrim(c.try_cast(T.DecimalType(38, places)).cast("string"), F.lit("0"))
    trimmed = F.when(dec.endswith("."), F.concat(dec, F.lit("0"))).otherwise(dec)
    # Decimals have no negative zero; atan2 tells -0.0 from 0.0.
    neg_zero = (c == 0) & (F.atan2(c, F.lit(-1.0)) < 0)
    return F.when(neg_zero, F.lit("-0.0")).otherwise(F.coalesce(trimmed, c.cast("string")))


def geo_key(lat: Column, lon: Column, places: int = 4) -> Column:
    """``lat,lon`` rounded to ``places`` decimals; null unless both are present."""
    text = F.concat(
        shortest_decimal(round_half_even(lat, places), places),
        F.lit(","),
        shortest_decimal(round_half_even(lon, places), places),
    )
    return F.when(lat.isNotNull() & lon.isNotNull(), text)


def location_key(location: Column, lat: Column, lon: Column) -> Column:
    """Coordinate key when both coordinates exist, else the normalised address."""
    return F.coalesce(geo_key(lat, lon), normalize_address(location))


def category_key(violation_location: Column, dump_description: Column) -> Column:
    """``LOCATION|DESCRIPTION`` of the upper-cased parts; null if either is null.

    ``concat`` (not ``concat_ws``) so that a missing part nulls the key.
    """
    return F.concat(upper_key(violation_location), F.lit("|"), upper_key(dump_description))


def grid_cell(c: Column, places: int = 4) -> Column:
    """Integer grid cell of a coordinate at ``10**-places`` degrees (rounded)."""
    return F.rint(c * F.lit(float(10**places))).try_cast("long")
