"""Geohash cells as a plain column expression.

The standard geohash bisects longitude and latitude alternately, longitude
first. For a precision of 8 characters that is 20 bits of each; the bisection
result is the number of the coordinate's cell among 2^20 of its range. Two
characters hold five bits of each coordinate, so every pair of characters is
one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numbers import lenient_double

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# The service area: longitude 73 to 135 and latitude 3 to 54 degrees, inclusive.
SERVICE_AREA = {"lon_min": 73.0, "lon_max": 135.0, "lat_min": 3.0, "lat_max": 54.0}


def _character_pair(lon: int, lat: int) -> str:
    """Two characters from five bits of each coordinate, the longitude's first."""
    bits = 0
    for i in reversed(range(5)):
        bits = bits << 2 | (lon >> i & 1) << 1 | lat >> i & 1
    return GEOHASH_ALPHABET[bits >> 5] + GEOHASH_ALPHABET[bits & 31]


_PAIRS = ",".join(_character_pair(i >> 5, i & 31) for i in range(1 << 10))


def _cell_number(value: Column, low: float, span: float, bits: int) -> Column:
    """Cell of a coordinate among ``2 ** bits`` of its range.

    Subtracting ``low`` can round a value just below an edge up to it, so the
    cell is corrected against its lower edge, which is an exact DOUBLE.
    """
    width = span / (1 << bits)
    near = F.floor((value - F.lit(low)) / F.lit(width))
    cell = near - (value < near * F.lit(width) + F.lit(low)).cast("long")
    return F.least(F.greatest(cell, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def geohash(lon: Column, lat: Column, precision: int = 8) -> Column:
    """Geohash of a point given as DOUBLE columns; NULL when either is NULL."""
    pairs = (precision + 1) // 2
    lon_cell = _cell_number(lon, -180.0, 360.0, 5 * pairs)
    lat_cell = _cell_number(lat, -90.0, 180.0, 5 * pairs)
    table = F.split(F.lit(_PAIRS), ",")
    found = []
    for shift in range(5 * (pairs - 1), -1, -5):
        of_lon = F.shiftright(lon_cell, shift).bitwiseAND(F.lit(31))
        of_lat = F.shiftright(lat_cell, shift).bitwiseAND(F.lit(31))
        found.append(F.get(table, (of_lon * 32 + of_lat).cast("int")))
    whole = F.concat(*found)
    return F.when(lon.isNotNull() & lat.isNotNull(), whole if precision % 2 == 0 else F.substring(whole, 1, precision))


def in_service_area(lon: Column, lat: Column) -> Column:
    a = SERVICE_AREA
    return F.coalesce(
        lon.between(a["lon_min"], a["lon_max"]) & lat.between(a["lat_min"], a["lat_max"]),
        F.lit(False),
    )


def log_coordinates(long_col: str = "long", lat_col: str = "lat") -> tuple[Column, Column]:
    """Longitude and latitude of an ad-log row from its text coordinates, parsed as in :func:`log_cell`."""
    return lenient_double(F.col(long_col)), lenient_double(F.col(lat_col))


def log_cell(long_col: str = "long", lat_col: str = "lat") -> Column:
    """Cell of an ad-log row from its text coordinates, NULL outside the service area.

    Coordinates parse leniently (spaces around a number allowed, anything else
    0), so blank or broken coordinates fall outside the area.
    """
    lon, lat = log_coordinates(long_col, lat_col)
    return F.when(in_service_area(lon, lat), geohash(lon, lat))
