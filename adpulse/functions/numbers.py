"""Lenient number parsing for raw log fields.

A field that is not a well-formed number becomes 0, as ingest has always done.
The patterns state what counts as well formed; ``try_cast`` then yields the
value, and anything out of range also falls back to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# INT: optional sign and ASCII digits, nothing around them. \A and \z anchor at
# the very start and end: Java's $ would also match before a final line
# terminator, letting "3\r" through.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# DOUBLE: a decimal or exponent number, or NaN / Infinity with optional sign,
# with control characters and spaces allowed around it.
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
)


def parse_int(c: Column) -> Column:
    """Integer value of a text field, or NULL when it is not a valid 32-bit integer."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Double value of a text field, or NULL when it is not a valid number."""
    trimmed = F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.when(c.rlike(DOUBLE_PATTERN), trimmed.try_cast("double"))


def lenient_int(c: Column) -> Column:
    return F.coalesce(parse_int(c), F.lit(0))


def lenient_double(c: Column) -> Column:
    return F.coalesce(parse_double(c), F.lit(0.0))
