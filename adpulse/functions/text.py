"""Text predicates and splitting rules used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL or every character is whitespace in the JVM
# sense (space, tab, line breaks, U+3000 and other space separators; the
# no-break spaces U+00A0, U+2007 and U+202F are not whitespace).
_NON_WHITESPACE = r"\P{javaWhitespace}"

# Whitespace as a regex character class in the ASCII sense: space, tab, line
# feed, vertical tab, form feed and carriage return.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one non-whitespace character; NULL is blank."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def non_empty(c: Column) -> Column:
    """True when ``c`` is a string other than ``''``; NULL counts as empty."""
    return F.coalesce(c != F.lit(""), F.lit(False))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts twice."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)).cast("int")


def split_dropping_trailing(c: Column, sep_regex: str, sep_run_regex: str) -> Column:
    """Split the way a JVM ``String.split`` does: trailing empty pieces vanish.

    An empty string gives one empty piece; a string made only of separators
    gives no pieces; interior and leading empty pieces are kept.
    """
    stripped = F.regexp_replace(c, sep_run_regex + r"\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex, -1))
    )
