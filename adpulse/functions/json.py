"""Reading reverse-geocoder documents with Spark's VARIANT type.

A document is parsed once with ``try_parse_json`` (NULL when malformed) and its
fields are reached by path. VARIANT keeps JSON types, so a string can be told
apart from a number or an array without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: Column) -> Column:
    return F.try_parse_json(body)


def type_of(v: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it, e.g. ``STRING``."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    value = F.try_variant_get(v, path, "variant")
    return F.when(type_of(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def array_field(v: Column, path: str) -> Column:
    """The elements at ``path`` as ``ARRAY<VARIANT>`` when it is an array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def is_object(v: Column) -> Column:
    """True when the VARIANT value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def usable_response(v: Column) -> Column:
    """A document is usable when its status is a non-zero integer (or a string of
    ASCII digits that is not all zeros) and its ``regeocode`` is a non-empty object."""
    status = F.try_variant_get(v, "$.status", "variant")
    kind = type_of(status)
    text = F.try_variant_get(status, "$", "string")
    digits_ok = text.rlike(r"\A[0-9]+\z") & ~text.rlike(r"\A0+\z")
    int_ok = kind.isin(*_INTEGER_TYPES) & (F.try_variant_get(status, "$", "bigint") != F.lit(0))
    dec_ok = kind.rlike(r"\ADECIMAL\([0-9]+,0\)\z") & ~text.rlike(r"\A-?0+\z")
    status_ok = ((kind == F.lit("STRING")) & digits_ok) | int_ok | dec_ok
    regeo = F.try_variant_get(v, "$.regeocode", "map<string,variant>")
    regeo_ok = F.coalesce(F.size(regeo), F.lit(0)) > F.lit(0)
    return F.coalesce(status_ok & regeo_ok, F.lit(False))
