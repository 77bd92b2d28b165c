"""Reverse-geocoder responses as a table.

The geocoder is never called row by row: its answers arrive as a table of
``(resp_id, lon, lat, fetched_at, body)`` with one JSON document per row, and
the jobs read business areas and points of interest out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import json as J

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
_LOCATION = rf"\A{_NUMBER},{_NUMBER}\z"


def parsed_responses(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed document) and keep only usable responses."""
    with_doc = responses.withColumn("doc", J.parse(F.col(body_col)))
    return with_doc.where(J.usable_response(F.col("doc")))


def usable_responses(responses: DataFrame) -> DataFrame:
    """``(resp_id, lon, lat)`` of every usable response, repeats kept."""
    return parsed_responses(responses).select("resp_id", "lon", "lat")


def area_names(doc: F.Column) -> F.Column:
    """Names of ``regeocode.addressComponent.businessAreas`` in document order.

    Only object elements with a string ``name`` contribute; other elements
    (nested arrays, numbers, objects without a name) are skipped.
    """
    elements = J.array_field(doc, "$.regeocode.addressComponent.businessAreas")
    names = F.transform(elements, lambda e: J.string_field(e, "$.name"))
    return F.filter(names, lambda n: n.isNotNull())


def area_points(doc: F.Column) -> F.Column:
    """``(name, lon, lat)`` of the business areas that state a name and a location.

    A location is a string ``'longitude,latitude'`` of two decimal numbers.
    """
    elements = J.array_field(doc, "$.regeocode.addressComponent.businessAreas")
    stated = F.transform(
        elements, lambda e: F.struct(J.string_field(e, "$.name").alias("name"), J.string_field(e, "$.location").alias("at"))
    )
    placed = F.filter(stated, lambda a: (a["name"] != F.lit("")) & a["at"].rlike(_LOCATION))

    def coordinate(area: F.Column, place: int) -> F.Column:
        return F.get(F.split(area["at"], ","), place).cast("double")

    return F.transform(
        placed, lambda a: F.struct(a["name"].alias("name"), coordinate(a, 0).alias("lon"), coordinate(a, 1).alias("lat"))
    )


def poi_objects(doc: F.Column) -> F.Column:
    """``regeocode.pois`` elements that are JSON objects (others are skipped)."""
    pois = J.array_field(doc, "$.regeocode.pois")
    return F.filter(pois, lambda p: J.is_object(p))
