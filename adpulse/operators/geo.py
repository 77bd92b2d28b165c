"""Geographic enrichment: geohash cells, cached business areas and POIs.

Rows are reduced to one count per cell before any join, so the business-area
cache is joined against distinct cells rather than against events, and the
geocoder's answers are read from a table of responses rather than called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import json as J
from adpulse.functions.geohash import geohash, in_service_area, log_cell, log_coordinates
from adpulse.functions.text import split_dropping_trailing
from adpulse.operators.nearest import nearest_points
from adpulse.session import bounded_broadcast
from adpulse.sources.geo_responses import area_names, area_points, parsed_responses, poi_objects


def cell_counts(log: DataFrame) -> DataFrame:
    """``(geohash, n_events)`` per cell; rows outside the service area share the NULL cell."""
    return log.select(log_cell().alias("geohash")).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def _located(log: DataFrame) -> DataFrame:
    """The cells of rows inside the service area; the others are dropped before a cell is computed."""
    lon, lat = log_coordinates()
    return log.where(in_service_area(lon, lat)).select(geohash(lon, lat).alias("geohash"))


def _located_counts(log: DataFrame) -> DataFrame:
    return _located(log).groupBy("geohash").agg(F.count(F.lit(1)).alias("n_events"))


def _split_areas(areas: F.Column) -> F.Column:
    return F.filter(F.split(areas, ",", -1), lambda n: n != F.lit(""))


def business_area_lookup(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """``(geohash, area, n_events)``: rows per cell attributed to each cached area."""
    cells = _located_counts(log)
    cache = area_cache.select("geohash", "areas")
    joined = cells.join(bounded_broadcast(cache), "geohash")
    return joined.select("geohash", F.explode(_split_areas(F.col("areas"))).alias("area"), "n_events").groupBy(
        "geohash", "area"
    ).agg(F.sum("n_events").cast("long").alias("n_events"))


def cache_misses(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Cells with rows whose cache entry is missing or empty, with their row counts."""
    cells = _located_counts(log)
    filled = area_cache.where(F.coalesce(F.col("areas") != F.lit(""), F.lit(False))).select("geohash")
    return cells.join(bounded_broadcast(filled), "geohash", "left_anti")


def response_areas(responses: DataFrame) -> DataFrame:
    """``(resp_id, area, n)``: business-area names per usable response, split on commas."""
    docs = parsed_responses(responses)
    names = docs.select("resp_id", F.explode(area_names(F.col("doc"))).alias("name"))
    pieces = names.select("resp_id", F.explode(_split_areas(F.col("name"))).alias("area"))
    return pieces.groupBy("resp_id", "area").agg(F.count(F.lit(1)).alias("n"))


def nearest_areas(log: DataFrame, responses: DataFrame) -> DataFrame:
    """``(lon, lat, n_events, area, distance_m)``: the nearest business area of every place in the service area.

    Areas and their locations are those that usable responses name. Without any,
    ``area`` and ``distance_m`` are NULL.
    """
    lon, lat = log_coordinates()
    places = log.where(in_service_area(lon, lat)).groupBy(lon.alias("lon"), lat.alias("lat")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    areas = parsed_responses(responses).select(F.inline(area_points(F.col("doc"))))
    return nearest_points(places, areas).withColumnRenamed("name", "area")


def refreshed_entries(log: DataFrame, area_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """New cache entries ``(geohash, areas)`` for needed cells lacking a non-empty one.

    Among usable responses in such a cell that name at least one business area,
    the one with the smallest ``(lon, lat)``, then ``resp_id``, gives the
    entry: its names in document order joined by commas.
    """
    needed = _located(log).distinct()
    filled = area_cache.where(F.coalesce(F.col("areas") != F.lit(""), F.lit(False))).select("geohash")
    eligible = needed.join(bounded_broadcast(filled), "geohash", "left_anti")
    docs = parsed_responses(responses).select(
        "resp_id", "lon", "lat", area_names(F.col("doc")).alias("names")
    ).where(F.size("names") > 0)
    candidates = docs.select(
        geohash(F.col("lon"), F.col("lat")).alias("geohash"),
        F.struct("lon", "lat", "resp_id", F.array_join("names", ",").alias("areas")).alias("c"),
    ).where(F.col("geohash").isNotNull())
    best = candidates.groupBy("geohash").agg(F.min("c").alias("c"))
    return best.join(eligible, "geohash").select("geohash", F.col("c.areas").alias("areas"))


def refresh_cache(log: DataFrame, area_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache after refresh: kept entries plus new ones, one row per cell.

    Entries left empty stay empty (and so eligible for a later refresh).
    """
    fresh = refreshed_entries(log, area_cache, responses)
    kept = area_cache.select("geohash", "areas").join(fresh.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(fresh)


def _usable_pois(responses: DataFrame) -> DataFrame:
    docs = parsed_responses(responses)
    return docs.select(F.explode(poi_objects(F.col("doc"))).alias("poi"))


def _poi_area(poi: F.Column) -> F.Column:
    """A POI's ``businessarea``: a string value as is, an empty array as ``'[]'``."""
    value = J.field(poi, "$.businessarea")
    as_array = F.try_variant_get(value, "$", "array<variant>")
    return F.when(J.type_of(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string")).when(
        F.coalesce(F.size(as_array) == F.lit(0), F.lit(False)), F.lit("[]")
    )


def _poi_types(poi: F.Column) -> F.Column:
    """``T`` + each ``;``-separated piece of a POI's type string.

    Trailing separators are dropped first: ``'a;b;'`` gives ``Ta``, ``Tb``; an
    empty type gives ``T``; a type of only separators gives nothing.
    """
    pieces = split_dropping_trailing(J.string_field(poi, "$.type"), ";", ";+")
    return F.transform(pieces, lambda piece: F.concat(F.lit("T"), piece))


def poi_area_counts(responses: DataFrame) -> DataFrame:
    """POIs per business area."""
    areas = _usable_pois(responses).select(_poi_area(F.col("poi")).alias("businessarea"))
    return areas.where(F.col("businessarea").isNotNull()).groupBy("businessarea").agg(F.count(F.lit(1)).alias("n"))


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """Occurrences of each POI type tag."""
    tags = _usable_pois(responses).select(F.explode(_poi_types(F.col("poi"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def poi_report(responses: DataFrame) -> DataFrame:
    """``(report, name, n)``: POIs per business area (``area``) and per type tag (``type``), from one pass."""
    poi = F.col("poi")
    names = F.map_from_arrays(
        F.array(F.lit("area"), F.lit("type")),
        F.array(F.array_compact(F.array(_poi_area(poi))), F.coalesce(_poi_types(poi), F.array().cast("array<string>"))),
    )
    found = _usable_pois(responses).select(F.explode(names).alias("report", "names"))
    return found.select("report", F.explode("names").alias("name")).groupBy("report", "name").agg(
        F.count(F.lit(1)).alias("n")
    )
