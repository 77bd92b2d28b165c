"""Geographic jobs: cells, business areas, cache upkeep and POI counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.operators import geo
from adpulse.session import new_work_folder
from adpulse.sources.geo_responses import usable_responses
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.text_files import read_geo_responses
from adpulse.sources.versioned import VersionedTable

AREA_CACHE_SCHEMA = T.StructType(
    [T.StructField("geohash", T.StringType()), T.StructField("areas", T.StringType())]
)


def geo_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_responses(read_table(spark, data_dir, "geo_responses"))


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.cell_counts(read_ad_log(spark, data_dir))


def business_areas_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.response_areas(read_table(spark, data_dir, "geo_responses"))


def business_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.business_area_lookup(read_ad_log(spark, data_dir), read_table(spark, data_dir, "area_cache"))


def nearest_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known business area of every place in the log, without asking the geocoder again."""
    return geo.nearest_areas(read_ad_log(spark, data_dir), read_table(spark, data_dir, "geo_responses"))


def geo_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.cache_misses(read_ad_log(spark, data_dir), read_table(spark, data_dir, "area_cache"))


def geo_cache_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The business-area cache after filling missing or empty entries, published
    as a new version."""
    table = VersionedTable(spark, root or new_work_folder(spark, "area_cache"), AREA_CACHE_SCHEMA)
    current = table.read()
    if current is None:
        current = read_table(spark, data_dir, "area_cache")
    refreshed = geo.refresh_cache(
        read_ad_log(spark, data_dir), current, read_table(spark, data_dir, "geo_responses")
    )
    return table.publish(refreshed)


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.poi_area_counts(read_table(spark, data_dir, "geo_responses"))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.poi_type_counts(read_table(spark, data_dir, "geo_responses"))


def poi_report_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Points of interest by business area and by type, from text files with one geocoder answer on each line."""
    return geo.poi_report(read_geo_responses(spark, path))
