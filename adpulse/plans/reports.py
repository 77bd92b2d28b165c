"""Report jobs over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import enrich, reports, sketches
from adpulse.sources.dictionaries import app_dictionary
from adpulse.sources.tables import read_ad_log, read_table


def _enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary = app_dictionary(read_table(spark, data_dir, "app_dict_lines"))
    return enrich.app_name_enrich(read_ad_log(spark, data_dir), dictionary)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ad log as stored, read with its declared schema."""
    return read_ad_log(spark, data_dir)


def province_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per province and city."""
    return reports.region_counts(read_ad_log(spark, data_dir))


def funnel_flags_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures of every row under the sql rules."""
    return reports.funnel_flags(read_ad_log(spark, data_dir), "sql")


def funnel_flags_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures of every row under the core rules."""
    return reports.funnel_flags(read_ad_log(spark, data_dir), "core")


def funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel under the core rules, as the region report has always run."""
    return reports.funnel_by_region(read_ad_log(spark, data_dir), "core")


def funnel_by_region_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region funnel under the sql rules."""
    return reports.funnel_by_region(read_ad_log(spark, data_dir), "sql")


def funnel_by_carrier(spark: SparkSession, data_dir: str, rules: str = "core") -> DataFrame:
    return reports.funnel_by_carrier(read_ad_log(spark, data_dir), rules)


def funnel_by_network(spark: SparkSession, data_dir: str, rules: str = "core") -> DataFrame:
    return reports.funnel_by_network(read_ad_log(spark, data_dir), rules)


def funnel_by_device(spark: SparkSession, data_dir: str, rules: str = "core") -> DataFrame:
    return reports.funnel_by_device(read_ad_log(spark, data_dir), rules)


def funnel_by_os(spark: SparkSession, data_dir: str, rules: str = "sql") -> DataFrame:
    return reports.funnel_by_os(read_ad_log(spark, data_dir), rules)


def funnel_by_slot(spark: SparkSession, data_dir: str, rules: str = "sql") -> DataFrame:
    """Funnel per ad slot type as stored."""
    return reports.funnel_by_slot(read_ad_log(spark, data_dir), rules)


def device_reports_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, network, device and OS funnels under both rule sets, to compare them."""
    return reports.device_reports_by_rules(read_ad_log(spark, data_dir))


def funnel_by_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """App funnel under the core rules, blank app names filled from the dictionary."""
    return reports.funnel_by_media(_enriched_log(spark, data_dir), "core")


def funnel_by_day_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_day_region(read_ad_log(spark, data_dir), "sql")


def funnel_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six funnel reports from one scan, in long form."""
    return reports.funnel_report_suite(_enriched_log(spark, data_dir))


def app_name_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's appid, stored appname and display name."""
    return _enriched_log(spark, data_dir).select("appid", "appname", "app_display")


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """App dictionary entries, the latest line winning per app ID."""
    return app_dictionary(read_table(spark, data_dir, "app_dict_lines"))


def approx_reach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_reach(read_ad_log(spark, data_dir), ["appid"])


def approx_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_reach(read_ad_log(spark, data_dir), ["provincename", "cityname"])


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_keywords(read_ad_log(spark, data_dir))
