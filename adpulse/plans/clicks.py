"""Jobs over clicks: what they are owed to, and which look like fraud."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import clicks
from adpulse.operators.persons import split_persons
from adpulse.sources.tables import read_ad_log


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every effective click with the latest ad that its person was shown before, across sessions and devices."""
    log = read_ad_log(spark, data_dir)
    return clicks.attribute_clicks(log, split_persons(log))


def click_bursts(
    spark: SparkSession, data_dir: str, max_gap: timedelta = clicks.MAX_GAP, min_clicks: int = clicks.MIN_CLICKS
) -> DataFrame:
    """Runs of clicks of one person that follow each other closely, a sign of click fraud."""
    log = read_ad_log(spark, data_dir)
    return clicks.click_bursts(log, split_persons(log), max_gap, min_clicks)
