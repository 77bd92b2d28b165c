"""Model jobs: click prediction over the ad log and interest segments over the tag store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import models
from adpulse.sources.tables import read_ad_log, read_table


def click_through_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every effective impression scored by a click model fit on the training sessions."""
    return models.click_through_model(read_ad_log(spark, data_dir))


def user_interest_segments(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Every user of the tag store assigned to one of ``k`` interest segments."""
    return models.interest_segments(read_table(spark, data_dir, "tag_store"), k=k)
