"""Jobs over stored profiles that help to plan a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import audience
from adpulse.sources.tables import read_table


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users that any two apps share, to avoid paying twice for the same audience."""
    return audience.audience_overlap(read_table(spark, data_dir, "tag_store"))


def app_cover(spark: SparkSession, data_dir: str, n_apps: int = 10) -> DataFrame:
    """The few apps that together reach most users."""
    return audience.app_cover(read_table(spark, data_dir, "tag_store"), n_apps)


def interest_rules(
    spark: SparkSession, data_dir: str, min_share: float = 0.02, min_confidence: float = 0.3
) -> DataFrame:
    """Interests of the panel's users that often go together."""
    return audience.interest_rules(read_table(spark, data_dir, "panel_store"), min_share, min_confidence)
