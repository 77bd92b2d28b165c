"""Jobs over auction prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.operators import prices
from adpulse.session import new_work_folder
from adpulse.sources.tables import read_ad_log
from adpulse.sources.versioned import VersionedTable

PRICE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("summary", T.BinaryType()),
    ]
)


def win_price_quantiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Price quantiles of won ad slots per region, by day and by week.

    The summary of each region and day is stored under ``root``; all quantiles come from the
    stored summaries, so other spans need no further look at the log.
    """
    summaries = VersionedTable(spark, root or new_work_folder(spark, "price-summaries"), PRICE_SUMMARY_SCHEMA)
    return prices.price_quantiles(summaries.publish(prices.daily_price_summaries(read_ad_log(spark, data_dir))))


def win_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance to win an auction at each bid price, never falling as the price rises."""
    return prices.win_rate_curve(read_ad_log(spark, data_dir))
