"""Attaching display names to ad-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.operators.reports import OTHER_LABEL
from adpulse.session import bounded_broadcast


def app_name_enrich(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``app_display``: the row's app name when not blank, else the dictionary
    name of the exact app ID (kept even if blank), else ``其他``. A blank app ID
    finds no name, even if the dictionary has a line for it.

    The dictionary has one row per app ID, so the left join keeps the row count;
    it is broadcast when its checked size allows, else shuffled.
    """
    named = dictionary.where(not_blank(F.col("appid")))
    names = named.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    joined = log.join(
        bounded_broadcast(names), log["appid"] == F.col("_dict_appid"), "left"
    )
    display = F.when(not_blank(F.col("appname")), F.col("appname")).otherwise(
        F.coalesce(F.col("_dict_name"), F.lit(OTHER_LABEL))
    )
    return joined.withColumn("app_display", display).drop("_dict_appid", "_dict_name")
