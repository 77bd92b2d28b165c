"""Dimension inputs from plain text files, in the columns of their stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_app_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` of the app dictionary files under ``path``.

    ``line_no`` orders the lines by file name and by place in the file, so of
    several files the last one wins. Each file is read whole, as one row.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    lines = files.select("file", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)))
    return lines.select(F.struct("file", "pos").alias("line_no"), F.col("col").alias("value"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """``word``: one for each line, as it stands."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_geo_responses(spark: SparkSession, path: str) -> DataFrame:
    """``(resp_id, lon, lat, fetched_at, body)`` of files with one geocoder response on each line.

    Such files hold no coordinates or times; those columns are NULL.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("resp_id"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("body"),
    )
