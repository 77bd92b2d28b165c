"""Reading the Parquet tables a job works on.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads never merge schemas and leave column pruning and filter pushdown to
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schema import AD_LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ad log, read with its declared 85-column schema."""
    return spark.read.schema(AD_LOG_SCHEMA).parquet(table_path(data_dir, "ad_log"))
