"""Export and publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators import stores
from adpulse.operators.reports import region_counts
from adpulse.session import new_work_folder
from adpulse.sources.dictionaries import app_dictionary
from adpulse.sources.exports import append_jdbc, read_jdbc, read_partitioned_json, write_partitioned_json
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.versioned import VersionedTable

REGION_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("ct", T.LongType()),
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.StringType()),
        T.StructField("appname", T.StringType()),
        T.StructField("from_file", T.BooleanType()),
    ]
)


def region_counts_json_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Province and city counts exported as JSON lines partitioned by province and
    city, returned as read back from the export."""
    keys = ["provincename", "cityname"]
    log = read_ad_log(spark, data_dir).select(
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys]
    )
    target = target or new_work_folder(spark, "region_counts_json")
    write_partitioned_json(region_counts(log), target, keys)
    return read_partitioned_json(spark, target, REGION_COUNT_SCHEMA, keys)


# Database types of the region count table's string columns.
REGION_COUNT_COLUMN_TYPES = "provincename VARCHAR(1024), cityname VARCHAR(1024)"


def region_counts_jdbc_append(
    spark: SparkSession, data_dir: str, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Append province and city counts to a SQL table (created when absent) and
    return the table as read back. Each run appends, so a second run doubles
    every count group."""
    counts = region_counts(read_ad_log(spark, data_dir))
    append_jdbc(counts, url, table, properties, REGION_COUNT_COLUMN_TYPES)
    return read_jdbc(spark, url, table, properties).select(
        F.col("ct").cast("long"), "provincename", "cityname"
    )


def jdbc_report_read(
    spark: SparkSession, url: str, table: str, min_ct: int = 100, properties: dict[str, str] | None = None
) -> DataFrame:
    """Stored province and city counts with ``ct >= min_ct``; the comparison is
    pushed into the database query, so only matching rows leave the database."""
    stored = read_jdbc(spark, url, table, properties)
    return stored.where(F.col("ct") >= F.lit(min_ct)).select(F.col("ct").cast("long"), "provincename", "cityname")


def app_dict_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The app registry after upserting the dictionary file, published as a new version.

    ``from_file`` tells whether this file, not an earlier one, has the app."""
    table = VersionedTable(spark, root or new_work_folder(spark, "app_registry"), REGISTRY_SCHEMA)
    current = table.read()
    if current is None:
        current = read_table(spark, data_dir, "app_registry")
    current = current.select("appid", "appname", F.lit(False).alias("from_file"))
    entries = app_dictionary(read_table(spark, data_dir, "app_dict_lines")).select(
        "appid", "appname", F.lit(True).alias("from_file")
    )
    return table.publish(stores.upsert(current, entries, ["appid"]))

