"""Streaming jobs over the ad log: running funnels and the live tag store.

Each job takes a ``root`` folder holding its checkpoint and its published
store. Calling a job again with the same ``root`` after new log files arrive
(or after a crash) resumes from the checkpoint and counts only the new rows.
Without ``root`` a fresh folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.profiles import user_profiles
from adpulse.schema import HOURLY_FUNNEL_SCHEMA, REGION_FUNNEL_SCHEMA, TAG_STORE_SCHEMA
from adpulse.session import new_work_folder
from adpulse.sources.tables import read_table, table_path
from adpulse.sources.versioned import VersionedTable
from adpulse.streaming import jobs, matches
from adpulse.streaming.sources import ad_log_stream

#: Log files taken into one micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return (root or new_work_folder(spark, purpose)).rstrip("/")


def stream_funnel_by_region(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Running region funnel (sql rules) over the ad log read as a stream."""
    root = _root(spark, root, "stream_funnel_by_region")
    stream = ad_log_stream(spark, table_path(data_dir, "ad_log"), max_files_per_trigger)
    table = VersionedTable(spark, f"{root}/store", REGION_FUNNEL_SCHEMA)
    return jobs.run_into_store(
        jobs.running_region_funnel(stream, "sql"),
        table,
        ["provincename", "cityname"],
        f"{root}/checkpoint",
    )


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Hourly funnel (sql rules) over the ad log read as a stream, late rows included."""
    root = _root(spark, root, "stream_hourly_funnel")
    stream = ad_log_stream(spark, table_path(data_dir, "ad_log"), max_files_per_trigger)
    table = VersionedTable(spark, f"{root}/store", HOURLY_FUNNEL_SCHEMA)
    return jobs.run_into_store(jobs.hourly_funnel(stream, "sql"), table, ["hour"], f"{root}/checkpoint")


def stream_tag_store_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """The tag store kept current from the ad log read as a stream.

    Running profile weights per (user_key, tag) are the stream's state; the
    cells that changed replace the stored weights at the end of a run, as in
    the batch upsert. Once all input is processed the
    store equals the batch upsert of the whole log into the starting store.
    """
    root = _root(spark, root, "stream_tag_store_upsert")
    stream = ad_log_stream(spark, table_path(data_dir, "ad_log"), max_files_per_trigger)
    cells = user_profiles(
        stream, read_table(spark, data_dir, "app_registry"), read_table(spark, data_dir, "stopwords")
    ).withColumn("weight", F.col("weight").cast("long"))
    table = VersionedTable(spark, f"{root}/store", TAG_STORE_SCHEMA)
    initial = read_table(spark, data_dir, "tag_store").dropDuplicates(["user_key", "tag"])
    return jobs.run_into_store(cells, table, ["user_key", "tag"], f"{root}/checkpoint", initial=initial)


def stream_click_match(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    max_wait: timedelta = matches.MAX_WAIT,
    max_late: timedelta = matches.MAX_LATE,
) -> DataFrame:
    """Impressions and the clicks that followed them, matched as they arrive.

    Matches are appended to a table under ``root``, each once, however often the
    job stops and resumes. The stream's state forgets what can no longer match.
    """
    root = _root(spark, root, "stream_click_match")
    sides = [ad_log_stream(spark, table_path(data_dir, "ad_log"), max_files_per_trigger) for _ in range(2)]
    found = matches.click_matches(*sides, max_wait, max_late)
    writer = found.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
    query = writer.trigger(availableNow=True).start(f"{root}/matches")
    query.awaitTermination()
    return spark.read.schema(found.schema).parquet(f"{root}/matches")
