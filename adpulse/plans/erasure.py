"""The job that erases persons on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import erasure
from adpulse.operators.persons import split_persons
from adpulse.schema import AD_LOG_SCHEMA, DAILY_STORE_SCHEMA, TAG_STORE_SCHEMA
from adpulse.session import new_work_folder, stored_table
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.versioned import VersionedTable


def person_erasure(
    spark: SparkSession, data_dir: str, requests: Sequence[str] | None = None, root: str | None = None
) -> DataFrame:
    """``(store, erased, kept)``: rows erased from and kept in the log, the tag store and the daily store.

    ``requests`` are device IDs as the stores write them, such as ``'IM: 86...'``;
    by default the users of the daily store's earliest day. Each stands for all
    IDs of its person. Later runs with the same ``root`` start from what earlier
    ones kept. The new versions are published once all three are written.
    """
    root = (root or new_work_folder(spark, "erasure")).rstrip("/")
    schemas = {"ad_log": AD_LOG_SCHEMA, "tag_store": TAG_STORE_SCHEMA, "daily_store": DAILY_STORE_SCHEMA}
    tables = {name: VersionedTable(spark, f"{root}/{name}", schema) for name, schema in schemas.items()}
    current = {name: table.read() for name, table in tables.items()}
    for name, stored in current.items():
        if stored is None:
            current[name] = read_ad_log(spark, data_dir) if name == "ad_log" else read_table(spark, data_dir, name)
    log, tags, daily = current.values()
    if requests is None:
        first = daily.agg(F.min("day").alias("day"))
        asked = daily.join(F.broadcast(first), "day").select(F.col("user_key").alias("id"))
    else:
        asked = spark.createDataFrame([(i,) for i in requests], "id string")
    covered, _ = stored_table(erasure.covered_ids(asked, split_persons(log)), "erasure")
    kept = {
        "ad_log": erasure.log_without(log, covered),
        "tag_store": erasure.tag_store_without(tags, covered),
        "daily_store": erasure.daily_store_without(daily, covered),
    }
    versions = {name: tables[name].write(rows) for name, rows in kept.items()}
    counts = []
    for name, version in versions.items():
        n_kept = tables[name].release(version).count()
        counts.append((name, current[name].count() - n_kept, n_kept))
    return spark.createDataFrame(counts, "store string, erased long, kept long")
