"""Jobs that take in a new batch of raw log lines and bring stored results up to date.

The batch is the table ``log_lines`` of the data folder, the history its
``ad_log``. Results live under ``root``; the first run builds them from the
history, later runs only add their batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.funnel import MEASURES
from adpulse.operators import identity
from adpulse.operators.reports import funnel_by_day_region
from adpulse.schema import AD_LOG_SCHEMA, REGION_FUNNEL_SCHEMA
from adpulse.session import new_work_folder, stored_table
from adpulse.sources.raw_log import typed_log
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.versioned import VersionedParts, VersionedTable

BATCH_LOG_SCHEMA = T.StructType([*AD_LOG_SCHEMA.fields, T.StructField("batch", T.StringType())])
DAY_REGION_SCHEMA = T.StructType([T.StructField("day", T.StringType()), *REGION_FUNNEL_SCHEMA.fields])
PERSON_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "person", "old_person")])


def batch_name(lines: DataFrame) -> str:
    """A name that the same lines always get, in any order."""
    line = F.xxhash64("src_file", "line_no", "value").cast("decimal(38,0)")
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(line), F.lit(0)).alias("total")).first()
    return f"{found['n']}x{int(found['total']) % 2**64:016x}"


def daily_report_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored daily region report after taking in the batch.

    The typed batch is kept under ``root`` beside the report. Its own report is
    added to the stored one, so the history is not read again, and only the days
    that the batch has events of are written. A batch that the report already
    holds changes nothing.
    """
    root = (root or new_work_folder(spark, "daily_report")).rstrip("/")
    log = VersionedParts(spark, f"{root}/log", BATCH_LOG_SCHEMA, "batch")
    report = VersionedParts(spark, f"{root}/report", DAY_REGION_SCHEMA, "day")
    stored = report.read()
    if stored is None:
        stored = report.publish(funnel_by_day_region(read_ad_log(spark, data_dir)))
    lines = read_table(spark, data_dir, "log_lines")
    name = batch_name(lines)
    if report.has_update(name):
        return stored
    batch = log.publish(typed_log(lines).withColumn("batch", F.lit(name))).where(F.col("batch") == name)
    added, _ = stored_table(funnel_by_day_region(batch), "daily_report")
    days = [row["day"] or "" for row in added.select("day").distinct().collect()]
    touched = stored.where(F.coalesce("day", F.lit("")).isin(days))
    both = touched.unionByName(added).groupBy("day", "provincename", "cityname")
    return report.publish(both.agg(*[F.sum(m).alias(m) for m in MEASURES]), name)


def refreshed_persons(known: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, person, old_person)`` after the links ``edges`` (``src``, ``dst``) joined those ``known``.

    ``known`` has ``(id, person)`` and should be a stored table. Everyone linked
    to a known person gets the smallest known ID among them; people without one
    are named by their smallest device ID.
    """
    # Only persons with an ID in the new links can change, so the others are not grouped again.
    edges, _ = stored_table(edges.select("src", "dst"), "persons")
    linked = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    old = known.select("id", F.col("person").alias("old_person"))
    touched, _ = stored_table(old.join(linked, "id", "left_semi"), "persons")
    links = touched.select(F.col("id").alias("src"), F.col("old_person").alias("dst")).unionByName(edges)
    # A person's name is one of their IDs.
    named = touched.unionByName(touched.select(F.col("old_person").alias("id"), "old_person")).distinct()
    labelled, _ = stored_table(identity.connected_components(links).join(named, "id", "left"), "persons")
    # Stored tables, so that the joins below can split a component with very many IDs.
    names, _ = stored_table(
        labelled.groupBy("component").agg(F.coalesce(F.min("old_person"), F.col("component")).alias("person")), "persons"
    )
    placed, _ = stored_table(labelled.join(names, "component").select("id", "person", "old_person"), "persons")
    changed = placed.where(F.col("old_person") != F.col("person")).select("old_person", "person").distinct()
    renamed = old.join(stored_table(changed, "persons")[0], "old_person", "left")
    kept = renamed.select("id", F.coalesce("person", "old_person").alias("person"), "old_person")
    return kept.unionByName(placed.where(F.col("old_person").isNull()))


def person_id_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Person IDs after taking in the batch; known persons keep theirs as devices are added.

    The new mapping is published as a new version once it is written. Later runs
    start from the published mapping instead of the history.
    """
    table = VersionedTable(spark, root or new_work_folder(spark, "persons"), PERSON_SCHEMA)
    known = table.read()
    if known is None:
        components = identity.identity_components(read_ad_log(spark, data_dir))
        known, _ = stored_table(components.select("id", F.col("component").alias("person")), "persons")
    batch = typed_log(read_table(spark, data_dir, "log_lines"))
    return table.publish(refreshed_persons(known, identity.star_edges(batch)))
