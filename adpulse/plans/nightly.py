"""One run that takes in a batch of raw log lines and brings all stored results up to date.

Every table keeps its versions under ``root``. A run first writes new versions of
all of them, then adds one line to the list of runs, which names these versions.
Readers follow that list, so they see either all results of a batch or none, and
a run that broke off can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.funnel import MEASURES
from adpulse.operators import identity
from adpulse.operators.reports import funnel_by_day_region
from adpulse.plans.profiles import PROFILE_LOOKUPS, unified
from adpulse.plans.updates import DAY_REGION_SCHEMA, PERSON_SCHEMA, batch_name, refreshed_persons
from adpulse.schema import AD_LOG_SCHEMA
from adpulse.session import new_work_folder, stored_table
from adpulse.sources.raw_log import ingest_rejects, typed_log
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.versioned import VersionedTable


#: What a run stores: the typed batch, its rejected lines, and the three results.
STORED = {
    "log": AD_LOG_SCHEMA,
    "rejects": T.StructType(
        [
            T.StructField("src_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("bad_fields", T.LongType()),
        ]
    ),
    "report": DAY_REGION_SCHEMA,
    "persons": PERSON_SCHEMA,
    "profiles": T.StructType(
        [T.StructField("person", T.StringType()), T.StructField("tag", T.StringType()), T.StructField("weight", T.LongType())]
    ),
}
RUN_SCHEMA = T.StructType(
    [T.StructField("run", T.LongType()), *[T.StructField(name, T.StringType()) for name in ("batch", *STORED)]]
)


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The results after the newest complete run under ``root``, and of all runs the typed ``log`` and ``rejects``."""
    runs = VersionedTable(spark, f"{root}/runs", RUN_SCHEMA).read()
    taken = [] if runs is None else runs.orderBy("run").collect()
    found = {}
    for name, schema in STORED.items():
        table = VersionedTable(spark, f"{root}/{name}", schema)
        versions = [r[name] for r in taken]
        for version in versions if name in ("log", "rejects") else versions[-1:]:
            rows = table.read_version(version)
            found[name] = found[name].unionByName(rows) if name in found else rows
    return found


def _renamed_profiles(old: DataFrame, persons: DataFrame) -> DataFrame:
    """Stored profiles under the persons' new names, as ``(component, tag, weight)``."""
    changed = persons.where(F.col("old_person") != F.col("person")).select("old_person", F.col("person").alias("now"))
    # A stored table shows how few these are, so that the profiles are not shuffled for them.
    names, _ = stored_table(changed.distinct(), "nightly")
    named = old.join(names, F.col("person") == F.col("old_person"), "left")
    return named.select(F.coalesce("now", "person").alias("component"), "tag", "weight")


def nightly_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``(person, tag, weight)``: person profiles after taking in the batch ``log_lines``.

    The first run builds report, persons and profiles from the stored log ``ad_log``;
    later ones only add their batch. Known persons keep their IDs, and those whom the
    batch links become one. Damaged lines count with 0 for broken numbers and are
    listed beside the dropped ones. A batch that was taken in before changes nothing.
    """
    root = (root or new_work_folder(spark, "nightly")).rstrip("/")
    runs = VersionedTable(spark, f"{root}/runs", RUN_SCHEMA)
    listed = runs.read()
    taken = [] if listed is None else listed.collect()
    lines = read_table(spark, data_dir, "log_lines")
    name = batch_name(lines)
    stored = stored_tables(spark, root)
    if any(r["batch"] == name for r in taken):
        return stored["profiles"]

    tables = {kind: VersionedTable(spark, f"{root}/{kind}", schema) for kind, schema in STORED.items()}
    lookups = [read_table(spark, data_dir, t) for t in PROFILE_LOOKUPS]
    if taken:
        known = stored["persons"].select("id", "person")
        report = stored["report"]
    else:
        history = read_ad_log(spark, data_dir)
        components, _ = stored_table(identity.identity_components(history), "nightly")
        known = components.select("id", F.col("component").alias("person"))
        report = funnel_by_day_region(history)

    written = {"log": tables["log"].write(typed_log(lines))}
    batch = tables["log"].read_version(written["log"])
    written["rejects"] = tables["rejects"].write(
        ingest_rejects(lines).withColumns({c: F.col(c).cast("long") for c in ("line_no", "bad_fields")})
    )
    both = report.unionByName(funnel_by_day_region(batch)).groupBy("day", "provincename", "cityname")
    written["report"] = tables["report"].write(both.agg(*[F.sum(m).alias(m) for m in MEASURES]))
    written["persons"] = tables["persons"].write(refreshed_persons(known, identity.star_edges(batch)))
    persons = tables["persons"].read_version(written["persons"])
    # The first run tags the history and the batch in one pass; later runs add the batch to the stored profiles.
    untagged = batch if taken else history.unionByName(batch)
    kept = _renamed_profiles(stored["profiles"], persons) if taken else None
    profiles = unified(untagged, persons.select("id", F.col("person").alias("component")), lookups, kept)
    written["profiles"] = tables["profiles"].write(profiles.withColumnRenamed("component", "person"))

    this_run = (len(taken), name, *[written[kind] for kind in STORED])
    runs.publish(spark.createDataFrame([*[tuple(r) for r in taken], this_run], RUN_SCHEMA))
    return tables["profiles"].read_version(written["profiles"])
