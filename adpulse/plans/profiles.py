"""Tagging and profile jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import audience, identity, stores
from adpulse.operators import tags as T
from adpulse.operators.profiles import user_profiles as build_profiles
from adpulse.schema import DAILY_STORE_SCHEMA, TAG_STORE_SCHEMA
from adpulse.session import new_work_folder, remove_stored_table, stored_table
from adpulse.sources.dictionaries import app_dictionary, stopword_set
from adpulse.sources.raw_log import read_log_text, typed_log
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.text_files import read_app_dictionary_lines, read_stopwords
from adpulse.sources.versioned import VersionedParts, VersionedTable

DEFAULT_DAY = "2026-11-07"
PROFILE_LOOKUPS = ("app_registry", "stopwords", "area_cache")


def _tag_count_job(spark: SparkSession, data_dir: str, families, **lookups) -> DataFrame:
    log = read_ad_log(spark, data_dir)
    return T.tag_counts(T.tag_events(log, families=families, **lookups))


def tags_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.SLOT])


def tags_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.APP], registry=read_table(spark, data_dir, "app_registry"))


def tags_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.CHANNEL])


def tags_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.DEVICE])


def tags_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.KEYWORD], stopwords=read_table(spark, data_dir, "stopwords"))


def tags_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.LOCATION])


def tags_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(spark, data_dir, [T.AREA], area_cache=read_table(spark, data_dir, "area_cache"))


def tags_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tag_count_job(
        spark,
        data_dir,
        T.EVENT_FAMILIES,
        registry=read_table(spark, data_dir, "app_registry"),
        stopwords=read_table(spark, data_dir, "stopwords"),
    )


def _profiles(spark: SparkSession, data_dir: str, with_areas: bool) -> DataFrame:
    return build_profiles(
        read_ad_log(spark, data_dir),
        read_table(spark, data_dir, "app_registry"),
        read_table(spark, data_dir, "stopwords"),
        read_table(spark, data_dir, "area_cache") if with_areas else None,
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per user over the six event families."""
    return _profiles(spark, data_dir, with_areas=False)


def user_profiles_with_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per user including cached business-area tags."""
    return _profiles(spark, data_dir, with_areas=True)


def unified(
    log: DataFrame, components: DataFrame, lookups: Sequence[DataFrame], stored: DataFrame | None = None
) -> DataFrame:
    """Profiles of the log's rows per component, member IDs added as tags of weight 0.

    ``lookups`` are the app registry, the stopwords and the area cache. ``stored``
    profiles of the components are added. All is summed at once, so each cell is
    shuffled once; ``other`` has no component and drops out.
    """
    cells = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    if stored is not None:
        cells = cells.unionByName(stored)
    return build_profiles(log, *lookups, components=components, stored=cells)


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per person: user profiles (with areas) merged over ID components."""
    log = read_ad_log(spark, data_dir)
    components, _ = stored_table(identity.identity_components(log), "profiles")
    return unified(log, components, [read_table(spark, data_dir, t) for t in PROFILE_LOOKUPS])


def _write_day(table: VersionedParts, rows: DataFrame, day: str, initial: DataFrame | None = None) -> DataFrame:
    """The store after the upsert of one day's ``rows``. Files of other days stay as they are; the
    first run also writes the ``initial`` store."""
    current = table.read()
    current = initial if current is None else current.where(F.col("day") == day)
    if current is None:
        return table.publish(rows).select("user_key", "day", "tags")
    # The upsert reads the new rows twice, for their keys and for themselves, so they are computed first.
    new, path = stored_table(rows, "daily_rows")
    published = table.publish(stores.merge_daily(current, new)).select("user_key", "day", "tags")
    remove_stored_table(table.spark, path)
    return published


def unified_daily_store(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """Merged person profiles stored as daily tag strings in a store of their own."""
    persons = unified_profiles(spark, data_dir).withColumnRenamed("component", "user_key")
    table = VersionedParts(spark, root or new_work_folder(spark, "unified_daily_store"), DAILY_STORE_SCHEMA, "day")
    return _write_day(table, stores.daily_rows(persons, day), day)


def tag_store_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The tag store after writing this log's user profiles into it."""
    table = VersionedTable(spark, root or new_work_folder(spark, "tag_store"), TAG_STORE_SCHEMA)
    current = table.read()
    if current is None:
        current = read_table(spark, data_dir, "tag_store")
    merged = stores.merge_tag_cells(current, user_profiles(spark, data_dir))
    return table.publish(merged)


def daily_profile_store(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """The daily store after upserting each user's tag string under ``day``."""
    table = VersionedParts(spark, root or new_work_folder(spark, "daily_store"), DAILY_STORE_SCHEMA, "day")
    rows = stores.daily_rows(user_profiles(spark, data_dir), day)
    return _write_day(table, rows, day, read_table(spark, data_dir, "daily_store"))


def profile_lookup(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return stores.profile_lookup(read_table(spark, data_dir, "tag_store"), read_table(spark, data_dir, "daily_store"), day)


def profile_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.tag_reach(read_table(spark, data_dir, "tag_store"))


def daily_store_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.expand_daily(read_table(spark, data_dir, "daily_store"))


def recent_profiles(
    spark: SparkSession, data_dir: str, as_of: str = "2026-11-07", half_life: float = 7
) -> DataFrame:
    """One current profile per user from the daily store, in which older days weigh less."""
    return stores.recent_profiles(read_table(spark, data_dir, "daily_store"), as_of, half_life)


def audience_lookalikes(spark: SparkSession, data_dir: str, seed_tag: str | None = None) -> DataFrame:
    """Stored users scored by likeness to those with ``seed_tag``, by default the app tag most users hold."""
    store = read_table(spark, data_dir, "tag_store")
    return audience.lookalikes(store, seed_tag or audience.most_held_tag(store, "APP"))


def profiles_from_text(spark: SparkSession, logs: str, dictionary: str, stopwords: str) -> DataFrame:
    """User profiles from text files alone: raw logs, the app dictionary and stopwords."""
    return build_profiles(
        typed_log(read_log_text(spark, logs)),
        app_dictionary(read_app_dictionary_lines(spark, dictionary)),
        read_stopwords(spark, stopwords),
    )


def stopwords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopword_set(read_table(spark, data_dir, "stopwords"))
