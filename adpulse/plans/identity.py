"""Identity jobs: user keys, the ID graph and its components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import all_ids, is_identified, user_key
from adpulse.operators import identity, persons
from adpulse.sources.tables import read_ad_log


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-log rows that carry at least one non-empty device ID, all 85 columns."""
    return read_ad_log(spark, data_dir).where(is_identified())


def primary_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified rows per user key (first non-blank ID, else ``other``)."""
    log = read_ad_log(spark, data_dir).where(is_identified())
    return log.groupBy(user_key().alias("user_key")).agg(F.count(F.lit(1)).alias("n_events"))


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified rows per distinct ID list."""
    log = read_ad_log(spark, data_dir).where(is_identified())
    return log.groupBy(all_ids().alias("ids")).agg(F.count(F.lit(1)).alias("n_events"))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.vertices(read_ad_log(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.star_edges(read_ad_log(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_components(read_ad_log(spark, data_dir))


def component_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_ad_log(spark, data_dir)
    return identity.component_attach(identity.identity_components(log), log)


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.component_members(identity.identity_components(read_ad_log(spark, data_dir)))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.component_sizes(identity.identity_components(read_ad_log(spark, data_dir)))


def hub_id_detection(spark: SparkSession, data_dir: str, min_degree: int = 50) -> DataFrame:
    return identity.hub_ids(read_ad_log(spark, data_dir), min_degree)


def person_split(spark: SparkSession, data_dir: str, max_ids: int = persons.MAX_IDS) -> DataFrame:
    """The person of every device ID; placeholder IDs that many strangers share have none."""
    return persons.split_persons(read_ad_log(spark, data_dir), max_ids)
