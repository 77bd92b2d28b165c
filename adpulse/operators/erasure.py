"""Taking persons out of the log and the profile stores.

Rows are kept or dropped by anti-joins on distinct values, so repeated rows need
no key of their own and a device with very many rows is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import all_ids
from adpulse.session import bounded_broadcast


def covered_ids(requests: DataFrame, persons: DataFrame) -> DataFrame:
    """``id``: all device IDs of the persons whose IDs ``requests`` (``id``) names.

    ``persons`` has ``(id, person)``. An ID without a person is shared by strangers
    and covers nothing; one that ``persons`` lacks covers itself.
    """
    asked = requests.where(F.col("id").isNotNull()).select("id").distinct()
    unknown = asked.join(persons, "id", "left_anti")
    named = persons.join(asked, "id", "left_semi").select("person").distinct()
    return persons.join(named, "person", "left_semi").select("id").unionByName(unknown)


def log_without(log: DataFrame, covered: DataFrame) -> DataFrame:
    """The rows of ``log`` that have none of the ``covered`` IDs in any ID column."""
    lists = log.select(all_ids().alias("ids")).distinct()
    named = lists.select("ids", F.explode("ids").alias("id")).join(bounded_broadcast(covered), "id", "left_semi")
    hit = named.select("ids").distinct()
    return log.withColumn("ids", all_ids()).join(bounded_broadcast(hit), "ids", "left_anti").select(*log.columns)


def tag_store_without(store: DataFrame, covered: DataFrame) -> DataFrame:
    """The cells of a tag store whose user and tag are both none of the ``covered`` IDs."""
    side = bounded_broadcast(covered)
    by_user = store.join(side.withColumnRenamed("id", "user_key"), "user_key", "left_anti")
    return by_user.join(side.withColumnRenamed("id", "tag"), "tag", "left_anti").select(*store.columns)


def daily_store_without(store: DataFrame, covered: DataFrame) -> DataFrame:
    """A daily store without the ``covered`` users, and without covered IDs among the tags of others.

    Tags are ``;``-separated items ``tag,weight``; an item without a weight counts as a tag too.
    """
    side = bounded_broadcast(covered)
    kept = store.join(side.withColumnRenamed("id", "user_key"), "user_key", "left_anti")
    item = F.col("item")
    tag = F.regexp_replace(item, r",[^,]*\z", "")
    items = kept.select("tags").distinct().select("tags", F.explode(F.split("tags", ";", -1)).alias("item"))
    written = items.select("tags", "item", F.explode(F.array_distinct(F.array(item, tag))).alias("id"))
    named = written.join(side, "id", "left_semi").groupBy("tags").agg(F.collect_set("item").alias("gone"))
    left = F.array_join(F.filter(F.split("tags", ";", -1), lambda i: ~F.array_contains("gone", i)), ";")
    cleaned = F.when(F.col("gone").isNull(), F.col("tags")).otherwise(left)
    return kept.join(bounded_broadcast(named), "tags", "left").withColumn("tags", cleaned).select(*store.columns)
