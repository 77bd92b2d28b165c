"""Persons behind device IDs, freed from placeholder IDs that many strangers share.

IDs seen together form one person (:mod:`adpulse.operators.identity`). A placeholder
value links strangers, whose component then grows without bound. Components with too
many IDs are peeled: the ID with the most neighbours is cut off, and the rest is
regrouped, until all are small enough. Only the rows of components that are still
too large take part in a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.identity import connected_components, id_lists
from adpulse.session import remove_stored_table, stored_table

MAX_IDS = 30


def _grouped(members: DataFrame) -> DataFrame:
    """``(node, person)`` for the nodes of ``members`` (``list``, ``node``); a list's nodes belong together."""
    first = F.min("node").over(Window.partitionBy("list"))
    edges = members.select(F.col("node").alias("src"), first.alias("dst"))
    return connected_components(edges).select(F.col("id").alias("node"), F.col("component").alias("person"))


def _hubs(members: DataFrame) -> DataFrame:
    """For each person of ``members`` (``list``, ``node``, ``person``) the nodes with the most distinct neighbours."""
    other = members.select("list", F.col("node").alias("other"))
    pairs = members.join(other, "list").where(F.col("node") != F.col("other")).select("person", "node", "other")
    degrees = pairs.distinct().groupBy("person", "node").agg(F.count(F.lit(1)).alias("degree"))
    most = degrees.groupBy("person").agg(F.max("degree").alias("degree"))
    return degrees.join(most, ["person", "degree"]).select("node")


def split_persons(log: DataFrame, max_ids: int = MAX_IDS) -> DataFrame:
    """``(id, person)`` for every device ID of identified rows, the person named by its smallest ID.

    No person has more than ``max_ids`` IDs. While one has, its ID with the most
    neighbours, and all that tie with it, is cut off and gets no person. Neighbours
    are the other IDs, not cut off yet, of the rows that an ID is on.
    """
    spark = log.sparkSession
    lists = id_lists(log).select(F.array_sort(F.array_distinct("ids")).alias("ids")).distinct()
    numbered = lists.select(F.monotonically_increasing_id().alias("list"), "ids").select("list", F.explode("ids").alias("id"))
    listed, listed_path = stored_table(numbered, "persons")
    # Numbers keep the order of the IDs, so the smallest number of a person is that of its smallest ID.
    ids, _ = stored_table(
        listed.select("id").distinct().orderBy("id").select("id", F.monotonically_increasing_id().alias("node")), "persons"
    )
    members, members_path = stored_table(listed.join(ids, "id").select("list", "node"), "persons")
    remove_stored_table(spark, listed_path)
    settled = []
    while True:
        persons, _ = stored_table(_grouped(members), "persons")
        sizes = persons.groupBy("person").agg(F.count(F.lit(1)).alias("n_ids"))
        large, large_path = stored_table(sizes.where(F.col("n_ids") > max_ids).select("person"), "persons")
        settled.append(persons.join(large, "person", "left_anti").select("node", "person"))
        if large.isEmpty():
            break
        of_large, path = stored_table(members.join(persons.join(large, "person", "left_semi"), "node"), "persons")
        remaining = of_large.join(_hubs(of_large), "node", "left_anti").select("list", "node")
        remove_stored_table(spark, members_path)
        members, members_path = stored_table(remaining, "persons")
        remove_stored_table(spark, path)
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    names = ids.select(F.col("node").alias("person"), F.col("id").alias("name"))
    labelled = ids.join(found, "node", "left").join(names, "person", "left").select("id", F.col("name").alias("person"))
    return stored_table(labelled, "persons")[0]


def with_person(events: DataFrame, persons: DataFrame, ids: str = "ids") -> DataFrame:
    """``events`` with ``person``: that of its device IDs in the array ``ids``, or NULL if none has one.

    Each distinct list of IDs is looked up once, so the join back carries few rows.
    """
    lists = events.select(ids).distinct()
    placed = lists.select(ids, F.explode(ids).alias("id")).join(persons.where(F.col("person").isNotNull()), "id")
    known, _ = stored_table(placed.groupBy(ids).agg(F.min("person").alias("person")), "persons")
    return events.join(known, ids, "left")
