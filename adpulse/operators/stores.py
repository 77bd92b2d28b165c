"""Profile stores: upserts, lookups and read-backs.

Stores are versioned Parquet tables (see ``adpulse.sources.versioned``): an
upsert computes the merged store with an anti-join and a union, writes it as
a new version and publishes it after the write has committed. Rerunning an
upsert with the same input yields the same store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(store: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same ``keys``; other stored
    rows survive unchanged. Stored copies of one key collapse to one row; the
    deduplication and the anti-join hash on the same keys, so they share one
    shuffle."""
    cols = store.columns
    kept = store.dropDuplicates(list(keys)).join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def merge_tag_cells(store: DataFrame, cells: DataFrame) -> DataFrame:
    """Tag store after writing ``cells``: a written cell replaces the stored weight
    of the same (user_key, tag) without adding to it; other cells survive."""
    return upsert(store.select("user_key", "tag", "weight"), cells.select("user_key", "tag", "weight"), ["user_key", "tag"])


def tag_strings(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """One ``tag,weight;tag,weight...`` string per key, items sorted by tag.

    Items are sorted by (tag, weight) in code-point order of the tag.
    """
    items = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(
        F.transform(items, lambda x: F.concat(x["tag"], F.lit(","), x["weight"].cast("string"))), ";"
    )
    return profiles.groupBy(key).agg(text.alias("tags"))


def daily_rows(profiles: DataFrame, day: str, key: str = "user_key") -> DataFrame:
    """``(user_key, day, tags)`` rows for one day label."""
    return tag_strings(profiles, key).select(
        F.col(key).alias("user_key"), F.lit(day).alias("day"), "tags"
    )


def merge_daily(store: DataFrame, rows: DataFrame) -> DataFrame:
    """Daily store after the upsert of ``rows`` by (user_key, day); other users of
    the same day and all other days survive."""
    return upsert(store.select("user_key", "day", "tags"), rows.select("user_key", "day", "tags"), ["user_key", "day"])


def profile_lookup(tag_store: DataFrame, daily_store: DataFrame, day: str) -> DataFrame:
    """Stored tag cells of the users with a daily row for ``day``."""
    keys = daily_store.where(F.col("day") == F.lit(day)).select("user_key").distinct()
    return tag_store.join(keys, "user_key", "left_semi")


def tag_reach(tag_store: DataFrame) -> DataFrame:
    """Per tag: distinct users and total weight over cells of positive weight."""
    cells = tag_store.where(F.col("weight") > 0)
    return cells.groupBy("tag").agg(
        F.countDistinct("user_key").alias("users"), F.sum("weight").cast("long").alias("total_weight")
    )


def expand_daily(daily_store: DataFrame) -> DataFrame:
    """Daily tag strings back to ``(user_key, day, tag, weight)`` rows.

    Each non-empty ``;``-separated item splits at its last comma; items
    without a comma, with a weight that is not an optional sign and digits,
    or with an empty tag are dropped. Weights of equal keys are summed.
    """
    items = daily_store.select(
        "user_key", "day", F.explode(F.split(F.col("tags"), ";", -1)).alias("item")
    )
    parsed = items.select(
        "user_key",
        "day",
        F.regexp_extract("item", r"(?s)\A(.*),([^,]*)\z", 1).alias("tag"),
        F.regexp_extract("item", r"(?s)\A(.*),([^,]*)\z", 2).alias("w"),
        F.col("item").contains(",").alias("has_comma"),
    )
    valid = parsed.where(
        F.col("has_comma") & (F.col("tag") != F.lit("")) & F.col("w").rlike(r"\A[+-]?[0-9]+\z")
    )
    return valid.groupBy("user_key", "day", "tag").agg(
        F.sum(F.col("w").try_cast("long")).cast("long").alias("weight")
    )


def recent_profiles(daily_store: DataFrame, as_of: str, half_life: float) -> DataFrame:
    """``(user_key, tag, weight, last_day)``: stored days up to ``as_of`` summed, older ones weighing less.

    A day counts half as much for every ``half_life`` days of its age. Items
    without a positive weight or a valid day are left out.
    """
    written = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day"))
    items = expand_daily(daily_store).where(F.col("weight") > 0).withColumn("date", written.try_cast("date"))
    age = F.datediff(F.lit(as_of).cast("date"), "date")
    counted = items.where(age >= 0)
    return counted.groupBy("user_key", "tag").agg(
        F.sum(F.col("weight") * F.pow(F.lit(0.5), age / F.lit(float(half_life)))).alias("weight"),
        F.max("day").alias("last_day"),
    )
