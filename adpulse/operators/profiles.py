"""User profiles: tag weights summed per user.

A user is keyed by the first non-blank device ID of an identified row (or
``other``). The profile is kept in long form, one row per (user, tag), so no
user's tags are ever collected into one value.

An event is smaller than the cells of its ten or more tags, so the events are
shuffled by user and tagged afterwards. Users with very many events would make
one task long; their cells are counted where the events are read and only then
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import is_identified, user_key
from adpulse.operators import tags as T

# Events that one task should tag. A user with more is frequent; at most so many are, the first by events.
TASK_EVENTS = 20_000
MOST_FREQUENT = 1000


def identified_rows(log: DataFrame) -> DataFrame:
    """Rows where any of the 15 ID columns is a non-empty string."""
    return log.where(is_identified())


def keyed_rows(log: DataFrame) -> DataFrame:
    """Identified rows with their ``user_key``."""
    return identified_rows(log).withColumn("user_key", user_key())


def events_of_users(rows: DataFrame, task_events: int = TASK_EVENTS) -> tuple[int, list[str]]:
    """The number of keyed ``rows``, and the users with more than ``task_events`` of them, at most ``MOST_FREQUENT``."""
    users = rows.groupBy("user_key").agg(F.count(F.lit(1)).alias("n"))
    frequent = F.sort_array(F.collect_list(F.when(F.col("n") > task_events, F.struct("n", "user_key"))), asc=False)
    found = users.agg(F.sum("n").alias("events"), F.slice(frequent, 1, MOST_FREQUENT).alias("frequent")).first()
    return found["events"] or 0, [user["user_key"] for user in found["frequent"]]


def user_profiles(
    log: DataFrame,
    registry: DataFrame,
    stopwords: DataFrame,
    area_cache: DataFrame | None = None,
    components: DataFrame | None = None,
    stored: DataFrame | None = None,
    task_events: int = TASK_EVENTS,
) -> DataFrame:
    """``(user_key, tag, weight)``: tag emissions of each user's rows.

    The six event families are always included; the business-area family is
    added when ``area_cache`` is given. With ``components`` (``id``,
    ``component``) rows count for the component of their user key instead, as
    ``(component, tag, weight)``, and those without one are left out. Cells of
    the same form in ``stored`` are added. ``task_events`` sets the size of
    the tasks and changes no result.
    """
    families = T.EVENT_FAMILIES + ((T.AREA,) if area_cache is not None else ())
    rows, key = keyed_rows(log), "user_key"
    if components is not None:
        # Events are joined before tagging: a row is smaller than the cells of its ten or more tags.
        rows, key = rows.join(components.select(F.col("id").alias("user_key"), "component"), "user_key"), "component"

    def tagged(events: DataFrame) -> DataFrame:
        return T.tag_events(
            events, families=families, registry=registry, stopwords=stopwords, area_cache=area_cache, keep=(key,)
        )

    def counted(events: DataFrame) -> DataFrame:
        return tagged(events).groupBy(key, "tag").agg(F.count(F.lit(1)).alias("weight"))

    if stored is not None:
        cells = tagged(rows).withColumn("weight", F.lit(1).cast("long")).unionByName(stored.select(key, "tag", "weight"))
        return cells.groupBy(key, "tag").agg(F.sum("weight").alias("weight"))
    if components is not None or log.isStreaming:
        return counted(rows)
    n_events, frequent = events_of_users(rows, task_events)
    n_tasks = n_events // task_events + 1
    if not frequent:
        return counted(rows.repartition(n_tasks, key))
    is_frequent = F.col(key).isin(frequent)
    return counted(rows.where(~is_frequent).repartition(n_tasks, key)).unionByName(counted(rows.where(is_frequent)))
