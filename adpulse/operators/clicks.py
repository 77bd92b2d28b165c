"""Clicks by person: which ad they are owed to, and whether they come in bursts.

A busy person may have a large share of all events, so no window holds a person's
whole history: events are cut into spans of time, the spans are summed up first, and
only the sums are compared across spans.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ids import all_ids
from adpulse.operators.persons import with_person
from adpulse.operators.reports import request_time

MAX_GAP = timedelta(hours=1)
MIN_CLICKS = 3
_HOUR = 3600


def is_impression() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def seconds(time: Column) -> Column:
    """Seconds of a TIMESTAMP_NTZ since 1970, whatever the time zone of the session."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def _events(log: DataFrame, persons: DataFrame, chosen: Column) -> DataFrame:
    """Effective impressions or clicks with a valid time, and their person."""
    ids = F.array_sort(F.array_distinct(all_ids()))
    rows = log.where(chosen).select("sessionid", request_time().alias("at"), ids.alias("ids"), is_click().alias("click"))
    return with_person(rows.where(F.col("at").isNotNull()), persons).drop("ids")


def attribute_clicks(log: DataFrame, persons: DataFrame) -> DataFrame:
    """``(sessionid, clicked_at, shown_sessionid, shown_at)`` for every effective click.

    A click is owed to the latest impression that the same person saw until then, of
    equal ones to that of the smallest session. ``persons`` has ``(id, person)``.
    """
    events = _events(log, persons, is_impression() | is_click())
    known = events.where(F.col("person").isNotNull()).withColumn("hour", F.floor(seconds(F.col("at")) / _HOUR))
    shown = F.when(~F.col("click"), F.struct("at", "sessionid"))
    # The latest impression before each hour with clicks opens that hour. Of equal times the smallest session counts.
    seen = known.where(~F.col("click")).groupBy("person", "hour", "at").agg(F.min("sessionid").alias("sessionid"))
    last = seen.groupBy("person", "hour").agg(F.max_by(F.struct("at", "sessionid"), "at").alias("shown"))
    hours = known.groupBy("person", "hour").agg(F.max("click").alias("has_click")).join(last, ["person", "hour"], "left")
    earlier = Window.partitionBy("person").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.withColumn("shown", F.last("shown", ignorenulls=True).over(earlier)).where("has_click")
    rows = known.select("person", "hour", "click", "at", "sessionid", shown.alias("shown")).unionByName(
        opening.where(F.col("shown").isNotNull()).select(
            "person", "hour", F.lit(False).alias("click"), "shown.at", "shown.sessionid", "shown"
        )
    )
    until_now = (
        Window.partitionBy("person", "hour")
        .orderBy("at", "click", F.desc("sessionid"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    owed = rows.withColumn("shown", F.last("shown", ignorenulls=True).over(until_now)).where("click")
    strangers = events.where(F.col("click") & F.col("person").isNull()).withColumn(
        "shown", F.lit(None).cast(rows.schema["shown"].dataType)
    )
    every = owed.select("sessionid", "at", "shown").unionByName(strangers.select("sessionid", "at", "shown"))
    return every.select(
        "sessionid",
        F.col("at").alias("clicked_at"),
        F.col("shown.sessionid").alias("shown_sessionid"),
        F.col("shown.at").alias("shown_at"),
    )


def click_bursts(
    log: DataFrame, persons: DataFrame, max_gap: timedelta = MAX_GAP, min_clicks: int = MIN_CLICKS
) -> DataFrame:
    """``(person, started_at, ended_at, clicks)`` for runs of at least ``min_clicks`` clicks of one person
    in which each comes at most ``max_gap`` after the one before.

    Rows of one person with the same session and time are one click. Clicks in one
    span of ``max_gap`` always belong to one run, so spans are summed up first.
    """
    gap = max(int(max_gap.total_seconds()), 1)
    known = _events(log, persons, is_click()).where(F.col("person").isNotNull())
    clicks = known.select("person", "sessionid", "at").distinct()
    span = F.floor(seconds(F.col("at")) / gap)
    spans = clicks.groupBy("person", span.alias("span")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("clicks")
    )
    in_order = Window.partitionBy("person").orderBy("span")
    wait = seconds(F.col("started_at")) - seconds(F.lag("ended_at").over(in_order))
    runs = spans.withColumn("opens", F.coalesce(wait > gap, F.lit(True)).cast("int"))
    bursts = runs.withColumn("burst", F.sum("opens").over(in_order)).groupBy("person", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("clicks").alias("clicks")
    )
    return bursts.where(F.col("clicks") >= min_clicks).drop("burst")
