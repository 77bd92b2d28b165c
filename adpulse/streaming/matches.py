"""Matching the impressions and clicks of a session as they arrive, in either order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.clicks import is_click, is_impression, seconds
from adpulse.operators.reports import request_time

MAX_WAIT = timedelta(minutes=30)
MAX_LATE = timedelta(days=30)


def _wall_clock(instant: Column) -> Column:
    """The TIMESTAMP_NTZ whose seconds since 1970 an instant holds."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _side(stream: DataFrame, chosen: Column, name: str, max_late: timedelta) -> DataFrame:
    """Distinct ``(<name>_session, <name>_at)``; what can no longer match is forgotten.

    Watermarks need instants, so wall-clock times are taken for times of UTC."""
    rows = stream.where(chosen & request_time().isNotNull()).select(
        F.col("sessionid").alias(f"{name}_session"), F.timestamp_seconds(seconds(request_time())).alias(f"{name}_at")
    )
    late = f"{int(max_late.total_seconds())} seconds"
    return rows.withWatermark(f"{name}_at", late).dropDuplicates([f"{name}_session", f"{name}_at"])


def click_matches(
    impressions: DataFrame, clicks: DataFrame, max_wait: timedelta = MAX_WAIT, max_late: timedelta = MAX_LATE
) -> DataFrame:
    """``(sessionid, shown_at, clicked_at, wait_s)`` for clicks up to ``max_wait`` after an impression of their session.

    Both arguments are streams of the ad log. Events up to ``max_late`` older
    than the newest one match in full.
    """
    shown = _side(impressions, is_impression(), "shown", max_late)
    clicked = _side(clicks, is_click(), "clicked", max_late)
    latest = F.col("shown_at") + F.expr(f"INTERVAL {int(max_wait.total_seconds())} SECONDS")
    in_time = F.col("clicked_at").between(F.col("shown_at"), latest)
    met = shown.join(clicked, (F.col("shown_session") == F.col("clicked_session")) & in_time)
    return met.select(
        F.col("shown_session").alias("sessionid"),
        _wall_clock(F.col("shown_at")).alias("shown_at"),
        _wall_clock(F.col("clicked_at")).alias("clicked_at"),
        (F.unix_seconds("clicked_at") - F.unix_seconds("shown_at")).alias("wait_s"),
    )
