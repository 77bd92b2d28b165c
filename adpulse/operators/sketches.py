"""Approximate reach and keyword frequency.

Reach uses Spark's HyperLogLog++ aggregate: each group keeps a fixed-size
register array, merged map-side and after the shuffle, so memory per group is
constant however many users a hot app or city reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import is_identified, primary_id

# Relative standard deviation of the reach estimate (HyperLogLog++ with 2^12
# registers, about 1.6% in practice).
REACH_RSD = 0.02

TOP_KEYWORDS = 100


def approx_reach(log: DataFrame, keys: Sequence[str], rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct users (first non-blank ID) per group, as DOUBLE ``reach``.

    Only identified rows with a usable ID count; the set of groups is exact.
    """
    users = log.where(is_identified()).select(*keys, primary_id().alias("_user")).where(
        F.col("_user").isNotNull()
    )
    return users.groupBy(*keys).agg(F.approx_count_distinct("_user", rsd).cast("double").alias("reach"))


def keyword_tokens(log: DataFrame) -> DataFrame:
    """Every non-empty ``|``-separated keyword occurrence, exact text."""
    tokens = log.select(F.explode(F.split(F.col("keywords"), r"\|", -1)).alias("keyword"))
    return tokens.where(F.col("keyword") != F.lit(""))


def top_keywords(log: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most frequent keywords with their counts (``est_count`` DOUBLE).

    Counts are exact: occurrences are combined per task before the shuffle, so
    only distinct (task, keyword) partial counts move, and the final top-k is
    taken per partition and merged rather than sorting every keyword.
    Ties at the cut are broken by keyword text.
    """
    counts = keyword_tokens(log).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("keyword").asc()).limit(k)
    return top.select("keyword", F.col("n").cast("double").alias("est_count"))
