"""Dimension inputs: the app dictionary file and the keyword stoplist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import ASCII_SPACE_CLASS


def app_dictionary(
    lines: DataFrame,
    value_col: str = "value",
    order_col: str = "line_no",
    separator: str = ASCII_SPACE_CLASS,
) -> DataFrame:
    """App dictionary entries ``(appid, appname)`` from its text lines.

    Trailing separators are removed, then each line splits on every single
    separator character (runs are not merged, so a space inside a name shifts
    the tokens and the shifted result stands). Lines with fewer than five
    tokens are skipped; token 1 is the name and token 4 the app ID. When several
    lines give one app ID, the latest line (largest ``order_col``) wins.
    """
    stripped = F.regexp_replace(F.col(value_col), separator + r"+\z", "")
    tokens = F.split(stripped, separator, -1)
    entries = lines.where(F.col(value_col).isNotNull()).select(
        F.col(order_col).alias("_order"), tokens.alias("_tokens")
    ).where(F.size("_tokens") >= 5)
    return entries.groupBy(F.get(F.col("_tokens"), 4).alias("appid")).agg(
        F.max_by(F.get(F.col("_tokens"), 1), F.col("_order")).alias("appname")
    )


def stopword_set(stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct non-NULL words, exact text (no trimming or case folding)."""
    return stopwords.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
