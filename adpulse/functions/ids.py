"""Device IDs: which rows identify a user, and how IDs are written.

An ID is written as its type prefix, a colon, a space and the value exactly as
stored (no trimming, no case folding, no hashing), e.g. ``IM: 8600...``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import non_empty, not_blank

# The 15 device-ID columns in priority order with their type prefixes: the raw
# IDs, then their MD5 digests, then their SHA-1 digests.
ID_COLUMNS: tuple[tuple[str, str], ...] = (
    ("imei", "IM"),
    ("mac", "MC"),
    ("openudid", "OD"),
    ("androidid", "AD"),
    ("idfa", "ID"),
    ("imeimd5", "IMM"),
    ("macmd5", "MCM"),
    ("openudidmd5", "ODM"),
    ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"),
    ("macsha1", "MCS"),
    ("openudidsha1", "ODS"),
    ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
)

ID_COLUMN_NAMES = tuple(name for name, _ in ID_COLUMNS)

OTHER_USER = "other"


def is_identified() -> Column:
    """A row is identified when any ID column is a non-empty string.

    Whitespace-only IDs pass this test but are not usable IDs, so such a row is
    keyed ``other`` and adds no vertex to the identity graph.
    """
    test = None
    for name, _ in ID_COLUMNS:
        cond = non_empty(F.col(name))
        test = cond if test is None else (test | cond)
    return test


def _written_ids() -> list[Column]:
    return [
        F.when(not_blank(F.col(name)), F.concat(F.lit(prefix + ": "), F.col(name)))
        for name, prefix in ID_COLUMNS
    ]


def primary_id() -> Column:
    """First non-blank ID in priority order, or NULL when there is none."""
    return F.coalesce(*_written_ids())


def user_key() -> Column:
    """First non-blank ID in priority order, else ``'other'``."""
    return F.coalesce(primary_id(), F.lit(OTHER_USER))


def all_ids() -> Column:
    """Every non-blank ID of the row, in priority order (possibly empty)."""
    return F.filter(F.array(*_written_ids()), lambda x: x.isNotNull())
