"""Near-duplicate documents by SimHash fingerprints.

A bit of a fingerprint is set if more than half of the text's word shingles set
it in their hashes. Fingerprints that differ in few bits are found through
tables over their two halves: if two fingerprints differ in at most three bits,
one half differs in at most one. So each half is looked up with every value in
its Hamming ball of radius one, and the distance of the whole fingerprints is
checked for what the tables return.

Copies share a fingerprint and are looked up once. Of the two halves at
distance one only the one with an even number of bits is varied. A distinct
fingerprint has a bounded number of others within three bits, so large groups of
copies or near copies do not multiply the links.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import starmap

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import map_texts
from adpulse.operators.identity import connected_components
from adpulse.session import stored_table

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
_HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 without words.

    Letters A to Z count as lower case; words are separated by white space of
    ASCII. A text of fewer than ``words`` words is one shingle."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    first = min(words, len(found)) - 1
    starts = np.concatenate([[0], ends + 1])[: len(ends) - first].tolist()
    shingles = starmap(slice, zip(starts, ends[first:].tolist(), strict=True))
    hashes = [xxhash.xxh64_digest(line[s], SEED) for s in shingles]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.frombuffer(b"".join(hashes[i : i + _HASHES_AT_ONCE]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every row with its ``fingerprint`` as a LONG."""

    def start() -> Callable[[str | None], tuple[int]]:
        return lambda text: (fingerprint(text, words),)

    return map_texts(docs, keep, "text", "fingerprint long", start)


def _linked(distinct: DataFrame, most_bits: int) -> DataFrame:
    """``(src, dst)`` for the ``smallest`` ids of all fingerprints that differ in 1 to ``most_bits`` bits."""
    if not 0 <= most_bits <= 3:
        raise ValueError("halves at distance one find fingerprints of up to three differing bits")
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)]
    keys = F.array(*[half.bitwiseOR(F.lit(i << 32)) for i, half in enumerate(halves)])
    entries = distinct.select("fingerprint", "smallest", F.explode(keys).alias("key"))
    flips = F.array(*[F.lit(1 << i) for i in range(32)])
    even = F.bit_count(F.col("key").bitwiseAND(0xFFFFFFFF)) % 2 == 0
    ball = F.concat(F.array(F.lit(0).cast("long")), F.when(even, flips).otherwise(F.array().cast("array<long>")))
    lookups = entries.select(
        F.col("fingerprint").alias("other"), F.col("smallest").alias("src"), "key", F.explode(ball).alias("flip")
    ).select("other", "src", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), (F.col("flip") != 0).alias("varied"))
    # Spark takes the lookups for no larger than the table they come from and would send them all to
    # every task, through the driver's memory. A merge join never does.
    met = entries.join(lookups.hint("merge"), "key").where(F.col("varied") | (F.col("other") < F.col("fingerprint")))
    distance = F.bit_count(F.col("other").bitwiseXOR(F.col("fingerprint")))
    return met.where(distance.between(1, most_bits)).select("src", F.col("smallest").alias("dst"))


def group_fingerprints(printed: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(fingerprint, component_id)`` for each distinct fingerprint of ``printed``.

    ``printed`` has ``doc_id`` and ``fingerprint``. Fingerprints are linked if
    they differ in at most ``most_bits`` bits; a component is all that links
    reach, named by its smallest ``doc_id``. Rows without an id name nothing.
    """
    distinct, _ = stored_table(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash")
    known = distinct.where(F.col("smallest").isNotNull())
    components = connected_components(_linked(known, most_bits)).select(F.col("id").alias("smallest"), "component")
    grouped = distinct.join(components, "smallest", "left")
    return stored_table(
        grouped.select("fingerprint", F.coalesce("component", "smallest").alias("component_id")), "simhash"
    )[0]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row, the fingerprint in hexadecimal digits."""
    printed, _ = stored_table(fingerprints(docs, ["doc_id"], words), "simhash")
    groups = group_fingerprints(printed, most_bits)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return printed.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows with the same id one stays. Rows without an id all stay, as no group is named by them.
    """
    printed, _ = stored_table(fingerprints(docs, ["doc_id"], words), "simhash")
    # A group is named by the smallest id in it, so the names are the ids to keep.
    firsts = group_fingerprints(printed, most_bits).select(F.col("component_id").alias("doc_id")).distinct()
    # There may be nearly as many as documents: a merge join keeps them out of the driver's memory.
    named = docs.join(firsts.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
