"""Near-duplicate vectors by binary codes of randomly rotated directions.

A rotated direction is coded by the signs of its components, with one stored
number that corrects the code's length. From the code of one vector and the
rounded direction of another follows an unbiased estimate of their cosine and a
bound on its error. Vectors meet in tables keyed by the sides of random planes
they lie on, each table with planes of its own; only those with a partner whose estimate may reach the threshold are compared
exactly, in double precision.

A table entry with many vectors is cut into blocks, and every pair of blocks is
a piece of work of its own. A task reports how many links each vector has and a
spanning forest of them, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import equal_runs
from adpulse.operators.identity import connected_components
from adpulse.session import bounded_broadcast, stored_table

THRESHOLD = 0.9
#: Share of the pairs right at the threshold that the tables bring together.
RECALL = 0.98
#: Standard deviations by which an estimate may err.
CONFIDENCE = 3.5
#: Vectors on either side of a piece of work.
BLOCK = 1024
SEED = 7


def _rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(dimension, dimension)))[0]


def _table_shape(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a key and number of tables: a few unrelated vectors share a key, and a pair at
    the threshold shares one with probability ``recall`` if no two bits depend on each other."""
    bits = max(6, round(math.log2(max(vectors, 1))) - 3)
    same_bit = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_bit**bits))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _coded(vectors: DataFrame, dimension: int, bits: int, tables: int) -> DataFrame:
    """``vectors`` (``id``, ``vector``) with ``keys`` for the tables, ``rounded`` direction and ``factor``."""
    rotation = _rotation(dimension)
    planes = np.random.default_rng(SEED + 1).normal(size=(tables, dimension, bits))
    places = 1 << np.arange(bits)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"])
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            turned = x @ rotation
            keys = np.stack([(x @ of_table > 0) @ places for of_table in planes], axis=1)
            keys = keys * tables + np.arange(tables)
            scale = np.abs(turned).max(axis=1, keepdims=True) / 127
            rounded = np.where(turned > 0, np.maximum(np.rint(turned / scale), 1), np.minimum(np.rint(turned / scale), -1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(list(keys), pa.list_(pa.int64())),
                    pa.array([r.tobytes() for r in rounded.astype(np.int8)], pa.binary()),
                    pa.array(np.abs(turned).sum(axis=1) / math.sqrt(dimension)),
                ],
                ["id", "keys", "rounded", "factor"],
            )

    return vectors.mapInArrow(code, "id long, keys array<long>, rounded binary, factor double")


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """``members`` of each ``key`` dealt to pairs of blocks: adds ``part`` and the member's ``side`` in it.

    Every two members of a key meet in exactly one part, which has at most about ``2 * block`` members."""
    crowded = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    known = members.join(
        bounded_broadcast(crowded.select("key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))), "key", "left"
    ).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = known.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") > F.col("other"), 1).otherwise(0)
    part = F.struct("key", low.alias("low"), high.alias("high"))
    return dealt.withColumn("part", F.xxhash64(part)).withColumn("side", side).withColumn(
        "inner", F.col("own") == F.col("other")
    ).drop("blocks", "own", "other")


def _sides(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows on either side of a part; the same ones twice if it compares a block with itself."""
    side = part["side"].to_numpy()
    if part["inner"][0].as_py():
        return np.arange(len(side)), np.arange(len(side))
    return np.flatnonzero(side == 0), np.flatnonzero(side == 1)


def _hopeful(coded: DataFrame, dimension: int, threshold: float, block: int) -> DataFrame:
    """``(key, id)`` of vectors that may have a partner beyond the threshold in a table entry."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in equal_runs(batches, "part"):
            left, right = _sides(part)
            if len(part) < 2 or not len(left) or not len(right):
                continue
            rounded = np.frombuffer(b"".join(part["rounded"].to_pylist()), np.int8).reshape(len(part), dimension)
            direction = rounded.astype(np.float32)
            direction /= np.linalg.norm(direction, axis=1, keepdims=True)
            factor = part["factor"].to_numpy()
            code = np.where(rounded > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(dimension))
            error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(dimension - 1, 1))
            # The rounding of a direction adds less than 0.01. Either code of a pair may give it hope.
            least = (threshold - error - 0.01) * factor
            may = code[left] @ direction[right].T >= least[left, None]
            may |= direction[left] @ code[right].T >= least[None, right]
            if part["inner"][0].as_py():
                np.fill_diagonal(may, False)
            found = np.union1d(left[may.any(axis=1)], right[may.any(axis=0)])
            if len(found):
                chosen = part.select(["key", "id"]).take(pa.array(found))
                yield from chosen.combine_chunks().to_batches()

    entries = coded.select("id", "rounded", "factor", F.explode("keys").alias("key"))
    dealt = _in_blocks(entries, block).repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(estimate, "key long, id long").distinct()


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links between ``a`` and ``b`` reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _compared(members: DataFrame, threshold: float) -> DataFrame:
    """``(id, links, root)``: new links of a vector in a part and the vector they lead to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in equal_runs(batches, "part"):
            part = part.sort_by("id").combine_chunks()
            left, right = _sides(part)
            x = _matrix(part["vector"].combine_chunks())
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            a, b = (x[left] @ x[right].T >= threshold).nonzero()
            a, b = left[a], right[b]
            if part["inner"][0].as_py():
                a, b = a[a < b], b[a < b]
            if not len(a):
                continue
            # A pair that meets in several tables counts in the first of them.
            keys = _matrix(part["keys"].combine_chunks())
            first = np.concatenate([(keys[i] == keys[j]).argmax(axis=1) for i, j in _slices(a, b)])
            now = first == part["key"].to_numpy()[a] % keys.shape[1]
            copies, links = part["copies"].to_numpy(), np.zeros(len(part), np.int64)
            np.add.at(links, a[now], copies[b[now]])
            np.add.at(links, b[now], copies[a[now]])
            root = _forest(len(part), a, b)
            ids = part["id"].to_numpy()
            some = np.flatnonzero((links > 0) | (root != np.arange(len(part))))
            yield pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (ids, links, ids[root])], ["id", "links", "root"])

    return members.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "id long, links long, root long")


def _slices(a: np.ndarray, b: np.ndarray, rows: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(a), rows):
        yield a[start : start + rows], b[start : start + rows]


def _linked(vectors: DataFrame, dimension: int, n: int, threshold: float, recall: float, block: int) -> DataFrame:
    """``(vector, n_links, component_id)`` for each distinct one of the ``n`` ``vectors`` (``vec_id``, ``vector``)
    of one length."""
    distinct, _ = stored_table(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    coded, _ = stored_table(_coded(distinct, dimension, *_table_shape(n, threshold, recall)), "vectors")
    hopeful, _ = stored_table(_hopeful(coded, dimension, threshold, block), "vectors")
    chosen = hopeful.join(coded.select("id", "keys"), "id").join(distinct, "id")
    compared, _ = stored_table(_compared(_in_blocks(chosen, block), threshold), "vectors")
    groups = connected_components(compared.select(F.col("id").alias("src"), F.col("root").alias("dst"))).select(
        "id", "component"
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    return stored_table(
        distinct.join(links, "id", "left").join(groups, "id", "left").select(
            F.col("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vectors",
    )[0]


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors of one length with a cosine of at least ``threshold`` are linked;
    ``recall`` is the share of links found for the least similar ones, and no
    other pair is linked. Equal vectors are compared once. Every length is
    searched on its own, so there should be few. Vectors that are NULL, zero, not
    finite or without an id link with nothing; without an id there is no
    component either.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = (
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    lengths = rows.where(sound).groupBy(F.size("vector").alias("length")).count().where(F.col("count") > 1).collect()
    has_others = F.coalesce(sound & F.size("vector").isin([row["length"] for row in lengths]), F.lit(False))
    no_links = F.lit(0).cast("long").alias("n_links")
    every = rows.where(~has_others).select("vec_id", no_links, F.col("vec_id").alias("component_id"))
    for row in lengths:
        of_length = rows.where(sound & (F.size("vector") == row["length"]))
        found = _linked(of_length, row["length"], row["count"], threshold, recall, block)
        every = every.unionByName(of_length.join(found, "vector").select("vec_id", "n_links", "component_id"))
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
