"""Hard negatives for training embeddings: vectors of other labels that an anchor finds nearly as similar as its own.

Rows are dealt to shards, and every shard keeps an inverted multi-index: both
halves of its vectors are grouped around centres of their own, and a pair of
groups forms a cell. The half-scores of an anchor with the centres, plus what the
radii of the groups can add, bound the score of every vector in a cell. A search
visits cells by falling bound, taken from a heap over the two sorted lists of
half-scores, and stops once no cell left can change its answer. So it finds what
comparing all rows would find. The anchors visit every shard; the rows stay where
they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored_table

#: Components are compared as whole numbers of this fraction, so that scores are exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50 to 95 % of its positive.
LEAST_PERCENT = 50
MOST_PERCENT = 95

#: Rows of a shard at most, about, and at least while there are fewer shards than cores.
SHARD_ROWS = 1 << 16
_SMALL_SHARD = 1 << 10
_SAMPLE = 1 << 12
_CENTRES = 32
_VISITED_AT_ONCE = 1 << 9

#: A search gets the scores, ids and labels of visited rows and the bound of all others; it returns whether to go on.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, float], bool]


def _grouped(x: np.ndarray, centres: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres for the rows of ``x``, fitted to a sample, the group of each row and the groups' radii."""
    draw = np.random.default_rng(3)
    sample = x if len(x) <= _SAMPLE else x[draw.choice(len(x), _SAMPLE, replace=False)]
    middle = sample[draw.choice(len(sample), min(centres, len(sample)), replace=False)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        return ((middle**2).sum(axis=1) - 2 * rows @ middle.T).argmin(axis=1)

    for _ in range(6):
        group = nearest(sample)
        sizes = np.bincount(group, minlength=len(middle))
        sums = np.zeros(middle.shape)
        np.add.at(sums, group, sample)
        middle = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], middle)
    group = nearest(x)
    radius = np.zeros(len(middle))
    np.maximum.at(radius, group, np.sqrt(((x - middle[group]) ** 2).sum(axis=1)))
    return middle, group, radius


class MultiIndex:
    """Rows of whole-number vectors of one length in cells of two half-spaces."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.half = vectors.shape[1] // 2
        centres = int(min(_CENTRES, max(1, np.sqrt(np.sqrt(len(ids))))))
        as_floats = vectors.astype(np.float64)
        self.centres, groups, self.radii = zip(
            *(_grouped(part, centres) for part in (as_floats[:, : self.half], as_floats[:, self.half :]))
        )
        cell = groups[0] * len(self.centres[1]) + groups[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels = ids[order], labels[order]
        # Doubles are exact, and faster, while no product sum can pass 2^53.
        exact = np.abs(as_floats).max(initial=0) ** 2 * max(vectors.shape[1], 1) < 2**53
        self.largest = 2**53 / max(vectors.shape[1], 1) / max(np.abs(as_floats).max(initial=0), 1)
        self.vectors = (as_floats if exact else vectors)[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.centres[0]) * len(self.centres[1]) + 1)).tolist()

    def _cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """The upper bound and number of every cell, by falling bound."""
        sides = []
        for part, middle, radius in zip((anchor[: self.half], anchor[self.half :]), self.centres, self.radii):
            bound = middle @ part + np.sqrt((part**2).sum()) * radius
            order = np.argsort(-bound)
            sides.append((bound[order].tolist(), order.tolist()))
        (left, of_left), (right, of_right) = sides
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, of_left[i] * len(right) + of_right[j]
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))

    def search(self, anchor: np.ndarray, visit: Search) -> None:
        """Show ``visit`` the rows by falling bound of their cells until it needs no more."""
        as_floats = anchor.astype(np.float64)
        fast = self.vectors.dtype == np.float64 and np.abs(as_floats).max(initial=0) <= self.largest
        vectors = self.vectors if fast else self.vectors.astype(np.int64)
        # The bounds are rounded; scores are whole numbers.
        slack = 1e-9 * (abs(as_floats).sum() + 1) * 2**10 + 0.5
        rows: list[np.ndarray] = []
        size, enough = 0, _VISITED_AT_ONCE
        for bound, cell in self._cells(as_floats):
            if size >= enough:
                if not self._show(vectors, as_floats if fast else anchor, rows, visit, bound + slack):
                    return
                rows, size, enough = [], 0, 2 * enough
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                rows.append(np.arange(start, end))
                size += end - start
        if rows:
            self._show(vectors, as_floats if fast else anchor, rows, visit, -np.inf)

    def _show(self, vectors: np.ndarray, anchor: np.ndarray, rows: list[np.ndarray], visit: Search, bound: float) -> bool:
        at = np.concatenate(rows)
        return visit((vectors[at] @ anchor).astype(np.int64), self.ids[at], self.labels[at], bound)


class Best:
    """The best rows seen so far with a score in a window: by falling score, then by id."""

    def __init__(self, size: int, least: int | None = None, most: int | None = None):
        self.size, self.least, self.most = size, least, most
        self.scores = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if self.least is not None:
            inside = (scores >= self.least) & (scores <= self.most)
            scores, ids = scores[inside], ids[inside]
        if len(self.scores) == self.size:
            better = scores >= self.scores[-1]
            scores, ids = scores[better], ids[better]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]

    def certain(self, bound: float) -> bool:
        """Whether rows that score less than ``bound`` can't change the result."""
        full = len(self.scores) == self.size and self.scores[-1] >= bound
        return full or (self.least is not None and self.least >= bound)


def _positives(index: MultiIndex, anchor_id: int, label: int, anchor: np.ndarray) -> Iterator[tuple]:
    best = Best(POSITIVES)

    def visit(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, bound: float) -> bool:
        own = (labels == label) & (ids != anchor_id)
        best.add(scores[own], ids[own])
        return not best.certain(bound)

    index.search(anchor, visit)
    for score, found in zip(best.scores.tolist(), best.ids.tolist()):
        yield found, score, None, None


def _negatives(index: MultiIndex, label: int, anchor: np.ndarray, positives: list[dict]) -> Iterator[tuple]:
    windows = [
        Best(NEGATIVES, -(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100) for p in positives
    ]

    def visit(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, bound: float) -> bool:
        other = labels != label
        for window in windows:
            window.add(scores[other], ids[other])
        return not all(window.certain(bound) for window in windows)

    index.search(anchor, visit)
    for positive, window in zip(positives, windows, strict=True):
        for score, found in zip(window.scores.tolist(), window.ids.tolist()):
            yield positive["id"], positive["score"], found, score


_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _searched(rows: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """What each of ``anchors`` finds in each shard of ``rows``: positives, or negatives if it has ``positives``."""
    nothing = F.lit(None).cast("array<struct<id: long, score: long>>")
    if "positives" not in anchors.columns:
        anchors = anchors.withColumn("positives", nothing)
    shard = F.pmod(F.xxhash64("id"), F.lit(shards).cast("long"))
    kept = rows.withColumns({"positives": nothing, "shard": shard, "asks": F.lit(False)})
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asking = anchors.withColumns({"shard": every, "asks": F.lit(True)})
    # In each shard the rows come first, then the anchors, which pass by in batches.
    dealt = kept.unionByName(asking).repartition("shard").sortWithinPartitions("shard", "asks")

    def indexes(held: list[pa.RecordBatch]) -> dict[int, MultiIndex]:
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        found = {}
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            of_length = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)
            found[length] = MultiIndex(table["id"].to_numpy()[at], table["label"].to_numpy()[at], of_length)
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            shards_of, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards_of[1:] != shards_of[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(asks)]):
                if a == b:
                    continue
                if shards_of[a] != shard:
                    shard, held, index = shards_of[a], [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append(part)
                    continue
                if index is None:
                    index, held = indexes(held) if held else {}, []
                found = []
                for row in part.select(["id", "label", "vector", "positives"]).to_pylist():
                    anchor = np.array(row["vector"], np.int64)
                    if of_length := index.get(len(anchor)):
                        if row["positives"] is None:
                            hits = _positives(of_length, row["id"], row["label"], anchor)
                        else:
                            hits = _negatives(of_length, row["label"], anchor, row["positives"])
                        found += [(row["id"], *hit) for hit in hits]
                columns = zip(*found) if found else [()] * 5
                names = [field.split()[0] for field in _FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return dealt.mapInArrow(search, _FOUND)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(id, label, vector)`` with components in whole fractions of ``scale``, for all rows that can be compared.

    Rows without an id or label, and those whose vector is NULL or holds a NULL
    or non-finite component, are left out. Of rows with one id the smallest stays.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    one = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select(F.col("vec_id").cast("long").alias("id"), "row.label", "row.vector")


def hard_negatives(embeddings: DataFrame, is_anchor: Column | None = None) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; scores are inner
    products of the vectors in whole fractions. Each anchor is paired with the
    other rows of its label that score highest, and each pair gets the
    highest-scoring rows of other labels that score between ``LEAST_PERCENT`` and
    ``MOST_PERCENT`` of the positive. Equal scores are ordered by id. Vectors of
    different lengths are never compared. ``is_anchor`` is a condition on ``id``,
    by default that it is divisible by 50.
    """
    spark = embeddings.sparkSession
    rows, _ = stored_table(whole_vectors(embeddings), "hard-negatives")
    n = rows.count()
    shards = max(-(-n // SHARD_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // _SMALL_SHARD)), 1)
    anchors = rows.where(F.col("id") % 50 == 0 if is_anchor is None else is_anchor)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    hits = _searched(rows, anchors, shards).withColumn("place", F.row_number().over(by_score))
    best = hits.where(F.col("place") <= POSITIVES)
    positives = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked, _ = stored_table(anchors.join(positives, "id"), "hard-negatives")
    by_rank = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _searched(rows, asked, shards).withColumn("rank", F.row_number().over(by_rank))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return found.where(F.col("rank") <= NEGATIVES).select(columns)
