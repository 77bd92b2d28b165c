"""Fingerprints of texts whose likeness follows their edit distance.

A random walk runs over the whole text: at each step it stays at its character
or moves on, by a coin that all texts share for this step and character. At some
places, chosen by the characters there, it waits for the next multiple of a power
of two, the larger the rarer. So the walks of two texts soon fall into step again
after an insertion or deletion, and few edits change few of the steps, while
passages that are repeated, missing or in another order count as such. A fingerprint
samples 64 steps of several walks and notes the characters found there. The sampled
steps depend only on the length of the walk, and walks of different lengths share as
many as the shorter one can have; equal positions of two fingerprints estimate the
share of equal steps.

Coins repeat with the largest power of two that a place may wait for. What follows such
a place doesn't depend on what came before, so texts are cut there and the pieces are
walked side by side: one long text costs no more than many short ones.

Similar texts are searched by bands, each a sample of the positions: what agrees
with a query in a whole band is verified over all positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored_table

#: Positions of a fingerprint, each one byte.
POSITIONS = 64
#: Walks over a text, so that one which stays out of step weighs less.
WALKS = 8
#: Characters noted at a sampled step.
NOTED = 3
#: Bands of a search. It finds nearly all texts that are at least 80 % alike.
BANDS = 16
#: Characters of texts that are walked together, and of a piece at most.
_CHARACTERS_AT_ONCE = 1 << 21
_LONGEST_PIECE = 1 << 12
#: Characters of a piece after which the steps so far are kept.
_MARK = 1 << 5

#: Characters share their coins in so many kinds.
_KINDS = 1 << 6
#: Places wait for a multiple of 2, 4, ... steps; one in ``RARITY`` for 2 or more, half as many for each next one.
_WAITS = 10
RARITY = 4
_PERIOD = 1 << _WAITS


def _stays(random: np.random.Generator) -> np.ndarray:
    """For each walk, kind of place and step, how many steps a walk that arrives then stays there."""
    moves = random.random((WALKS, _KINDS, _PERIOD)) < 0.5
    stays = np.ones(moves.shape, np.int32)
    for step in range(2 * _PERIOD - 1, -1, -1):
        at, following = step % _PERIOD, (step + 1) % _PERIOD
        stays[:, :, at] = np.where(moves[:, :, at], 1, stays[:, :, following] + 1)
    steps = np.arange(_PERIOD)
    waits = np.array([(1 << k) - steps % (1 << k) for k in range(1, _WAITS + 1)], np.int32)
    return np.concatenate([stays, np.tile(waits, (WALKS, 1, 1))], axis=1).astype(np.int64).ravel()


def _sampled_steps(random: np.random.Generator) -> np.ndarray:
    """For each position growing steps; the last one inside a walk is a uniform sample of its steps.

    These are the places of the records in an endless row of random numbers."""
    rows = []
    for _ in range(POSITIONS):
        steps = [0]
        while steps[-1] < 1 << 52:
            steps.append(int((steps[-1] + 1) / (1 - random.random())))
        rows.append(steps)
    longest = max(map(len, rows))
    return np.array([row + [1 << 62] * (longest - len(row)) for row in rows])


_random = np.random.default_rng(20)
_STAYS = _stays(_random)
_SAMPLED = _sampled_steps(_random)
#: Where the coins of each walk start, and the walk that each position samples.
_COINS = np.arange(WALKS) * (_KINDS + _WAITS) * _PERIOD
_WALK = np.arange(POSITIONS) % WALKS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _kinds(characters: np.ndarray) -> np.ndarray:
    """The kind of each place that has ``NOTED`` characters: by the first one, or by all if it is one to wait at."""
    size = len(characters) - NOTED + 1
    context = np.zeros(size, np.uint32)
    for i in range(NOTED):
        context = _mix(context ^ characters[i : i + size]) + np.uint32(i + 1)
    kinds = _mix(characters[:size]) % np.uint32(_KINDS)
    for k in range(_WAITS):
        kinds[context < np.uint32((1 << 32) // RARITY >> k)] = _KINDS + k
    return kinds.astype(np.uint8)


def _cut(kinds: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and the first piece of each text. A piece ends with a place that waits longest; those of
    a text without such places wait there all the same."""
    longest = _KINDS + _WAITS - 1
    ends = np.flatnonzero(kinds == longest)
    text = np.searchsorted(starts, ends, side="right") - 1
    within = ends + 1 < starts[text] + lengths[text]
    cuts = np.union1d(starts, ends[within] + 1)
    # Over-long pieces are cut at equal distances.
    sizes = np.append(cuts[1:], starts[-1] + lengths[-1]) - cuts
    more = (sizes - 1) // _LONGEST_PIECE
    if more.any():
        of = np.repeat(np.arange(len(cuts)), more)
        number = np.arange(len(of)) - np.repeat(np.cumsum(more) - more, more) + 1
        added = cuts[of] + number * _LONGEST_PIECE
        text = np.searchsorted(starts, added, side="right") - 1
        added = added[added < starts[text] + lengths[text]]
        kinds[added - 1] = longest
        cuts = np.union1d(cuts, added)
    return cuts, np.searchsorted(cuts, starts)


def _last(at_most: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each query the last number from ``low`` to ``high`` that ``at_most`` holds for; it holds for ``low``."""
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = at_most(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low


def _walked(texts: list[str]) -> np.ndarray:
    """Fingerprints of texts that are not empty."""
    gap = "\0" * (NOTED - 1)
    characters = np.frombuffer("".join(t + gap for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = range(0, len(characters) - NOTED + 1, _CHARACTERS_AT_ONCE)
    kinds = np.concatenate([_kinds(characters[a : a + _CHARACTERS_AT_ONCE + NOTED - 1]) for a in parts])
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + NOTED - 1)[:-1]])
    cuts, first = _cut(kinds, starts, lengths)
    text_of = np.searchsorted(starts, cuts, side="right") - 1
    sizes = np.minimum(np.append(cuts[1:], len(characters)), (starts + lengths)[text_of]) - cuts

    # Walk all pieces from the longest to the shortest.
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    from_start = cuts[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left").tolist()
    step, coin, stay = (np.zeros((len(cuts), WALKS), np.int64) for _ in range(3))
    marks, offsets = [], [0]
    for i, k in enumerate(active):
        if i % _MARK == 0:
            marks.append(step[:k].astype(np.int32))
            offsets.append(offsets[-1] + k)
        now = np.bitwise_and(step[:k], _PERIOD - 1, out=coin[:k])
        now += kinds[from_start[:k] + i].astype(np.int64)[:, None] * _PERIOD + _COINS
        step[:k] += np.take(_STAYS, now, out=stay[:k], mode="clip")
    marked, offsets = np.concatenate(marks), np.array(offsets)

    # The steps at which pieces start in their texts, and at which texts end.
    totals = np.concatenate([np.zeros((1, WALKS), np.int64), np.cumsum(step[rank], axis=0, dtype=np.int64)])
    begins = totals[:-1] - totals[first][text_of]
    ends = (totals[np.append(first[1:], len(cuts))] - totals[first])[:, _WALK]
    sampled = _SAMPLED[np.arange(POSITIONS), (_SAMPLED < ends[:, :, None]).sum(axis=2) - 1].ravel()
    walk = np.tile(_WALK, len(texts))
    last_piece = np.append(first[1:], len(cuts)) - 1
    piece = _last(
        lambda p: begins[p, walk] <= sampled, np.repeat(first, POSITIONS), np.repeat(last_piece, POSITIONS)
    )
    target = sampled - begins[piece, walk]
    mark = _last(
        lambda m: marked[offsets[m] + rank[piece], walk] <= target, np.zeros(len(piece), np.int64), (sizes[piece] - 1) // _MARK
    )
    place, step_at = cuts[piece] + mark * _MARK, marked[offsets[mark] + rank[piece], walk].astype(np.int64)
    moving = np.arange(len(place))
    while len(moving):
        row = kinds[place[moving]].astype(np.int64) * _PERIOD + _COINS[walk[moving]]
        leaves = step_at[moving] + _STAYS[row + (step_at[moving] & (_PERIOD - 1))]
        goes_on = leaves <= target[moving]
        moving = moving[goes_on]
        place[moving] += 1
        step_at[moving] = leaves[goes_on]
    code = sampled.astype(np.uint32)
    for i in range(NOTED):
        code = _mix(code ^ characters[place + i]) + np.uint32(i + 1)
    return (code % np.uint32(255)).astype(np.uint8).reshape(len(texts), POSITIONS)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``POSITIONS`` bytes for each text; all 255 for an empty one and only for that."""
    found = np.full((len(texts), POSITIONS), 255, np.uint8)
    together, size = [], 0
    for i, text in enumerate(texts):
        if text:
            together.append(i)
            size += len(text)
        if together and (size > _CHARACTERS_AT_ONCE or i == len(texts) - 1):
            found[together] = _walked([texts[j] for j in together])
            together, size = [], 0
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of equal steps in the walks of texts, from rows of fingerprints: 0 to 1."""
    return (a == b).mean(axis=-1)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
_RESULT_DDL = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
near_edited double, near_next double"""


def _compare(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Results for all texts but the last, each with the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    prints = fingerprints([*texts, *changed])
    own, of_changed = prints[: len(texts)], prints[len(texts) :]
    columns = [
        ids[:-1],
        [len(t) for t in texts[:-1]],
        [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        [p.tobytes().hex() for p in own[:-1]],
        [p.tobytes().hex() for p in of_changed],
        likeness(own[:-1], of_changed),
        likeness(own[:-1], own[1:]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy that takes half from the next text.

    The next text is that of the next ``doc_id``; after the last comes the
    first. Rows without an id come first, rows of one id by text; NULL counts
    as an empty text. Every partition of the sorted table is read as a stream;
    the last text of each one meets the first of the next in a second step.
    """
    in_order = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    result = pa.schema([*_RESULT, ("edge", pa.string()), ("part", pa.int64()), ("text", pa.string())])

    def edge(side: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "edge": side, "part": part, "text": text}], result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[str] = []
        size, started = 0, False

        def compared() -> pa.RecordBatch:
            batch = _compare(ids, texts)
            empty = [pa.nulls(batch.num_rows, result.field(name).type) for name in ("edge", "part", "text")]
            return pa.RecordBatch.from_arrays([*batch.columns, *empty], schema=result)

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = value.as_py()
                if not started:
                    yield edge("first", doc_id, text)
                    started = True
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > _CHARACTERS_AT_ONCE and len(texts) > 1:
                    yield compared()
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if started:
            if len(texts) > 1:
                yield compared()
            yield edge("last", ids[-1], texts[-1])

    with_edges = f"{_RESULT_DDL}, edge string, part long, text string"
    found, _ = stored_table(in_order.mapInArrow(run, with_edges), "edit-fingerprints")
    inside = found.where(F.col("edge").isNull()).drop("edge", "part", "text")
    # One row for each partition that has texts; the partitions are in the order of the ids.
    firsts = found.where(F.col("edge") == "first").select(F.col("part").alias("next"), F.col("text").alias("following"))
    lasts = found.where(F.col("edge") == "last").select("part", "doc_id", "text")
    every = Window.orderBy("part")
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = lasts.select("part", F.coalesce(F.lead("part").over(every), F.min("part").over(whole)).alias("next"))
    met = lasts.join(turns, "part").join(firsts, "next")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compare([row["doc_id"], None], [row["text"], row["following"]])

    return inside.unionByName(met.select("doc_id", "text", "following").mapInArrow(compare, _RESULT_DDL))


def _agree(part: Column, positions: int) -> Column:
    """Whether two fingerprints are equal in their ``part``-th run of ``positions`` positions."""
    digits = 2 * positions
    own, other = (F.substr(F.col(c), part * digits + 1, F.lit(digits)) for c in ("query_fingerprint", "fingerprint"))
    return own == other


def _banded(printed: DataFrame) -> DataFrame:
    """A row for each band of every distinct fingerprint, with the smallest id that has it.

    All positions sample steps of their own, so each run of them is a random sample."""
    digits = 2 * POSITIONS // BANDS
    runs = F.array(*[F.substring("fingerprint", 1 + i * digits, digits) for i in range(BANDS)])
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    return distinct.select("doc_id", "fingerprint", F.posexplode(runs).alias("band", "sampled"))


def similar_texts(queries: DataFrame, printed: DataFrame, least: float = 0.8) -> DataFrame:
    """``(query_id, doc_id, likeness)``: the texts of ``printed`` that are at least ``least`` alike to a query.

    Both tables have ``doc_id`` and ``fingerprint``, as :func:`compare_with_edits`
    returns them. Texts of one fingerprint are searched and found once, under
    their smallest id, so groups of copies do not multiply the result; a query
    that is in ``printed`` finds its own group with the likeness 1. Rows
    without a fingerprint find nothing.
    """
    asked = _banded(queries).withColumnsRenamed({"doc_id": "query_id", "fingerprint": "query_fingerprint"})
    met = asked.join(_banded(printed), ["band", "sampled"])
    bands, positions = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (BANDS, POSITIONS))
    # A pair that agrees in several bands counts in the first of them.
    first = F.array_min(F.filter(bands, lambda band: _agree(band, POSITIONS // BANDS)))
    equal = F.size(F.filter(positions, lambda position: _agree(position, 1))) / POSITIONS
    found = met.where(F.col("band") == first).select("query_id", "doc_id", equal.alias("likeness"))
    return found.where(F.col("likeness") >= least)
