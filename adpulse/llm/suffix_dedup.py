"""Remove passages that documents repeat from earlier ones, byte for byte.

A passage is any string of 50 bytes that also starts in a document with a
smaller id. Sorting the suffixes of all texts would bring equal passages
together, but only few suffixes need sorting: of the 35 strings of 16 bytes in
a passage, the one with the smallest hash is its anchor, and equal passages
have equal anchors. So the steps are

1. find the anchors of every text and which of them occur in several texts;
2. sort the suffixes at these anchors into runs, one for each group of texts,
   and exchange the runs front-coded: each suffix without the prefix it shares
   with the one before it;
3. merge the runs with a loser tree that knows the common prefixes, so it never
   compares them again; neighbours in the merged order and the bytes before the
   anchors then show how far each repeat reaches;
4. cut the repeated bytes out of the texts.

All steps read the texts from one exchange, dealt by row into groups of bounded
size; none stores them in between, so Spark reuses its files. Copies of a whole text are found first and take no part in the sorting, and a group sends
one suffix for all its later texts that hold the same passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import equal_runs
from adpulse.session import stored_table

PASSAGE = 50
ANCHOR = 16
BEFORE = PASSAGE - ANCHOR
#: Bytes of text in a group, and those whose anchors one merge handles.
GROUP_BYTES = 2 << 20
MERGE_BYTES = 4 << 20

#: Anchors whose surroundings are compared at a time.
_COMPARED = 1 << 15

_NO_ID = (1 << 63) - 1
_FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding(of: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = of(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text: every passage holds at least one,
    chosen by the bytes of the passage alone."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < ANCHOR:
        hashed = hashed[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + hashed[width:]
        width *= 2
    hashed = _mix(hashed)
    least = _sliding(np.minimum, hashed, BEFORE + 1)
    edge = np.zeros(BEFORE, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), BEFORE + 1) == hashed)
    return chosen, _mix(hashed[chosen] * np.uint64(_FACTOR))


def _bytes_of(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _shares(tag: np.ndarray, merges: int) -> np.ndarray:
    """The merge that handles each anchor."""
    return (tag % np.uint64(merges)).astype(np.int64)


def _documents(docs: DataFrame, groups: int) -> DataFrame:
    """Every row with text: its ``grp``, its ``rank`` in the order of ids, a ``row_key`` and the text."""
    rank = F.coalesce("doc_id", F.lit(_NO_ID))
    key = F.xxhash64("doc_id", "text")
    return docs.select(
        F.pmod(key, F.lit(groups)).alias("grp"), rank.alias("rank"), key.alias("row_key"), "doc_id", "text"
    )


def _later_copies(docs: DataFrame, groups: int) -> DataFrame:
    """``(grp, row_key)`` of rows whose whole text is that of a document with a smaller id."""
    known, _ = stored_table(
        _documents(docs, groups).select(
            "grp", "rank", "row_key", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")
        ),
        "passages",
    )
    firsts, _ = stored_table(
        known.groupBy("a", "b").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last"),
        "passages",
    )
    return known.join(firsts, ["a", "b"]).where(F.col("rank") > F.col("first")).select("grp", "row_key")


def _fresh(texts: pa.Table, copies: set[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(rank, row_key, bytes)`` of the texts that are no later copies."""
    for i, key in enumerate(texts["row_key"].to_pylist()):
        if key not in copies:
            yield texts["rank"][i].as_py(), key, _bytes_of(texts["text"][i])


def _tags_of_group(merges: int):
    def tags(texts: pa.Table, copies: pa.Table) -> pa.Table:
        """The distinct anchors of a group by merge; ``several`` marks those of more than one text."""
        found = [np.unique(anchors(data)[1]) for _, _, data in _fresh(texts, set(copies["row_key"].to_pylist()))]
        tag, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        share = _shares(tag, merges)
        order = np.argsort(share, kind="stable")
        tag, several, share = tag[order], counts[order] > 1, share[order]
        cuts = [0, *(np.flatnonzero(share[1:] != share[:-1]) + 1).tolist(), len(share)] if len(share) else [0]
        grp = texts["grp"][0].as_py() if len(texts) else -1
        # Within a merge 40 bits tell anchors apart; a chance match only adds a suffix to sort.
        short = (tag >> np.uint64(24)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:]
        return pa.table(
            {
                "merge": pa.array([int(share[a]) for a in cuts[:-1]], pa.int64()),
                "grp": pa.array([grp] * (len(cuts) - 1), pa.int64()),
                "tags": pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "several": pa.array([np.packbits(several[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    return tags


def _short_tags(packed: bytes) -> np.ndarray:
    """Tags of five bytes as numbers."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return np.pad(rows, ((0, 0), (3, 0))).view(">u8").astype(np.uint64).ravel()


def _shared_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, the tags of a merge that several texts have."""
    for part in equal_runs(batches, "merge"):
        tags = [_short_tags(t) for t in part["tags"].to_pylist()]
        several = [
            np.unpackbits(np.frombuffer(s, np.uint8))[: len(t)] for s, t in zip(part["several"].to_pylist(), tags)
        ]
        known, place = np.unique(np.concatenate(tags), return_inverse=True)
        shared = np.bincount(place, minlength=len(known)) + np.bincount(place, np.concatenate(several), len(known)) > 1
        ends = np.cumsum([len(t) for t in tags])[:-1]
        chosen = [t[c] for t, c in zip(tags, np.split(shared[place], ends))]
        rows = [(g, t.astype("<u8").tobytes()) for g, t in zip(part["grp"].to_pylist(), chosen) if len(t)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["grp", "tags"]
        )


_RUN = "merge long, grp long, common binary, tails binary, befores binary, sizes binary, owners binary"
_SPANS = "grp long, spans binary"


def _reach(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most bytes before an anchor that a passage within the given bytes can start."""
    return np.maximum(PASSAGE - right, 0), np.minimum(left, BEFORE)


def _stretches(around: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last anchor of every stretch of anchors with equal surroundings, as places in ``at``.

    In a run of one character, or of a few that alternate, every anchor looks like
    the one before it. They are less than a passage apart, so the passages around
    them cover the whole stretch, and one suffix can stand for all.
    """
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) >= PASSAGE) | (size[1:] != size[:-1]).any(axis=1)
    for start in range(0, len(at) - 1, _COMPARED):
        near = around[at[start : start + _COMPARED + 1]]
        new[start + 1 : start + len(near)] |= (near[1:] != near[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(at)) - 1


def _packed_spans(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    return np.stack([key, start, end], axis=1).astype("<i8").tobytes()


def _runs_of_group(merges: int):
    def runs(texts: pa.Table, side: pa.Table) -> pa.Table:
        """The sorted, front-coded suffixes of a group at shared anchors, one run for each merge,
        and the spans that an earlier text of the group already decides, which pass through a merge."""
        copies = {key for key in side["row_key"].to_pylist() if key is not None}
        sent = [np.frombuffer(t, "<u8") for t in side["tags"].to_pylist() if t is not None]
        shared = np.unique(np.concatenate([np.zeros(0, np.uint64), *sent]))
        around, owners, sizes, shares = [], [], [], []
        for rank, key, data in _fresh(texts, copies) if len(shared) else ():
            at, tag = anchors(data)
            short = tag >> np.uint64(24)
            hit = shared[np.minimum(np.searchsorted(shared, short), len(shared) - 1)] == short
            at, tag = at[hit], tag[hit]
            if len(at):
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(PASSAGE, np.uint8)])
                windows = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + PASSAGE)
                size = np.stack([np.minimum(at, BEFORE), np.minimum(len(data) - at, PASSAGE)], axis=1).astype(np.uint8)
                first, last = _stretches(windows, at, size)
                around.append(windows[at[first]])
                sizes.append(size[first])
                owners.append(np.stack([np.full(len(first), rank), np.full(len(first), key), at[first], at[last]], axis=1))
                shares.append(_shares(tag[first], merges))
        empty = {"merge": [], "common": [], "tails": [], "befores": [], "sizes": [], "owners": [], "spans": []}
        grp = texts["grp"][0].as_py() if len(texts) else -1
        if around:
            near, size, owner, share = map(np.concatenate, (around, sizes, owners, shares))
            # Sorted by merge, suffix, bytes before and rank: equal surroundings stand together.
            order = np.hstack([share[:, None].astype(">u8").view(np.uint8), near[:, BEFORE:], near[:, :BEFORE], size])
            place = np.lexsort((owner[:, 0], np.ascontiguousarray(order).view(f"S{order.shape[1]}").ravel()))
            order, near, size, owner, share = order[place], near[place], size[place], owner[place], share[place]
            new = np.concatenate([[True], (order[1:] != order[:-1]).any(axis=1)])
            first_rank = owner[new, 0][np.cumsum(new) - 1]
            later = owner[:, 0] > first_rank
            least, most = _reach(size[:, 0].astype(np.int64), size[:, 1].astype(np.int64))
            done = later & (least <= most)
            if done.any():
                starts, ends = owner[:, 2] - most, owner[:, 3] - least + PASSAGE
                spans = _packed_spans(owner[done, 1], starts[done], ends[done])
                empty["spans"].append(spans)
                empty["merge"].append(grp % merges)
                for name in ("common", "tails", "befores", "sizes", "owners"):
                    empty[name].append(None)
            near, size, owner, share = near[~later], size[~later], owner[~later], share[~later]
            cuts = [0, *(np.flatnonzero(share[1:] != share[:-1]) + 1).tolist(), len(share)]
            for a, b in zip(cuts, cuts[1:]):
                suffix = near[a:b, BEFORE:]
                common = np.concatenate([[0], _common(suffix[1:], suffix[:-1])]).astype(np.uint8)
                empty["merge"].append(int(share[a]))
                empty["common"].append(common.tobytes())
                empty["tails"].append(suffix[np.arange(PASSAGE) >= common[:, None]].tobytes())
                empty["befores"].append(near[a:b, :BEFORE].tobytes())
                empty["sizes"].append(size[a:b].tobytes())
                empty["owners"].append(owner[a:b].astype("<i8").tobytes())
                empty["spans"].append(None)
        kinds = {"merge": pa.int64()}
        made = {name: pa.array(values, kinds.get(name, pa.binary())) for name, values in empty.items()}
        return pa.table({"merge": made.pop("merge"), "grp": pa.array([grp] * len(empty["spans"]), pa.int64()), **made})

    return runs


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two rows."""
    other = a != b
    return np.where(other.any(axis=1), other.argmax(axis=1), a.shape[1])


def decode_run(common: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """The suffixes of a front-coded run: every byte comes from the last row that states it."""
    stated = np.arange(PASSAGE) >= common[:, None]
    rows = np.zeros(stated.shape, np.uint8)
    rows[stated] = tails
    source = np.maximum.accumulate(np.where(stated, np.arange(len(common))[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, axis=0)


def merge_runs(runs: list[tuple[list[int], list[int]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of strings, given as big-endian numbers of ``PASSAGE`` bytes, with the
    common prefix of each string and the one before it in its run.

    Returns for each place in the merged order its run, its place in the run and
    its common prefix with the string before it. A node of the loser tree keeps
    a loser and how much it has in common with the string that beat it. The
    longer prefix wins; only equal ones need a look at the strings.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * leaves
    prefix = [0 if i < len(runs) and runs[i][0] else -1 for i in range(leaves)]
    value = [runs[i][0][0] if prefix[i] == 0 else 0 for i in range(leaves)]
    loser = [0] * leaves
    bits = 8 * PASSAGE

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; the loser's prefix is updated."""
        if prefix[a] != prefix[b]:
            return prefix[a] > prefix[b]
        if prefix[a] < 0:
            return True
        common = (bits - (value[a] ^ value[b]).bit_length()) // 8
        wins = value[a] <= value[b]
        prefix[b if wins else a] = common
        return wins

    def play(node: int) -> int:
        if node >= leaves:
            return node - leaves
        a, b = play(2 * node), play(2 * node + 1)
        if beats(a, b):
            loser[node] = b
            return a
        loser[node] = a
        return b

    winner = play(1)
    of_run, in_run, commons = [], [], []
    while prefix[winner] >= 0:
        of_run.append(winner)
        in_run.append(place[winner])
        commons.append(prefix[winner])
        strings, common = runs[winner]
        place[winner] += 1
        if place[winner] < len(strings):
            value[winner], prefix[winner] = strings[place[winner]], common[place[winner]]
        else:
            prefix[winner] = -1
        node = (winner + leaves) >> 1
        while node:
            other = loser[node]
            if prefix[other] > prefix[winner] or prefix[other] == prefix[winner] and not beats(winner, other):
                loser[node], winner = winner, other
            node >>= 1
    return of_run, in_run, commons


def repeated(
    commons: np.ndarray, befores: np.ndarray, sizes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order, the least and the most bytes before the anchor at which a
    passage starts that a text of smaller rank has too; least is above most if there is none."""
    n = len(ranks)
    least, most = np.full(n, PASSAGE), np.full(n, -1)
    hashed = np.zeros(n, np.uint64)
    for start in range(BEFORE + 1):
        if start:
            hashed = _mix(hashed * np.uint64(_FACTOR) + befores[:, BEFORE - start] + np.uint64(1))
        alike = np.cumsum(commons < PASSAGE - start)
        some = np.flatnonzero((sizes[:, 0] >= start) & (sizes[:, 1] >= PASSAGE - start))
        if len(some) < 2:
            continue
        key = _mix(hashed[some] + alike[some].astype(np.uint64) * np.uint64(_FACTOR))
        order = np.lexsort((ranks[some], key))
        key, row = key[order], some[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = ranks[row[new]][np.cumsum(new) - 1]
        row = row[ranks[row] > first]
        least[row] = np.minimum(least[row], start)
        most[row] = start
    return least, most


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part and report the repeated spans by group."""
    for part in equal_runs(batches, "merge"):
        decided = part.filter(pc.is_valid(part["spans"])).select(["grp", "spans"])
        yield from decided.to_batches()
        part = part.filter(pc.is_null(part["spans"]))
        if not len(part):
            continue
        runs, befores, sizes, owners, groups = [], [], [], [], []
        for row in part.to_pylist():
            common = np.frombuffer(row["common"], np.uint8)
            suffixes = decode_run(common, np.frombuffer(row["tails"], np.uint8)).tobytes()
            numbers = [int.from_bytes(suffixes[i : i + PASSAGE]) for i in range(0, len(suffixes), PASSAGE)]
            runs.append((numbers, common.tolist()))
            befores.append(np.frombuffer(row["befores"], np.uint8).reshape(-1, BEFORE))
            sizes.append(np.frombuffer(row["sizes"], np.uint8).reshape(-1, 2))
            owners.append(np.frombuffer(row["owners"], "<i8").reshape(-1, 4))
            groups.append(np.full(len(common), row["grp"]))
        of_run, in_run, commons = map(np.array, merge_runs(runs))
        starts = np.concatenate([[0], np.cumsum([len(g) for g in groups])[:-1]])
        order = starts[of_run] + in_run
        before, size, owner, group = (np.concatenate(x)[order] for x in (befores, sizes, owners, groups))
        least, most = repeated(commons, before, size, owner[:, 0])
        found = np.flatnonzero(least <= most)
        found = found[np.argsort(group[found], kind="stable")]
        group = group[found]
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)] if len(group) else [0]
        start, end = owner[found, 2] - most[found], owner[found, 3] - least[found] + PASSAGE
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int(group[a]) for a in cuts[:-1]], pa.int64()),
                pa.array([_packed_spans(owner[found[a:b], 1], start[a:b], end[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ],
            ["grp", "spans"],
        )


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(texts: pa.Table, side: pa.Table) -> pa.Table:
    """Every text of a group without its repeated spans."""
    copies = {key for key in side["row_key"].to_pylist() if key is not None}
    sent = [np.frombuffer(s, "<i8").reshape(-1, 3) for s in side["spans"].to_pylist() if s is not None]
    spans = np.concatenate([np.zeros((0, 3), np.int64), *sent])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    keys = texts["row_key"].to_numpy()
    first, last = np.searchsorted(spans[:, 0], keys), np.searchsorted(spans[:, 0], keys, side="right")
    rows = []
    for i, key in enumerate(keys.tolist()):
        data = _bytes_of(texts["text"][i])
        edges = np.zeros(len(data) + 1, np.int64)
        if key in copies and len(data) >= PASSAGE:
            edges[0] = 1
        np.add.at(edges, spans[first[i] : last[i], 1], 1)
        np.add.at(edges, spans[first[i] : last[i], 2], -1)
        gone = np.cumsum(edges[:-1]) > 0
        n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    made = [pa.array(c, k) for c, k in zip(columns, kinds)]
    return pa.table([texts["doc_id"], *made], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _digested(texts: pa.Table, side: pa.Table) -> pa.Table:
    cut = _cut(texts, side)
    kept = pa.array([hashlib.sha256(k.as_buffer()).hexdigest() for k in cut["kept"]], pa.string())
    return cut.set_column(4, "kept_sha256", kept)


def remove_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` are the bytes of the text that are in no passage of 50 bytes that
    also starts in a document with a smaller id; with ``digest`` there is
    ``kept_sha256`` instead. Passages are judged on the texts as they came.
    Matches may cut a character of several bytes. NULL counts as an empty text.
    Rows without an id come after all others; rows of one id do not clear each other.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, merges = total // GROUP_BYTES + 1, total // MERGE_BYTES + 1
    texts = _documents(whole, groups)
    copies, _ = stored_table(_later_copies(whole, groups), "passages")

    def beside(side: DataFrame, step, returns: str) -> DataFrame:
        return texts.groupBy("grp").cogroup(side.groupBy("grp")).applyInArrow(step, returns)

    tags = beside(copies, _tags_of_group(merges), "merge long, grp long, tags binary, several binary")
    by_merge = tags.repartition("merge").sortWithinPartitions("merge")
    shared = by_merge.mapInArrow(_shared_tags, "grp long, tags binary")
    known = copies.unionByName(shared, allowMissingColumns=True)
    runs = beside(known, _runs_of_group(merges), f"{_RUN}, spans binary")
    spans = runs.repartition("merge").sortWithinPartitions("merge").mapInArrow(_merged, _SPANS)
    marked = copies.unionByName(spans, allowMissingColumns=True)
    if digest:
        return beside(marked, _digested, _RESULT.replace("kept binary", "kept_sha256 string"))
    return beside(marked, _cut, _RESULT)
