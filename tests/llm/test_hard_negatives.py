"""Hard negatives against comparing every anchor with every row."""

import numpy as np
import pytest

from adpulse.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def expected(rows, every=50):
    whole = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
        whole[vec_id] = min(whole.get(vec_id, row), row)
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, of_other)
            for i, (of_other, other) in whole.items()
            if i != anchor and len(other) == len(vector)
        )
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(-s, i) for s, i, of_other in scores if of_other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found += [(anchor, p, rank, i, -positive, s) for rank, (s, i) in enumerate(inside[:3], 1)]
    return sorted(found)


def made_up(n, dimension=8, seed=2):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, dimension))
    of = draw.integers(0, 6, n)
    x = centres[of] + 0.4 * draw.normal(size=(n, dimension))
    return [(i, v.tolist(), int(c) % 4, "x") for i, (v, c) in enumerate(zip(x, of))]


@pytest.mark.parametrize("shard_rows", [1 << 16, 300])
def test_matches_comparing_all_rows(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(mining, "_VISITED_AT_ONCE", 8)
    rows = made_up(1500)
    rows += [(5000 + i, rows[50][1], i % 3, None) for i in range(400)]  # one vector many times: ties by id
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = made_up(120, 3)
    rows += rows[:60]
    rows += [(None, [1.0, 1.0, 1.0], 1, "x"), (200, None, 1, "x"), (250, [1.0, nan, 0.0], 1, "x"), (300, [inf, 0.0, 0.0], 1, "x")]
    rows += [(350, [None, 1.0, 1.0], 1, "x"), (400, [1.0, 1.0, 1.0], None, "x"), (450, [0.0, 0.0, 0.0], 2, "x"), (500, [], 1, "x")]
    rows += [(550 + i, [1.0 + i, 0.5], i % 2, "x") for i in range(20)]  # vectors of another length
    rows += [(600 + i, [3e7 + i, -2e6, 1.0, 5.0 * i], i % 2, "x") for i in range(9)]  # beyond the exact range of doubles
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_skips_cells_that_cannot_matter():
    rows = made_up(4000, 4)
    index = mining.MultiIndex(
        np.arange(4000), np.array([r[2] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    )
    best, seen = mining.Best(5), []

    def visit(scores, ids, labels, bound):
        best.add(scores, ids)
        seen.append(len(ids))
        return not best.certain(bound)

    index.search(np.array([300, -200, 100, 50]), visit)
    scores = index.vectors @ np.array([300.0, -200, 100, 50])
    assert best.scores.tolist() == sorted(scores.astype(int).tolist())[::-1][:5]
    assert sum(seen) < 4000
