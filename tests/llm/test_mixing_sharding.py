"""Mixing sources and uniform sharding on small tables."""

from __future__ import annotations

import base64
import random
import zlib
from collections import Counter, defaultdict

import pytest

from adpulse.llm import mixing, queries, sharding
from adpulse.llm.running import running_totals

DOCUMENTS = "doc_id long, text string, source string, target string, row string"


def _docs(spark, rows):
    """Extra columns bear the names of results and of inner columns."""
    return spark.createDataFrame([(*r, "t", "r") for r in rows], DOCUMENTS)


def _targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share all words by weight, again and again, until no source is above its limit."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3] if i % 50 else "rare") for i in range(900)]
    rows += [(10_000 + i, "a\tb\nc d", None) for i in range(40)] + [(None, "x", "a"), (5, None, "a"), (5, "", "b")]
    rows += [(77, "same row twice", "c")] * 2
    docs = _docs(spark, rows)
    found = mixing.mixed_documents(docs).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    want = _targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    taken = Counter()
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(want[row["source"]])
        assert row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 7
    again = mixing.mixed_documents(docs.repartition(5)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_a_changing_schedule_moves_the_positions(spark):
    """Source ``early`` is wanted in the first half only; ``late`` takes over."""
    sized = spark.createDataFrame(
        [(i, "early" if i % 2 else "late", 10) for i in range(400)], "doc_id long, source string, size long"
    )
    schedule = spark.createDataFrame(
        [("early", 0.0, 0.5, 3.0), ("late", 0.0, 0.5, 1.0), ("early", 0.5, 1.0, 0.0), ("late", 0.5, 1.0, 5.0)],
        "source string, phase_start double, phase_end double, weight double",
    )
    places = defaultdict(list)
    for row in mixing.mix(sized, schedule).collect():
        places[row["source"]] += row["positions"]
    assert max(places["early"]) < 0.5
    assert len(places["early"]) == pytest.approx(400 * 0.375, abs=1)
    assert sum(p < 0.5 for p in places["late"]) == pytest.approx(400 * 0.125, abs=1)
    assert sum(p >= 0.5 for p in places["late"]) == pytest.approx(400 * 0.5, abs=1)


def test_training_order_repeats_whole_rows(spark):
    docs = _docs(spark, [(i, "a b c", "big" if i % 10 else "small") for i in range(200)])
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    times = Counter(r["doc_id"] for r in ordered.collect())
    assert sum(times.values()) == 200 and max(times.values()) == 3
    assert mixing.training_order(docs.where("false")).count() == 0
    assert mixing.mixed_documents(docs.where("false")).count() == 0


def test_encoded_texts_keep_the_training_order(spark, scratch):
    """Over files of very different sizes, which are not read in the order of their names."""
    with open(f"{scratch}/{queries.RANKS}", "wb") as ranks:
        ranks.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    rows = [(i, random.Random(i).randbytes(40 * (i // 100) ** 2).hex(), "s") for i in range(1000)]
    in_order = _docs(spark, rows).repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id")
    in_order.write.parquet(f"{scratch}/mixed")
    found = queries.training_files(spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert [r["doc_id"] for r in found] != list(range(1000))
    assert sorted((r["position"], r["doc_id"], r["n_tokens"]) for r in found) == [(i, i, len(t)) for i, t, _ in rows]


def test_running_totals_cross_buckets(spark):
    rows = spark.range(0, 3000, 1, 7).selectExpr(
        "if(id % 3 = 0, null, 'g') AS g", "xxhash64(id) AS at", "id AS value", "'x' AS bucket"
    )
    found = running_totals(rows, ["g"], "at", "value", "before").collect()
    for group in (None, "g"):
        total = 0
        for row in sorted((r for r in found if r["g"] == group), key=lambda r: r["at"]):
            assert (row["before"] or 0) == total
            total += row["value"]


def test_shards_are_exact_and_gapless(spark):
    texts = [None, "", "é", "same", "same", "long " * 3000]
    docs = _docs(spark, [(i, texts[i % 6], "s") for i in range(1003)] + [(None, "x", None)]).repartition(9)
    found = sharding.sharded_documents(docs, shards=40).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        data = ("x" if row["doc_id"] is None else texts[row["doc_id"] % 6] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert {len(s) for s in slots.values()} == {25, 26} and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded_documents(docs.where("false")).count() == 0


def test_counts_follow_the_law_of_a_uniform_permutation(spark):
    """Rows and columns add up, and a cell's mean and variance are the hypergeometric ones."""
    counts = spark.createDataFrame([(0, 50), (1, 7), (3, 30)], "part long, rows long").cache()
    cells = []
    for seed in range(40):
        matrix = {r["part"]: r["to_shard"] for r in sharding.communication_matrix(counts, 3, seed).collect()}
        assert {p: sum(m) for p, m in matrix.items()} == {0: 50, 1: 7, 3: 30}
        assert [sum(column) for column in zip(*matrix.values(), strict=True)] == [29, 29, 29]
        cells += matrix[0]
    mean = sum(cells) / len(cells)
    variance = sum((c - mean) ** 2 for c in cells) / len(cells)
    assert mean == pytest.approx(50 / 3)
    assert 2.5 < variance < 8  # 50 * 1/3 * 2/3 * 37/86 = 4.8
