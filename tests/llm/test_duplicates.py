"""The deduplication operators against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import edit_fingerprints, embedding_dedup, simhash, suffix_dedup
from adpulse.session import stored_table


def _groups(ids, linked) -> dict:
    """Smallest reachable id of each id; ``linked`` tells whether two positions are linked."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(ids):
        for j in range(i):
            if linked(i, j):
                low, high = sorted((find(a), find(ids[j])))
                root[high] = low
    return {i: find(i) for i in ids}


def _texts(seed: int, n: int) -> list[str]:
    """Made-up texts: random words with copies, small changes and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    passages = [" ".join(rng.choice(words) for _ in range(k)) for k in (8, 12, 30)]
    texts: list[str] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:
            changed = rng.choice(texts).split(" ")
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
        else:
            own = [rng.choice(words) for _ in range(rng.randint(0, 120))]
            own.insert(rng.randint(0, len(own)), rng.choice(passages))
            texts.append(" ".join(own))
    return texts


@pytest.fixture
def docs(spark):
    rows = list(enumerate(_texts(1, 250))) + [(1000, None), (1001, ""), (1002, "a" * 4000), (1003, "a" * 49), (1004, " \t")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, grp string, rank int")


def test_shingle_hashes_are_those_of_spark(spark):
    """One shingle's fingerprint is its hash."""
    text = "Größe ZWEI drei"
    want = spark.createDataFrame([(text,)], "t string").select(F.xxhash64(F.lit("größe zwei drei"))).first()[0]
    assert simhash.fingerprint(text.replace("ö", "ö")) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_simhash_groups(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    ids = sorted(found)
    bits = [int(found[i]["fingerprint"], 16) for i in ids]
    want = _groups(ids, lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_fingerprints_in_any_half_are_linked(spark):
    """Random fingerprints with one to four bits flipped anywhere."""
    rng = random.Random(5)
    prints = []
    for i in range(60):
        base = rng.getrandbits(64)
        changed = base
        for bit in rng.sample(range(64), 1 + i % 4):
            changed ^= 1 << bit
        prints += [base, changed]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    found = {r["fingerprint"]: r["component_id"] for r in simhash.group_fingerprints(rows).collect()}
    assert [found[p] for p in signed] == [i - i % 2 if i // 2 % 4 < 3 else i for i in range(120)]


def test_lookups_are_not_sent_whole_to_every_task(spark):
    table = stored_table(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint", "id AS smallest"), "simhash")[0]
    plan = simhash._linked(table, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_ids_to_keep_are_not_sent_whole_to_every_task(spark):
    table = stored_table(spark.range(1000).selectExpr("id AS doc_id", "hex(xxhash64(id)) AS text"), "simhash")[0]
    plan = simhash.drop_near_duplicates(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _without_repeats(rows) -> dict:
    first: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(texts[i][p : p + 50], i)
    result = {}
    for i, data in texts.items():
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if data else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[i] = (len(data), int(gone.sum()), spans, kept)
    return result


@pytest.mark.parametrize("group_bytes", [2 << 20, 6000])
def test_repeated_passages(docs, monkeypatch, group_bytes):
    """With one group of texts, and with many whose runs are merged."""
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 2 * group_bytes)
    want = _without_repeats((r["doc_id"], r["text"]) for r in docs.collect())
    found = suffix_dedup.remove_repeated_passages(docs).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    assert got == want and sum(x[1] for x in want.values()) > 10_000
    digests = suffix_dedup.remove_repeated_passages(docs, digest=True).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in digests} == {
        i: hashlib.sha256(x[3]).hexdigest() for i, x in want.items()
    }
    assert suffix_dedup.remove_repeated_passages(docs.where("false")).count() == 0


@pytest.mark.parametrize("group_bytes", [2 << 20, 3000])
def test_long_runs_and_a_passage_of_very_many(spark, monkeypatch, group_bytes):
    """Runs of one or a few characters between other text, one passage in 300 texts, and the same row twice."""
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 2 * group_bytes)
    monkeypatch.setattr(suffix_dedup, "_COMPARED", 64)
    rng = random.Random(9)

    def own(n: int) -> str:
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    units = ["a", "ab", "\x00", "- = ", "abcdefg", own(33), own(60)]
    texts = [own(rng.randint(0, 90)) + (u * 400)[: rng.randint(30, 900)] + own(rng.randint(0, 90)) for u in units * 6]
    passage = own(70)
    texts += [own(rng.randint(0, 40)) + passage + own(rng.randint(0, 60)) for _ in range(300)]
    order = rng.sample(range(len(texts)), len(texts))
    rows = [(i, texts[k]) for i, k in enumerate(order)]
    twice = spark.createDataFrame(rows + rows[:40], "doc_id long, text string")
    want = _without_repeats(rows)
    found = suffix_dedup.remove_repeated_passages(twice).collect()
    assert len(found) == len(rows) + 40
    for r in found:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_one_suffix_stands_for_a_run_of_equal_characters():
    text = "x" * 300_000
    texts = pa.table({"grp": [0, 0], "rank": [1, 2], "row_key": [1, 2], "text": [text, text + "y"]})
    tags = np.unique(suffix_dedup.anchors(np.frombuffer(text.encode(), np.uint8))[1]) >> np.uint64(24)
    side = pa.table({"row_key": pa.array([None], pa.int64()), "tags": [tags.astype("<u8").tobytes()]})
    tracemalloc.start()
    runs = suffix_dedup._runs_of_group(1)(texts, side)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs.nbytes < 20_000 and peak < 100 * len(text)


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(2)
    pad = suffix_dedup.PASSAGE
    runs = []
    for size in (0, 1, 40, 40, 7):
        strings = sorted(bytes(rng.choice(b"ab") for _ in range(9)).ljust(pad, b"\0") for _ in range(size))
        common = [0] + [len(_shared(a, b)) for a, b in zip(strings, strings[1:])]
        runs.append(([int.from_bytes(s) for s in strings], common[:size]))
    of_run, in_run, commons = suffix_dedup.merge_runs(runs)
    merged = [runs[r][0][i].to_bytes(pad) for r, i in zip(of_run, in_run)]
    assert merged == sorted(merged) and len(merged) == 88
    assert commons[1:] == [len(_shared(a, b)) for a, b in zip(merged, merged[1:])]


def _shared(a: bytes, b: bytes) -> bytes:
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[:n]


def test_edited_texts_stay_half_alike(docs):
    rows = docs.unionByName(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))).repartition(6)
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    order = [None, *sorted(i for i in texts if i is not None)]
    found = {r["doc_id"]: r for r in edit_fingerprints.compare_with_edits(rows).collect()}
    assert set(found) == set(order)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        edited = edit_fingerprints.edited(texts[i], texts[following])
        assert found[i]["n_chars"] == len(texts[i])
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, after = edit_fingerprints.fingerprints([texts[i], edited, texts[following]])
        assert found[i]["fingerprint"] == own.tobytes().hex()
        assert found[i]["near_edited"] == edit_fingerprints.likeness(own, changed)
        assert found[i]["near_next"] == edit_fingerprints.likeness(own, after)
    by_text: dict[str, set] = {}
    for i, row in found.items():
        by_text.setdefault(texts[i], set()).add(row["fingerprint"])
    assert {len(prints) for prints in by_text.values()} == {1}
    assert edit_fingerprints.compare_with_edits(docs.where("false")).count() == 0


def _random_text(rng: random.Random, size: int) -> str:
    return "".join(rng.choice("abcdefghij klmno") for _ in range(size))


def test_likeness_falls_with_edits():
    """On average over texts: that of a single pair can err widely."""
    rng = random.Random(4)
    found = []
    for _ in range(32):
        text = _random_text(rng, 20_000)
        texts = [text]
        for edits in (20, 200, 2000):
            changed = list(text)
            for at in rng.sample(range(len(changed)), edits):
                changed[at] = rng.choice(["", "x", changed[at] + "y"])
            texts.append("".join(changed))
        prints = edit_fingerprints.fingerprints([*texts, _random_text(rng, 20_000), ""])
        found.append(edit_fingerprints.likeness(prints[0], prints))
    near = np.mean(found, axis=0)
    assert near[0] == 1 and near[1] > 0.85 and near[1] > near[2] > near[3] > near[4] and near[4] < 0.1 and near[5] == 0


def test_pieces_walk_like_the_whole_text():
    """Against one walk after another, one character at a time."""
    own = edit_fingerprints
    rng = random.Random(12)
    texts = ["a", "no", "x" * 9000, "the same line\n" * 700, _random_text(rng, 12_000), "😀é" * 40]
    stays = own._STAYS.reshape(own.WALKS, -1, own._PERIOD)
    together = own.fingerprints(texts)
    for text, found in zip(texts, together, strict=True):
        characters = np.frombuffer((text + "\0" * (own.NOTED - 1)).encode("utf-32-le"), np.uint32)
        kinds = own._kinds(characters).tolist()
        longest, since = max(range(own._KINDS, own._KINDS + own._WAITS)), 0
        for i, kind in enumerate(kinds):
            since = 0 if kind == longest else since + 1
            if since == own._LONGEST_PIECE and i + 1 < len(kinds):
                kinds[i], since = longest, 0
        for position in range(own.POSITIONS):
            arrivals, step = [], 0
            for kind in kinds:
                arrivals.append(step)
                step += int(stays[position % own.WALKS, kind, step % own._PERIOD])
            sampled = max(s for s in own._SAMPLED[position].tolist() if s < step)
            at = max(i for i, arrival in enumerate(arrivals) if arrival <= sampled)
            code = np.array([sampled]).astype(np.uint32)
            for i in range(own.NOTED):
                code = own._mix(code ^ characters[at + i]) + np.uint32(i + 1)
            assert code[0] % 255 == found[position]


def test_a_long_text_costs_no_more_than_short_ones():
    rng = random.Random(2)
    short = [_random_text(rng, 3000) for _ in range(200)]

    def seconds(texts: list[str]) -> float:
        start = time.process_time()
        edit_fingerprints.fingerprints(texts)
        return time.process_time() - start

    usual = seconds(short)
    assert max(seconds(["".join(short)]), seconds(["z" * 600_000])) < 3 * usual


def test_repeated_passages_and_their_order_count():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(800)]
    text, line, other = " ".join(words[:400]), "the same line again\n" * 300, " ".join(words[400:])
    half = len(text) // 2
    texts = [text, text * 3, text[half:] + text[:half], line, edit_fingerprints.edited(line, other * 3)]
    prints = edit_fingerprints.fingerprints(texts)
    near = edit_fingerprints.likeness
    assert 0.15 < near(prints[0], prints[1]) < 0.5
    assert near(prints[0], prints[2]) < 0.2
    assert 0.3 < near(prints[3], prints[4]) < 0.7


def test_search_by_bands_against_brute_force(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(25):
        text = [rng.choice("abcdefghij klmno") for _ in range(3000)]
        for edits in (0, 2, 6, 20, 60):
            for at in rng.sample(range(len(text)), edits):
                text[at] = rng.choice(["", "x", "yz"])
            texts.append("".join(text))
    prints = edit_fingerprints.fingerprints(texts)
    rows = [(i, p.tobytes().hex()) for i, p in enumerate(prints)]
    # Copies, and rows without an id or a fingerprint.
    rows += [(1000 + i, rows[0][1]) for i in range(50)] + [(None, rows[0][1]), (2000, None)]
    printed = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    queries = printed.where("doc_id % 5 = 0 OR doc_id IS NULL")
    result = edit_fingerprints.similar_texts(queries, printed).collect()
    found = {(r["query_id"], r["doc_id"]): r["likeness"] for r in result}
    assert len(found) == len(result)
    # Small edits can leave a fingerprint as it is; such texts are found under their smallest id.
    smallest = {i: min(j for j, other in rows[: len(texts)] if other == p) for i, p in rows[: len(texts)]}
    near = {
        (q, smallest[i]): like
        for q in range(0, len(texts), 5)
        for i, like in enumerate(edit_fingerprints.likeness(prints[q], prints))
        if like >= 0.8
    }
    assert all(abs(near[pair] - like) < 1e-9 for pair, like in found.items())
    assert len(near) > 50 and len(found) >= 0.95 * len(near)
    assert edit_fingerprints.similar_texts(queries.where("false"), printed).count() == 0


def test_vector_links_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    vectors = [v for c in random_.normal(size=(60, 24)) for v in c + random_.normal(size=(6, 24)) * 0.22]
    vectors += [vectors[0], vectors[0], vectors[1] * 2]
    odd = [None, [0.0] * 24, [math.nan] * 24, [None] * 24, [1.0, 2.0], []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, v, 1) for i, v in enumerate(odd)]
    rows.append((None, vectors[0].tolist(), None))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id int")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table, block=16).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum() > 500
    reach = _groups(range(len(vectors)), lambda i, j: near[i, j])
    assert np.mean([found[i]["component_id"] == reach[i] for i in range(len(vectors))]) > 0.95
    for i in range(len(odd)):
        assert (found[900 + i]["n_links"], found[900 + i]["component_id"]) == (0, 900 + i)
    assert (found[None]["n_links"], found[None]["component_id"], found[None]["kept"]) == (0, None, False)
    assert embedding_dedup.near_duplicate_vectors(table.where("false")).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [float(i % 3), 1.0, 5.0 * (i % 2)]) for i in range(30)] + [(100 + i, [1.0, -1.0 - i % 2 / 10]) for i in range(4)]
    rows += [(200, [3.0]), (300, [1.0] * 5), (301, [2.0] * 5), *[(301, [2.0] * 5)] * 2]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, embedding_dedup.near_duplicate_vectors(table).collect()))
    expected = []
    for i, (vec_id, x) in enumerate(rows):
        near = [
            j
            for j, (_, y) in enumerate(rows)
            if i != j and len(x) == len(y) and np.dot(x, y) >= 0.9 * np.linalg.norm(x) * np.linalg.norm(y)
        ]
        expected.append((vec_id, len(near)))
    assert [row[:2] for row in found] == sorted(expected)
    assert {row[2] for row in found if row[0] >= 300} == {300}


@pytest.mark.parametrize("vectors", [2_000, 500_000, 4_000_000])
def test_pairs_at_the_threshold_share_a_key(spark, vectors):
    """Pairs with a cosine of 0.9 in the tables for so many vectors; keys have 8, 16 and 19 bits."""
    random_ = np.random.default_rng(11)
    a, b = random_.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, 0.9 * a + math.sqrt(1 - 0.9**2) * b]))]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    shape = embedding_dedup._table_shape(vectors, 0.9, embedding_dedup.RECALL)
    coded = embedding_dedup._coded(table, 64, *shape).select("id", "keys").collect()
    keys = np.array([r["keys"] for r in sorted(coded, key=lambda r: r["id"])])
    assert (keys[:4000] == keys[4000:]).any(axis=1).mean() > embedding_dedup.RECALL - 0.01
