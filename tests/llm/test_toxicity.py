"""Toxicity scores on made-up texts: insults from a small list among random words."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import toxicity

INSULTS = ["blockhead", "numbskull", "dimwit", "scoundrel"]  # mild ones, made up into texts for the test


def made_up(n, seed=1, insults=INSULTS):
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "ra", "pol", "en", "ist"]
    words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = draw.choices(words, k=draw.choice([6, 30, 400]))
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                text.insert(draw.randrange(len(text)), draw.choice(insults))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_up(600)
    return toxicity.fit([t for _, t, y in rows if y], [t for _, t, y in rows if not y])


def right(model, rows):
    return sum((model.score(text) >= toxicity.THRESHOLD) == bool(y) for _, text, y in rows) / len(rows)


def test_new_texts_and_unseen_misspellings(model):
    assert right(model, made_up(300, seed=2)) > 0.97
    misspelt = made_up(300, 3, ["blokhead", "numbskul", "dimwitt", "scoundrell"])
    assert right(model, misspelt) > 0.9


def test_one_insult_in_a_very_long_text(model):
    words = " ".join(t for _, t, y in made_up(3000, 4) if not y)
    assert len(words) > toxicity._SLICE
    assert model.score(words) < toxicity.THRESHOLD
    for at in (0, len(words) // 2, toxicity._SLICE - 4, len(words)):
        at = words.find(" ", at) if at < len(words) else at
        assert model.score(f"{words[:at]} blockhead dimwit {words[at:]}") >= toxicity.THRESHOLD


def test_odd_texts(model):
    assert [model.score(t) for t in (None, "", " .,;\n")] == [0, 0, 0]
    for text in ("a", "\0", "ß" * 70_000, "😀 😀", "x" * 3_000_000):
        assert 0 <= model.score(text) <= 1


def test_texts_of_one_kind_only():
    assert toxicity.fit([], ["a text"]).score("another text") == 0
    assert toxicity.fit(["a text"], []).score("another text") == 1


def test_table(spark):
    rows = made_up(900, 6)
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t, _ in rows] + [(1, rows[1][1], "x"), (None, None, "x"), (5000, None, "x")],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame(
        [(i, y, 1 - y) for i, _, y in rows] + [(None, 1, 0), (3, None, 0), (8000, 1, 0), (2, 0, 0)],
        "doc_id long, toxic int, held_out int",
    )
    found = toxicity.document_toxicity(docs, labels).collect()
    assert len(found) == len(rows) + 3
    truth = {i: y for i, _, y in rows}
    for row in found:
        assert row["held_out"] == (row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7)
    held = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) / len(held) > 0.97
    # Labels of held-out documents teach nothing.
    flipped = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = toxicity.document_toxicity(docs, flipped).collect()
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    assert [r["score"] for r in sorted(again, key=key)] == [r["score"] for r in sorted(found, key=key)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in toxicity.document_toxicity(docs, labels).collect()] == [(1, False, 0.0, 0)]
    assert toxicity.document_toxicity(docs.limit(0), labels).collect() == []
