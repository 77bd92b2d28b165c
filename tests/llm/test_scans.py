"""Secret scans and language identification on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from adpulse.llm import language_id, secret_scan

_WORDS = {
    "xa": ["kala", "mano", "tiru", "pelo", "sanu", "koti", "rami"],
    "xb": ["schrif", "grund", "wachst", "flucht", "knecht", "stumpf", "zwerg"],
    "xc": ["oueau", "aille", "oisin", "euxre", "ainque", "eauou", "iellon"],
}


def _sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(_WORDS[lang]) + rng.choice(["", "", rng.choice(_WORDS[lang])]) for _ in range(n))


@pytest.fixture
def docs(spark):
    """Made-up texts in three made-up languages; every tenth holds an invented credential."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        lang = rng.choice(["xa", "xa", "xb", "xc"])
        text = _sentence(rng, lang, rng.randint(4, 60))
        if i % 10 == 0:
            secret = "".join(rng.choice("0123456789abcdef") for _ in range(40))
            text += rng.choice([f" {secret} ", f' Token = "{secret}" ', f" password={secret[:18]} "]) + _sentence(rng, lang, 3)
        rows.append((i, text, lang if i % 17 else None, "s"))
    rows += [(700, None, "xa", "s"), (701, "", "xb", "s"), (702, "12 34 !?", "xc", "s"), (703, "漢字", None, "s")]
    rows += [(None, "kala mano", "xa", "s"), (5, "kala mano", "xa", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_held_out_documents(docs):
    found = language_id.document_languages(docs).collect()
    assert len(found) == docs.count()
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    judged = [r for r in found if r["held_out"] and r["doc_id"] < 600 and truth[r["doc_id"]]]
    assert len(judged) > 80
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in judged) > 0.97 * len(judged)
    rest = {r["doc_id"]: r for r in found if r["doc_id"] is not None and r["doc_id"] >= 700}
    assert [rest[i]["lang_pred"] for i in (700, 701, 702)] == ["und"] * 3
    assert rest[703]["lang_pred"] in _WORDS and all(0 <= r["score"] <= 1 for r in found)


def test_only_texts_in_a_language_stay(docs):
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns
    gone = {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in kept.collect()}
    assert gone == {700, 701, 702}
    assert language_id.drop_unidentified(docs.where("false")).count() == 0
    unlabelled = docs.where("lang IS NULL")
    assert language_id.document_languages(unlabelled).where("lang_pred != 'und'").count() == 0


# Invented credentials next to strings that only resemble them.
CASES = [
    ("token: api: key", []),
    ("secret: token: abcdefgh", []),
    ("SECRET='abcdef' x", ["assign:0:14"]),
    ("passſwd=abcdefg", []),
    ("é AKIA" + "Q7" * 8 + " AKIA123", ["access:2:22"]),
    ("api-key=12345678 apikey : 12345678", ["assign:17:34"]),
    ("deadbeef" * 3, ["hex:0:24"]),
    ("deadbeef" * 2 + "abcdefg", []),
    ("password=" + "0a" * 12, ["assign:0:33", "hex:9:33"]),
    ("", []),
]


@pytest.mark.parametrize(("text", "spans"), CASES)
def test_usual_forms(text, spans):
    assert [f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in secret_scan.usual_spans(text)] == spans


def test_random_strings_are_found_and_words_are_not(spark, docs):
    model = secret_scan.train_random_strings(secret_scan.labelled_strings(docs))
    rng = random.Random(9)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    invented = ["".join(rng.choice(alphabet) for _ in range(32)) for _ in range(100)]
    ordinary = ["".join(rng.choice(_WORDS["xa"]) for _ in range(7)) for _ in range(100)]
    found = [len(secret_scan.secret_spans(f"see {s} here", model)) for s in invented]
    assert sum(found) >= 95
    assert sum(len(secret_scan.secret_spans(f"see {s} here", model)) for s in ordinary) == 0
    assert secret_scan.secret_spans("card 4000123412341234123412 only", model) == []


def test_scan_and_redaction(docs):
    found = {r["doc_id"]: r for r in secret_scan.documents_with_secrets(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for i, row in found.items():
        usual = [f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in secret_scan.usual_spans(texts[i])]
        assert row["base_sha256"] == hashlib.sha256(",".join(usual).encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(usual)
    model = secret_scan.train_random_strings(secret_scan.labelled_strings(docs))
    clean = secret_scan.redact_secrets(docs, model)
    given = {r["text"] for r in docs.collect()}
    assert clean.schema == docs.schema and clean.count() == docs.count()
    for row in clean.where("text IS NOT NULL").collect():
        assert not re.search(r"[0-9a-f]{18}", row["text"])
        if "[secret]" not in row["text"]:
            assert row["text"] in given
    assert secret_scan.documents_with_secrets(docs.where("false")).count() == 0


def test_texts_without_any_label_stay(spark):
    rows = [(1, "plain words", None), (2, None, None), (3, "12 + 3", None), (4, "слово", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


@pytest.fixture(scope="module")
def strings():
    """Made up for the test: random keys against words of made-up languages."""
    rng = random.Random(14)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(30)) for _ in range(400)]
    words = [a + b for lang in _WORDS.values() for a in lang for b in lang]
    # Identifiers have capitals, digits and signs as well, in their usual places.
    named = [f(w) for w in words for f in (str, str.upper, str.title, lambda w: f"{w}_{rng.randrange(3000)}", "/var/{}=".format)]
    return keys, words, secret_scan.RandomStrings.from_counts(secret_scan._pairs(keys), secret_scan._pairs(named * 20))


def test_short_secrets_and_those_beside_usual_spans(strings):
    keys, words, model = strings
    short = beside = 0
    for key in keys:
        start = len(words[3]) + 1
        short += secret_scan.secret_spans(f"{words[3]} {key[:12]} {words[5]}", model) == [(start, 3, start + 12)]
        # The usual form ends before the slash, the random string goes on after it.
        beside += secret_scan.secret_spans("deadbeef" * 3 + "/" + key[:16], model) == [(0, 2, 24), (24, 3, 41)]
    # A few random strings look like words by chance.
    assert min(short, beside) > 0.9 * len(keys)
    assert secret_scan.secret_spans(" ".join(words), model) == []


def test_scores_are_those_of_single_steps(strings):
    keys, words, model = strings
    chosen = [*keys[:20], *words[:20], "a", "漢"]
    expected = []
    for string in chosen:
        codes = [int(secret_scan._CLASS[b]) for b in b"\n" + string.encode()]
        last = model.ratio.shape[1]
        expected.append(sum(model.ratio[a, b] for a, b in zip(codes, codes[1:]) if b < last))
    assert model.scores(chosen).tolist() == pytest.approx(expected)
    assert model.scores([]).tolist() == []


def test_a_very_long_text(strings):
    keys, words, model = strings
    text = f"{words[0]} {words[1]}\n" * 100_000 + keys[0]
    assert secret_scan.secret_spans(text, model) == [(len(text) - 30, 3, len(text))]
