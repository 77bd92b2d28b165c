"""Collocations against counting all phrases one by one."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adpulse.llm.phrases import BitMap, PhraseTrie, WordNumbers, _count_sequences, _phrase_runs, collocations


def expected(rows, least, listed=2000):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    of_lang = counts.setdefault(lang, Counter())
                    of_lang[tuple(words[i : i + size])] += 1
    found = []
    for lang, of_lang in counts.items():
        frequent = {p: a for p, a in of_lang.items() if a >= least and len(p) > 1}
        scored = []
        for phrase, a in frequent.items():
            inside = any(
                100 * n >= 100 * a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
                for longer, n in frequent.items()
                if len(longer) > len(phrase)
            )
            if inside:
                continue
            cuts = [(1000 * a * sizes[lang] // (of_lang[phrase[:k]] * of_lang[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), of_lang[phrase[:k]], of_lang[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: common phrases among random words, odd separators, NULLs and repeats."""
    draw = random.Random(5)
    parts = ["New York City", "the end", "a a a a", "É Ä ß", "long\tlist of words here"]
    rows = []
    for i in range(300):
        words = [draw.choice(parts) if draw.random() < 0.3 else draw.choice("abcdefgh") for _ in range(draw.randrange(30))]
        text = "".join(w + draw.choice([" ", " ", " ", "  ", ". ", ",", "\r\n", "\x1c"]) for w in words)
        rows.append((text, draw.choice(["en", "en", "de", None, "und"])))
    return [*rows, *rows[:20], (None, "en"), ("", None), (" \t.", "fr"), ("new york city " * 3000, "es")]


def test_collocations_match_counting_every_phrase(spark, texts):
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    for least, listed in ((5, 2000), (12, 7)):
        found = sorted(map(tuple, collocations(docs, least, listed).collect()))
        assert found == expected(texts, least, listed)


def test_full_bitmaps_change_nothing(spark, texts):
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert sorted(map(tuple, collocations(docs, 8, map_bits=1 << 15).collect())) == expected(texts, 8)


def test_no_rows_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two three", "en")], "text string, lang string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []


def test_trie_counts_after_bursts_and_spills():
    draw = random.Random(1)
    trie, counts, spilled = PhraseTrie(burst=3), Counter(), Counter()
    for i in range(3000):
        phrase = bytes(b for _ in range(draw.randrange(2, 6)) for b in (draw.randrange(1, 5), 0, 0, 0))
        trie.add(phrase)
        counts.update(phrase[:end] for end in range(8, len(phrase) + 1, 4))
        if trie.size > 200:
            for found in trie.take(100):
                spilled.update(found)
            assert trie.size <= 100
    for found in trie.take():
        spilled.update(found)
    assert spilled == counts and trie.size == 0


def test_written_counts_do_not_grow_with_the_parts_of_the_input(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("one two three", "en")] * 40 * cores, "text string, lang string").repartition(4 * cores)
    everything = BitMap(np.full(1 << 10, 255, np.uint8))
    counts = {}
    for _, phrase, n in _phrase_runs(docs, everything, [everything, everything]).collect():
        counts.setdefault(phrase, []).append(n)
    assert {phrase: sum(n) for phrase, n in counts.items()} == dict.fromkeys(
        ("one two", "two three", "one two three"), 40 * cores
    )
    assert max(map(len, counts.values())) <= cores


def test_sequences_are_counted_by_short_hashes_that_their_map_finds(spark):
    docs = spark.createDataFrame([("one two three", "en"), ("one two", "en"), (None, None)], "text string, lang string")
    everything = BitMap(np.full(1 << 10, 255, np.uint8))
    pairs = _count_sequences(docs, everything, [])
    assert pairs.schema["hash"].dataType.simpleString() == "int"
    assert sorted(n for _, n in pairs.collect()) == [1, 2]
    numbers = WordNumbers("en", everything)
    found = np.array([numbers[word] for word in (b"one", b"two", b"three")])
    _, hashes = next(numbers.sequences(found, []))
    assert BitMap.of(pairs, 1 << 20)[hashes].all()


def test_rare_words_are_not_remembered():
    numbers = WordNumbers("en", BitMap(np.zeros(1 << 10, np.uint8)))
    before = len(numbers)
    assert numbers[b"rare"] == 0 and len(numbers) == before
