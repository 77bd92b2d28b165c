"""Token counts and byte-level BPE against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import random

import pytest
import regex
from tokenizers import Tokenizer

from adpulse.llm import byte_bpe, queries, token_counts

SPECIAL = "<|endoftext|>"
# Made up for the test: special strings, contractions, runs of white space, other scripts, one long word.
TEXTS = [
    None,
    "",
    SPECIAL,
    f"a{SPECIAL}{SPECIAL} b",
    "don't  stop\n\n\n  ’s 's's ''re ٣²½ 漢字" * 3,
    " " * 50,
    "x" * 3000,
    "ab  cd\n\n e" * 400,
    "\n \n  " * 300 + "q",
    "ab  cd\n\n e" * 400,
]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "kept apart") for i, text in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(docs):
    tokenizer_json = queries.tokenizer_file(queries.TOKENIZER).decode()
    library = Tokenizer.from_str(tokenizer_json)
    found = token_counts.count_tokens(docs, tokenizer_json, limit=20).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 20)


def test_every_whole_token_is_one_token(docs):
    tokenizer_json = queries.tokenizer_file(queries.TOKENIZER).decode()
    whole = sorted(token_counts.whole_tokens(tokenizer_json))
    assert len(whole) > 40_000 and SPECIAL not in whole
    library = Tokenizer.from_str(tokenizer_json)
    assert {len(e) for e in library.encode_batch(whole, add_special_tokens=False)} == {1}


@pytest.mark.parametrize(("chunk", "overlap"), [(1 << 16, 1 << 10), (200, 40), (64, 4)])
def test_chunks_encode_like_the_whole_text(docs, chunk, overlap):
    """Even where neighbours share no boundary, as inside the long word."""
    ranks = queries.tokenizer_file(queries.RANKS)
    codec = byte_bpe.encoding(ranks)
    found = byte_bpe.encode_and_decode(docs, ranks, chunk, overlap).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        ids = codec.texts.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("end", ["", "word", "\nword"])
def test_very_long_white_space(end):
    """A run too long for the library's splitting is encoded as the library encodes shorter ones."""
    codec = byte_bpe.encoding(queries.tokenizer_file(queries.RANKS))
    text = "ab" + "\n" * 70_000 + end
    assert byte_bpe.encode_text(codec, text) == byte_bpe.pack(codec.texts.encode_ordinary(text))
    text = "ab" + "\n" * 2_000_000 + end
    assert byte_bpe.decode_ids(codec, byte_bpe.encode_text(codec, text)) == text.encode()


def test_letters_of_newer_unicode_versions():
    tokenizer_json = queries.tokenizer_file(queries.TOKENIZER).decode()
    unknown = token_counts.unknown_letters(tokenizer_json)
    count = token_counts.token_counter(tokenizer_json, token_counts.whole_tokens(tokenizer_json), unknown)
    library = Tokenizer.from_str(tokenizer_json)
    for letter in unknown[::500]:
        text = f"word{letter}'s {letter}{letter}.7"
        assert count(text) == len(library.encode(text, add_special_tokens=False))


def test_words_merge_as_in_the_library():
    """Words of random syllables, letters and bytes, made up for the test."""
    tokenizer_json = queries.tokenizer_file(queries.TOKENIZER).decode()
    draw = random.Random(9)
    parts = ["th", "er", "ción", "ß", "qu", "zz", "漢", "é", "0", "19", "--", "\x85", "😀", "a", "E"]
    words = ["".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(20_000)]
    merging = token_counts.merges(tokenizer_json)
    whole = [w for w in words if len(regex.findall(token_counts.SPLIT_PATTERN, w)) == 1]
    library = Tokenizer.from_str(tokenizer_json).encode_batch(whole, add_special_tokens=False)
    assert len(whole) > 1000
    assert [len(merging.encode_ordinary(w)) for w in whole] == [len(e) for e in library]


def test_repeated_rows_and_a_very_long_text(spark):
    tokenizer_json = queries.tokenizer_file(queries.TOKENIZER).decode()
    text = "a few words of thneaor, " * 100_000 + "x" * 2000 + " " * 100_000
    docs = spark.createDataFrame([(1, text), (1, text), (1, "b")], "doc_id long, text string")
    n = len(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False))
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(docs, tokenizer_json).collect()) == [1, n, n]


def test_empty_tables(docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, queries.tokenizer_file(queries.TOKENIZER).decode()).count() == 0
    assert byte_bpe.encode_and_decode(none, queries.tokenizer_file(queries.RANKS)).count() == 0
