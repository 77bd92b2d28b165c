"""Count the tokens of texts under a byte-level BPE tokenizer.

Merges never cross a pre-token, so a pre-token's number of tokens depends on
its characters alone. For every string of the vocabulary it is proved once that
the tokenizer leaves it a single token; pre-tokens among these count one
without being merged. Only the rest is merged, each distinct one once while it
stays in a bounded memory. The tokenizer's own library is slow on single words, so
its merges are applied to them by a faster one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import islice

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from adpulse.llm.texts import map_texts

#: How byte-level BPE tokenizers of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 300_000
#: Characters of the longest words that are merged by the faster library, which suits short ones.
_SHORT_WORD = 500
WORDS_AT_ONCE = 200_000


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and that the tokenizer encodes as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    to_text = decoders.ByteLevel()
    split = regex.compile(SPLIT_PATTERN)
    strings = [to_text.decode([token]) for token in tokenizer.get_vocab(with_added_tokens=False)]
    one_piece = [s for s in strings if "�" not in s and split.fullmatch(s) and split.match(s)[0] == s]
    encoded = tokenizer.encode_batch_fast(one_piece, add_special_tokens=False)
    return frozenset(s for s, e in zip(one_piece, encoded, strict=True) if len(e) == 1)


def unknown_letters(tokenizer_json: str) -> str:
    """Letters and digits of newer Unicode versions, which the tokenizer takes for other characters."""
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    line = "".join("," + c for c in letters)
    pieces = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str(line)
    return "".join(line[a:b].replace(",", "") for _, (a, b) in pieces if b - a > 1)


def _groups(split: regex.Pattern, text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, in lists of bounded length."""
    if len(text) <= WORDS_AT_ONCE:
        yield split.findall(text)
        return
    found = (m[0] for m in split.finditer(text))
    while group := list(islice(found, WORDS_AT_ONCE)):
        yield group


def merges(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer's merges, applied to whatever it is given as to one pre-token."""
    # Byte-level tokenizers write a byte as the character of that number if that can be seen, else as one from 256 on.
    seen = {chr(b): b for b in range(33, 256) if chr(b).isprintable()}
    hidden = [b for b in range(256) if b not in seen.values()]
    bytes_of = seen | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes([b]): b for b in range(256)}
    for merge in json.loads(tokenizer_json)["model"]["merges"]:
        pair = "".join(merge if isinstance(merge, list) else merge.split(" "))
        ranks.setdefault(bytes(map(bytes_of.__getitem__, pair)), len(ranks))
    return tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


class UnknownLetterError(ValueError):
    """A text has a letter that the tokenizer takes for another character, so its words may be cut otherwise."""


class WordCounts(dict):
    """Tokens of pre-tokens; those that are not known yet are merged and remembered."""

    def __init__(self, tokenizer: Tokenizer, merging: tiktoken.Encoding, whole: frozenset[str], unknown: str):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.merging, self.whole, self.unknown = tokenizer, merging, whole, frozenset(unknown)

    def __missing__(self, word: str) -> int:
        if not word.isascii() and not self.unknown.isdisjoint(word):
            raise UnknownLetterError(word)
        if len(word) > _SHORT_WORD:
            return len(self.tokenizer.encode(word, add_special_tokens=False))
        if len(self) >= len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[word] = n = len(self.merging.encode_ordinary(word))
        return n


def token_counter(
    tokenizer_json: str, whole: frozenset[str], unknown: str = ""
) -> Callable[[str | None], int]:
    """A function that counts the tokens of a text as the tokenizer would by default.

    Special strings inside a text are one token each, nothing is added around
    it, and NULL counts as an empty text. Texts with one of the ``unknown``
    letters are encoded by the tokenizer itself.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    split = regex.compile(SPLIT_PATTERN)
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    at_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    known = WordCounts(tokenizer, merges(tokenizer_json), whole, unknown)

    def count_plain(part: str) -> int:
        try:
            return sum(sum(map(known.__getitem__, words)) for words in _groups(split, part))
        except UnknownLetterError:
            return len(tokenizer.encode(part, add_special_tokens=False))

    def count(text: str | None) -> int:
        plain = at_special.split(text or "")
        return sum(map(count_plain, plain)) + len(plain) - 1

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    ``over_limit`` tells whether a text has more than ``limit`` tokens. Rows are
    counted one by one, so repeated rows give repeated results.
    """
    whole, unknown = whole_tokens(tokenizer_json), unknown_letters(tokenizer_json)

    def start() -> Callable[[str | None], tuple[int, int]]:
        count = token_counter(tokenizer_json, whole, unknown)
        return lambda text: (len((text or "").encode()), count(text))

    counted = map_texts(docs, ["doc_id"], "text", "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
