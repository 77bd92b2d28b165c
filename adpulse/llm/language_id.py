"""Identify the language of texts by the languages that know their n-grams.

Each language keeps its commonest n-grams in a Bloom filter. The filters are
bit-sliced: a slot holds one bit for every language, so one lookup tells all
languages that contain an n-gram. The bits are counted over the text, corrected
for the filters' false positives, and the highest count decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.texts import map_texts

#: Labelled documents that train the filters, chosen by a hash of the text.
TRAINING_DOCUMENTS = 20_000
#: N-grams that a language keeps, and slots of the filters.
GRAMS = 10_000
SLOTS_BITS = 18

UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_SLICE = 1 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Runs of four bytes of the lower-case text between spaces, as numbers, in slices of bounded length."""
    data = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8)
    for start in range(0, len(data) - 3, _SLICE):
        part = data[start : start + _SLICE + 3].astype(np.uint64)
        yield part[:-3] | part[1:-2] << np.uint64(8) | part[2:-1] << np.uint64(16) | part[3:] << np.uint64(24)


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * _FACTORS[:, None]) >> np.uint64(64 - bits)


@dataclass(frozen=True)
class LanguageFilters:
    """``table`` has a row of bits for each slot, one bit for each of ``languages``."""

    languages: tuple[str, ...]
    table: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, languages: tuple[str, ...], known: list[np.ndarray], bits: int = SLOTS_BITS) -> LanguageFilters:
        filled = np.zeros((1 << bits, 8 * -(-len(languages) // 8)), np.uint8)
        for language, grams in enumerate(known):
            filled[_slots(grams.astype(np.uint64), bits).ravel(), language] = 1
        share = filled[:, : len(languages)].mean(axis=0)
        return cls(languages, np.packbits(filled, axis=1), share ** len(_FACTORS))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its share of all languages' counts; ``und`` without letters.

        If no language knows any n-gram, the first one is returned with the score 0."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        hits, total = np.zeros(8 * self.table.shape[1]), 0
        bits = self.table.shape[0].bit_length() - 1
        for grams in _grams(text):
            found = self.table[_slots(grams, bits)]
            hits += np.unpackbits(np.bitwise_and.reduce(found, axis=0), axis=1).sum(axis=0)
            total += len(grams)
        counts = (hits[: len(self.languages)] - total * self.false_positives) / (1 - self.false_positives)
        counts = np.maximum(counts, 0)
        best = int(counts.argmax())
        return self.languages[best], float(counts[best] / counts.sum()) if counts[best] > 0 else 0.0


def train_language_filters(
    labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, grams: int = GRAMS, bits: int = SLOTS_BITS
) -> LanguageFilters:
    """Fit filters to the rows of ``labelled`` that have ``text`` and ``lang``.

    About ``documents`` of them are read, so rare languages need a larger
    number; the driver receives ``grams`` numbers for each language. Languages
    are ordered by their share of the rows.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    share = min(1.0, documents / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                for part in _grams(text.as_py()):
                    gram, n = np.unique(part, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    common = counted.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= grams)
    by_language: dict[str, list[int]] = {}
    for row in common.select("lang", "gram").collect():
        by_language.setdefault(row["lang"], []).append(row["gram"])
    sizes = {row["lang"]: row["count"] for row in chosen.groupBy("lang").count().collect()}
    languages = tuple(sorted(by_language, key=lambda x: (-sizes[x], x)))
    return LanguageFilters.build(languages, [np.array(by_language[x]) for x in languages], bits)


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score`` from 0 to 1."""
    return map_texts(docs, keep, "text", "lang_pred string, score double", lambda: filters.predict)


def held_out() -> F.Column:
    """True for a fifth of the documents, by their ids; false without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of all ``docs``, learnt from those that are not held out."""
    filters = train_language_filters(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = identify_languages(docs, filters, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _with_letters(text: str | None) -> tuple[bool]:
    return (text is not None and _LETTER.search(text) is not None,)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; filters are learnt from their own labels.

    Without any label no language can be learnt; then all texts with a letter stay."""
    filters = train_language_filters(docs)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    texts = docs.select(rest, "text")
    if filters.languages:
        known = identify_languages(texts, filters, ["rest", "text"]).where(F.col("lang_pred") != UNKNOWN)
    else:
        known = map_texts(texts, ["rest", "text"], "text", "letters boolean", lambda: _with_letters).where("letters")
    return known.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
