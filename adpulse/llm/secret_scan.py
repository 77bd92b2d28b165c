"""Find secrets in texts: by their usual forms, and by how random a string looks.

Two character models, one of random strings and one of ordinary identifiers,
give the probability of each character after the one before it. Both are
trained from labelled strings. A string is reported when the ratio of its
likelihoods outweighs the odds against a secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import map_texts

#: Documents whose strings train the two models, chosen by a hash of the text.
TRAINING_DOCUMENTS = 10_000
#: A string is a secret if it is this many times likelier as a random string.
ODDS = 1e6

#: What redaction puts in place of a secret.
MARK = "[secret]"

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{8,}")

_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-"
_CLASS = np.full(256, len(_CHARACTERS), np.int64)
_CLASS[np.frombuffer(_CHARACTERS.encode(), np.uint8)] = np.arange(len(_CHARACTERS))
_CLASSES = len(_CHARACTERS) + 1

Span = tuple[int, int, int]


def usual_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of secrets in a usual form, in code points: assigned values,
    access keys and long hexadecimal strings. ``kind`` counts through ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _pairs(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one, flattened."""
    codes = _CLASS[np.frombuffer("\n".join(["", *strings]).encode(), np.uint8)]
    return np.bincount(codes[:-1] * _CLASSES + codes[1:], minlength=_CLASSES**2)


@dataclass(frozen=True)
class RandomStrings:
    """For each pair of characters, the logarithm of how much likelier it is in a random string."""

    ratio: np.ndarray

    @classmethod
    def from_counts(cls, secret: np.ndarray, ordinary: np.ndarray) -> RandomStrings:
        """``secret`` and ``ordinary`` count character pairs. Pairs never seen count as rare:
        random strings lean towards all characters alike, identifiers towards what they hold."""
        logs = []
        for counts, weight in ((secret, 8.0), (ordinary, 0.5)):
            after = counts.reshape(_CLASSES, _CLASSES)[:, :-1] + weight
            logs.append(np.log(after / after.sum(axis=1, keepdims=True)))
        return cls(logs[0] - logs[1])

    def scores(self, strings: list[str]) -> np.ndarray:
        """The logarithm of how much likelier each string is as a random one."""
        if not strings:
            return np.zeros(0)
        codes = _CLASS[np.frombuffer("\n".join(["", *strings]).encode(), np.uint8)]
        # The step from one string to the break before the next belongs to neither.
        ratio = np.append(self.ratio, np.zeros((_CLASSES, 1)), axis=1)
        steps = ratio[codes[:-1], codes[1:]]
        starts = np.cumsum([0, *(len(s) + 1 for s in strings[:-1])])
        return np.add.reduceat(steps, starts)


def train_random_strings(samples: DataFrame) -> RandomStrings:
    """Fit both models to ``samples``: rows ``(string, is_secret)``. Only pair counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _CLASSES**2), np.int64)
        for batch in batches:
            strings, labels = batch["string"].to_pylist(), batch["is_secret"].to_pylist()
            for label in (0, 1):
                totals[label] += _pairs([s for s, y in zip(strings, labels, strict=True) if s and y == bool(label)])
        label, pair = totals.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(label), pa.array(pair), pa.array(totals[label, pair])], ["label", "pair", "n"]
        )

    counted = samples.select("string", "is_secret").mapInArrow(count, "label long, pair long, n long")
    totals = np.zeros((2, _CLASSES**2), np.int64)
    for row in counted.groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        totals[row["label"], row["pair"]] = row["n"]
    return RandomStrings.from_counts(totals[1], totals[0])


def labelled_strings(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(string, is_secret)`` from about ``documents`` rows of ``docs``: what is assigned to secrets,
    access keys and hexadecimal strings against all other long strings."""
    share = min(1.0, documents / max(1, docs.count()))
    chosen = docs.where(F.col("text").isNotNull()).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))
    )

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py()
                secret = [m[2] for m in _ASSIGN.finditer(text) if len(m[2]) >= 16 and not m[2].isalpha()]
                spans = usual_spans(text)
                secret += [text[a:b] for a, kind, b in spans if kind]
                for start, _, end in reversed(spans):
                    text = text[:start] + " " + text[end:]
                ordinary = _STRING.findall(text)
                labels = [True] * len(secret) + [False] * len(ordinary)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*secret, *ordinary], pa.string()), pa.array(labels, pa.bool_())], ["string", "is_secret"]
                )

    return chosen.select("text").mapInArrow(label, "string string, is_secret boolean")


def _outside(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a range that no span covers; ``spans`` are in order."""
    for a, _, b in spans:
        if b > start and a < end:
            if a > start:
                yield start, a
            start = max(start, b)
    if start < end:
        yield start, end


def secret_spans(text: str, model: RandomStrings, odds: float = ODDS) -> list[Span]:
    """The spans in a usual form, and strings outside them that are ``odds`` times likelier as random ones.

    The likelihoods alone decide, so a short string must be all the more unusual."""
    spans = usual_spans(text)
    parts = [m.span() for m in _STRING.finditer(text)]
    if spans:
        parts = [part for start, end in parts for part in _outside(start, end, spans)]
    scores = model.scores([text[a:b] for a, b in parts])
    found = [parts[i] for i in np.flatnonzero(scores > math.log(odds)).tolist()]
    return sorted(spans + [(a, len(KINDS) - 1, b) for a, b in found if any(map(str.isalpha, text[a:b]))])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, model: RandomStrings, odds: float = ODDS) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, n_random, base_spans, spans)`` for every row.

    Spans are ``kind:start:end`` in code points, joined by commas; ``base_spans``
    leaves out those found by the models. NULL counts as an empty text.
    """

    def start() -> Callable[[str | None], tuple]:
        def scan(text: str | None) -> tuple:
            spans = secret_spans(text or "", model, odds)
            usual = [s for s in spans if s[1] < 3]
            return (*(sum(s[1] == kind for s in spans) for kind in range(4)), _joined(usual), _joined(spans))

        return scan

    returns = "n_assign long, n_access long, n_hex long, n_random long, base_spans string, spans string"
    return map_texts(docs, ["doc_id"], "text", returns, start)


def redact_secrets(docs: DataFrame, model: RandomStrings, mark: str = MARK, odds: float = ODDS) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts and all other columns stay."""

    def start() -> Callable[[str | None], tuple[str | None]]:
        def redact(text: str | None) -> tuple[str | None]:
            kept, at = [], 0
            for begin, _, end in secret_spans(text or "", model, odds):
                if begin >= at:
                    kept += [text[at:begin], mark]
                at = max(at, end)
            return (text if at == 0 else "".join([*kept, text[at:]]),)

        return redact

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text")
    clean = map_texts(whole, ["rest"], "text", "text string", start)
    return clean.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def documents_with_secrets(docs: DataFrame) -> DataFrame:
    """Scan ``docs`` with models trained on their own labelled strings."""
    found = scan_secrets(docs, train_random_strings(labelled_strings(docs)))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random"
    )
