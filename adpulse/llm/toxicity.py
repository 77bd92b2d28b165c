"""Score texts for toxicity by the character n-grams of their words.

Every n-gram has a short vector. The vectors of a window of words are averaged and
go into a softmax over the two labels; vectors and softmax are trained together. A
misspelt word shares most of its n-grams, and so its vectors, with the right one.

An insult makes a long text toxic as it does a short one, so a text is as toxic as
its worst window. Labels belong to whole texts: training starts with all windows of
toxic texts and then keeps those that the model itself finds toxic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import map_texts

#: Labelled texts of each kind that train the model, chosen by a hash of the id, and the longest ones among them.
TOXIC_TEXTS = 1500
CLEAN_TEXTS = 3000
LONGEST_TRAINING_TEXT = 50_000
#: A text is predicted to be toxic from this score on.
THRESHOLD = 0.7

GRAM_LENGTHS = (3, 4, 5)
WINDOW_WORDS = 8
_BUCKET_BITS = 18
_DIMENSION = 4
#: Windows of a clean text that train the model, and windows in a step of the training.
_CLEAN_WINDOWS = 32
_WINDOWS_AT_ONCE = 256

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20
_OVERLAP = 1 << 9


def _grams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where words start, the n-grams that start at each place as numbers of buckets, and which of them lie in one word.

    Very long texts come in slices, which overlap by more than a usual window."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS) + bytes(max(GRAM_LENGTHS)), np.uint8)
    for start in range(0, len(data), _SLICE):
        part = data[start : start + _SLICE + _OVERLAP]
        size = len(part) - max(GRAM_LENGTHS)
        if size <= 0:
            return
        letter = part > 32
        words = np.flatnonzero(~letter[:size] & letter[1 : size + 1])
        packed = part[:size].astype(np.uint64) | part[1 : size + 1].astype(np.uint64) << np.uint64(8)
        inside = np.ones(size, bool)
        buckets, sound = [], []
        for n in range(3, max(GRAM_LENGTHS) + 1):
            packed = packed | part[n - 1 : size + n - 1].astype(np.uint64) << np.uint64(8 * (n - 1))
            inside = inside & letter[n - 2 : size + n - 2]
            buckets.append((packed * _FACTOR >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
            # A gram may start and end with the space around a word, but not with the end of the text.
            sound.append(inside & (part[n - 1 : size + n - 1] > 0))
        yield words, np.array(buckets), np.array(sound)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` says for each bucket how far its n-grams speak for toxicity; ``slope`` and ``offset``
    turn the mean weight of the worst window into the score of a text."""

    weights: np.ndarray
    slope: float
    offset: float

    def worst_window(self, text: str | None) -> float | None:
        """The highest mean weight of a window; None for texts without words."""
        worst = None
        for words, buckets, sound in _grams(text or ""):
            if not len(words):
                continue
            weights = np.concatenate([[0.0], np.cumsum((self.weights[buckets] * sound).sum(axis=0))])
            counts = np.concatenate([[0], np.cumsum(sound.sum(axis=0))])
            ends = np.append(words, len(weights) - 1)
            first = np.arange(max(len(words) - WINDOW_WORDS, 0) + 1)
            a, b = ends[first], ends[np.minimum(first + WINDOW_WORDS, len(words))]
            found = float(((weights[b] - weights[a]) / np.maximum(counts[b] - counts[a], 1)).max())
            worst = found if worst is None else max(worst, found)
        return worst

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 for texts without words."""
        worst = self.worst_window(text)
        return 0.0 if worst is None else round(float(_sigmoid(self.slope * worst + self.offset)), 9)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class _Windows:
    """Bags of n-grams of windows, one after another."""

    def __init__(self, texts: list[str], most: int | None, draw: np.random.Generator):
        bags: list[np.ndarray] = []
        owners: list[int] = []
        for owner, text in enumerate(texts):
            for words, buckets, sound in _grams(text):
                cuts = np.append(words[::WINDOW_WORDS], buckets.shape[1])
                chosen = np.arange(len(cuts) - 1)
                if most is not None and len(chosen) > most:
                    chosen = draw.choice(chosen, most, replace=False)
                for i in chosen.tolist():
                    at = slice(cuts[i], cuts[i + 1])
                    bags.append(buckets[:, at][sound[:, at]])
                    owners.append(owner)
        self.owners = np.array(owners, np.int64)
        self.sizes = np.array([len(b) for b in bags], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.grams = np.concatenate(bags or [np.zeros(0, np.int32)])

    def of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of some windows, and the place of each one's window among them."""
        sizes = self.sizes[chosen]
        window = np.repeat(np.arange(len(chosen)), sizes)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.grams[self.starts[chosen][window] + within], window

    def means(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.grams], dtype=np.float64)])
        return (sums[self.starts[1:]] - sums[self.starts[:-1]]) / np.maximum(self.sizes, 1)


class _Training:
    """The vectors and the softmax, with the squared steps taken so far, which shorten the next ones."""

    def __init__(self, draw: np.random.Generator):
        self.draw = draw
        self.vectors = draw.normal(0, 0.1, (1 << _BUCKET_BITS, _DIMENSION))
        self.softmax = draw.normal(0, 0.5, (_DIMENSION, 2))
        self.taken = [np.full(self.vectors.shape, 1e-8), np.full(self.softmax.shape, 1e-8)]

    def weights(self) -> np.ndarray:
        """The logarithm of the odds for toxicity, for each n-gram: the mean over a window is that of the window."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def step(self, grams: np.ndarray, window: np.ndarray, labels: np.ndarray, rate: float) -> None:
        n = len(labels)
        sizes = np.maximum(np.bincount(window, minlength=n), 1)
        known, place = np.unique(grams, return_inverse=True)
        bags = np.stack([np.bincount(window, column[place], n) for column in self.vectors[known].T], axis=1)
        bags /= sizes[:, None]
        logits = bags @ self.softmax
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(n), labels] -= 1
        of_bags = error @ self.softmax.T / sizes[:, None]
        of_vectors = np.stack([np.bincount(place, column[window], len(known)) for column in of_bags.T], axis=1)
        of_softmax = bags.T @ error
        self.taken[0][known] += of_vectors**2
        self.vectors[known] -= rate * of_vectors / np.sqrt(self.taken[0][known])
        self.taken[1] += of_softmax**2
        self.softmax -= rate * of_softmax / np.sqrt(self.taken[1])

    def run(self, toxic: _Windows, clean: _Windows, positive: np.ndarray, negative: np.ndarray, rounds: int) -> None:
        """Steps over as many windows of either kind; the fewer ones repeat."""
        for _ in range(rounds):
            size = max(len(positive), len(negative))
            sides = [np.resize(self.draw.permutation(side), size) for side in (positive, negative)]
            for start in range(0, size, _WINDOWS_AT_ONCE // 2):
                bad, bad_at = toxic.of(sides[0][start : start + _WINDOWS_AT_ONCE // 2])
                good, good_at = clean.of(sides[1][start : start + _WINDOWS_AT_ONCE // 2])
                n = min(_WINDOWS_AT_ONCE // 2, size - start)
                labels = np.repeat([1, 0], n)
                self.step(np.concatenate([bad, good]), np.concatenate([bad_at, good_at + n]), labels, 0.1)


def _fitted_scores(toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best tells both kinds apart; both kinds weigh the same."""
    x = np.concatenate([toxic, clean])
    middle, width = x.mean(), x.std() + 1e-9
    points = np.stack([(x - middle) / width, np.ones(len(x))], axis=1)
    labels = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weight = np.repeat([0.5 / len(toxic), 0.5 / len(clean)], [len(toxic), len(clean)])
    found = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(points @ found)
        slopes = points.T @ (weight * (p - labels)) + 1e-3 * found
        bends = (points * (weight * p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(bends, slopes)
    return float(found[0] / width), float(found[1] - found[0] * middle / width)


def fit(toxic_texts: list[str], clean_texts: list[str], seed: int = 11) -> ToxicityModel:
    """A model of labelled texts. Without texts of both kinds nothing can be learnt: all score 0, or 1 if only
    toxic ones are given."""
    draw = np.random.default_rng(seed)
    toxic, clean = _Windows(toxic_texts, None, draw), _Windows(clean_texts, _CLEAN_WINDOWS, draw)
    if not len(toxic.sizes) or not len(clean.sizes):
        return ToxicityModel(np.zeros(1 << _BUCKET_BITS), 0.0, 500.0 if len(toxic.sizes) else -500.0)
    training = _Training(draw)
    positive, negative = np.arange(len(toxic.sizes)), np.arange(len(clean.sizes))
    training.run(toxic, clean, positive, negative, 2)
    for _ in range(3):
        weights = training.weights()
        of_toxic, of_clean = toxic.means(weights), clean.means(weights)
        best = np.full(toxic.owners.max() + 1, -np.inf)
        np.maximum.at(best, toxic.owners, of_toxic)
        # The worst window of each toxic text, and others that are nearly as bad.
        typical = np.median(of_clean)
        positive = np.flatnonzero(of_toxic >= typical + 0.7 * (best[toxic.owners] - typical))
        # Clean windows that look worst, and as many others.
        order = np.argsort(-of_clean)
        size = max(len(order) // 8, 1)
        negative = np.concatenate([order[:size], draw.choice(order, size)])
        training.run(toxic, clean, positive, negative, 2)
    model = ToxicityModel(training.weights(), 1.0, 0.0)
    worst = [[w for w in map(model.worst_window, texts) if w is not None] for texts in (toxic_texts, clean_texts)]
    return ToxicityModel(model.weights, *_fitted_scores(*map(np.array, worst)))


def train(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_TEXTS, clean: int = CLEAN_TEXTS) -> ToxicityModel:
    """Fit a model to about ``toxic`` and ``clean`` texts of ``docs`` that have a label.

    ``labels`` has ``doc_id`` and ``toxic``; a document with several labels is toxic if one says so. The driver
    receives the chosen texts, none longer than ``LONGEST_TRAINING_TEXT`` characters.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic"))
    sizes = {row["is_toxic"]: row["count"] for row in known.groupBy("is_toxic").count().collect()}
    shares = {kind: min(1.0, most / max(sizes.get(kind, 0), 1)) for kind, most in ((True, toxic), (False, clean))}
    share = F.when(F.col("is_toxic"), math.ceil(shares[True] * 1e6)).otherwise(math.ceil(shares[False] * 1e6))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    texts = docs.select("doc_id", "text").where(F.char_length("text") <= LONGEST_TRAINING_TEXT)
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("is_toxic", "doc_id", "text").collect())
    return fit([r["text"] for r in rows if r["is_toxic"]], [r["text"] for r in rows if not r["is_toxic"]])


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and its ``score`` from 0 to 1."""

    def start() -> Callable[[str | None], tuple[float]]:
        return lambda text: (model.score(text),)

    return map_texts(docs, keep, "text", "score double", start)


def held_out() -> F.Column:
    """True for a third of the documents, by their ids; false without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``, learnt from labels that are not held out."""
    scored = score_texts(docs, train(docs, labels.where(~held_out())), ["doc_id"])
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
