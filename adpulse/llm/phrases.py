"""Phrases whose words stand together more often than chance would have it.

Every task counts phrases in a shallow trie over the leading words whose leaves
are hash tables of the rest. A leaf that grows large bursts into a node with
smaller leaves, and when the trie is full its largest subtrees are written out as
sorted runs. The runs are stored and then merged by ranges of the sorted phrases,
so a word that very many phrases start with is spread over several ranges. There are
as many tasks as cores: one for each part of the input would write the same phrases
again for every part.

Only what can reach the least count is kept: all words of a frequent phrase, and all
pairs and triples of neighbours in it, are frequent themselves. They are counted
first, one after another, and bitmaps of fixed size tell the tasks which of them may
be frequent. A bitmap may let a rare one through, which is then counted in vain, but
none is lost.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import bounded_broadcast, remove_stored_table, stored_table

LONGEST = 5
LEAST_COUNT = 100
#: Phrases listed for each language.
LISTED = 2000
UNKNOWN = "und"

#: Bits of each map of what may be frequent.
MAP_BITS = 1 << 26
#: Entries of a leaf that bursts, of a full trie, and words that a task remembers.
BURST = 1 << 12
MOST_ENTRIES = 1 << 19
MOST_WORDS = 1 << 19

_BREAK = b"\xff"
_LOWER = bytearray(bytes(range(256)).lower())
for _separator in b".,;:!?\n\x0b\x0c\r":
    _LOWER[_separator] = _BREAK[0]
_SEED = 42
_SLICE = 1 << 22


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lower case, ``_BREAK`` between pieces; a very long text gives several lists of whole pieces."""
    data = (text or "").encode().translate(bytes(_LOWER))
    start = 0
    while start < len(data):
        end = data.find(_BREAK, start + _SLICE) + 1 or len(data)
        yield data[start:end].replace(_BREAK, b" \xff ").split()
        start = end


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of pairs from the hashes of their words."""
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x7F4A7C15) + (a >> np.uint64(7)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class BitMap:
    """Which hashes may belong to something frequent."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.size = np.uint64(8 * len(bits))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.astype(np.uint64) % self.size
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    @classmethod
    def of(cls, hashes: DataFrame, bits: int) -> BitMap:
        """Of the INT or LONG column ``hash``. The driver receives the map, whatever the number of hashes."""
        # The functions for bitmaps count positions from 1.
        at = F.col("hash").bitwiseAND(bits - 1) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
        )
        whole = np.zeros(bits // 8, np.uint8)
        for row in parts.toLocalIterator():
            start = (row["part"] - 1) * len(row["bits"])
            whole[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        return cls(whole)


class WordNumbers(dict):
    """Numbers for the words of one language that may be frequent; all others are 0 and not remembered."""

    def __init__(self, lang: str, frequent: BitMap):
        self.seed = xxhash.xxh64_intdigest(lang.encode(), _SEED)
        self.frequent = memoryview(frequent.bits)
        self.size = int(frequent.size)
        self.words: list[bytes] = [b""]
        self.hashes = array("Q", [0])
        self[_BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        hashed = xxhash.xxh64_intdigest(word, self.seed)
        at = hashed % self.size
        if not self.frequent[at >> 3] >> (at & 7) & 1:
            return 0
        number = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(hashed)
        return number

    def sequences(self, numbered: np.ndarray, maps: list[BitMap]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For two words, for three and so on: where a sequence starts that may be frequent by all
        ``maps`` of shorter ones and its own, and the hashes of the sequences at all places.

        ``maps`` are those of two words, three, ...; the last sequences have no map yet."""
        words = hashes = np.frombuffer(self.hashes, np.uint64)[numbered]
        may = numbered > 0
        for size in range(1, len(maps) + 2):
            hashes, may = _mixed(hashes[:-1], words[size:]), may[:-1] & may[1:]
            if size <= len(maps):
                may[may] = maps[size - 1][hashes[may]]
            yield may, hashes


class PhraseTrie:
    """Counts sequences of 4-byte word numbers under a shallow trie of their leading words."""

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.root: dict[bytes, dict | Counter] = {}
        self.entries: Counter[bytes] = Counter()
        self.size = 0

    def add(self, phrase: bytes) -> None:
        node, depth = self.root, 0
        while True:
            first = phrase[depth : depth + 4]
            below = node.get(first)
            if below is None:
                below = node[first] = Counter()
            depth += 4
            if type(below) is Counter:
                break
            node = below
        rest = phrase[depth:]
        if rest not in below:
            self.entries[phrase[:4]] += 1
            self.size += 1
            if len(below) >= self.burst and depth < 4 * (LONGEST - 1):
                burst: dict[bytes, Counter] = {}
                for other, n in below.items():
                    burst.setdefault(other[:4], Counter())[other[4:]] = n
                node[first] = burst
                below = burst.setdefault(rest[:4], Counter())
                rest = rest[4:]
        below[rest] += 1

    def _sequences(self, node: dict | Counter, start: bytes) -> Iterator[tuple[bytes, int]]:
        for rest, below in node.items():
            if isinstance(below, int):
                yield start + rest, below
            else:
                yield from self._sequences(below, start + rest)

    def take(self, most: int = 0) -> Iterator[Counter[bytes]]:
        """Remove the largest subtrees until at most ``most`` entries are left; yield how often each
        sequence of two words and more starts one of those added."""
        for first, n in self.entries.most_common():
            if self.size <= most:
                return
            found: Counter[bytes] = Counter()
            for sequence, times in self._sequences(self.root.pop(first), first):
                for end in range(8, len(sequence) + 1, 4):
                    found[sequence[:end]] += times
            del self.entries[first]
            self.size -= n
            yield found


def _languages(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str | None]]:
    for batch in batches:
        yield from zip(batch["lang"].to_pylist(), (t.as_py() for t in batch["text"]))


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)`` for all words of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def rows(lang: str) -> pa.RecordBatch:
            found = counts.pop(lang)
            del found[_BREAK]
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), words, pa.array(found.values(), pa.int64())],
                ["lang", "word", "n"],
            )

        for lang, text in _texts(batches):
            of_lang = counts.setdefault(lang, Counter())
            for words in words_of(text):
                of_lang.update(words)
            if len(of_lang) > MOST_WORDS:
                yield rows(lang)
        for lang in list(counts):
            yield rows(lang)

    found = _languages(docs).mapInArrow(count, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(
    lang: str, text: str | None, known: dict[str, WordNumbers], frequent: BitMap
) -> Iterator[tuple[WordNumbers, np.ndarray]]:
    """The word numbers of each part of a text."""
    for words in words_of(text):
        numbers = known.get(lang)
        if numbers is None or len(numbers) > MOST_WORDS:
            numbers = known[lang] = WordNumbers(lang, frequent)
        yield numbers, np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))


def _count_sequences(docs: DataFrame, words: BitMap, maps: list[BitMap]) -> DataFrame:
    """``(hash, n)`` for sequences of one more word than ``maps`` tell of, all parts of which may be frequent.

    Only the lower half of a hash is counted by. The maps use fewer bits still, and nearly every row of
    the shuffle is a hash of its own that does not compress. Sequences that share a hash are counted
    together, so one too many may pass but none is lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordNumbers] = {}
        held, size = [np.zeros(0, np.uint32)], 0

        def rows() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int32)), pa.array(n)], ["hash", "n"])

        for lang, text in _texts(batches):
            for numbers, found in _numbered(lang, text, known, words):
                *_, (may, hashes) = numbers.sequences(found, maps)
                held.append(hashes[may].astype(np.uint32))
                size += len(held[-1])
            if size > _SLICE:
                yield rows()
                held, size = held[:1], 0
        yield rows()

    found = _languages(docs).mapInArrow(count, "hash int, n long")
    return found.groupBy("hash").agg(F.sum("n").alias("n"))


def _phrase_runs(docs: DataFrame, words: BitMap, maps: list[BitMap]) -> DataFrame:
    """``(lang, phrase, n)`` of phrases of two words and more in sorted runs, to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordNumbers] = {}
        tries: dict[str, tuple[WordNumbers, PhraseTrie]] = {}

        def runs(lang: str, most: int = 0) -> Iterator[pa.RecordBatch]:
            numbers, trie = tries[lang]
            for found in trie.take(most):
                written = sorted(
                    (b" ".join([numbers.words[i] for i in np.frombuffer(sequence, np.uint32)]), n)
                    for sequence, n in found.items()
                )
                phrases = pa.array([phrase for phrase, _ in written], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(written), pa.string()), phrases, pa.array([n for _, n in written], pa.int64())],
                    ["lang", "phrase", "n"],
                )

        for lang, text in _texts(batches):
            for numbers, found in _numbered(lang, text, known, words):
                if lang in tries and tries[lang][0] is not numbers:
                    yield from runs(lang)
                    del tries[lang]
                _, trie = tries.setdefault(lang, (numbers, PhraseTrie()))
                pairs, triples = (may for may, _ in islice(numbers.sequences(found, maps), 2))
                # How many words follow each one up to the longest phrase, by the triples that may be frequent.
                goes_on = np.zeros(len(pairs) + LONGEST, np.int64)
                goes_on[: len(triples)] = triples
                run = pairs.astype(np.int64)
                for i in range(1, LONGEST - 1):
                    run += (run == i) * goes_on[i - 1 : len(pairs) + i - 1]
                starts = np.flatnonzero(run)
                data = found.tobytes()
                for start, size in zip((4 * starts).tolist(), (4 * run[starts] + 4).tolist()):
                    trie.add(data[start : start + size])
            if lang in tries and tries[lang][1].size > MOST_ENTRIES:
                yield from runs(lang, MOST_ENTRIES // 2)
        for lang in tries:
            yield from runs(lang)

    # Each task writes its own count of a phrase, so their number must not grow with the input.
    dealt = _languages(docs).coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(count, "lang string, phrase string, n long")


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, map_bits: int = MAP_BITS) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` for phrases of one to five words that occur at least ``least`` times in
    their language, and ``(lang, n)``: all words of each language.

    ``docs`` has ``text`` and ``lang``. A NULL text is empty, a NULL language is ``und``.
    """
    words, _ = stored_table(count_words(docs), "phrases")
    frequent = words.where(F.col("n") >= least)
    # The hash of the language is the seed for its words.
    may_be_word = BitMap.of(frequent.select(F.xxhash64("lang", "word").alias("hash")), map_bits)
    maps: list[BitMap] = []
    for _ in range(2):
        counted = _count_sequences(docs, may_be_word, maps).where(F.col("n") >= least)
        maps.append(BitMap.of(counted.select("hash"), map_bits))
    runs, path = stored_table(_phrase_runs(docs, may_be_word, maps), "phrases")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = frequent.withColumnRenamed("word", "phrase").unionByName(merged.where(F.col("n") >= least))
    counts, _ = stored_table(found, "phrases")
    remove_stored_table(docs.sparkSession, path)
    return counts, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _score() -> Column:
    """The score of a cut; as decimal numbers the products are exact."""
    a, n, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "n", "l", "r"))
    return F.call_function("div", F.lit(1000) * a * n, left * right)


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED, map_bits: int = MAP_BITS
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that hold together best.

    A phrase of two to five words occurs ``a`` times. It is cut where its parts,
    which occur ``l`` and ``r`` times, explain it best: ``score`` is the smallest
    ``1000 * a * n / (l * r)``, rounded down, with ``n`` words in the language. A
    phrase is left out if a longer one around it occurs as often. Equal scores
    are ordered by ``a``, then by the phrase. Repeated rows count each time; a
    table without frequent phrases gives no rows.
    """
    counts, sizes = count_phrases(docs, least, map_bits)
    n_words = F.size(F.split("phrase", " "))
    phrases = counts.where(n_words > 1).select("lang", "phrase", F.col("n").alias("a"), n_words.alias("n_words"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring_index(phrase, ' ', k - n_words)"))
    of_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    of_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cut.join(of_first, ["lang", "first"]).join(of_rest, ["lang", "rest"]).join(bounded_broadcast(sizes), "lang")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(_score().alias("score"), "k", "l", "r")).alias("cut")
    )
    # What a longer phrase of any length covers, the next longer one around it covers as well.
    inner = F.expr("array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))")
    covered = (
        phrases.where(F.col("n_words") > 2)
        .select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    kept = lowest.join(covered, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") < F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    chosen = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = chosen.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
