"""Encode texts as byte-level BPE ids and decode them again.

Texts of usual length are encoded as they are. A very long one is cut into
overlapping chunks that are split into pre-tokens in parallel. A chunk may
begin inside a pre-token, but splitting only looks ahead: once two neighbouring
chunks share a boundary, all later boundaries agree. The text is cut at the
first boundary both have, and the pieces are encoded in parallel. Decoding
concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.texts import map_texts
from adpulse.llm.token_counts import SPLIT_PATTERN
from adpulse.session import stored_table

CHUNK = 1 << 16
OVERLAP = 1 << 10

#: Splitting backtracks through white space and fails on a run of a million characters.
_LONG_SPACE = regex.compile(r"\s{50000,}")

RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class Codec:
    """``texts`` splits a text into pre-tokens before merging, ``pieces`` merges all of it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = self._splitting_by(SPLIT_PATTERN)

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> tiktoken.Encoding:
        return self._splitting_by(r"(?s).+")


def encoding(rank_lines: bytes) -> Codec:
    """The encoding of a rank file: a line for each token, its bytes in base64 and its id."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())})


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def encode_text(codec: Codec, text: str | None) -> bytes:
    """The packed ids of a text without special tokens; none for NULL."""
    text, at, ids = text or "", 0, []
    for run in _LONG_SPACE.finditer(text) if len(text) >= CHUNK else ():
        # White space is one pre-token, but for its last character if something follows.
        end = run.end() - (run.end() < len(text))
        ids += codec.texts.encode_ordinary(text[at : run.start()])
        ids += codec.pieces.encode_ordinary(text[run.start() : end])
        at = end
    return pack(ids + codec.texts.encode_ordinary(text[at:]))


def decode_ids(codec: Codec, packed: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return codec.texts.decode_bytes(np.frombuffer(packed, "<u4").tolist())


def encoded_texts(docs: DataFrame, rank_lines: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids`` for every row: the packed ids of its text, each text encoded in one piece."""

    def start() -> Callable[[str | None], tuple[bytes]]:
        codec = encoding(rank_lines)
        return lambda text: (encode_text(codec, text),)

    return map_texts(docs, list(keep), "text", "ids binary", start)


def _boundaries(split: regex.Pattern, text: str, first: int, last: int) -> list[int]:
    """Where pre-tokens end from ``first`` to ``last``, except after white space: there, what
    follows decides how the white space is split."""
    ends = (m.end() for m in split.finditer(text))
    return [end for end in ends if first <= end <= last and not text[end - 1].isspace()]


def _stitches(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(text_key, cuts)``: where each long text can be cut between pre-tokens.

    If neighbours share no boundary in their overlap, the rest of the text stays in one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                whole = text.as_py()
                for k in range(-(-len(whole) // chunk)):
                    first = max(0, k * chunk - overlap)
                    part = whole[first : (k + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_pylist(
                        [{"text_key": key.as_py(), "k": k, "first": first, "part": part}], chunk_schema
                    )

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                start, end, first = row["k"] * chunk, (row["k"] + 1) * chunk, row["first"]
                found = [first + b for b in _boundaries(split, row["part"], 1, len(row["part"]) - 1)]
                # Close to its end a chunk does not see how its last pre-token goes on.
                rows.append({"text_key": row["text_key"], "k": row["k"], "side": "head",
                             "ends": [b for b in found if start - overlap < b < start + overlap]})
                rows.append({"text_key": row["text_key"], "k": row["k"] + 1, "side": "tail",
                             "ends": [b for b in found if end - overlap < b < end + overlap]})
            yield pa.RecordBatch.from_pylist(rows, side_schema)

    chunk_schema = pa.schema([("text_key", pa.string()), ("k", pa.int64()), ("first", pa.int64()), ("part", pa.string())])
    side_schema = pa.schema(
        [("text_key", pa.string()), ("k", pa.int64()), ("side", pa.string()), ("ends", pa.list_(pa.int64()))]
    )
    chunks = long_texts.mapInArrow(cut, "text_key string, k long, first long, part string").repartition("text_key", "k")
    sides = chunks.mapInArrow(split_chunks, "text_key string, k long, side string, ends array<long>")
    heads = sides.where("side = 'head' AND k > 0").select("text_key", "k", F.col("ends").alias("head"))
    tails = sides.where("side = 'tail'").select("text_key", "k", F.col("ends").alias("tail"))
    shared = heads.join(tails, ["text_key", "k"]).select(
        "text_key", "k", F.array_min(F.array_intersect("head", "tail")).alias("at")
    )
    of_text = shared.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("k", "at"))).alias("found"))
    lost = F.array_position(F.transform("found", lambda s: s["at"].isNull()), True)
    kept = F.when(lost == 0, F.size("found")).otherwise(lost - 1).cast("int")
    return of_text.select("text_key", F.transform(F.slice("found", F.lit(1), kept), lambda s: s["at"]).alias("cuts"))


def _digest_long(long_texts: DataFrame, cuts: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode each long text in pieces and digest the pieces in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, at = batch["text"][row].as_py(), batch["cuts"][row].as_py() or []
                for k, (a, b) in enumerate(zip([0, *at], [*at, len(text)], strict=True)):
                    piece = {"text_key": batch["text_key"][row].as_py(), "k": k, "text": text[a:b]}
                    yield pa.RecordBatch.from_pylist([piece], piece_schema)

    def start() -> Callable[[str | None], tuple[bytes]]:
        codec = encoding(rank_lines)
        return lambda text: (encode_text(codec, text),)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(rank_lines)
        key, n, ids_hash, text_hash = None, 0, hashlib.sha256(), hashlib.sha256()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (key, n, ids_hash.hexdigest(), text_hash.hexdigest())],
                ["text_key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        for batch in batches:
            for of, ids in zip(batch["text_key"].to_pylist(), batch["ids"], strict=True):
                if of != key:
                    if key is not None:
                        yield done()
                    key, n, ids_hash, text_hash = of, 0, hashlib.sha256(), hashlib.sha256()
                packed = ids.as_py()
                n += len(packed) // 4
                ids_hash.update(packed)
                text_hash.update(decode_ids(codec, packed))
        if key is not None:
            yield done()

    piece_schema = pa.schema([("text_key", pa.string()), ("k", pa.int64()), ("text", pa.string())])
    pieces = long_texts.join(cuts, "text_key", "left").mapInArrow(cut, "text_key string, k long, text string")
    encoded = map_texts(pieces.repartition("text_key", "k"), ["text_key", "k"], "text", "ids binary", start)
    in_order = encoded.repartition("text_key").sortWithinPartitions("text_key", "k")
    return in_order.mapInArrow(digest, f"text_key string, {RESULT}")


def encode_and_decode(
    docs: DataFrame, rank_lines: bytes, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs``.

    The digests are of the packed ids and of the bytes they decode to. NULL
    counts as an empty text. Texts of more than ``chunk`` characters go through
    overlapping chunks, each distinct text once.
    """
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk

    def start() -> Callable[[str | None], tuple[int, str, str]]:
        codec = encoding(rank_lines)

        def digest(text: str | None) -> tuple[int, str, str]:
            packed = encode_text(codec, text)
            decoded = decode_ids(codec, packed)
            return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return digest

    short = map_texts(docs.where(~is_long), ["doc_id"], "text", RESULT, start)
    keyed = docs.where(is_long).select("doc_id", F.sha2("text", 256).alias("text_key"), "text")
    long_texts, _ = stored_table(keyed.select("text_key", "text").dropDuplicates(["text_key"]), "long-texts")
    if long_texts.isEmpty():
        return short
    digests = _digest_long(long_texts, _stitches(long_texts, chunk, overlap), rank_lines)
    stored, _ = stored_table(digests, "long-texts")
    return short.unionByName(keyed.select("doc_id", "text_key").join(stored, "text_key").drop("text_key"))
