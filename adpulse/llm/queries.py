"""The corpus jobs over the tables of a data folder: ``job(spark, data_dir)``.

Jobs that need a tokenizer take the folder of its files, by default the one the
environment variable ``TOKENIZER_DIR`` names. The driver reads the file and the
tasks get its content, so executors need no copy.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    byte_bpe,
    edit_fingerprints,
    embedding_dedup,
    language_id,
    mixing,
    phrases,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
)
from adpulse.llm.texts import in_written_order

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when a training run takes each document, by source weights."""
    return mixing.mixed_documents(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file(TOKENIZER, tokenizer_dir).decode())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other random-looking strings in each document."""
    return secret_scan.documents_with_secrets(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into 40 shards."""
    return sharding.sharded_documents(documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, a fifth of them held out from training."""
    return language_id.document_languages(documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return suffix_dedup.remove_repeated_passages(documents(spark, data_dir), digest=True)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-distance fingerprint of each document, compared with an edited copy and with the next document."""
    return edit_fingerprints.compare_with_edits(documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each vector."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of each document and the bytes they decode to, as digests."""
    return byte_bpe.encode_and_decode(documents(spark, data_dir), tokenizer_file(RANKS, tokenizer_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the table ``labels``; a third of them are held out from training."""
    return toxicity.document_toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(documents(spark, data_dir))


def training_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` as packed token ids, with the number of tokens.

    ``docs`` is a table read from files in training order; ``position`` keeps that order.
    """
    ordered = in_written_order(docs.select("doc_id", "text"))
    encoded = byte_bpe.encoded_texts(ordered, tokenizer_file(RANKS, tokenizer_dir), ("doc_id", "position"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "position")
