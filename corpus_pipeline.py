"""Prepare ``documents`` for training a language model, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows the stage
before it kept. Its result is written as Parquet and read again for the next
one, so a lost executor costs at most one stage. All stages but the last return
the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import language_id, mixing, queries, secret_scan, simhash
from adpulse.llm.texts import limit_batches
from adpulse.session import stored_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in a language."""
    limit_batches(spark)
    return language_id.drop_unidentified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows where a text has changed."""
    limit_batches(spark)
    model = secret_scan.train_random_strings(secret_scan.labelled_strings(docs))
    clean = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return clean
    changed = F.contains("text", F.lit(secret_scan.MARK))
    length = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, in training order."""
    return mixing.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids; ``position`` is a text's place in the training order."""
    limit_batches(spark)
    return queries.training_files(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs, _ = stored_table(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
