"""Ingest jobs: raw log lines to field lists, rejects and the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources import raw_log
from adpulse.session import new_work_folder
from adpulse.sources.tables import read_table


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw lines as ``(src_file, line_no, fields)``."""
    lines = read_table(spark, data_dir, "log_lines")
    return raw_log.scan_fields(lines).select("src_file", "line_no", "fields")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that ingest drops or keeps with unparseable numbers."""
    lines = read_table(spark, data_dir, "log_lines")
    return raw_log.ingest_rejects(lines).select("src_file", "line_no", "reason", "bad_fields")


def log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 85-column log built from the raw lines."""
    return raw_log.typed_log(read_table(spark, data_dir, "log_lines"))


def log_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest raw log text files at ``source`` into Snappy Parquet at ``target``.

    Fails when ``target`` exists. Returns the written log read back.
    """
    lines = raw_log.read_log_text(spark, source)
    raw_log.write_parquet(raw_log.typed_log(lines), target)
    return spark.read.parquet(target)


def log_lines_to_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the stored raw log lines into Snappy Parquet at ``target`` (a fresh
    folder under the shared checkpoint folder by default); returns the written
    log read back with its typed schema."""
    target = target or new_work_folder(spark, "typed_log")
    raw_log.write_parquet(log_typed(spark, data_dir), target)
    return spark.read.parquet(target)
