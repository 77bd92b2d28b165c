"""Report exports: JSON lines partitioned by region, and SQL tables over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned_json(df: DataFrame, target: str, keys: Sequence[str]) -> None:
    """Write ``df`` as JSON lines in folders partitioned by ``keys``.

    Rows are clustered by the keys first (a rebalance: adaptive execution splits
    a hot key across tasks and merges small ones), so each leaf folder gets few
    files and no task holds all rows of a hot key.
    """
    df.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).json(target)


def read_partitioned_json(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read a partitioned JSON export back with its declared schema.

    Spark stores an empty partition value as its default partition, which
    reads back as NULL; the empty strings are restored here.
    """
    df = spark.read.schema(schema).json(target)
    for k in keys:
        df = df.withColumn(k, F.coalesce(F.col(k), F.lit("")))
    return df.select(*[f.name for f in schema.fields])


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to a SQL table, created when it is absent.

    ``column_types`` (for example ``"provincename VARCHAR(256)"``) sets the
    database types of columns when the table is created; without it some
    databases store strings as CLOB, which their filters cannot compare.
    """
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url=url, table=table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A SQL table as a DataFrame; simple filters on it are pushed to the database."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})


def read_jdbc_where(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a SQL table with ``predicates`` evaluated by the database.

    Each predicate becomes the WHERE clause of one partition's query, so the
    filtering happens at the source and partitions are read in parallel.
    """
    return spark.read.jdbc(url=url, table=table, predicates=list(predicates), properties=properties or {})
