"""Run Python functions over a table as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from adpulse.session import bounded_broadcast

#: Rows of long texts that are sent to Python at a time; Spark's default suits short rows.
ROWS_PER_BATCH = 1000


def limit_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Let the session send few rows to Python at a time, so that whole documents need little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text: str,
    returns: str,
    start: Callable[[], Callable[[str | None], tuple[Any, ...]]],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those of ``returns`` (a DDL schema).

    ``start`` runs once in each task and gives the function that turns one text
    into a tuple of the new values. Only one batch of texts is held at a time.
    """
    columns = keep if text in keep else [*keep, text]
    chosen = docs.select(*[F.col(f"`{c}`") for c in columns])
    at = columns.index(text)
    added = T.StructType.fromDDL(returns)
    schema = T.StructType(chosen.schema.fields[: len(keep)] + added.fields)
    names = [f.name for f in schema.fields]
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            rows = [of_text(value.as_py()) for value in batch.columns[at]]
            values = list(zip(*rows, strict=True)) if rows else [()] * len(types)
            made = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names)

    return chosen.mapInArrow(run, schema)


def in_written_order(table: DataFrame, position: str = "position") -> DataFrame:
    """``table`` with the column ``position``: 0, 1, 2, ... in the order in which its rows were written.

    Reading deals files to tasks by size, so the rows come in another order.
    ``table`` must be read from the Parquet files of one write, whose names number its partitions.
    """
    rows = table.select(
        F.struct("*").alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at")
    )
    number = F.regexp_extract("file", r"\Apart-(\d+)", 1).try_cast("long")
    # One row for each file.
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = rows.join(bounded_broadcast(starts), "file")
    return placed.select("row.*", (F.col("start") + F.col("at")).alias(position))


def equal_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of a whole-number ``column`` from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        value = batch[column].to_numpy()
        cuts = [0, *(np.flatnonzero(value[1:] != value[:-1]) + 1).tolist(), len(value)]
        for a, b in zip(cuts, cuts[1:]):
            if held and a < b and held[-1][column][-1].as_py() != value[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
