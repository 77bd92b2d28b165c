"""Merging updated groups of a stream into a versioned store.

An aggregation in update mode emits, per micro-batch, only the groups whose
running totals changed, each with its full new total. The micro-batches write
these changes side by side, so a step costs what it changed and not what the
store holds. One merge at the end of a run replaces the stored row of each
changed group by its latest total. Replacing (never adding) makes this
idempotent: a micro-batch or a merge repeated after a failure yields the same
store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.sources.versioned import VersionedTable


def replace_groups(store: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows of the same ``keys``; NULL keys
    match NULL keys, so a NULL group is one group like any other."""
    cols = store.columns
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    match = reduce(lambda a, b: a & b, [store[k].eqNullSafe(u[f"_u_{k}"]) for k in keys])
    kept = store.join(u, match, "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


class ChangeSink:
    """``foreachBatch`` handler that keeps the changes of each micro-batch under ``root``.

    - ``<root>/batches/batch=<id>/try=<name>/``   the groups that a micro-batch changed
    - ``<root>/merged/batch=<id>/``   a marker for the last micro-batch of every merge

    ``root`` belongs to one checkpoint of the stream, which numbers the micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        changed.write.parquet(f"{self.root}/batches/batch={batch_id}/try={uuid.uuid4().hex}")

    def _last_merged(self) -> int:
        try:
            merged = self.spark.read.schema("value string, batch long").text(f"{self.root}/merged")
        except AnalysisException:
            return -1
        last = merged.agg(F.max("batch").alias("batch")).first()["batch"]
        return -1 if last is None else last

    def _changes(self) -> DataFrame | None:
        """The changes that no merge has taken in yet, with their ``batch``."""
        added = [T.StructField("batch", T.LongType()), T.StructField("try", T.StringType())]
        try:
            found = self.spark.read.schema(T.StructType([*self.schema.fields, *added])).parquet(f"{self.root}/batches")
        except AnalysisException:
            return None
        return found.where(F.col("batch") > self._last_merged()).drop("try")

    def merge_into(self, table: VersionedTable, keys: Sequence[str], initial: DataFrame | None = None) -> None:
        """Publish ``table`` with the latest total of every changed group. It starts from ``initial``,
        or empty, when nothing is published yet."""
        changes = self._changes()
        last = None if changes is None else changes.agg(F.max("batch").alias("batch")).first()["batch"]
        if last is None:
            return
        totals = F.struct(*[name for name in self.schema.names if name not in keys])
        latest = changes.groupBy(*keys).agg(F.max_by(totals, "batch").alias("totals")).select(*keys, "totals.*")
        current = table.read()
        if current is None:
            current = self.spark.createDataFrame([], self.schema) if initial is None else initial
        table.publish(replace_groups(current.select(*self.schema.names), latest, keys))
        marker = self.spark.createDataFrame([(str(last),)], "value string")
        marker.coalesce(1).write.mode("append").text(f"{self.root}/merged/batch={last}")
