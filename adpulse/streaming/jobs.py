"""Streaming aggregations and the runner that drives them into a store.

State: each aggregation keeps one state row per group (region, hour, or
user and tag) in the checkpointed state store, so a restart resumes the
running totals and the file source's offset log makes each input file count
once. The hourly funnel sets no watermark on purpose: every row counts however
late it arrives, and its state is one row per hour, which stays small.
For a large tag store, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in checkpoints rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import COUNT_MEASURES, MONEY_MEASURES, conditions
from adpulse.operators.reports import request_hour
from adpulse.sources.versioned import VersionedTable
from adpulse.streaming.sinks import ChangeSink


def _streaming_measures(rules: str) -> list:
    """Funnel sums that a streaming aggregation can keep as state.

    Counts are sums of 0/1 flags; money is summed in thousandths and divided
    when the group is emitted, as in the batch reports.
    """
    conds = conditions(rules)
    cols = [F.sum(F.when(conds[m], 1).otherwise(0)).cast("long").alias(m) for m in COUNT_MEASURES]
    cols += [
        (F.coalesce(F.sum(F.when(conds[m], F.col(m))), F.lit(0.0)) / F.lit(1000.0)).alias(m)
        for m in MONEY_MEASURES
    ]
    return cols


def running_region_funnel(stream: DataFrame, rules: str = "sql") -> DataFrame:
    """Running funnel totals per (provincename, cityname)."""
    return stream.groupBy("provincename", "cityname").agg(*_streaming_measures(rules))


def hourly_funnel(stream: DataFrame, rules: str = "sql") -> DataFrame:
    """Running funnel totals per request hour; rows without a well-formed
    request time are dropped, late rows are counted."""
    hours = stream.withColumn("hour", request_hour()).where(F.col("hour").isNotNull())
    return hours.groupBy("hour").agg(*_streaming_measures(rules))


def run_into_store(
    aggregated: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    checkpoint: str,
    initial: DataFrame | None = None,
    name: str | None = None,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Process all available input into ``table`` and return the published store.

    Runs the aggregation in update mode with an ``availableNow`` trigger, which
    processes every file present at start in bounded micro-batches and then
    merges their changes; calling it again with the same ``checkpoint`` resumes
    where the last run ended, be it before the merge. The changes are kept in a
    folder beside the checkpoint.
    """
    sink = ChangeSink(aggregated.sparkSession, f"{checkpoint.rstrip('/')}-changes", table.schema)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()
    sink.merge_into(table, keys, initial)
    current = table.read()
    if current is None:
        if initial is not None:
            return initial
        return aggregated.sparkSession.createDataFrame([], table.schema)
    return current
