"""Streaming jobs: restarts, late rows and repeated files against batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adpulse.operators.reports import funnel_report, request_hour
from adpulse.plans import profiles, reports, streams
from adpulse.sources.tables import read_ad_log, read_table
from tests.helpers import assert_same_rows


def _stage(spark, src_dir, dst_dir, tables):
    for name in tables:
        read_table(spark, src_dir, name).write.parquet(os.path.join(dst_dir, f"{name}.parquet"))


def test_restarts_late_rows_and_repeats(spark, sf0001, scratch):
    """Three arrivals: late hours, then the first part again as a new file.
    Each run resumes from the checkpoint; the published stores equal the batch
    reports over everything that arrived."""
    data = os.path.join(scratch, "data")
    log_dir = os.path.join(data, "ad_log.parquet")
    _stage(spark, sf0001, data, ["app_registry", "stopwords", "tag_store"])
    log = read_ad_log(spark, sf0001)
    cut = F.coalesce(F.col("requestdate") >= F.lit("2026-11-04"), F.lit(True))
    recent, early = log.where(cut), log.where(~cut)
    arrivals = [recent, early, recent]
    roots = {name: os.path.join(scratch, name) for name in ("region", "hour", "tags")}
    for i, part in enumerate(arrivals):
        part.coalesce(1).write.mode("append").parquet(log_dir)
        region = streams.stream_funnel_by_region(spark, data, root=roots["region"])
        hourly = streams.stream_hourly_funnel(spark, data, root=roots["hour"])
        if i != 1:
            tag_store = streams.stream_tag_store_upsert(spark, data, root=roots["tags"])
    arrived = read_ad_log(spark, data)
    assert arrived.count() == 2 * recent.count() + early.count()
    assert_same_rows(region, reports.funnel_by_region_sql(spark, data))
    expected_hours = funnel_report(
        arrived.withColumn("hour", request_hour()).where(F.col("hour").isNotNull()), ["hour"], "sql"
    )
    assert_same_rows(hourly, expected_hours)
    assert_same_rows(tag_store, profiles.tag_store_upsert(spark, data, root=os.path.join(scratch, "batch")))


def test_rerun_without_new_files_changes_nothing(spark, sf0001, scratch):
    first = streams.stream_funnel_by_region(spark, sf0001, root=scratch)
    again = streams.stream_funnel_by_region(spark, sf0001, root=scratch)
    assert_same_rows(first, again)
    assert_same_rows(again, reports.funnel_by_region_sql(spark, sf0001))


def test_null_and_spaced_keys_are_groups(spark, odd, scratch):
    got = streams.stream_funnel_by_region(spark, odd, root=scratch)
    assert_same_rows(got, reports.funnel_by_region_sql(spark, odd))
    assert got.where(F.col("provincename").isNull()).count() == (
        read_ad_log(spark, odd).where(F.col("provincename").isNull()).select("cityname").distinct().count()
    )


def test_one_run_writes_the_store_once(spark, sf0001, scratch):
    """Four files taken one per micro-batch in a single run give one version of the store."""
    data = os.path.join(scratch, "data")
    log_dir = os.path.join(data, "ad_log.parquet")
    log = read_ad_log(spark, sf0001)
    log.repartition(4).write.parquet(log_dir)
    root = os.path.join(scratch, "region")
    got = streams.stream_funnel_by_region(spark, data, root=root, max_files_per_trigger=1)
    assert_same_rows(got, reports.funnel_by_region_sql(spark, data))
    assert len(os.listdir(os.path.join(root, "checkpoint-changes", "batches"))) == 4
    assert len(os.listdir(os.path.join(root, "store", "versions"))) == 1
