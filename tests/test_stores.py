"""Profile stores, unified profiles and sketches: upsert laws, reruns and error bounds."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from adpulse.functions.ids import is_identified, primary_id
from adpulse.plans import exports, profiles, reports
from adpulse.schema import DAILY_STORE_SCHEMA, TAG_STORE_SCHEMA
from adpulse.sources.tables import read_ad_log, read_table
from adpulse.sources.versioned import VersionedParts, VersionedTable
from adpulse.streaming.sinks import ChangeSink


def _code_point_sorted(cells):
    # Python compares str by code point, the order of the stored strings.
    return ";".join(f"{t},{w}" for t, w in sorted(cells))


def _files(root: str) -> set[tuple[str, int]]:
    """Data files of a store with their times of change."""
    return {(str(f), f.stat().st_mtime_ns) for f in Path(root, "versions").rglob("*.parquet")}


def test_tag_store_upsert_replaces_keeps_and_reruns(spark, sf0001, scratch):
    root = os.path.join(scratch, "tags")
    first = {(r.user_key, r.tag): r.weight for r in profiles.tag_store_upsert(spark, sf0001, root=root).collect()}
    again = {(r.user_key, r.tag): r.weight for r in profiles.tag_store_upsert(spark, sf0001, root=root).collect()}
    assert first == again
    stored = {(r.user_key, r.tag): r.weight for r in read_table(spark, sf0001, "tag_store").collect()}
    new = {(r.user_key, r.tag): r.weight for r in profiles.user_profiles(spark, sf0001).collect()}
    assert first == {**stored, **new}


def test_daily_store_upserts_one_day_and_is_partitioned(spark, sf0001, scratch):
    root = os.path.join(scratch, "daily")
    day = "2026-11-07"
    got = {(r.user_key, r.day): r.tags for r in profiles.daily_profile_store(spark, sf0001, day=day, root=root).collect()}
    cells = {}
    for r in profiles.user_profiles(spark, sf0001).collect():
        cells.setdefault(r.user_key, []).append((r.tag, r.weight))
    new = {(u, day): _code_point_sorted(c) for u, c in cells.items()}
    stored = {(r.user_key, r.day): r.tags for r in read_table(spark, sf0001, "daily_store").collect()}
    assert got == {**stored, **new}
    before = _files(root)
    rerun = {(r.user_key, r.day): r.tags for r in profiles.daily_profile_store(spark, sf0001, day=day, root=root).collect()}
    assert rerun == got
    after = _files(root)
    assert before <= after and {Path(f).parent.name for f, _ in after - before} == {f"day={day}"}


def test_daily_upsert_computes_the_new_rows_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def seen(row):
        computed.add(1)
        return row

    new = [("u", "d1", "a,2"), (None, "d1", "b,1"), ("other", "d1", "c,3")]
    columns = "user_key string, day string, tags string"
    rows = spark.createDataFrame(spark.sparkContext.parallelize(new, 2).map(seen), columns)
    stored = [("u", "d1", "a,1"), ("u", "d2", "a,1"), ("v", "d1", "x,1"), ("v", "d1", "x,1"), (None, "d1", "z,9")]
    table = VersionedParts(spark, os.path.join(scratch, "once"), DAILY_STORE_SCHEMA, "day")
    got = profiles._write_day(table, rows, "d1", spark.createDataFrame(stored, columns))
    kept = [("u", "d2", "a,1"), ("v", "d1", "x,1"), (None, "d1", "z,9")]
    assert Counter(map(tuple, got.collect())) == Counter([*new, *kept])
    assert computed.value == len(new)


def test_expand_inverts_daily_strings(spark, sf0001, scratch):
    day = "2030-01-01"
    written = profiles.daily_profile_store(spark, sf0001, day=day, root=os.path.join(scratch, "d"))
    from adpulse.operators.stores import expand_daily

    back = {(r.user_key, r.tag): r.weight for r in expand_daily(written.where(F.col("day") == day)).collect()}
    cells = {(r.user_key, r.tag): r.weight for r in profiles.user_profiles(spark, sf0001).collect()}
    assert back == cells


def test_unified_weight_law_and_members(spark, sf0001):
    unified = profiles.unified_profiles(spark, sf0001)
    with_areas = profiles.user_profiles_with_areas(spark, sf0001)
    total = unified.agg(F.sum("weight")).first()[0]
    expected = with_areas.where(F.col("user_key") != "other").agg(F.sum("weight")).first()[0]
    assert total == expected
    from adpulse.operators.identity import identity_components

    members = {(r.component, r.id) for r in identity_components(read_ad_log(spark, sf0001)).collect()}
    tags = {(r.component, r.tag) for r in unified.select("component", "tag").collect()}
    assert members <= tags
    assert unified.select("component", "tag").distinct().count() == unified.count()


def test_unified_daily_store_is_separate(spark, sf0001, scratch):
    root = os.path.join(scratch, "unified")
    got = profiles.unified_daily_store(spark, sf0001, root=root)
    persons = profiles.unified_profiles(spark, sf0001)
    assert got.count() == persons.select("component").distinct().count()
    assert set(os.listdir(root)) == {"versions", "published"}


def test_repeated_micro_batches_and_merges_change_nothing(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "repeated"), TAG_STORE_SCHEMA)
    sink, keys = ChangeSink(spark, os.path.join(scratch, "changes"), TAG_STORE_SCHEMA), ["user_key", "tag"]
    sink.merge_into(table, keys)
    assert table.read() is None
    sink(spark.createDataFrame([("u", "a", 9), ("u", "b", 2), (None, "a", 3)], TAG_STORE_SCHEMA), 0)
    update = spark.createDataFrame([("u", "a", 5), (None, "a", 7)], TAG_STORE_SCHEMA)
    for batch_id in (1, 1, 2):
        sink(update, batch_id)
        sink.merge_into(table, keys)
        assert Counter(map(tuple, table.read().collect())) == Counter([("u", "a", 5), ("u", "b", 2), (None, "a", 7)])


def test_failed_write_leaves_the_old_version_published(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "failed"), TAG_STORE_SCHEMA)
    table.publish(spark.createDataFrame([("u", "a", 1)], TAG_STORE_SCHEMA))
    failing = spark.range(3).select(
        F.lit("u").alias("user_key"), F.lit("b").alias("tag"), F.raise_error(F.lit("stop")).cast("long").alias("weight")
    )
    with pytest.raises(Exception, match="stop"):
        table.publish(failing)
    assert [tuple(r) for r in table.read().collect()] == [("u", "a", 1)]


def test_parts_are_replaced_one_by_one(spark, scratch):
    def rows(*found):
        return spark.createDataFrame(list(found), "user_key string, day string, tags string")

    table = VersionedParts(spark, os.path.join(scratch, "parts"), DAILY_STORE_SCHEMA, "day")
    assert table.read() is None and table.publish(rows()).count() == 0
    table.publish(rows(("u", "1", "a"), ("v", "1", "b"), ("u", "2", "c"), ("u", None, "d")))
    table.publish(rows(("w", "1", "e")), "again")
    assert table.has_update("again") and not table.has_update("gain")
    assert {tuple(r) for r in table.read().select("user_key", "day", "tags").collect()} == {
        ("w", "1", "e"), ("u", "2", "c"), ("u", None, "d")
    }
    plan = table.read()._jdf.queryExecution().toString()
    assert "DataFilters: []" in plan
    table.publish(rows())
    assert table.read().count() == 3


def test_export_has_a_folder_for_each_province_and_city(spark, odd, scratch):
    target = os.path.join(scratch, "json")
    found = exports.region_counts_json_export(spark, odd, target).select("provincename", "cityname").distinct()
    folders = {f.parent for f in Path(target).rglob("*.json")}
    assert len(folders) == found.count()
    assert all(f.name.startswith("cityname=") and f.parent.name.startswith("provincename=") for f in folders)


@pytest.mark.parametrize("keys", [("appid",), ("provincename", "cityname")])
def test_reach_within_bounds(spark, sf001, keys):
    log = read_ad_log(spark, sf001)
    keyed = log.where(is_identified()).select(*keys, primary_id().alias("u")).where(F.col("u").isNotNull())
    exact = {tuple(r[k] for k in keys): r.n for r in keyed.groupBy(*keys).agg(F.countDistinct("u").alias("n")).collect()}
    job = reports.approx_reach_by_app if keys == ("appid",) else reports.approx_reach_by_region
    est = {tuple(r[k] for k in keys): r.reach for r in job(spark, sf001).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[a] - n) <= 0.05 * n for a, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_top_keywords_bounds(spark, sf001):
    tokens = Counter()
    for r in read_ad_log(spark, sf001).select("keywords").collect():
        if r.keywords is not None:
            tokens.update(t for t in r.keywords.split("|") if t != "")
    total = sum(tokens.values())
    got = {r.keyword: r.est_count for r in reports.approx_top_keywords(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(abs(c - tokens[k]) <= 0.001 * total for k, c in got.items())
    hundredth = sorted(tokens.values(), reverse=True)[99]
    assert all(k in got for k, n in tokens.items() if n > hundredth + 0.002 * total)
