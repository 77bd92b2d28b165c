"""Taking in a new log batch gives what a run over the whole log would give."""

from __future__ import annotations

from pathlib import Path

from adpulse.operators import audience
from adpulse.plans import reports, updates
from adpulse.sources.raw_log import typed_log
from adpulse.sources.tables import read_ad_log, read_table
from tests.helpers import assert_same_rows, rows_of


def _files(root: str) -> set[Path]:
    return set(Path(root, "report").rglob("*.parquet"))


def test_report_holds_history_and_batch_once(spark, odd, scratch):
    whole, root = f"{scratch}/whole", f"{scratch}/root"
    batch = typed_log(read_table(spark, odd, "log_lines"))
    read_ad_log(spark, odd).unionByName(batch).write.parquet(f"{whole}/ad_log.parquet")
    expected = reports.funnel_by_day_region(spark, whole)
    assert_same_rows(updates.daily_report_refresh(spark, odd, root), expected)
    files = _files(root)
    assert_same_rows(updates.daily_report_refresh(spark, odd, root), expected)
    assert _files(root) == files


def test_only_touched_days_are_written(spark, odd, scratch):
    # One made-up event of a day that the history lacks.
    line = ",".join(["s", *["1"] * 10, "2026-12-24 10:00:00", *[""] * 73])
    lines = spark.createDataFrame([("f", 1, line)], "src_file string, line_no long, value string")
    for name, table in (("log_lines", lines), ("ad_log", read_ad_log(spark, odd))):
        table.write.parquet(f"{scratch}/data/{name}.parquet")
    report = updates.daily_report_refresh(spark, f"{scratch}/data", f"{scratch}/root")
    assert report.where("day = '2026-12-24'").count() == 1
    newest = max(p.parents[1].name for p in _files(f"{scratch}/root"))
    assert {p.parent.name for p in _files(f"{scratch}/root") if p.parents[1].name == newest} == {"day=2026-12-24"}


def test_known_persons_keep_their_id(spark):
    known = spark.createDataFrame([("b", "b"), ("c", "b"), ("d", "d"), ("m", "m")], "id string, person string")
    links = [("a", "c"), ("d", "c"), ("x", "y"), ("m", "m"), ("z", "z")]
    found = updates.refreshed_persons(known, spark.createDataFrame(links, "src string, dst string"))
    assert rows_of(found.select("id", "person", "old_person")) == sorted(
        [("a", "b", None), ("b", "b", "b"), ("c", "b", "b"), ("d", "b", "d"), ("m", "m", "m"),
         ("x", "x", None), ("y", "x", None), ("z", "z", None)],
        key=repr,
    )


def test_nobody_resembles_an_audience_without_members(spark):
    store = spark.createDataFrame([("u", "K1", 2), ("v", "K1", 0)], "user_key string, tag string, weight long")
    for seed_tag in ("none", audience.most_held_tag(store, "APP")):
        assert [tuple(r) for r in audience.lookalikes(store, seed_tag).collect()] == [("u", 0.0, 0)]
