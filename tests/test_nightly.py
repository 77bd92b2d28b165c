"""A nightly run gives what one run over both logs together would give."""

from __future__ import annotations

from adpulse.plans import nightly, reports
from adpulse.plans.profiles import PROFILE_LOOKUPS, unified, unified_profiles
from adpulse.sources.raw_log import typed_log
from adpulse.sources.tables import read_ad_log, read_table
from tests.helpers import assert_same_rows, rows_of
from tests.rows import ad_rows, raw_line


def test_profiles_and_report_are_those_of_both_logs(spark, scratch):
    # Made-up devices: the batch links persons 1 and 2, brings a new one, and leaves 3 alone.
    data, whole, root = f"{scratch}/data", f"{scratch}/whole", f"{scratch}/root"
    day = {"requestdate": "2026-11-06 10:00:00", "provincename": "p", "cityname": "c"}
    shown = {"appid": "a", "appname": "App", "adspacetype": 1, "keywords": "news five|sports", **day}
    log = ad_rows(spark, *[{"imei": i, **shown} for i in ("1", "1", "2", "3")], {**shown})
    batch = [
        raw_line(imei="2", mac="m", adspacetype="2", mediatype="1", **day), raw_line(imei="1", mac="m", mediatype="1", **day),
        raw_line(imei="9", adspacetype="broken", mediatype="1", **day), "too,short",
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate([*batch, batch[0]])], "src_file string, line_no long, value string")
    tables = {
        "log_lines": lines,
        "app_registry": spark.createDataFrame([("a", "Known")], "appid string, appname string"),
        "stopwords": spark.createDataFrame([("x",)], "word string"),
        "area_cache": spark.createDataFrame([], "geohash string, areas string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data}/{name}.parquet")
        table.write.parquet(f"{whole}/{name}.parquet")
    log.write.parquet(f"{data}/ad_log.parquet")
    read_ad_log(spark, data).unionByName(typed_log(read_table(spark, data, "log_lines"))).write.parquet(f"{whole}/ad_log.parquet")

    expected = unified_profiles(spark, whole).withColumnRenamed("component", "person")
    found = nightly.nightly_run(spark, data, root)
    assert_same_rows(found, expected)
    assert {r["person"] for r in found.collect()} == {"IM: 1", "IM: 3", "IM: 9"}
    stored = nightly.stored_tables(spark, root)
    assert_same_rows(stored["report"], reports.funnel_by_day_region(spark, whole))
    assert rows_of(stored["rejects"].select("line_no", "reason")) == [(2, "bad_number"), (3, "too_few_fields")]

    assert_same_rows(nightly.nightly_run(spark, data, root), expected)
    assert stored["log"].count() == nightly.stored_tables(spark, root)["log"].count() == 4

    # The next batch, made up as well, links 3 to 9 and adds to 1.
    more = [raw_line(imei="9", mac="n", mediatype="1", **day), raw_line(imei="3", mac="n", **day), raw_line(imei="1", **day)]
    lines = spark.createDataFrame([("g", i, v) for i, v in enumerate(more)], "src_file string, line_no long, value string")
    lines.write.mode("overwrite").parquet(f"{data}/log_lines.parquet")
    typed_log(lines).write.mode("append").parquet(f"{whole}/ad_log.parquet")
    found = nightly.nightly_run(spark, data, root)
    assert_same_rows(found, unified_profiles(spark, whole).withColumnRenamed("component", "person"))
    assert {r["person"] for r in found.collect()} == {"IM: 1", "IM: 3"}


def test_profile_cells_are_shuffled_once(spark, sf0001):
    log = read_ad_log(spark, sf0001)
    components = spark.createDataFrame([("a", "a")], "id string, component string")
    lookups = [read_table(spark, sf0001, t) for t in PROFILE_LOOKUPS]
    plan = unified(log, components, lookups)._jdf.queryExecution().executedPlan().toString()
    by_tag = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tag#" in line]
    assert len(by_tag) == 1
