"""After an erasure no stored row names the persons who asked for it."""

from __future__ import annotations

from adpulse.operators import erasure
from adpulse.plans.erasure import person_erasure
from adpulse.schema import AD_LOG_SCHEMA, DAILY_STORE_SCHEMA, TAG_STORE_SCHEMA
from adpulse.sources.versioned import VersionedTable
from tests.helpers import rows_of
from tests.rows import ad_rows


def test_requests_cover_whole_persons_but_no_shared_ids(spark):
    persons = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("shared", None)], "id string, person string")
    asked = spark.createDataFrame([("b",), ("b",), ("shared",), ("new",), (None,)], "id string")
    assert rows_of(erasure.covered_ids(asked, persons)) == [("a",), ("b",), ("new",)]


def test_no_store_names_an_erased_person(spark, scratch):
    # Made-up devices: 1 and m belong together, 2 is a stranger.
    log = ad_rows(spark, {"imei": "1", "mac": "m"}, {"mac": "m"}, {"mac": "m"}, {"imei": "2"}, {"imei": "2"}, {}, {"imei": " "})
    tags = [("IM: 1", "K", 1), ("IM: 2", "MC: m", 0), ("IM: 2", "K", 3), ("IM: 2", "K", 3), (None, "K", 1), ("IM: 2", None, 1)]
    daily = [
        ("MC: m", "K,1", "d1"), ("IM: 2", "K,1;MC: m,0;IM: 2,0", "d2"), ("IM: 2", "IM: 1", "d3"), ("IM: 2", None, "d4"),
        (None, "K,2;;x", "d4"), ("IM: 2", "MC: mm,1", "d5"),
    ]
    log.write.parquet(f"{scratch}/ad_log.parquet")
    spark.createDataFrame(tags, TAG_STORE_SCHEMA).write.parquet(f"{scratch}/tag_store.parquet")
    spark.createDataFrame(daily, DAILY_STORE_SCHEMA).write.parquet(f"{scratch}/daily_store.parquet")

    root = f"{scratch}/root"
    expected = [("ad_log", 3, 4), ("daily_store", 1, 5), ("tag_store", 2, 4)]
    assert rows_of(person_erasure(spark, scratch, ["IM: 1", "IM: 1"], f"{scratch}/other")) == expected
    assert rows_of(person_erasure(spark, scratch, root=root)) == expected

    assert {r["imei"] for r in VersionedTable(spark, f"{root}/ad_log", AD_LOG_SCHEMA).read().collect()} == {"2", "", " "}
    kept = VersionedTable(spark, f"{root}/daily_store", DAILY_STORE_SCHEMA).read()
    assert rows_of(kept.select("day", "tags")) == [
        ("d2", "K,1;IM: 2,0"), ("d3", ""), ("d4", "K,2;;x"), ("d4", None), ("d5", "MC: mm,1"),
    ]
    again = person_erasure(spark, scratch, ["IM: 1"], root)
    assert rows_of(again) == [("ad_log", 0, 4), ("daily_store", 0, 5), ("tag_store", 0, 4)]
