"""Taggers and profiles on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.functions.text import not_blank, utf16_length
from adpulse.operators import tags as T
from adpulse.operators.profiles import events_of_users, keyed_rows, user_profiles
from adpulse.sources.dictionaries import app_dictionary, stopword_set
from tests.rows import ad_rows


def _registry(spark, rows=()):
    return spark.createDataFrame(list(rows), "appid string, appname string")


def _stopwords(spark, words=()):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_one_event_gives_a_tag_of_each_family(spark):
    # The device and the app are made up for the test.
    event = {
        "adspacetype": 12,
        "adspacetypename": "splash",
        "appname": "晨跑日记",
        "adplatformproviderid": 231,
        "client": 2,
        "networkmannername": "Wifi",
        "ispname": "电信",
        "provincename": "青海省",
        "cityname": "西宁市",
        "mac": "02:4f:19:aa:07:c3",
    }
    profile = user_profiles(ad_rows(spark, event), _registry(spark), _stopwords(spark)).collect()
    assert {(r["user_key"], r["weight"]) for r in profile} == {("MC: 02:4f:19:aa:07:c3", 1)}
    assert sorted(r["tag"] for r in profile) == sorted(
        ["LC12", "LNsplash", "APP晨跑日记", "CN231", "D00010002", "D00020001", "D00030003", "ZP青海省", "ZC西宁市"]
    )


def test_blank_means_jvm_whitespace(spark):
    df = spark.createDataFrame(
        [("a",), (" ",), ("\t",), ("　",), (" ",), ("",), (None,), (" x ",)], "v string"
    )
    got = [r[0] for r in df.select(not_blank(F.col("v"))).collect()]
    assert got == [True, False, False, False, True, False, False, True]


def test_slot_tags_pad_and_skip(spark):
    log = ad_rows(
        spark,
        {"adspacetype": 0, "adspacetypename": " "},
        {"adspacetype": -3},
        {"adspacetype": 7, "adspacetypename": "video"},
        {"adspacetype": 11},
        {"adspacetype": 100},
    )
    got = sorted(r["tag"] for r in T.tag_events(log, families=[T.SLOT]).collect())
    assert got == ["LC07", "LC100", "LC11", "LNvideo"]


def test_app_tags_fall_back_to_registry(spark):
    log = ad_rows(
        spark,
        {"appname": "Named", "appid": "A1"},
        {"appname": "", "appid": "A1"},
        {"appname": "\t", "appid": "A2"},
        {"appname": "", "appid": "A9"},
        {"appname": "", "appid": ""},
    )
    reg = _registry(spark, [("A1", "Registered"), ("A2", "")])
    got = sorted(r["tag"] for r in T.tag_events(log, families=[T.APP], registry=reg).collect())
    assert got == ["APPNamed", "APPRegistered", "APP其他", "APP其他"]


def test_device_codes_match_exactly(spark):
    log = ad_rows(
        spark,
        {"client": 2, "networkmannername": "WIFI", "ispname": " 移动"},
        {"client": 9, "networkmannername": "Wifi", "ispname": "电信"},
    )
    got = sorted(r["tag"] for r in T.tag_events(log, families=[T.DEVICE]).collect())
    assert got == sorted(["D00010002", "D00020005", "D00030004", "D00010004", "D00020001", "D00030003"])


def test_keywords_length_in_utf16_units_and_stopwords(spark):
    log = ad_rows(spark, {"keywords": "ab|abc|abcdefgh|abcdefghi|停用词|abc||😀x|a😀😀b"})
    stop = _stopwords(spark, ["停用词", " abc"])
    got = sorted(r["tag"] for r in T.tag_events(log, families=[T.KEYWORD], stopwords=stop).collect())
    assert got == sorted(["Kabc", "Kabc", "Kabcdefgh", "K😀x", "Ka😀😀b"])
    lens = spark.createDataFrame([("😀",)], "w string").select(utf16_length(F.col("w"))).first()[0]
    assert lens == 2


def test_null_keywords_give_no_tags(spark):
    log = ad_rows(spark, {}).withColumn("keywords", F.lit(None).cast("string"))
    assert T.tag_events(log, families=[T.KEYWORD], stopwords=_stopwords(spark)).count() == 0


def test_profile_weights_sum_repeats_and_other_user(spark):
    log = ad_rows(
        spark,
        {"imei": "u1", "provincename": "P"},
        {"imei": "u1", "provincename": "P"},
        {"mac": " ", "provincename": "P"},
        {"provincename": "P"},
    )
    prof = user_profiles(log, _registry(spark), _stopwords(spark))
    got = {(r["user_key"], r["tag"]): r["weight"] for r in prof.where(F.col("tag") == "ZPP").collect()}
    assert got == {("IM: u1", "ZPP"): 2, ("other", "ZPP"): 1}


def test_profiles_shuffle_events_instead_of_their_tags(spark):
    log = ad_rows(spark, {"imei": "u1", "keywords": "abc|abd"}, {"imei": "u2"})
    plan = user_profiles(log, _registry(spark), _stopwords(spark), task_events=1)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(user_key" in line for line in shuffles)
    assert not any(", tag#" in line for line in shuffles)


def test_frequent_users_have_the_same_profiles(spark):
    # All devices are made up for the test.
    events = [{"imei": f"u{i % 7}" if i % 2 else "busy", "provincename": f"P{i % 3}", "keywords": "abc|abc|abd"} for i in range(60)]
    odd = [{"mac": " "}, {"mac": " "}, {"imei": None, "mac": "m", "keywords": None, "appname": None}, {"imei": None}, {}]
    log = ad_rows(spark, *events, *odd, *odd)
    assert events_of_users(keyed_rows(log), 20) == (66, ["IM: busy"])
    lookups = _registry(spark), _stopwords(spark, ["abd", None])
    found = [sorted(map(tuple, user_profiles(log, *lookups, task_events=n).collect())) for n in (1, 3, 20, 1000)]
    assert found[0] == found[1] == found[2] == found[3]
    assert ("IM: busy", "Kabc", 60) in found[0] and ("other", "D00010004", 4) in found[0]
    assert user_profiles(log.limit(0), *lookups).collect() == []


def test_app_dictionary_rules(spark):
    lines = spark.createDataFrame(
        [
            (1, "1\tName1\tcat\t10\tA1\tv1"),
            (2, "2\tOnly\tfour\tA2"),
            (3, "3\tTrail\tcat\tA3\t"),
            (4, "4\tRenamed\tcat\t10\tA1\tv2"),
            (5, "5\tTwo words\tcat\t10\tA5"),
            (6, ""),
            (7, None),
        ],
        "line_no bigint, value string",
    )
    got = {r["appid"]: r["appname"] for r in app_dictionary(lines).collect()}
    assert got == {"A1": "Renamed", "10": "Two"}


def test_stopwords_are_exact(spark):
    words = stopword_set(_stopwords(spark, ["x", " x", "X", "x", None]))
    assert sorted(r["word"] for r in words.collect()) == [" x", "X", "x"]
