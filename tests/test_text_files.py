"""Dimension files as text give the rows of their tables."""

from __future__ import annotations

from pathlib import Path

from adpulse.operators import geo
from adpulse.plans import exports, profiles
from adpulse.plans import geo as geo_jobs
from adpulse.sources.dictionaries import app_dictionary, stopword_set
from adpulse.sources.text_files import read_app_dictionary_lines, read_geo_responses, read_stopwords
from tests.rows import raw_line


def _line(name: str, appid: str) -> str:
    return f"1\t{name}\tgame\t10\t{appid}\t2"


def test_last_line_wins_across_files(spark, scratch):
    # The apps are made up for the test.
    Path(scratch, "apps-1.txt").write_text("\n".join([_line("Old", "X1"), _line("Two", "X2"), "short\tline"]) + "\n")
    Path(scratch, "apps-2.txt").write_text("\r\n".join([_line("Mid", "X1"), "", _line("New", "X1")]))
    found = {r["appid"]: r["appname"] for r in app_dictionary(read_app_dictionary_lines(spark, scratch)).collect()}
    assert found == {"X1": "New", "X2": "Two"}


def test_stopwords_stay_as_written(spark, scratch):
    Path(scratch, "words.txt").write_text("the\n the\nthe\nTHE\n")
    assert {r["word"] for r in stopword_set(read_stopwords(spark, scratch)).collect()} == {"the", " the", "THE"}


def test_geocoder_lines(spark, scratch):
    good = '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [{"name": "Harbour"}]}}}'
    Path(scratch, "answers.json").write_text(f"{good}\n{{broken\n{good}\n")
    areas = geo.response_areas(read_geo_responses(spark, scratch)).collect()
    assert [(r["area"], r["n"]) for r in areas] == [("Harbour", 1)] * 2


def test_profiles_and_poi_report_from_files_alone(spark, scratch):
    # The event, the app and the answer are made up for the test.
    line = raw_line(sessionid="s" * 85, imei="7", appid="X1", keywords="harbour|weather", adplatformproviderid="9")
    for folder, text in {
        "logs": f"{line}\r\n{line}\nshort\n",
        "apps": _line("Quay", "X1") + "\n",
        "words": "weather\n",
        "answers": '{"status": "1", "regeocode": {"pois": [{"type": "Food;Tea;", "businessarea": "Pier"}, {"type": "Food"}]}}\n[',
    }.items():
        Path(scratch, folder).mkdir()
        Path(scratch, folder, "part.txt").write_text(text)
    found = profiles.profiles_from_text(spark, *(f"{scratch}/{f}" for f in ("logs", "apps", "words")))
    weights = {r["tag"]: r["weight"] for r in found.where("user_key = 'IM: 7'").collect()}
    assert weights["APPQuay"] == weights["Kharbour"] == weights["CN9"] == 2 and "Kweather" not in weights
    report = {tuple(r) for r in geo_jobs.poi_report_from_text(spark, f"{scratch}/answers").collect()}
    assert report == {("area", "Pier", 1), ("type", "TFood", 2), ("type", "TTea", 1)}


def test_flags_follow_the_published_file(spark, scratch):
    """An app that only an earlier file had keeps its name but not its flag."""
    first, second = Path(scratch, "first"), Path(scratch, "second")
    registry = spark.createDataFrame([("R1", "Registered"), ("X1", "Before")], "appid string, appname string")
    for folder, lines in ((first, [_line("One", "X1"), _line("Two", "X2")]), (second, [_line("Zwei", "X2")])):
        table = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
        table.write.parquet(str(folder / "app_dict_lines.parquet"))
        registry.write.parquet(str(folder / "app_registry.parquet"))
    root = str(Path(scratch, "registry"))
    rows = [
        {r["appid"]: (r["appname"], r["from_file"]) for r in exports.app_dict_publish(spark, str(f), root).collect()}
        for f in (first, second)
    ]
    assert rows[0] == {"R1": ("Registered", False), "X1": ("One", True), "X2": ("Two", True)}
    assert rows[1] == {"R1": ("Registered", False), "X1": ("One", False), "X2": ("Zwei", True)}
