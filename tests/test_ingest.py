"""Raw log lines: which lines survive, and how numbers are read."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.schema import AD_LOG_COLUMNS, N_FIELDS
from adpulse.sources import raw_log
from tests.rows import raw_line


def _lines(spark, values):
    return spark.createDataFrame(
        [("f.txt", i + 1, v) for i, v in enumerate(values)], "src_file string, line_no bigint, value string"
    )


def test_line_survival(spark):
    full = raw_line(sessionid="s1")
    values = [
        "",  # empty line
        ",".join([""] * 84),  # 84 fields
        "," * 84,  # exactly 84 commas: 85 empty fields but too short
        full,
        full + ",extra,fields",
        None,
        'a,"b,c"' + "," * 83,  # a quote is an ordinary character
    ]
    kept = raw_log.scan_fields(_lines(spark, values)).select("line_no", F.size("fields").alias("n")).collect()
    got = {r["line_no"]: r["n"] for r in kept}
    assert got == {4: N_FIELDS, 5: N_FIELDS + 2, 7: N_FIELDS + 1}


def test_numbers_parse_leniently(spark):
    cases = {
        "": 0,
        "abc": 0,
        "1.5": 0,
        "1e3": 0,
        "2147483648": 0,
        " 1": 0,
        "1 ": 0,
        "+1": 1,
        "-1": -1,
        "１": 0,  # a full-width digit is not an ASCII digit
    }
    doubles = {"": 0.0, "abc": 0.0, "1e3": 1000.0, " 1.5 ": 1.5, "-2": -2.0, ".5": 0.5}
    lines = [raw_line(sessionid=f"i{i}", requestmode=v) for i, v in enumerate(cases)]
    lines += [raw_line(sessionid=f"d{i}", winprice=v) for i, v in enumerate(doubles)]
    typed = raw_log.typed_log(_lines(spark, lines))
    got = {r["sessionid"]: (r["requestmode"], r["winprice"]) for r in typed.collect()}
    for i, expected in enumerate(cases.values()):
        assert got[f"i{i}"][0] == expected
    for i, expected in enumerate(doubles.values()):
        assert got[f"d{i}"][1] == expected
    # ingest never produces NULL
    row = typed.where(F.col("sessionid") == "i0").first()
    assert all(row[name] is not None for name, _ in AD_LOG_COLUMNS)


def test_rejects_name_reason_and_bad_field_count(spark):
    values = [
        "short,line",
        raw_line(sessionid="ok", requestmode="1", winprice="2.5"),
        raw_line(sessionid="bad", requestmode="abc", winprice="x", client="1.5"),
        raw_line(sessionid="nan", winprice="NaN", adprice="-Infinity"),
        raw_line(sessionid="empty-numbers"),
    ]
    got = {
        r["line_no"]: (r["reason"], r["bad_fields"])
        for r in raw_log.ingest_rejects(_lines(spark, values)).collect()
    }
    assert got == {1: ("too_few_fields", 0), 3: ("bad_number", 3)}


def test_typed_round_trip_through_parquet(spark, scratch):
    line = raw_line(sessionid="s", requestmode="2", winprice="12.0", appname="名字", keywords="a|b")
    typed = raw_log.typed_log(_lines(spark, [line]))
    raw_log.write_parquet(typed, scratch + "/log")
    back = spark.read.parquet(scratch + "/log").first()
    assert (back["sessionid"], back["requestmode"], back["winprice"], back["appname"], back["keywords"]) == (
        "s",
        2,
        12.0,
        "名字",
        "a|b",
    )


def test_parquet_ingest_round_trips(spark, sf0001, scratch):
    from adpulse.plans import ingest
    from adpulse.schema import AD_LOG_SCHEMA
    from tests.helpers import assert_same_rows

    typed = ingest.log_typed(spark, sf0001)
    written = ingest.log_lines_to_parquet(spark, sf0001, target=f"{scratch}/typed")
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in AD_LOG_SCHEMA]
    assert written.count() == ingest.log_scan(spark, sf0001).count()
    assert_same_rows(written, typed)
    assert written.where(" OR ".join(f"`{f.name}` IS NULL" for f in AD_LOG_SCHEMA)).count() == 0


def test_text_files_to_parquet(spark, scratch):
    """Raw text in two files (made-up lines) becomes the typed log; short lines drop."""
    import os

    from adpulse.plans import ingest

    src = os.path.join(scratch, "raw")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w", encoding="utf-8") as f:
        f.write(raw_line(sessionid="s1", requestmode="2", winprice="1500.0", provincename="北方省") + "\n")
        f.write("too,short\n")
    with open(os.path.join(src, "b.log"), "w", encoding="utf-8") as f:
        f.write(raw_line(sessionid="s2", requestmode="x3", adprice="1e3") + "\n")
    got = ingest.log_to_parquet(spark, src, os.path.join(scratch, "typed"))
    rows = {r.sessionid: r for r in got.collect()}
    assert set(rows) == {"s1", "s2"}
    assert rows["s1"].requestmode == 2 and rows["s1"].winprice == 1500.0 and rows["s1"].provincename == "北方省"
    assert rows["s2"].requestmode == 0 and rows["s2"].adprice == 1000.0 and rows["s2"].cityname == ""


def test_line_terminator_after_a_number_fails_it(spark):
    """A CRLF line end leaves '\\r' on the last field: the integer is malformed, so
    it becomes 0 and the line is reported with one bad field."""
    line = raw_line(sessionid="s1", requestmode="2") + "3\r"
    lines = _lines(spark, [line])
    (typed,) = raw_log.typed_log(lines).select("requestmode", "mediatype").collect()
    assert (typed.requestmode, typed.mediatype) == (2, 0)
    (rejected,) = raw_log.ingest_rejects(lines).select("reason", "bad_fields").collect()
    assert (rejected.reason, rejected.bad_fields) == ("bad_number", 1)
