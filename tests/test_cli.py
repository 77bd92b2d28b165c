"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import os

import pytest

from adpulse import cli
from adpulse.plans import profiles, reports
from tests.helpers import assert_same_rows


def test_run_writes_the_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "region")
    assert cli.main(["run", "funnel_by_region", sf0001, out]) == 0
    assert_same_rows(spark.read.parquet(out), reports.funnel_by_region(spark, sf0001))
    with pytest.raises(Exception):
        cli.main(["run", "funnel_by_region", sf0001, out])


def test_params_reach_the_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "daily")
    root = os.path.join(scratch, "store")
    cli.main(["run", "daily_profile_store", sf0001, out, "--param", "day=2030-01-02", "--param", f"root={root}"])
    got = spark.read.parquet(out)
    assert got.where("day = '2030-01-02'").count() == profiles.user_profiles(spark, sf0001).select("user_key").distinct().count()


def test_every_job_is_listed(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(cli.JOBS) and "funnel_report_suite" in names


def test_ingest_command(spark, scratch):
    from tests.rows import raw_line

    src = os.path.join(scratch, "raw")
    os.makedirs(src)
    with open(os.path.join(src, "x.log"), "w", encoding="utf-8") as f:
        f.write(raw_line(sessionid="s9", requestmode="1") + "\nshort\n")
    target = os.path.join(scratch, "typed")
    assert cli.main(["ingest", src, target]) == 0
    rows = spark.read.parquet(target).select("sessionid", "requestmode").collect()
    assert [(r.sessionid, r.requestmode) for r in rows] == [("s9", 1)]


def test_json_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "counts")
    assert cli.main(["run", "province_city_counts", sf0001, out, "--format", "json"]) == 0
    expected = reports.province_city_counts(spark, sf0001)
    got = spark.read.schema(expected.schema).json(out)
    assert_same_rows(got, expected)
