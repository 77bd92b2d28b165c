"""Reports added from existing ones: slot types, both rule sets side by side, fading profiles."""

from __future__ import annotations

import pytest

from adpulse.functions.funnel import MEASURES
from adpulse.operators import stores
from adpulse.plans import profiles, reports


def _rows(df, keys):
    return {tuple(r[k] for k in keys): [r[m] for m in MEASURES] for r in df.collect()}


def test_each_block_is_the_report_of_its_rules(spark, odd):
    both = reports.device_reports_by_rules(spark, odd).cache()
    jobs = {
        ("carrier", "ispname"): reports.funnel_by_carrier,
        ("network", "networkmannername"): reports.funnel_by_network,
        ("device", "device"): reports.funnel_by_device,
        ("os", "client"): reports.funnel_by_os,
    }
    for (dimension, key), job in jobs.items():
        for rules in ("core", "sql"):
            block = both.where(f"dimension = '{dimension}' AND rules = '{rules}'")
            want = _rows(job(spark, odd, rules=rules), [key])
            got = _rows(block, ["name"])
            assert got.keys() == want.keys() and len(got) == block.count()
            assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_slot_totals_are_those_of_the_regions(spark, odd):
    slots, regions = reports.funnel_by_slot(spark, odd), reports.funnel_by_region_sql(spark, odd)
    totals = [[sum(r[m] for r in rows) for m in MEASURES] for rows in (slots.collect(), regions.collect())]
    assert totals[0] == pytest.approx(totals[1])


def test_older_days_fade(spark, odd):
    rows = [("u", "2026-11-07", "a,4;b,0"), ("u", "2026-10-31", "a,4"), ("u", "2026-11-08", "a,9"), ("u", "someday", "a,9")]
    store = spark.createDataFrame([*rows, (None, "2026-11-07", "a,1")], "user_key string, day string, tags string")
    found = {(r["user_key"], r["tag"]): (r["weight"], r["last_day"]) for r in stores.recent_profiles(store, "2026-11-07", 7).collect()}
    assert found == {("u", "a"): (pytest.approx(6.0), "2026-11-07"), (None, "a"): (1.0, "2026-11-07")}
    now, later = (
        {(r["user_key"], r["tag"]): r["weight"] for r in profiles.recent_profiles(spark, odd, as_of, 7).collect()}
        for as_of in ("2026-11-07", "2026-11-14")
    )
    assert now and all(later[k] == pytest.approx(w / 2) for k, w in now.items())
