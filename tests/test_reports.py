"""Funnel rules row by row, and report invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.functions.funnel import row_measures
from adpulse.operators import reports
from tests.rows import ad_rows

# (requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid) -> sql, core
TRUTH = [
    ((1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 1, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 1, 1, 1, 0, 7), (1, 1, 0, 1, 0, 0, 0, 0, 0), (1, 0, 0, 1, 0, 0, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 7), (1, 1, 1, 1, 1, 0, 0, 2, 1), (1, 0, 0, 1, 1, 0, 0, 2, 1)),
    ((1, 4, 1, 0, 1, 1, 7), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 0, 1, 7), (0, 0, 0, 0, 1, 1, 0, 2, 1), (0, 0, 0, 0, 0, 1, 0, 0, 0)),
    ((3, 0, 1, 1, 1, 1, 0), (0, 0, 0, 1, 0, 0, 1, 2, 1), (0, 0, 0, 1, 0, 0, 1, 0, 0)),
    ((3, 3, 0, 1, 1, 1, 7), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]
FLAG_COLS = ("requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid")


def _truth_log(spark):
    return ad_rows(
        spark,
        *[
            dict(zip(FLAG_COLS, flags), winprice=2000.0, adpayment=1000.0, sessionid=str(i))
            for i, (flags, _, _) in enumerate(TRUTH)
        ],
    )


def test_truth_table_both_rule_sets(spark):
    log = _truth_log(spark)
    for rules, idx in (("sql", 1), ("core", 2)):
        rows = log.select("sessionid", *row_measures(rules)).collect()
        got = {r["sessionid"]: tuple(r[1:]) for r in rows}
        for i, case in enumerate(TRUTH):
            expected = tuple(float(x) if j >= 7 else x for j, x in enumerate(case[idx]))
            assert got[str(i)] == expected, (rules, i)


def test_null_flags_fail_and_null_money_adds_nothing(spark):
    log = ad_rows(spark, {"requestmode": 1, "processnode": 3, "iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 5000.0})
    log = log.withColumn("processnode", F.lit(None).cast("int")).withColumn("adpayment", F.lit(None).cast("double"))
    row = reports.funnel_by_region(log, "sql").first()
    assert row["ct_initial_request"] == 0 and row["winprice"] == 5.0 and row["adpayment"] == 0.0


def test_reports_share_totals(spark, sf0001):
    from adpulse.sources.tables import read_ad_log

    log = read_ad_log(spark, sf0001)
    totals = []
    for report in (reports.funnel_by_region, reports.funnel_by_carrier, reports.funnel_by_network, reports.funnel_by_device):
        totals.append(tuple(report(log, "core").agg(*[F.sum(c) for c in ("ct_initial_request", "ct_click", "winprice")]).first()))
    assert all(abs(t[2] - totals[0][2]) < 1e-6 and t[:2] == totals[0][:2] for t in totals)


def test_suite_blocks_equal_single_reports(spark, sf0001):
    from adpulse.plans import reports as jobs
    from tests.helpers import rows_of

    suite = jobs.funnel_report_suite(spark, sf0001)
    measures = [c for c in suite.columns if c not in ("dimension", "key1", "key2")]
    singles = {
        "region": jobs.funnel_by_region(spark, sf0001),
        "carrier": jobs.funnel_by_carrier(spark, sf0001),
        "network": jobs.funnel_by_network(spark, sf0001),
        "device": jobs.funnel_by_device(spark, sf0001),
        "os": jobs.funnel_by_os(spark, sf0001),
        "media": jobs.funnel_by_media(spark, sf0001),
    }
    for dim, single in singles.items():
        block = suite.where(F.col("dimension") == dim)
        keys = ["key1", "key2"] if dim == "region" else ["key1"]
        assert rows_of(block.select(*keys, *measures)) == rows_of(single), dim


def test_day_is_null_for_malformed_times(spark):
    log = ad_rows(
        spark,
        {"requestdate": "2026-11-01 10:00:00"},
        {"requestdate": "2026/11/01 10:00:00"},
        {"requestdate": "2026-02-30 10:00:00"},
        {"requestdate": ""},
    )
    days = sorted((r["day"] or "") for r in log.select(reports.request_day().alias("day")).collect())
    assert days == ["", "", "", "2026-11-01"]
