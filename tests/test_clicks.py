"""Persons, attributed clicks, bursts and streamed matches against plain loops over the same rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from adpulse.operators.clicks import attribute_clicks, click_bursts
from adpulse.operators.persons import split_persons
from adpulse.plans import streams
from tests.rows import ad_rows

ID_NAMES = {"imei": "IM", "mac": "MC", "idfa": "ID"}


def made_up_events(n=700, seed=3):
    """Events of invented devices; one placeholder MAC is shared by many strangers."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        device = draw.randrange(60)
        at = datetime(2026, 11, 1, 22) + timedelta(seconds=draw.randrange(0, 12000, 60))
        rows.append(
            {
                "sessionid": f"s{draw.randrange(200)}",
                "requestmode": draw.choice([1, 2, 2, 3, 3]),
                "iseffective": draw.choice([1, 1, 1, 0]),
                "requestdate": draw.choice([str(at)] * 12 + ["", "2026-02-30 10:00:00", "2026/11/01 10:00:00"]),
                "imei": f"i{device}" if draw.random() < 0.7 else draw.choice(["", " "]),
                "mac": draw.choice([f"m{device // 2}", "00:00", "", ""]),
                "idfa": f"a{device}" if draw.random() < 0.3 else "",
            }
        )
    return rows + rows[:40]


def ids_of(row):
    return {f"{prefix}: {row[name]}" for name, prefix in ID_NAMES.items() if row.get(name, "").strip()}


def expected_persons(rows, max_ids):
    lists = [ids_of(r) for r in rows if ids_of(r)]
    cut = set()
    while True:
        group = {}
        for ids in ([i for i in ids if i not in cut] for ids in lists):
            merged = {j for i in ids for j in group.get(i, {i})}
            group.update(dict.fromkeys(merged, merged))
        large = {min(g): g for g in group.values() if len(g) > max_ids}
        if not large:
            return {i: min(group[i]) if i in group else None for ids in lists for i in ids}
        for members in large.values():
            near = {i: set().union(*(x for x in lists if i in x)) - cut - {i} for i in members}
            most = max(map(len, near.values()))
            cut |= {i for i in members if len(near[i]) == most}


def time_of(row):
    try:
        return datetime.strptime(row["requestdate"], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def events():
    return made_up_events()


@pytest.fixture(scope="module")
def log(spark, events):
    return ad_rows(spark, *events).repartition(4).persist()


@pytest.fixture(scope="module")
def persons(log):
    return split_persons(log, 8)


def chosen(events, mode):
    return [r for r in events if r["requestmode"] == mode and r["iseffective"] == 1 and time_of(r)]


def person_of(row, persons):
    return next((persons[i] for i in ids_of(row) if persons[i]), None)


def test_persons_are_split(events, log, persons):
    found = {r["id"]: r["person"] for r in persons.collect()}
    assert found == expected_persons(events, 8)
    assert found["MC: 00:00"] is None and len(set(found.values())) > 5
    whole = {r["id"]: r["person"] for r in split_persons(log, 10_000).collect()}
    assert whole == expected_persons(events, 10_000)
    assert split_persons(log.limit(0)).collect() == []


def test_clicks_are_owed_to_the_latest_impression(events, log, persons):
    known = expected_persons(events, 8)
    shown = defaultdict(list)
    for row in chosen(events, 2):
        shown[person_of(row, known)].append((time_of(row), row["sessionid"]))
    expected = []
    for row in chosen(events, 3):
        person, at = person_of(row, known), time_of(row)
        seen = [s for s in shown[person] if s[0] <= at] if person else []
        last = max(seen)[0] if seen else None
        expected.append((row["sessionid"], at, min((s for t, s in seen if t == last), default=None), last))
    key = lambda r: tuple(map(str, r))
    found = [tuple(r) for r in attribute_clicks(log, persons).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert any(r[2] for r in expected) and any(r[2] is None for r in expected)


@pytest.mark.parametrize("minutes", [11, 25, 60])
def test_bursts_of_clicks(events, log, persons, minutes):
    known = expected_persons(events, 8)
    clicks = defaultdict(set)
    for row in chosen(events, 3):
        clicks[person_of(row, known)].add((time_of(row), row["sessionid"]))
    clicks.pop(None, None)
    expected = set()
    for person, found in clicks.items():
        run = []
        for at, _ in [*sorted(found), (datetime.max, "")]:
            if run and at - run[-1] > timedelta(minutes=minutes):
                if len(run) >= 3:
                    expected.add((person, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    assert {tuple(r) for r in click_bursts(log, persons, timedelta(minutes=minutes)).collect()} == expected
    assert expected


def test_streamed_matches_in_any_order_and_once(spark, events, scratch):
    rows = [dict(r, sessionid=r["sessionid"][:2]) for r in events]
    expected = {
        (a["sessionid"], time_of(a), time_of(b), int((time_of(b) - time_of(a)).total_seconds()))
        for a in chosen(rows, 2)
        for b in chosen(rows, 3)
        if a["sessionid"] == b["sessionid"] and timedelta(0) <= time_of(b) - time_of(a) <= timedelta(minutes=30)
    }
    by_time = sorted(rows, key=lambda r: r["requestdate"], reverse=True)
    folder = f"{scratch}/ad_log.parquet"
    for part in (by_time[:300], by_time[300:]):
        ad_rows(spark, *part).coalesce(2).write.mode("append").parquet(folder)
        found = streams.stream_click_match(spark, scratch, f"{scratch}/job", max_files_per_trigger=1)
    found = streams.stream_click_match(spark, scratch, f"{scratch}/job").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
