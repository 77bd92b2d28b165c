"""Price and audience jobs against plain loops over invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from adpulse.operators import audience, prices
from tests.rows import ad_rows


@pytest.fixture(scope="module")
def auctions():
    draw = random.Random(8)
    nan = float("nan")
    return [
        {
            "provincename": draw.choice(["A", "A", "B", None]),
            "cityname": draw.choice(["x", "y "]),
            "requestdate": draw.choice([f"2026-11-{draw.randrange(1, 16):02d} 23:59:59"] * 9 + ["2026-11-31 00:00:00"]),
            "iseffective": 1,
            "isbilling": draw.choice([1, 1, 1, 0, None]),
            "isbid": draw.choice([1, 1, 0]),
            "iswin": draw.choice([1, 1, 0]),
            "adorderid": draw.choice([5, 5, 0, None]),
            "winprice": draw.choice([float(draw.randrange(-50, 5000)), 700.0, None, nan]),
            "bidprice": draw.choice([float(draw.randrange(20)), 0.0, -0.0, -3.0, None, nan]),
        }
        for _ in range(4000)
    ]


def test_price_quantiles(spark, auctions):
    groups = defaultdict(list)
    for r in auctions:
        price = r["winprice"]
        if r["isbilling"] == 1 and r["iswin"] == 1 and price is not None and price == price and "-31" not in r["requestdate"]:
            day = date.fromisoformat(r["requestdate"][:10])
            for span, start in (("day", day), ("week", day - timedelta(days=day.weekday()))):
                groups[r["provincename"], r["cityname"], span, str(start)].append(price / 1000)
    found = prices.price_quantiles(prices.daily_price_summaries(ad_rows(spark, *auctions))).collect()
    assert {tuple(r)[:4]: r["n"] for r in found} == {k: len(v) for k, v in groups.items()} and len(found) == len(groups)
    for row in found:
        own = groups[tuple(row)[:4]]
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert row[name] in own
            assert sum(p < row[name] for p in own) / len(own) <= q + 0.02
            assert sum(p <= row[name] for p in own) / len(own) >= q - 0.02


def test_win_rate_curve(spark, auctions):
    bids = defaultdict(list)
    for r in auctions:
        if r["isbilling"] == 1 and r["isbid"] == 1 and r["bidprice"] is not None and r["bidprice"] == r["bidprice"]:
            bids[r["bidprice"] + 0.0].append(int(r["iswin"] == 1 and r["adorderid"] == 5))
    order = sorted(bids)
    # The best rising curve at i is the largest, over all starts up to i, of the smallest mean to any end from i on.
    share = lambda a, b: sum(sum(bids[p]) for p in order[a:b]) / sum(len(bids[p]) for p in order[a:b])
    best = [
        max(min(share(a, b) for b in range(i + 1, len(order) + 1)) for a in range(i + 1)) for i in range(len(order))
    ]
    found = sorted(map(tuple, prices.win_rate_curve(ad_rows(spark, *auctions)).collect()))
    assert [r[:3] for r in found] == [(p, len(bids[p]), sum(bids[p])) for p in order]
    assert [r[3] for r in found] == pytest.approx(best)
    assert prices.win_rate_curve(ad_rows(spark, *auctions).limit(0)).collect() == []


@pytest.fixture(scope="module")
def holdings():
    draw = random.Random(4)
    tastes = [["APPa", "APPb", "K c"], ["APPb", "APPd"], ["APPe"], ["APPB", "APP", "K1", "K2"]]
    rows = {}
    for user in range(300):
        for tag in {*draw.choice(tastes), *(draw.choice(["APPf", "APPg", "APP其他", "ZPx", "K1"]) for _ in range(2))}:
            rows[f"u{user}", tag] = draw.choice([1, 1, 5, 0])
    return [(*k, w) for k, w in rows.items()]


def held_by_user(holdings, prefixes):
    held = defaultdict(set)
    for user, tag, weight in holdings:
        if weight > 0 and tag.startswith(prefixes):
            held[user].add(tag)
    return held


def test_audience_overlap_and_cover(spark, holdings):
    store = spark.createDataFrame(holdings, "user_key string, tag string, weight long")
    held = held_by_user([h for h in holdings if h[1] != "APP其他"], ("APP",))
    users = Counter(a for apps in held.values() for a in apps)
    pairs = Counter(p for apps in held.values() for p in combinations(sorted(apps), 2))
    expected = {(a, b, users[a], users[b], n) for (a, b), n in pairs.items()}
    assert {tuple(r) for r in audience.audience_overlap(store).collect()} == expected
    left, steps, reached = dict(held), [], 0
    while left:
        added, app = min((-n, a) for a, n in Counter(a for apps in left.values() for a in apps).items())
        reached -= added
        steps.append((len(steps) + 1, app, -added, reached))
        left = {u: apps for u, apps in left.items() if app not in apps}
    assert [tuple(r) for r in audience.app_cover(store, 20).collect()] == steps
    assert [tuple(r) for r in audience.app_cover(store, 2).collect()] == steps[:2]
    assert audience.app_cover(store.limit(0)).collect() == audience.audience_overlap(store.limit(0)).collect() == []


def test_interest_rules(spark, holdings):
    store = spark.createDataFrame(holdings, "user_key string, tag string, weight long")
    held = held_by_user(holdings, ("APP", "K"))
    count = lambda tags: sum(tags <= apps for apps in held.values())
    tags = sorted({t for apps in held.values() for t in apps})
    expected = {}
    for size in range(2, 6):
        for chosen in combinations(tags, size):
            users = count(set(chosen))
            for then in chosen if users >= 0.05 * len(held) else ():
                given = tuple(t for t in chosen if t != then)
                confidence = users / count(set(given))
                if confidence >= 0.3:
                    expected[given, then] = (users, confidence, confidence / (count({then}) / len(held)))
    found = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in audience.interest_rules(store, 0.05).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for rule, values in expected.items():
        assert found[rule] == pytest.approx(values)
    assert audience.interest_rules(store.limit(0)).collect() == []
