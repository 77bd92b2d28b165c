"""Click model and interest segments: held-out quality and planted structure."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adpulse.operators import models
from adpulse.plans import models as model_jobs
from tests.rows import ad_rows


def _auc(scored) -> float:
    """Held-out AUC by brute force over all positive-negative pairs (small data)."""
    rows = scored.where("held_out").select("label", "p_click").collect()
    pos = [r.p_click for r in rows if r.label == 1.0]
    neg = [r.p_click for r in rows if r.label == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_planted_slot_signal_is_learned(spark):
    """Slot type 1 is clicked in nine sessions of ten, other slots in one of ten;
    noise columns vary freely. The model must rank held-out sessions by it."""
    rows = []
    for i in range(1500):
        slot = 1 + i % 3
        clicked = (i // 3) % 10 != 0 if slot == 1 else (i // 3) % 10 == 0
        common = {
            "sessionid": f"s{i}",
            "adspacetype": slot,
            "provincename": ["北方省", "南方省", None][i % 7 % 3],
            "appid": f"A{i % 11}",
            "iseffective": 1,
        }
        rows.append({**common, "requestmode": 2})
        if clicked:
            rows.append({**common, "requestmode": 3})
    # Repeated show rows and a click that was not effective must not change labels.
    rows.append({"sessionid": "s0", "adspacetype": 1, "requestmode": 2, "iseffective": 1})
    rows.append({"sessionid": "s3", "adspacetype": 1, "requestmode": 3, "iseffective": 0})
    scored = models.click_through_model(ad_rows(spark, *rows))
    assert scored.count() == 1501
    labels = {r.sessionid: r.label for r in scored.select("sessionid", "label").distinct().collect()}
    assert labels["s0"] == 0.0 and labels["s3"] == 1.0 and labels["s4"] == 0.0
    assert _auc(scored) > 0.85
    quality = {r.held_out: r for r in models.click_model_quality(scored).collect()}
    assert quality[True].log_loss < quality[True].base_rate_log_loss - 0.1


def test_no_worse_than_base_rate_on_the_log(spark, sf001):
    scored = model_jobs.click_through_model(spark, sf001)
    shows = spark.read.parquet(f"{sf001}/ad_log.parquet").where("requestmode = 2 AND iseffective = 1")
    assert scored.count() == shows.count()
    held = models.click_model_quality(scored).where("held_out").first()
    assert held.rows > 0
    assert held.log_loss <= held.base_rate_log_loss + 0.01


def test_segments_separate_planted_interests(spark):
    sport = ["K足球", "K篮球", "K跑步", "APP体育"]
    money = ["K股票", "K基金", "K理财", "APP银行"]
    cells = []
    for u in range(40):
        own = sport if u % 2 == 0 else money
        for j, tag in enumerate(own):
            if (u + j) % 4 != 0:
                cells.append((f"u{u}", tag, 1 + (u * 7 + j) % 9))
        cells.append((f"u{u}", "ZP北方省", 50))
        cells.append((f"u{u}", "D00010001", 30))
    # A stored copy of a cell, and a user whose only cell has weight zero.
    cells.append(("u0", "K足球", 3))
    cells.append(("nobody", "K足球", 0))
    store = spark.createDataFrame(cells, "user_key string, tag string, weight long")
    got = {r.user_key: r.segment for r in models.interest_segments(store, k=2).collect()}
    assert len(got) == 41
    assert got["nobody"] is None
    sport_seg = {got[f"u{u}"] for u in range(0, 40, 2)}
    money_seg = {got[f"u{u}"] for u in range(1, 40, 2)}
    assert len(sport_seg) == 1 and len(money_seg) == 1 and sport_seg != money_seg


def test_every_stored_user_gets_one_row(spark, sf001):
    got = model_jobs.user_interest_segments(spark, sf001)
    store = spark.read.parquet(f"{sf001}/tag_store.parquet")
    users = store.select("user_key").distinct().count()
    assert got.count() == users
    assert got.select("user_key").distinct().count() == users
    with_interests = store.where("weight > 0").select("user_key").distinct().count()
    assert got.where(F.col("segment").isNotNull()).count() == with_interests


def test_vectors_weigh_rare_tags_more(spark):
    rows = [("a", "common", 4), ("b", "common", 4), ("c", "common", 4), ("a", "rare", 4), ("c", "none", 0)]
    cells = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    vectors = {r.user_key: r.features for r in models.interest_vectors(cells).collect()}
    assert set(vectors) == {"a", "b", "c"}
    assert list(vectors["b"].values) == [1.0]
    common, rare = math.log(4 / 4) + 1, math.log(4 / 2) + 1
    norm = math.hypot(common, rare)
    assert sorted(vectors["a"].values) == pytest.approx([common / norm, rare / norm])
