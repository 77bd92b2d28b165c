"""Business-area tags and profiles with areas against a brute-force count."""

from __future__ import annotations

from collections import Counter

import pytest

from adpulse.functions.geohash import log_cell
from adpulse.functions.ids import is_identified, user_key
from adpulse.plans import profiles
from adpulse.sources.tables import read_ad_log, read_table


def _area_emissions(spark, data_dir):
    """(user_key or None, tag) for every area tag emitted, computed row by row in Python."""
    cache = {r.geohash: r.areas for r in read_table(spark, data_dir, "area_cache").collect()}
    log = read_ad_log(spark, data_dir)
    rows = log.select(log_cell().alias("cell"), is_identified().alias("ident"), user_key().alias("u")).collect()
    out = []
    for r in rows:
        entry = cache.get(r.cell) if r.cell is not None else None
        for name in (entry or "").split(","):
            if name != "":
                out.append((r.u if r.ident else None, name))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_tags_and_profiles_with_areas(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    emitted = _area_emissions(spark, data_dir)
    expected_tags = Counter(tag for _, tag in emitted)
    got_tags = {r.tag: r.n for r in profiles.tags_business_area(spark, data_dir).collect()}
    assert got_tags == dict(expected_tags)

    base = Counter({(r.user_key, r.tag): r.weight for r in profiles.user_profiles(spark, data_dir).collect()})
    base.update((u, tag) for u, tag in emitted if u is not None)
    got = {(r.user_key, r.tag): r.weight for r in profiles.user_profiles_with_areas(spark, data_dir).collect()}
    assert got == dict(base)
