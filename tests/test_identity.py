"""Connected components against a union-find, on graphs of known shape."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators.identity import connected_components, hub_ids, star_edges
from tests.rows import ad_rows


def union_find(edges, nodes=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(n)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: min(group) for group in members.values() for x in group}


def _components(spark, edges, nodes=None):
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "id string") if nodes is not None else None
    return {r["id"]: r["component"] for r in connected_components(e, n).collect()}


def test_ring_and_tree_stay_apart(spark):
    """A ring closes on itself; a tree of three levels hangs from its root."""
    ring = [(f"ring{i}", f"ring{(i + 1) % 6}") for i in range(6)]
    tree = [("root", "left"), ("root", "right"), ("left", "leaf1"), ("left", "leaf2"), ("right", "leaf3")]
    got = _components(spark, ring + tree)
    assert {got[f"ring{i}"] for i in range(6)} == {"ring0"}
    assert {got[x] for x in ("root", "left", "right", "leaf1", "leaf2", "leaf3")} == {"leaf1"}


def test_chain_star_isolated_and_hash_twins(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(1000)]
    star = [("hub", f"leaf{i:03d}") for i in range(300)]
    # "Aa" and "BB" share a JVM string hash code; as strings they stay apart.
    twins = [("IM: Aa", "IM: Aa"), ("IM: BB", "IM: BB")]
    got = _components(spark, chain + star + twins, nodes=["lonely"])
    assert set(got[f"c{i:04d}"] for i in range(1001)) == {"c0000"}
    assert set(got[f"leaf{i:03d}"] for i in range(300)) == {"hub"}
    assert got["lonely"] == "lonely" and got["IM: Aa"] == "IM: Aa" and got["IM: BB"] == "IM: BB"


def test_empty_graph(spark):
    assert _components(spark, []) == {}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_matches_union_find(spark, pairs):
    edges = [(f"v{a:02d}", f"v{b:02d}") for a, b in pairs]
    assert _components(spark, edges) == union_find(edges)


def test_star_edges_and_hubs(spark):
    # IDs are made up for the test; one placeholder MAC is shared by strangers.
    rows = [{"imei": f"im{i}", "mac": "00:00:00:00:00:00"} for i in range(4)]
    rows.append({"imei": " ", "mac": ""})
    log = ad_rows(spark, *rows)
    edges = {(r["src"], r["dst"]) for r in star_edges(log).collect()}
    assert ("IM: im0", "MC: 00:00:00:00:00:00") in edges and ("IM: im0", "IM: im0") in edges
    assert len(edges) == 8
    hubs = {r["id"]: r["degree"] for r in hub_ids(log, min_degree=3).collect()}
    assert hubs == {"MC: 00:00:00:00:00:00": 4}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=50))
def test_integer_nodes_match_union_find(spark, pairs):
    e = spark.createDataFrame(pairs, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(e).collect()}
    assert got == union_find(pairs)


def test_code_point_order_survives_numbering(spark):
    """Names across scripts and an astral character: the smallest in code-point
    order names the component."""
    edges = [("ÿx", "中"), ("中", "\U0001f600"), ("\U0001f600", "Zz"), ("Zz", "a"), ("q", "ａ")]
    got = _components(spark, edges)
    assert {got[x] for x in ("ÿx", "中", "\U0001f600", "Zz", "a")} == {"Zz"}
    assert got["q"] == got["ａ"] == "q"
