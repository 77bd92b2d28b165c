"""The identity graph: device IDs seen together belong to one person.

Vertices are the written IDs of identified rows. Each row links its first ID
to every one of its IDs (a star, so a row of k IDs adds k edges, never k²).
Components are found with alternating large-star and small-star rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a few aggregations and joins over the edge list, the number of
rounds grows only logarithmically with the graph, and no vertex's neighbour
list is ever collected. IDs are numbered by order-preserving LONGs first, so
the rounds shuffle eight-byte keys. Every round is written as a Parquet table
in the shared checkpoint folder, so lineage stays short and a lost executor
costs one round at most.

A component is named by its smallest ID in code-point order (Spark compares
strings by their UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.ids import all_ids, is_identified, primary_id
from adpulse.session import checkpoint_root, remove_stored_table, stored_table

DEFAULT_MAX_ROUNDS = 64


def id_lists(log: DataFrame) -> DataFrame:
    """Identified rows as ``ids``: their non-blank written IDs in priority order."""
    return log.where(is_identified()).select(all_ids().alias("ids"))


def vertices(log: DataFrame) -> DataFrame:
    """One row per distinct ID of identified rows, as ``id``."""
    return id_lists(log).select(F.explode("ids").alias("id")).distinct()


def star_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each row's first ID linked to all its IDs, itself included."""
    rows = id_lists(log).where(F.size("ids") > 0)
    return rows.select(F.get(F.col("ids"), 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> tuple[DataFrame, str]:
    """Link every neighbour larger than a node to the smallest of the node's
    closed neighbourhood.

    The output has one row per input edge and may repeat pairs; it is not
    deduplicated here, since small-star's minimum ignores repeats and its own
    ``distinct`` removes them, which saves one shuffle of the edge list per
    round. The minima are a stored table, so that adaptive execution can split
    the join on a node with very many neighbours; its path is returned too."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest, path = stored_table(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "minima")
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")), path


def _small_star(edges: DataFrame) -> tuple[DataFrame, str]:
    """Link every node and its smaller neighbours to the smallest of them. The
    minima are stored as in :func:`_large_star`."""
    down = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    )
    smallest, path = stored_table(down.groupBy("hi").agg(F.min("lo").alias("m")), "minima")
    joined = down.join(smallest, "hi")
    members = joined.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return members.where(F.col("a") != F.col("b")).distinct(), path


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points a child to a root: no node is both a child and
    a parent, and no child has two parents. Edges are ``(a child, b parent)``."""
    roles = edges.select(F.col("a").alias("node"), F.col("b").alias("parent"), F.lit(0).alias("is_parent")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(1).alias("is_parent"))
    )
    per_node = roles.groupBy("node").agg(
        F.count("parent").alias("n_parents"), F.max("is_parent").alias("is_parent")
    )
    bad = per_node.where((F.col("n_parents") > 1) | ((F.col("n_parents") >= 1) & (F.col("is_parent") == 1)))
    return bad.isEmpty()


def _encode_nodes(known: DataFrame) -> DataFrame:
    """``(id, vid)``: each node numbered by a LONG that keeps the nodes' order.

    The nodes are range-partitioned by a sort, and
    ``monotonically_increasing_id`` grows within each partition and from one
    partition to the next, so the smallest ``vid`` of a component is the
    ``vid`` of its smallest ID. The numbering is checkpointed once, so it never
    changes on recomputation.
    """
    return stored_table(known.orderBy("id").select("id", F.monotonically_increasing_id().alias("vid")), "components")[0]


def _label_rounds(current: DataFrame, max_rounds: int) -> DataFrame:
    """Run large-star / small-star rounds until the edges form a star forest.

    Each round is written as a table; the table of the round before is
    deleted once the next one is written, since nothing reads it any more.
    """
    spark = current.sparkSession
    current, path = stored_table(current, "components")
    for _ in range(max_rounds):
        larger, larger_minima = _large_star(current)
        smaller, smaller_minima = _small_star(larger)
        current, next_path = stored_table(smaller, "components")
        for done in (path, larger_minima, smaller_minima):
            remove_stored_table(spark, done)
        path = next_path
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """``(id, component)`` for every node, the component named by its smallest node.

    ``edges`` are undirected; self-loops only make a node known. ``nodes``
    adds isolated nodes. Raises when the rounds do not converge.

    Non-integer nodes (device IDs are strings) are first numbered by
    order-preserving LONGs, so every round shuffles eight-byte keys and its
    minimum aggregations run as hash aggregations; labels are turned back into
    IDs by one join at the end.
    """
    checkpoint_root(edges.sparkSession)
    # The distinct edges are computed once; the node list and the numbered
    # edges both read them from the checkpoint.
    pairs_in, _ = stored_table(
        edges.where(F.col(src).isNotNull() | F.col(dst).isNotNull())
        .select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .distinct(),
        "components",
    )
    known = pairs_in.select(F.col("_s").alias("id")).unionByName(pairs_in.select(F.col("_d").alias("id")))
    if nodes is not None:
        known = known.unionByName(nodes.select(F.col(nodes.columns[0]).alias("id")))
    known = known.where(F.col("id").isNotNull()).distinct()
    linked = pairs_in.where(F.col("_s").isNotNull() & F.col("_d").isNotNull() & (F.col("_s") != F.col("_d")))

    if isinstance(known.schema["id"].dataType, T.IntegralType):
        pairs = linked.select(F.greatest("_s", "_d").alias("a"), F.least("_s", "_d").alias("b")).distinct()
        parents = _label_rounds(pairs, max_rounds).select(F.col("a").alias("id"), F.col("b").alias("component"))
        labelled = known.join(parents, "id", "left")
        return labelled.select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))

    codes = _encode_nodes(known)
    src_codes = codes.select(F.col("id").alias("_s"), F.col("vid").alias("_sv"))
    dst_codes = codes.select(F.col("id").alias("_d"), F.col("vid").alias("_dv"))
    numbered = linked.join(src_codes, "_s").join(dst_codes, "_d")
    pairs = numbered.select(F.greatest("_sv", "_dv").alias("a"), F.least("_sv", "_dv").alias("b")).distinct()
    parents = _label_rounds(pairs, max_rounds).select(F.col("a").alias("vid"), F.col("b").alias("root"))
    names = codes.select(F.col("vid").alias("root"), F.col("id").alias("component"))
    labelled = codes.join(parents, "vid", "left").withColumn("root", F.coalesce(F.col("root"), F.col("vid")))
    return labelled.join(names, "root").select("id", "component")


def identity_components(log: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every vertex of the identity graph."""
    return connected_components(star_edges(log), max_rounds=max_rounds)


def primary_event_counts(log: DataFrame) -> DataFrame:
    """Identified rows with at least one ID, counted per first ID as ``(id, n)``."""
    keyed = log.where(is_identified()).select(primary_id().alias("id")).where(F.col("id").isNotNull())
    return keyed.groupBy("id").agg(F.count(F.lit(1)).alias("n"))


def component_attach(components: DataFrame, log: DataFrame) -> DataFrame:
    """Rows per component, each identified row counted once under its first ID.

    Rows are first reduced to one count per first ID, so the join carries one
    row per ID rather than one per event.
    """
    counts = primary_event_counts(log).join(components, "id")
    return counts.groupBy("component").agg(F.sum("n").cast("long").alias("n_events"))


def component_members(components: DataFrame) -> DataFrame:
    """Each component's member IDs, sorted in code-point order, and their number."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("size")
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """How many components have each size (number of member IDs)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def hub_ids(log: DataFrame, min_degree: int = 50) -> DataFrame:
    """IDs that appear on rows together with at least ``min_degree`` distinct other IDs.

    Pairs are formed only within a row (at most 15 IDs), after collapsing
    repeated ID lists, and the degree is a count over distinct pairs.
    """
    lists = id_lists(log).select(F.array_distinct("ids").alias("ids")).where(F.size("ids") > 1).distinct()
    pairs = lists.select(F.explode("ids").alias("id"), F.col("ids")).select(
        "id", F.explode(F.filter("ids", lambda x: x != F.col("id"))).alias("other")
    )
    degree = pairs.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return degree.where(F.col("degree") >= F.lit(min_degree))
