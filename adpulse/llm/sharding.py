"""Shuffle a table uniformly into shards of exact sizes.

The rows of every input partition are permuted where they are. How many of them
go to each shard is drawn first, from the distribution these counts have in a
uniform permutation of the whole table (the multivariate hypergeometric
distribution), so the shard sizes come out exact. One exchange and a second
permutation inside each shard complete the shuffle. The matrix of counts is
drawn by halving the partitions level by level, so each level is one small
DataFrame step and no task handles all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.running import running_totals
from adpulse.session import stored_table

ROW_OVERHEAD = 16

# How many of ``n`` rows drawn without replacement from ``pool`` are among its ``good`` ones, for a
# uniform number ``u``. The probabilities relative to the first one follow from each other by ratios;
# beyond 12 standard deviations and 30 rows they are below what a DOUBLE can add to the total.
_RATIO = "(d.good - x) * double(d.n - x) / ((x + 1) * double(d.pool - d.good - d.n + x + 1))"
_WITH_RANGE = """
named_struct('n', d.n, 'good', d.good, 'pool', d.pool, 'u', d.u,
  'least', greatest(0L, d.n - (d.pool - d.good), bigint(floor(d.mean - 12 * d.sd - 30))),
  'most', least(d.n, d.good, bigint(ceil(d.mean + 12 * d.sd + 30))))"""
_WITH_TOTAL = f"""
named_struct('n', d.n, 'good', d.good, 'pool', d.pool, 'least', d.least, 'most', d.most,
  'reach', d.u * aggregate(sequence(d.least, d.most), named_struct('p', 1D, 'sum', 0D),
    (a, x) -> named_struct('p', a.p * {_RATIO}, 'sum', a.sum + a.p), a -> a.sum))"""
_PICK = f"""
least(d.most, d.least + aggregate(sequence(d.least, d.most), named_struct('p', 1D, 'sum', 0D, 'below', 0L),
  (a, x) -> named_struct('p', a.p * {_RATIO}, 'sum', a.sum + a.p,
    'below', a.below + if(a.sum + a.p <= d.reach, 1L, 0L)), a -> a.below))"""


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once and called ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def hypergeometric_sql(n: str, good: str, pool: str, u: str) -> str:
    """SQL for a hypergeometric draw by inversion; all arguments are SQL expressions."""
    given = f"named_struct('n', {n}, 'good', {good}, 'pool', {pool}, 'u', {u})"
    moments = """named_struct('n', d.n, 'good', d.good, 'pool', d.pool, 'u', d.u,
      'mean', d.n * double(d.good) / greatest(d.pool, 1L),
      'sd', sqrt(d.n * double(d.good) / greatest(d.pool, 1L) * (d.pool - d.good) / greatest(d.pool, 1L)
        * (d.pool - d.n) / greatest(d.pool - 1, 1L)))"""
    return _let("d", given, _let("d", moments, _let("d", _WITH_RANGE, _let("d", _WITH_TOTAL, _PICK))))


def _split_sql(n: str, room: str, seed: int, node: str) -> str:
    """SQL for how ``n`` rows fall into shards that have ``room`` for rows (an array)."""
    u = f"shiftrightunsigned(xxhash64({seed}, {node}, j), 11) / 9007199254740992D"
    draw = hypergeometric_sql("s.n", f"{room}[j]", "s.pool", u)
    step = _let(
        "x", draw, f"named_struct('n', s.n - x, 'pool', s.pool - {room}[j], 'counts', concat(s.counts, array(x)))"
    )
    return f"""aggregate(sequence(0, size({room}) - 1),
      named_struct('n', {n}, 'pool', aggregate({room}, 0L, (a, x) -> a + x), 'counts', cast(array() as array<bigint>)),
      (s, j) -> {step}, s -> s.counts)"""


def communication_matrix(counts: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``(part, to_shard)``: how many rows of each part go to each shard.

    ``counts`` has ``(part, rows)`` with parts numbered from 0; it should be a
    stored table, as every level reads it. Shard sizes differ by one at most.
    """
    facts = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"), F.coalesce(F.max("part"), F.lit(0)).alias("last"))
    found = facts.first()
    sizes = [found["n"] // shards + (1 if j < found["n"] % shards else 0) for j in range(shards)]
    nodes = counts.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("node"), F.array(*[F.lit(s).cast("long") for s in sizes]).alias("room")
    )
    for level in reversed(range(int(found["last"]).bit_length())):
        halves = counts.groupBy((F.shiftright("part", level)).cast("long").alias("half")).agg(F.sum("rows").alias("n"))
        split = nodes.join(halves, F.col("half") == F.col("node") * 2, "left").select(
            "node",
            "room",
            F.expr(_split_sql("coalesce(n, 0L)", "room", seed, f"{level}, node")).alias("left"),
        )
        both = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("room")),
            F.struct(
                (F.col("node") * 2 + 1).alias("node"),
                F.zip_with("room", "left", lambda a, b: a - b).alias("room"),
            ),
        )
        nodes = split.select(F.explode(both).alias("half")).select("half.*")
        nodes = nodes.where(F.exists("room", lambda n: n > 0))
    return nodes.select(F.col("node").alias("part"), F.col("room").alias("to_shard"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Every assignment of rows to slots is equally likely, whatever the columns
    hold: NULLs, repeats and groups of equal rows are shuffled row by row.
    Shard sizes differ by one at most.
    """
    placed, _ = stored_table(
        rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.rand(seed).alias("draw"))
        .sortWithinPartitions("draw")
        .select("row", F.monotonically_increasing_id().alias("place")),
        "sharding",
    )
    part = F.shiftright("place", 33)
    counts, _ = stored_table(placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")), "sharding")
    matrix = communication_matrix(counts, shards, seed).select(
        F.col("part").alias("from_part"),
        F.transform(
            F.sequence(F.lit(1), F.lit(shards)),
            lambda j: F.aggregate(F.slice("to_shard", F.lit(1), j), F.lit(0).cast("long"), lambda a, x: a + x),
        ).alias("ends"),
    )
    index = F.col("place").bitwiseAND((1 << 33) - 1)
    sent = placed.join(matrix, part == F.col("from_part")).select(
        "row",
        F.size(F.filter("ends", lambda end: end <= index)).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "place").alias("draw"),
        F.lit(1).cast("long").alias("one"),
    )
    slotted = running_totals(sent, ["shard"], "draw", "one", "slot")
    return slotted.select("row.*", "shard", F.coalesce("slot", F.lit(0)).cast("long").alias("slot"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sharded_documents(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Where each document goes, with its size and the checksum of its text (0 for NULL)."""
    facts = docs.select(
        "doc_id",
        (text_bytes(F.col("text")) + ROW_OVERHEAD).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return shuffle_into_shards(facts, shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
