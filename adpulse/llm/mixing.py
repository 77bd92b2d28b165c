"""Mix sources to target weights that change in the course of training.

A schedule gives each source a weight in every phase of the training. The area
under a source's share of the weights is its target; running through a source's
documents in a shuffled order, the point where the demand so far equals the
words so far is the document's training position. Sorting all documents by
position gives the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.running import running_totals
from adpulse.session import bounded_broadcast, stored_table

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, phases)`` for each row ``(source, source_size)`` of ``sizes``.

    ``schedule`` has ``(source, phase_start, phase_end, weight)``; the phases
    are the same for all sources and cover 0 to 1. The targets add up to the
    size of all sources. None exceeds ``max_repeats`` times its source's size;
    what a source cannot give is shared among the others by weight. A source
    without a weight or without words has the target 0. There is one row per
    source, so the window over all of them stays small.

    ``phases`` says how the target is spread over the training:
    ``(from_share, share, phase_start, phase_end)`` by time.
    """
    length = F.col("phase_end") - F.col("phase_start")
    of_phase = Window.partitionBy("phase_start", "phase_end")
    areas = schedule.where(F.col("weight") > 0).withColumn(
        "area", length * F.col("weight") / F.sum("weight").over(of_phase)
    )
    so_far = Window.partitionBy("source").orderBy("phase_start")
    areas = areas.withColumn("whole", F.sum("area").over(Window.partitionBy("source"))).withColumn(
        "until", F.sum("area").over(so_far)
    )
    spread = areas.groupBy("source").agg(
        F.max("whole").alias("area"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    ((F.col("until") - F.col("area")) / F.col("whole")).alias("from_share"),
                    (F.col("area") / F.col("whole")).alias("share"),
                    "phase_start",
                    "phase_end",
                )
            )
        ).alias("phases"),
    )
    spread = spread.withColumnRenamed("source", "of_source")
    known = sizes.join(spread, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
    # Sources that run out first come first: once one of them can meet its share, all later ones can.
    known = known.withColumn("most", F.when(F.col("area") > 0, F.col("source_size") * F.lit(float(max_repeats))))
    by_need = Window.orderBy(F.expr("most / area").asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum(
        "area"
    ).over(onward)
    known = known.withColumn("level", F.when(F.col("area") > 0, level))
    known = known.withColumn(
        "level", F.max(F.when(F.expr("most / area") > F.col("level"), F.col("level"))).over(everything)
    )
    target = F.coalesce(F.least("most", F.col("level") * F.col("area")), F.lit(0.0))
    return known.select("source", "source_size", target.alias("target"), "phases")


def _position(share: Column) -> Column:
    """When, from 0 to 1, the demand for a source reaches this share of its target."""
    phase = F.element_at(F.filter("phases", lambda p: p["from_share"] <= share), -1)
    return F.element_at(
        F.transform(
            F.array(phase),
            lambda p: p["phase_start"]
            + (share - p["from_share"]) / p["share"] * (p["phase_end"] - p["phase_start"]),
        ),
        1,
    )


def mix(sized: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Training positions of every row of ``sized``, which has ``doc_id``, ``source`` and ``size``.

    Adds ``source_size``, ``target`` and ``positions``: one number from 0 to 1
    for each time the mix takes the whole document, at most ``max_repeats``;
    an empty array means never. Rows of one source are taken in an order drawn
    from ``seed`` and ``doc_id``, so reruns agree; repeated rows each count.
    Documents without words ride along as often as their neighbours. NULL is a
    source of its own. Pass a stored table: it is read more than once.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedule, max_repeats).withColumnRenamed("source", "of_source")
    drawn = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    placed = running_totals(drawn, ["source"], "draw", "size", "words_before").drop("draw")
    known = placed.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    middle = F.col("words_before") + F.col("size") / 2
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: (middle + k * F.col("source_size")) / F.col("target")
    )
    taken = F.when(F.col("target") > 0, F.filter(shares, lambda s: s < 1)).otherwise(F.array().cast("array<double>"))
    return known.withColumn("positions", F.transform(taken, _position)).drop("phases", "words_before")


def equal_turns(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A schedule of one phase: the sources by code point, NULL last, take the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source",
        F.lit(0.0).alias("phase_start"),
        F.lit(1.0).alias("phase_end"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1).alias("weight"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """A stored table of ``(doc_id, source, size)``, so that the texts are read once."""
    return stored_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")[0]


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document in training order, those the mix leaves out last.

    ``taken`` counts the words the mix takes from the document, repeats included.
    """
    sized = sized_documents(docs)
    mixed = mix(sized, equal_turns(sized), seed=seed)
    first = F.when(F.size("positions") > 0, F.element_at("positions", 1))
    report = mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("positions") * F.col("size")).cast("long").alias("taken"),
        "source",
        first.alias("first_position"),
    )
    return report.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Columns stay as they are, whatever their names; the words are counted in ``text``.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
    mixed = mix(keyed, equal_turns(docs), seed=seed)
    taken = mixed.select("document", F.explode("positions").alias("position"))
    return taken.orderBy("position").select("document.*")
