"""Mixing sources into one training order, by weights that change over the course of training.

A schedule gives each source a weight for every phase of training.  Its sum
decides how many words the mix takes from the source, and its running sum, read
backwards, tells at which moment of training each document is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranksmith.session import load_table

#: Parts of a source whose running sums are formed apart, so that a large source keeps many tasks busy.
PARTS = 1024

#: Weights in the early, middle and late phase, which sources take in turn by name: 5, 2 and 1 on average.
SCHEDULES = ((6, 5, 4), (2, 2, 2), (0, 1, 2))


def in_turn(schedules: Sequence[Sequence[float]]) -> Column:
    """Give the first source by name the first schedule, the next one the second, and so on, over and over."""
    table = F.array(*[F.array(*[F.lit(float(weight)) for weight in one]) for one in schedules])
    return F.get(table, (F.col("place") % len(schedules)).cast("int"))


def source_targets(sources: DataFrame, schedule: Column, share: float, most: int) -> DataFrame:
    """Add schedule and target, the words to take from each source, to a table of source and source_size.

    The targets add up to ``share`` of all words, in proportion to the summed
    weights.  No source gives more than ``most`` times its words; what it can't
    give falls to the others by weight.  There is one row for each source, so a
    single task orders them.
    """
    named = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighed = named.withColumn("schedule", schedule).withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, b: a + b))
    limit = F.col("source_size") * most
    # The sooner a source runs out as all targets rise together, the earlier it comes here.
    everything = Window.partitionBy()
    soonest = everything.orderBy(F.asc_nulls_last(F.try_divide(limit, "weight")), "place").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * F.lit(share)
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(soonest), F.lit(0.0))
    given_before = F.coalesce(F.sum(limit).over(soonest), F.lit(0))
    ranked = weighed.select("*", wanted.alias("wanted"), (given_before + F.try_divide(limit, "weight") * weight_left <= F.col("wanted")).alias("full"))
    ranked = ranked.withColumn("full", F.coalesce("full", F.lit(False)))
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), limit.cast("double")).otherwise(F.coalesce(F.col("weight") * F.try_divide(rest, open_weight), F.lit(0.0)))
    return ranked.select("source", "source_size", "schedule", target.alias("target"))


def _due(schedule: Column, demand: Column) -> Column:
    """The moment, from 0 to 1, at which a schedule has asked for the given share of its words."""

    def phase(state: Column, weight: Column) -> Column:
        # A phase without weight passes as soon as it is reached.
        passed = F.when(weight > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(state["rest"], weight))))
        passed = passed.otherwise((state["rest"] >= 0).cast("double"))
        return F.struct((state["rest"] - weight).alias("rest"), (state["due"] + passed).alias("due"))

    total = F.aggregate(schedule, F.lit(0.0), lambda a, b: a + b)
    start = F.struct((total * demand).alias("rest"), F.lit(0.0).alias("due"))
    return F.aggregate(schedule, start, phase)["due"] / F.size(schedule)


def mix_documents(docs: DataFrame, size: Column, schedule: Column, source_col: str = "source", share: float = 1.5, most: int = 2) -> DataFrame:
    """Documents in training order, one row each time that the mix takes one.

    ``schedule`` is an array of weights, one for each phase of training; it can
    use ``source`` and ``place``, the place of the source by name from 0, null
    last.  A source's documents are drawn in a random but fixed order until their
    words reach its target, starting over when all are used; a document at the
    edge is taken if most of it is due, so sources stay within half a document of
    their targets.

    Returns document (all columns of ``docs``), source, size, source_size, target,
    copies (how often the mix takes the document), copy (from 0) and position (0
    at the start of training, 1 at the end).  A document that isn't taken has one
    row with zero copies and no position, after all others.  A null size counts as
    0, and so do sources without words; null sources form one source.  Equal rows
    are documents of their own.  Texts are not looked at, so their length does not
    matter.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(source_col).alias("source"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.struct("*")).alias("draw"),
    ).withColumn("part", F.pmod("draw", F.lit(PARTS)))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    earlier_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("start"))
    targets = source_targets(sources, schedule, share, most)
    plan = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    earlier = Window.partitionBy("source", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    before = F.col("start") + F.col("before")
    copies = F.ceil(F.try_divide(F.col("target") - before - F.col("size") / 2, "source_size"))
    drawn = placed.withColumn("copies", F.greatest(F.lit(0), F.coalesce(copies, F.lit(0))).cast("bigint"))
    taken = drawn.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.lit(1), F.col("copies")) - 1)).alias("copy"))
    demand = F.try_divide(F.col("copy") * F.col("source_size") + before, "target")
    timed = taken.withColumn("position", F.when(F.col("copies") > 0, _due(F.col("schedule"), demand)))
    order = [F.asc_nulls_last("position"), "draw", "copy"]
    columns = ["document", "source", "size", "source_size", "target", "copies", "copy", "position"]
    return timed.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)


def word_count(text: str) -> Column:
    """Number of words in a text column, cut at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each of the documents."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    mix = mix_documents(docs, F.col("words"), in_turn(SCHEDULES)).where("copy = 0")
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "position")
