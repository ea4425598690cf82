"""Mix sources to target weights by drawing documents with unequal probabilities.

A source's target divided by its size says how often each of its documents is
expected in the mix. The whole part of that is certain: every document gets so
many copies. The rest is an inclusion probability, higher for longer documents, as
fragments teach less. The documents with the smallest ratio of random odds to inclusion
odds get one more copy, until the source's target is reached (Pareto order sampling: a
sample of fixed size, not one that varies as independent draws would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover.llm.common import WORD, set_apart, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# The order of a source's documents is looked up in this many equal ranges of its random numbers
# first, so that exact ordering is only needed inside one of them.
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words that each source gives to the mix: its share by weight of the sum of all sizes, at most ``most`` times its own.

    ``sizes`` has ``source`` and ``source_size``, one row a source. Weights go
    round the sources by code point, null last. What a full source can't take is
    shared among the rest by weight: a source is full if the level (words per
    weight) reaches its limit, and in the order of those levels a running sum
    tells which ones are.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary"))
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(fuller) + F.col("weight"))
    rows = rows.withColumn("room", F.sum("source_size").over(everything) - F.sum("limit").over(fuller) + F.col("limit"))
    rows = rows.withColumn("full", F.col("limit") * F.col("open_weight") <= F.col("weight") * F.col("room"))
    level = F.max(F.when(~F.col("full"), F.col("room") / F.col("open_weight"))).over(
        Window.orderBy("full").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level)
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def appeal(size: Column) -> Column:
    """How likely a document is drawn, compared with others of its source: it grows with the logarithm of its size."""
    return F.log(size.cast("double") + 2.0)


def pareto_order(draw: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds, for a 64-bit random number and a probability; mapped onto 0 to 1, order kept."""
    chance = (draw.cast("double") + float(2**63) + 1.0) / float(2**64 + 2**12)
    odds = lambda p: p / (F.lit(1.0) - p)
    ratio = odds(chance) / odds(F.least(F.greatest(inclusion, F.lit(1e-12)), F.lit(1 - 1e-12)))
    return ratio / (ratio + 1.0)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to ``docs`` (``doc_id``, ``text``, ``source``).

    ``copies`` is how often the mix takes the whole document, ``most`` at most.
    Each source's taken words miss its target by less than the document at which
    the draw ends. The random numbers are hashes of id and text, so reruns agree;
    repeated rows are taken or left together. A null text has size 0, a null
    source is a source of its own, and empty tables stay empty.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    kept = F.struct(*docs.columns).alias("_row")
    size = F.coalesce(word_count(F.col("text")), F.lit(0))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = stored(docs.select("source", size.alias("size"), draw.alias("_draw")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), (F.try_divide(F.sum(F.col("size") * appeal(F.col("size"))), F.sum("size"))).alias("mean"))
    sources = stored(sources.withColumn("mean", F.coalesce("mean", F.lit(1.0))), "sources")
    plan = source_targets(sources.select("source", "source_size"), weights, most)
    mean = sources.select(F.col("source").alias("_mean_source"), "mean")
    plan = plan.join(mean, F.col("source").eqNullSafe(F.col("_mean_source"))).drop("_mean_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("certain", F.floor(rate + 1e-9)).withColumn("inclusion", F.greatest(F.lit(0.0), rate - F.col("certain")))
    plan = stored(plan.withColumn("wanted", F.col("inclusion") * F.col("source_size")).withColumnRenamed("source", "_source"), "plan")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    order = pareto_order(F.col("_draw"), F.col("inclusion") * appeal(F.col("size")) / F.col("mean"))

    # Where the running size of a source's documents, in their order, reaches what it still wants:
    # first by ranges, then document by document inside that one range.
    ranked = rows.join(plan, same_source).where("wanted > 0").select("_source", "wanted", "size", order.alias("_order"))
    ranked = ranked.withColumn("range", F.floor(F.col("_order") * RANGES))
    before = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        ranked.groupBy("_source", "wanted", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before < wanted and before + words >= wanted - 0.5")
        .groupBy("_source").agg(F.min_by(F.struct("range", "before"), "range").alias("edge"))
        .select(F.col("_source").alias("_edge_source"), "edge.*")
    )
    edge = stored(edge.withColumnRenamed("range", "_edge"), "edge")
    inside = ranked.join(edge, F.col("_source").eqNullSafe(F.col("_edge_source")) & (F.col("range") == F.col("_edge")))
    inside = inside.groupBy("_source", "wanted", "before", "_order").agg(F.sum("size").alias("words"))
    after = F.col("before") + F.sum("words").over(Window.partitionBy("_source").orderBy("_order"))
    inside = inside.withColumn("fits", after - F.col("words") / 2 <= F.col("wanted"))
    last = inside.groupBy("_source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("_order"))), F.min("_order") - 1e-15).alias("_last")
    ).withColumnRenamed("_source", "_last_source")
    plan = stored(plan.join(last, F.col("_source").eqNullSafe(F.col("_last_source")), "left").drop("_last_source"), "plan")

    whole = docs.select(kept, "source", size.alias("size"), draw.alias("_draw")).join(plan, same_source, "left")
    extra = F.coalesce((F.col("wanted") > 0) & (order <= F.col("_last")), F.lit(False)).cast("int")
    return whole.select("_row.*", "size", "source_size", "target", F.least(F.lit(most), F.col("certain") + extra).cast("int").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the mix takes it."""
    mixed = mix_sources(set_apart(docs, "doc_id", "text", "source"), **options).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
