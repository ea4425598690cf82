"""What several text operators share: word boundaries, stored intermediate tables, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drover.sources.storage import shared_dir

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage
# return. ``bytes.split()`` splits UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def text_or_empty(name: str = "text") -> Column:
    """The text column, with a null text read as an empty one."""
    return F.coalesce(F.col(name), F.lit(""))


def set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The whole rows of ``docs`` as a struct ``_row`` beside the columns that a step needs.

    What the step adds then can't clash with columns that ``docs`` has.
    """
    return docs.select(F.struct(*docs.columns).alias("_row"), *needed)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    That cuts the lineage (a lost executor costs no recomputation of earlier
    steps) and gives Spark the true size of the table, so it can plan a
    broadcast for small ones and a shuffled join for others. Once the table is
    written nothing needs the step's shuffle files, so Spark removes them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a Python worker holds few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def dealt_groups(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """``rows`` grouped by ``key`` for :func:`whole_groups`, with the groups of more than ``size`` rows in parts.

    ``tile`` is the part that ``member`` deals a row into. Every part meets itself and each
    other part in a group of its own, ``low`` and ``high``, so any two rows of one key still
    meet, and no task holds more than two parts.
    """
    large = rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > size)
    large = stored(large.select(key, F.ceil(F.col("_rows") / size).cast("int").alias("_tiles")), "large-groups")
    dealt = rows.join(large, key, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int"))
    met = F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda k: F.struct(F.least("tile", k).alias("low"), F.greatest("tile", k).alias("high")))
    dealt = dealt.select(*rows.columns, "tile", F.inline(met))
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """The rows of :func:`dealt_groups` in tables of about ``rows`` rows or more that never part a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        last = table.slice(table.num_rows - 1)
        same = True
        for name in (key, "low", "high"):
            same = pc.and_(same, pc.equal(table[name], last[name][0]))
        cut = pc.index(same, True).as_py()
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``quality`` of at most ``rows`` random labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of repeated labels
    the worst counts. The ids are drawn first, so that few texts are moved.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "labels")
    return docs.select("doc_id", "text").join(drawn, "doc_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction; loops,
    repeated edges and edges with a null end are ignored. Returns ``node`` and
    ``component``.

    Every pass moves each node onto the member of its neighbourhood with the
    smallest hash and keeps only the edges that still join different nodes, so
    the graph shrinks by a constant factor a pass whatever its shape: long
    chains and stars with very many leaves both end after a logarithmic number
    of passes. No pass gathers a neighbourhood; it only takes its minimum.
    """
    left, right = edges.columns
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    placed = None
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        ranked = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
        moves = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(ranked("b")).alias("near"))
            .select("node", F.least("near", ranked("node"))["id"].alias("target")),
            "moves",
        )
        if placed is None:
            placed = moves
        else:
            placed = stored(
                placed.join(moves.select(F.col("node").alias("target"), F.col("target").alias("next")), "target", "left")
                .select("node", F.coalesce("next", "target").alias("target")),
                "placed",
            )
        ends = pairs.join(moves.select(F.col("node").alias("a"), F.col("target").alias("x")), "a")
        ends = ends.join(moves.select(F.col("node").alias("b"), F.col("target").alias("y")), "b").where("x <> y")
        pairs = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if placed is None:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    lowest = placed.groupBy("target").agg(F.min("node").alias("component"))
    return placed.join(lowest, "target").select("node", "component")
