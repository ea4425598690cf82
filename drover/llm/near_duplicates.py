"""Group near-duplicate texts by bottom-k sketches, inverted lists and exact Jaccard similarity.

One hash function orders all shingles at random; a text's sketch is its k
smallest hashes. Texts that share most shingles share most of their sketches,
so a list of the texts that keep a value holds every pair worth a look. Which
lists a text enters follows from how many values a pair must share: the rarest
ones suffice, which keeps it out of the lists of frequent shingles.

Groups are what counts, not all of their pairs. So each text is first compared
with the most typical member of each of its lists; only texts that then still lie in different
groups are compared further, which links everything that all pairs would link.

Where very many texts share most of their shingles and yet lie in different groups,
sketches are too coarse to tell which of them may match. These texts are looked up by
the rarest shingles of their whole sets, so one that is unlike all others meets few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover.llm.common import connected_components, in_parts, stored

SKETCH = 64
SIMILARITY = 0.8
# Of 64 values in the sketch of a pair's union, a pair with similarity 0.8 shares 51 on average;
# fewer than 32 have a probability below one in ten million.
LEAST_SHARED = 32
# Texts of a list that would have more pairs to compare than this are looked up by their whole sets.
CROWDED = 1_000


def shingle_hashes(text: str | None, words: int) -> set[int]:
    """64-bit hashes of the distinct ``words``-word shingles of a text, A-Z in lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if len(found) <= words:
        return {xxhash.xxh3_64_intdigest(b" ".join(found))} if found else set()
    shingles = zip(*(found[i:] for i in range(words)))
    return set(map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)))


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, dtype=np.uint64).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the whole shingle set, null if empty) and ``sketch``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts, digests, kept = [], [], []
            for text in batch["text"].to_pylist():
                hashes = shingle_hashes(text, words)
                counts.append(len(hashes))
                ordered = np.sort(_signed(list(hashes)).view(np.uint64))
                digests.append(xxhash.xxh3_128_digest(ordered.tobytes()) if hashes else None)
                kept.append(ordered[:SKETCH].view(np.int64))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, n_shingles bigint, content binary, sketch array<bigint>")


def shared_values(values: DataFrame) -> DataFrame:
    """Of each text's retained values those that texts of other groups retain too, most common last.

    ``values`` has ``id``, ``n``, ``kept``, ``group`` and ``value``. Returns one
    row a text, with ``values`` as an array and ``typical``, the number of them that are
    about as common as the middle one. Of texts that are edited copies of each other the
    one with the fewest edits has most of these.
    """
    tally = values.groupBy("value").agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = values.join(stored(tally.where("low < high").select("value", "texts"), "values"), "value")
    ordered = shared.groupBy("id", "n", "kept", "group").agg(F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("ordered"))
    middle = F.element_at("ordered", F.ceil(F.size("ordered") / 2).cast("int"))["texts"]
    typical = F.size(F.filter("ordered", lambda v: (v["texts"] * 2 >= middle) & (v["texts"] <= middle * 2)))
    return ordered.select("id", "n", "kept", "group", F.col("ordered.value").alias("values"), typical.alias("typical"))


def inverted_lists(shared: DataFrame, complete: bool = False) -> DataFrame:
    """``value``, ``id``, ``n``, ``group``, ``typical``, ``place``, ``needed`` and ``onward`` for each retained value that a text is listed under.

    A pair that shares ``LEAST_SHARED`` of ``SKETCH`` values also shares one of
    the first ``SKETCH - LEAST_SHARED + 1`` of either side, in any common order;
    for smaller sets the numbers shrink with the set, unless the set is large
    enough to match one whose sketch is cut: that sketch may lack values that both
    sets have. The order puts first what
    no other group retains, which needs no list, and then goes by frequency.
    ``needed`` is how many values the text must share with any other that it is linked
    with, and ``onward`` how many it has from this one on. ``complete`` says that the
    values are those of whole sets instead of sketches.
    """
    whole = F.lit(complete) | (F.col("kept") < (SKETCH + 1) * SIMILARITY)
    needed = F.when(whole, F.ceil(F.col("kept") * SIMILARITY - 1e-9)).otherwise(LEAST_SHARED).cast("int")
    sized = shared.select("id", "n", "group", "typical", "values", needed.alias("needed"), F.size("values").alias("size"))
    under = F.slice("values", F.lit(1), F.greatest(F.lit(0), F.col("size") - F.col("needed") + 1))
    placed = sized.select("id", "n", "group", "typical", "needed", "size", F.posexplode(under).alias("place", "value"))
    return placed.select("value", "id", "n", "group", "typical", "place", "needed", (F.col("size") - F.col("place")).alias("onward"))


def led_pairs(lists: DataFrame) -> DataFrame:
    """Each text with the most typical member of each of its lists, unless both are in one group or differ too much in size.

    Edited copies of one text share most of their lists, which then have the same leader,
    the one that most of them are close to. So a text meets few leaders, however many copies there are.
    """
    leaders = lists.groupBy("value").agg(F.max_by(F.struct("id", "n", "group"), F.struct("typical", F.xxhash64("id"), "id")).alias("leader"))
    led = lists.join(leaders, "value").where((F.col("group") != F.col("leader.group")) & _similar_sizes(F.col("n"), F.col("leader.n")))
    return led.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()


def mixed_lists(lists: DataFrame) -> DataFrame:
    """The lists with texts of several groups, with their ``largest`` group and the number of ``pairs`` with a text outside of it."""
    sizes = lists.groupBy("value", "group").agg(F.count("*").alias("texts"))
    pairs = F.sum("texts") * (F.sum("texts") - F.max("texts"))
    mixed = sizes.groupBy("value").agg(F.max_by("group", F.struct("texts", "group")).alias("largest"), pairs.alias("pairs")).where("pairs > 0")
    return lists.join(stored(mixed, "mixed"), "value")


def _similar_sizes(a: Column, b: Column) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * round(SIMILARITY * 100)


def likely_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose similarity, estimated from the sketch of their union, may reach the threshold.

    The union's sketch is the k smallest values of both sketches together, and
    the share of it that both texts retain estimates the similarity. Sets that
    lie in their sketches whole are compared exactly.
    """
    one = texts.select(F.col("id").alias("a"), F.col("sketch").alias("x"))
    two = texts.select(F.col("id").alias("b"), F.col("sketch").alias("y"))
    both = pairs.join(one, "a").join(two, "b")
    # Signed numbers sort differently from the unsigned hashes; flipping the sign bit restores the order.
    flipped = lambda c: F.transform(c, lambda v: v.bitwiseXOR(F.lit(-(2**63))))
    union = F.slice(F.array_sort(F.array_union(flipped("x"), flipped("y"))), 1, SKETCH)
    held = F.size(F.array_intersect(F.array_intersect(union, flipped("x")), flipped("y")))
    whole = (F.size("x") < SKETCH) & (F.size("y") < SKETCH)
    least = F.when(whole, F.size(F.array_union("x", "y")) * SIMILARITY - 1e-6).otherwise(LEAST_SHARED)
    held = F.when(whole, F.size(F.array_intersect("x", "y"))).otherwise(held)
    return both.where(held >= least).select("a", "b")


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and ``hashes``, all shingles, of the texts that ``ids`` (one column) names."""
    needed = stored(ids.toDF("doc_id").distinct(), "needed")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [_signed(list(shingle_hashes(t, words))) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "hashes"])

    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")
    return stored(texts.mapInArrow(hashed, "id bigint, hashes array<bigint>").dropDuplicates(["id"]), "sets")


def crowded_pairs(crowded: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs of texts in different groups that may be linked, by the rarest shingles of their whole sets.

    ``crowded`` has ``id`` and ``group``. How many shingles a pair must share follows from
    the sizes of both sets. The first that it shares, rarest first, thus stands so early in
    both that as many are left from there on.

    Whole sets also show which text is the most typical, so each text meets that one first. What
    is linked with it, and so in its group, needs no comparison with the other members.
    """
    sets = shingle_sets(docs, crowded.select("id"), words)
    size = F.size("hashes").cast("bigint")
    values = sets.join(crowded, "id").select("id", size.alias("n"), size.alias("kept"), "group", F.explode("hashes").alias("value"))
    lists = stored(inverted_lists(shared_values(values), complete=True), "crowded-lists")
    links = stored(similar_pairs(stored(led_pairs(lists), "led"), sets), "links")
    ends = links.join(crowded.toDF("a", "x"), "a").join(crowded.toDF("b", "y"), "b")
    merged = connected_components(ends.select("x", "y")).withColumnRenamed("node", "group")
    lists = lists.join(merged, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component", "typical")
    listed = stored(mixed_lists(lists), "mixed-lists")
    outside = listed.where(F.col("group") != F.col("largest")).select("value", *[F.col(c).alias(f"a_{c}") for c in ("id", "n", "group", "onward")])
    once = (F.col("group") == F.col("largest")) | (F.col("a_id") < F.col("id"))
    percent = round(SIMILARITY * 100)
    enough = F.least("a_onward", "onward") * (100 + percent) >= (F.col("a_n") + F.col("n")) * percent
    pairs = outside.join(listed, "value").where((F.col("a_group") != F.col("group")) & enough & once)
    return pairs.select(F.least("a_id", "id").alias("a"), F.greatest("a_id", "id").alias("b")).distinct().union(links)


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs whose full shingle sets have the wanted Jaccard similarity."""
    return similar_pairs(pairs, shingle_sets(docs, pairs.select("a").union(pairs.select("b")), words))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that have the wanted Jaccard similarity by their ``sets`` (``id``, ``hashes``)."""
    both = pairs.join(sets.withColumnsRenamed({"id": "a", "hashes": "x"}), "a").join(sets.withColumnsRenamed({"id": "b", "hashes": "y"}), "b")
    shared = F.size(F.array_intersect("x", "y"))
    enough = shared * 100 >= (F.size("x") + F.size("y") - shared) * round(SIMILARITY * 100)
    return both.where(enough).select("a", "b")


def group_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if their sets of distinct ``words``-word shingles have a
    Jaccard similarity of 0.8 or more; a component is what links connect, named
    by its smallest id. Texts with equal sets are linked and take part once.
    Texts without words are linked with nothing. Rows with a null id are measured
    but stay alone, with a null component.
    """
    measured = stored(sketches(docs, words), "sketches")
    with_set = measured.where("content is not null and doc_id is not null")
    classes = stored(
        with_set.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
        "classes",
    )
    texts = classes.select("id", "n", "sketch")
    retained = texts.select("id", "n", F.size("sketch").alias("kept"), F.col("id").alias("group"), F.explode("sketch").alias("value"))
    shared = stored(shared_values(retained), "shared")

    # First each text meets the most typical member of each of its lists.
    lists = stored(inverted_lists(shared).select("value", "id", "n", "group", "typical"), "lists")
    links = stored(confirmed_pairs(stored(likely_pairs(led_pairs(lists), texts), "likely"), docs, words), "links")

    # Then only texts of different groups can still bring groups together. What one group alone
    # retains needs no lists any more, and in the others the texts outside of a list's largest group
    # are compared with all of the list, each pair in the first list that it shares. What two texts
    # have in common then lies from there on in both, and may be too little for a link.
    groups = connected_components(links)
    retained = shared.select("id", "n", "kept", F.explode("values").alias("value")).join(groups, F.col("id") == F.col("node"), "left")
    retained = retained.select("id", "n", "kept", F.coalesce("component", "id").alias("group"), "value")
    placed = stored(inverted_lists(shared_values(retained)).drop("typical"), "lists")
    placed = mixed_lists(placed)
    before = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(placed.withColumn("earlier", F.collect_list("value").over(before)), "mixed-lists")
    # A pair whose first list is crowded is found by whole sets, since both of its texts then are among the crowded.
    crowded = crowded_pairs(stored(placed.where(F.col("pairs") > CROWDED).select("id", "group").distinct(), "crowded"), docs, words)
    placed = placed.where(F.col("pairs") <= CROWDED)
    outside = placed.where(F.col("group") != F.col("largest")).drop("largest", "place", "pairs")
    outside = outside.withColumnsRenamed({"id": "a", **{c: f"a_{c}" for c in ("n", "group", "needed", "onward", "earlier")}})
    once = ((F.col("group") == F.col("largest")) | (F.col("a") < F.col("id"))) & ~F.arrays_overlap("a_earlier", "earlier")
    enough = F.least("a_onward", "onward") >= F.greatest("a_needed", "needed")
    left = outside.join(placed, "value").where((F.col("a_group") != F.col("group")) & _similar_sizes(F.col("a_n"), F.col("n")) & enough & once)
    left = left.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b"))
    more = confirmed_pairs(stored(likely_pairs(left, texts).union(crowded), "likely"), docs, words)

    groups = connected_components(links.union(more))
    named = classes.join(groups, F.col("id") == F.col("node"), "left").select("content", F.coalesce("component", "id").alias("component_id"))
    found = measured.join(named, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
