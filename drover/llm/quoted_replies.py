"""Turn quoting mail-style messages into reply-ordered conversations without quotes.

A reply repeats what it answers in lines that start with ``>``, one more for
each level. The quoted passages, normalised and hashed, are looked up among the
messages' own words, which tells what each message answers; then the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drover.llm.common import stored

# Lines that mail programs put above a quote, such as "On Monday, Ann wrote:".
INTRODUCTION = r"(?i)^\s*(?:on|am|le|el)\b.*\b(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"


def quote_level(line: Column) -> Column:
    """Number of ``>`` before the line's first other character than space and tab."""
    marks = F.regexp_extract(line, r"^[>\x20\t]*", 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def normalised(text: Column) -> Column:
    """Lower case, without quote marks, white space as single spaces."""
    bare = F.regexp_replace(text, r"(?m)^[>\x20\t]+", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))


def own_words(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: (quote_level(x) == 0) & ~x.rlike(INTRODUCTION))
    return F.when(text.contains(">"), F.trim(F.array_join(kept, "\n"))).otherwise(text)


def _quoted_passages(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level`` and ``passage`` of each run of quoted lines at one level."""
    lines = F.split(F.replace("text", F.lit("\0"), F.lit(" ")), "\n")
    # A null character, which no line has, goes before each line of another level than the line above.
    levelled = F.transform(lines, lambda line: F.struct(quote_level(line).alias("level"), line.alias("text")))
    joined = F.transform(F.array(levelled), lambda all_lines: F.array_join(F.transform(all_lines, lambda line, i: F.concat(
        F.when(line["level"] == F.get(all_lines, i - 1)["level"], F.lit("\n")).otherwise(F.lit("\0")), line["text"])), ""))[0]
    quoting = messages.where(F.col("text").rlike(r"(?m)^[\x20\t]*>"))
    found = quoting.select("conv_id", "turn", F.explode(F.split(joined, "\0")).alias("passage"))
    return found.select("conv_id", "turn", quote_level(F.col("passage")).alias("level"), "passage").where("level > 0")


def _keys(text: Column) -> Column:
    """Hashes of the whole text and of each of its lines, with the length of what was hashed."""
    parts = F.filter(F.transform(F.concat(F.array(text), F.split(text, "\n")), normalised), lambda t: t != "")
    return F.explode(F.array_distinct(F.transform(parts, lambda t: F.struct(F.xxhash64(t).alias("key"), F.length(t).alias("chars")))))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and what that message answers, ``to_conv_id`` and ``to_turn``.

    A quoted passage points to the earliest message of its conversation that has
    the same words as a whole or in a line; one that no earlier turn has, to the first
    conversation with a message of exactly the whole passage, or to the last one if the
    first is the passage's own. Of several, the least deeply quoted counts, then
    the one with most words in common.
    """
    quotes = _quoted_passages(messages).select("conv_id", "turn", "level", F.xxhash64(normalised(F.col("passage"))).alias("all"), _keys(F.col("passage")).alias("k"))
    quotes = quotes.groupBy("conv_id", "turn", "level", "k.key", "k.chars").agg(F.bool_or(F.col("k.key") == F.col("all")).alias("entire"))
    quotes = stored(quotes, "quotes")
    wanted = quotes.select("key").distinct()
    own = messages.select("conv_id", "turn", own_words(F.col("text")).alias("own"))
    lines = own.select("conv_id", "turn", _keys(F.col("own")).alias("k")).select("conv_id", "turn", "k.key")
    lines = lines.join(wanted, "key", "left_semi").groupBy("conv_id", "key").agg(F.min("turn").alias("to_turn"))
    whole = own.select("conv_id", "turn", F.xxhash64(normalised(F.col("own"))).alias("key")).join(wanted, "key", "left_semi")
    ends = F.min(F.struct("conv_id", "turn")).alias("first"), F.max(F.struct("conv_id", (-F.col("turn")).alias("back"))).alias("last")
    whole = whole.groupBy("key").agg(*ends)
    found = quotes.join(lines, ["conv_id", "key"], "left").join(whole, "key", "left")
    near = F.when(F.col("to_turn") < F.col("turn"), F.struct("conv_id", F.col("to_turn").alias("turn")))
    last = F.struct(F.col("last.conv_id").alias("conv_id"), (-F.col("last.back")).alias("turn"))
    far = F.when(F.col("first.conv_id") != F.col("conv_id"), F.col("first")).when(F.col("last.conv_id") != F.col("conv_id"), last)
    found = found.withColumn("to", F.coalesce(near, F.when(F.col("entire"), far))).where("to is not null")
    ranked = found.groupBy("conv_id", "turn", "level", "to").agg(F.sum("chars").alias("chars"))
    best = ranked.groupBy("conv_id", "turn").agg(F.min_by("to", F.struct("level", -F.col("chars"), "to")).alias("to"))
    return best.select("conv_id", "turn", F.col("to.conv_id").alias("to_conv_id"), F.col("to.turn").alias("to_turn"))


def _chains(links: DataFrame) -> tuple[DataFrame, int]:
    """For each message with a link where its chain of replies began (``up``) and how far up that is (``depth``).

    Each pass doubles how far up the chain ``up`` points. Chains that begin somewhere
    end one after another, so once a pass ends none, those still ``open`` run into a
    circle; their number is returned too.
    """
    up = F.struct(F.col("to_conv_id").alias("conv_id"), F.col("to_turn").alias("turn"))
    chain = links.select(F.struct("conv_id", "turn").alias("node"), up.alias("up"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    before, still = -1, chain.count()
    while still and still != before:
        above = chain.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = chain.where("open").join(above, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("open")
        )
        chain = stored(moved.union(chain.where("not open")), "chain")
        before, still = still, chain.where("open").count()
    return chain, still


def _circle_starts(links: DataFrame, circling: DataFrame, size: int) -> DataFrame:
    """The first message, by conversation and turn, of each circle that the ``size`` messages ``circling`` run into."""
    up = F.struct(F.col("to_conv_id").alias("conv_id"), F.col("to_turn").alias("turn"))
    ring = links.select(F.struct("conv_id", "turn").alias("node"), up.alias("up")).join(circling, "node", "left_semi")
    ring = stored(ring.withColumn("low", F.col("node")), "ring")
    # After as many steps as there are messages, every ``up`` lies in a circle and ``low`` is the least message passed.
    for _ in range(size.bit_length()):
        above = ring.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("low").alias("lower"))
        ring = stored(ring.join(above, "up").select("node", F.col("next").alias("up"), F.least("low", "lower").alias("low")), "ring")
    inside = ring.select(F.col("up").alias("node")).distinct()
    return ring.where("node = low").join(inside, "node", "left_semi").select("node.conv_id", "node.turn")


def order_replies(messages: DataFrame) -> DataFrame:
    """Every message of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) with its place in a conversation.

    ``text`` loses its quotes. ``to_conv_id`` and ``to_turn`` name the message it
    answers, if it quotes one; ``thread_id`` is the conversation in which that chain of
    replies began, ``depth`` the number of replies since. Sorted by
    ``thread_id``, ``depth`` and ``turn``, each message follows what it answers.
    Where messages answer each other in a circle, its first one answers none.

    Messages without quotes stay in their own conversation at depth 0. Null and
    empty texts have no quotes and stay as they are; rows that share
    conversation and turn share the links; extra columns are dropped.
    """
    usable = messages.where("text is not null and conv_id is not null and turn is not null")
    links = stored(reply_links(usable), "replies")
    chain, circling = _chains(links)
    if circling:
        starts = _circle_starts(links, chain.where("open").select("node"), circling)
        links = stored(links.join(starts, ["conv_id", "turn"], "left_anti"), "replies")
        chain, _ = _chains(links)
    places = chain.select("node.conv_id", "node.turn", F.col("up.conv_id").alias("thread_id"), "depth").join(links, ["conv_id", "turn"])
    found = messages.select("conv_id", "turn", "role", own_words(F.col("text")).alias("text")).join(places, ["conv_id", "turn"], "left")
    return found.select(
        "conv_id", "turn", "role", "text", "to_conv_id", "to_turn",
        F.coalesce("thread_id", "conv_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
