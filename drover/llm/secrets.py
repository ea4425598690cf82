"""Find credentials in texts, by their known forms and by how random a string looks.

Everything is built-in column expressions on one row at a time: no shuffle, no
Python. Offsets count code points; a span's end is exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drover.llm.common import set_apart, text_or_empty

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
# Strings long enough to be a key, in the alphabets that keys are written in, widest first. A key can
# have separators in it or stand between them, so a string is judged as a whole and by its parts.
CANDIDATES = (r"[A-Za-z0-9+/_=-]{20,}", r"[A-Za-z0-9]{20,}", r"[0-9a-fA-F]{20,}")

# Kinds of span in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Character classes of candidates with the bits per character from which a window of 20 looks random.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.8))

# Parts of strings that look random but are known to be harmless: identifiers in UUID form, integrity
# hashes that pages publish on purpose, the secret key of documentation pages, and placeholders and
# runs of the alphabet or of digits with the letters and digits around them.
ALLOWED = (
    r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])sha256-(?:[0-9a-fA-F]{64}|[A-Za-z0-9+/]{43}=?)",
    r"(?<![A-Za-z0-9])sha384-(?:[0-9a-fA-F]{96}|[A-Za-z0-9+/]{64})",
    r"(?<![A-Za-z0-9])sha512-(?:[0-9a-fA-F]{128}|[A-Za-z0-9+/]{86}(?:==)?)",
    r"(?<![A-Za-z0-9])[A-Za-z0-9+/]{30}EXAMPLEKEY",
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:example|sample|placeholder|changeme|your[_-]?(?:api|key|token)|xxxxx)[A-Za-z0-9]*",
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:abcdefgh|01234567|12345678)[A-Za-z0-9]*",
)

# So many matches are gathered before they are joined with those before, as joining copies them all.
GATHERED = 256

SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def gathered(items: Column, form: str, one: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk through ``items`` and gather arrays: ``at``, where the walk ended, and ``found``, the arrays as one of type ``form``.

    ``one`` takes the place reached and an item, and gives the next place and what to add.
    The walk gathers in blocks, so its time grows with the number of items and not with its square.
    """
    def step(acc: Column, item: Column) -> Column:
        at, added = one(acc["at"], item)
        return F.struct(at.cast("bigint").alias("at"), F.concat(acc["found"], added.cast(form)).alias("found"))

    def block(acc: Column, number: Column) -> Column:
        part = F.slice(items, (number * GATHERED + 1).cast("int"), F.lit(GATHERED))
        walked = F.aggregate(part, F.struct(acc["at"].alias("at"), F.array().cast(form).alias("found")), step)
        return _bound(walked, lambda w: F.struct(w["at"].alias("at"), F.concat(acc["found"], F.array(w["found"])).alias("found")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{form}>").alias("found"))
    blocks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(items) - 1) / GATHERED).cast("int")))
    return F.aggregate(blocks, start, block, lambda acc: F.struct(acc["at"].alias("at"), F.flatten(acc["found"]).alias("found")))


def matches_of(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of ``start``, ``end`` and ``value`` (a group of the match)."""
    values = F.regexp_extract_all(text, F.lit(pattern), value_group)
    whole = values if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), 0)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("hit"), values.alias("value"))
    form = "array<struct<start:bigint,end:bigint,value:string>>"

    def one(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        match = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return end, F.when(part["hit"].isNull(), F.array().cast(form)).otherwise(match.cast(form))

    located = _bound(parts, lambda p: gathered(p, form, one)["found"])
    return F.when(F.size(values) > 0, located).otherwise(F.array().cast(form))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` successive characters; -1 for shorter strings.

    The window slides one character at a time. Only the counts of the character
    that leaves and the one that enters change, so each step corrects the sum of
    n*log2(n) by those two terms instead of counting afresh.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    weight = lambda n: F.element_at(weights, (n + 1).cast("int"))
    count = lambda held, char: F.length(held) - F.length(F.replace(held, char, F.lit("")))

    def step(acc: Column, char: Column) -> Column:
        full = F.length(acc["held"]) == window
        leaving = F.substring(acc["held"], 1, 1)
        left = count(acc["held"], leaving)
        rest = F.when(full, F.substring(acc["held"], 2, window)).otherwise(acc["held"])
        entering = count(rest, char)
        total = (
            acc["total"] + F.when(full, weight(left - 1) - weight(left)).otherwise(0.0)
            + weight(entering + 1) - weight(entering)
        )
        held = F.concat(rest, char)
        bits = F.when(F.length(held) == window, math.log2(window) - total / window).otherwise(-1.0)
        return F.struct(held.alias("held"), total.alias("total"), F.greatest(acc["peak"], bits).alias("peak"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(-1.0).alias("peak"))
    return F.aggregate(F.split(string, ""), start, step, lambda acc: acc["peak"])


def looks_random(string: Column) -> Column:
    """True for strings of letters and digits with a window as random as its character class can be."""
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    mixed = string.rlike(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
    return F.when(mixed, peak_entropy(string) >= limit).otherwise(False)


def _spans(matches: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end"))).cast(SPANS)


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, which are in order of their starts; all else keeps its place."""
    def one(at: Column, span: Column) -> tuple[Column, Column]:
        start, end = F.greatest(at, span["start"]), F.greatest(at, span["end"])
        before = F.substring(text, (at + 1).cast("int"), (start - at).cast("int"))
        return end, F.array(before, F.repeat(F.lit(" "), (end - start).cast("int")))

    rest = lambda acc: F.concat(F.array_join(acc["found"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, _bound(gathered(spans, "array<string>", one), rest)).otherwise(text)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` only once in the expression however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Adds ``known_spans`` and ``spans`` to ``docs``: where its ``text`` holds secrets.

    Both are arrays of ``start``, ``kind`` (index into ``KINDS``) and ``end``,
    by start and kind. Known spans are assignments to secret names (values of 8
    characters or more), access keys and long hex runs. ``spans`` adds strings
    that look random in what is left without the known spans and without the
    parts that a pattern of ``allowed`` matches. A null or empty text has none.
    """
    text = text_or_empty()
    docs = docs.withColumns({
        "_assign": F.filter(matches_of(text, ASSIGNMENT, 2), lambda m: F.length(m["value"]) >= 8),
        "_access": matches_of(text, ACCESS_KEY),
        "_hex": matches_of(text, HEX_RUN),
    })
    known = F.array_sort(F.concat(_spans(F.col("_assign"), "assign"), _spans(F.col("_access"), "access"), _spans(F.col("_hex"), "hex")))
    docs = docs.withColumn("known_spans", known)
    # Only texts with a string long enough are searched any further.
    left = F.when(text.rlike(CANDIDATES[0]), _blanked(text, F.col("known_spans"))).otherwise("")
    if allowed:
        harmless = lambda t: _spans(matches_of(t, "|".join(allowed)), "entropy")
        left = _bound(left, lambda t: _blanked(t, harmless(t)))
    found = _bound(left, lambda t: F.concat(*[matches_of(t, pattern) for pattern in CANDIDATES]))
    random = _spans(F.filter(found, lambda m: looks_random(m["value"])), "entropy")
    within = lambda s, k: (k["start"] <= s["start"]) & (s["end"] <= k["end"]) & (k != s)
    widest = lambda spans: F.filter(F.array_distinct(spans), lambda s: ~F.exists(spans, lambda k: within(s, k)))
    docs = docs.withColumn("_random", _bound(random, widest))
    docs = docs.withColumn("spans", F.array_sort(F.concat("known_spans", "_random")))
    return docs.drop("_assign", "_access", "_hex", "_random")


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets become one mark.

    Texts without secrets, null ones included, stay exactly as they are.
    """
    def one(at: Column, span: Column) -> tuple[Column, Column]:
        before = F.substring("text", (at + 1).cast("int"), (span["start"] - at).cast("int"))
        apart = F.when(span["start"] >= at, F.array(before, F.lit(mark))).otherwise(F.array().cast("array<string>"))
        return F.greatest(at, span["end"]), apart

    rest = lambda acc: F.concat(F.array_join(acc["found"], ""), F.substring("text", (acc["at"] + 1).cast("int"), F.length("text")))
    found = find_secrets(set_apart(docs, "text"))
    clean = F.when(F.size("spans") > 0, _bound(gathered(F.col("spans"), "array<string>", one), rest)).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
