"""Filter texts by readable quality rules: fixed ones, and a decision list learned from labelled documents.

The learned part is an ordered list of conjunctions such as "upper_share > 0.4
and n_words > 80", each of which rejects a text. Sequential covering finds them
one after another: grow a conjunction of thresholds on one part of the labelled
statistics, prune it on the other, keep it if it is precise enough, and go on
with the bad texts that no rule covers yet.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drover.llm.common import labelled_sample, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
SPACES = b" \t\n\x0b\x0c\r"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# What the learned conditions test: shares, which mean the same for short and long texts.
SHARES = {
    "word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"), "mark_share": ("n_marks", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_words"),
}


class Condition(NamedTuple):
    """``feature`` above (or not above) ``limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.limit) == self.above

    def column(self) -> Column:
        return (F.col(self.feature) > self.limit) if self.above else (F.col(self.feature) <= self.limit)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which occurs twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, total = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text."""
    data = text.encode()
    without = lambda characters: len(data) - len(data.translate(None, characters))
    words = data.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    if b"\n" in data:
        for line in data.split(b"\n"):
            if line.strip():
                repeated_lines += line in seen
                seen.add(line)
    return (
        len(words), len(text) - without(SPACES), without(SYMBOLS), repeated_lines, repeated_words(words),
        sum(map(str.isupper, text)) if not text.isascii() else without(bytes(range(65, 91))), without(MARKS),
    )


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    found = np.array([text_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], names=list(COUNTS))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Adds the ``COUNTS`` and ``SHARES`` of each whole ``text`` to ``docs``; null texts count as empty, with shares of 0."""
    docs = docs.drop(*COUNTS, *SHARES).withColumn("_counts", _counts(F.coalesce("text", F.lit(""))))
    docs = docs.select("*", "_counts.*").drop("_counts")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return docs.withColumns({name: share(*of) for name, of in SHARES.items()})


def base_failed() -> Column:
    """The fixed rules on measured texts: too few words, or most words in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> list[Condition]:
    """Add the condition with most information gain, until no good text is covered or nothing helps."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < longest and (~bad & inside).any():
        was = np.log2(max(bad[inside].mean(), 1e-9))
        best, gain = None, 1e-6
        for feature in SHARES:
            values, marks = table[feature][inside], bad[inside]
            order = np.argsort(values, kind="stable")
            values, marks = values[order], marks[order]
            cuts = np.nonzero(np.diff(values) > 0)[0]
            if not len(cuts):
                continue
            below = np.cumsum(marks)[cuts]
            for above, hits, size in ((False, below, cuts + 1), (True, marks.sum() - below, len(marks) - cuts - 1)):
                gains = hits * (np.log2(np.maximum(hits, 1e-9) / size) - was)
                k = int(gains.argmax())
                if gains[k] > gain:
                    best, gain = Condition(feature, above, float((values[cuts[k]] + values[cuts[k] + 1]) / 2)), gains[k]
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return rule


def _covered(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.all([c.holds(table) for c in rule], axis=0)


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 5, longest: int = 3, most: int = 20
) -> list[list[Condition]]:
    """Rules that reject bad texts, in the order found.

    ``table`` has an array for each of ``SHARES``. A rule stays if, over all rows
    that no earlier rule covers, it covers at least ``least`` bad ones and at
    least this share of what it covers is bad.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    to_prune = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and (bad & left & ~to_prune).any():
        part = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
        rule = _grow(*part(left & ~to_prune), longest)
        held, marks = part(left & to_prune)

        def worth(conditions: list[Condition]) -> float:
            hits = marks[_covered(conditions, held)]
            return (2 * hits.sum() - len(hits)) / len(hits) if len(hits) else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        if not rule:
            break
        covered = _covered(rule, table) & left
        if bad[covered].sum() < least or bad[covered].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = 20_000, **options) -> list[list[Condition]]:
    """Learn rules from at most ``rows`` random labelled documents that pass the fixed rules.

    Only the statistics of those documents reach the driver.
    """
    # Stored first, so that only these documents are measured.
    sample = stored(labelled_sample(docs, labels, rows), "sample")
    measured = measure_texts(sample).where(~base_failed())
    found = measured.select("doc_id", "quality", *SHARES).toPandas().sort_values(["doc_id", *SHARES])
    if found.empty:
        return []
    return learn_rules({k: found[k].to_numpy() for k in SHARES}, found["quality"].to_numpy() == 0, **options)


def rejected_by(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a measured text meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        meets = rule[0].column()
        for condition in rule[1:]:
            meets = meets & condition.column()
        found = F.when(meets, number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Adds the statistics, ``base_failed``, ``rejected_by`` and ``kept`` to ``docs``.

    A text is kept if it passes the fixed rules and meets no learned one. Null
    and empty texts have no words and fail; repeated rows are judged alike.
    """
    measured = measure_texts(docs.drop("base_failed", "rejected_by", "kept"))
    judged = measured.withColumns({"base_failed": base_failed(), "rejected_by": rejected_by(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
