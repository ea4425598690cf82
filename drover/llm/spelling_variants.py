"""Group the spelling variants of words: those that one inserted, deleted or replaced letter makes of a common word.

Bit-sliced position index: for every position and letter one bitset over the
vocabulary tells the words with that letter there. A search walks through the letters
of a word and keeps four bitsets: the words equal so far, and those that differ by a
replaced, a missing or an additional letter, which read the bitsets of the same, the
next and the previous position. So every step compares all words of the index at once.

Two words that differ by one letter agree in their first or in their last letters. The
vocabulary is therefore indexed in cells by its words' first and last letters, which
Spark deals to the tasks; very large cells are split.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover.llm.common import dealt_groups, in_parts, stored, whole_groups

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near word that occurs at least this many times as often.
DOMINANCE = 5
CELL = 16_384
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z in lower case."""
    word = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        hand_on = lambda: pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in in_parts(batches):
            for text in batch["text"].to_pylist():
                counts.update(word.findall((text or "").encode().lower().decode()))
            if len(counts) >= COUNTED:
                yield hand_on()
                counts.clear()
        yield hand_on()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets over ``words`` per position and letter, and per length."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.having: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.of_length: defaultdict[int, int] = defaultdict(int)
        for place, word in enumerate(words):
            bit = 1 << place
            self.of_length[len(word)] |= bit
            for position, letter in enumerate(word):
                self.having[position, letter] |= bit

    def near(self, word: str, unlike: int = 0) -> Iterator[int]:
        """Places of the words that differ from ``word`` by exactly one letter.

        Words that share its first ``unlike`` letters are left out, if that is not 0.
        """
        having = self.having.get
        equal = every = (1 << len(self.words)) - 1
        replaced = added = missing = known = 0
        for position, letter in enumerate(word):
            here = having((position, letter), 0)
            replaced = replaced & here | equal & ~here
            missing = (missing | equal) & having((position + 1, letter), 0)
            added = added & having((position - 1, letter), 0) | equal
            equal &= here
            if position + 1 == unlike:
                known = equal
        length = len(word)
        of_length = self.of_length.get
        found = replaced & of_length(length, 0) | (missing | equal) & of_length(length + 1, 0) | added & of_length(length - 1, 0)
        found &= every & ~known
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``word`` of the most common near word) of each word that has one.

    ``vocabulary`` has distinct words of at least ``least_letters`` letters, and ``n``.
    Of near words that are equally common the first in code-point order is the best.
    """
    known = max(1, least_letters // 2)
    ends = F.array(F.concat(F.lit("<"), F.substring("word", 1, known)), F.concat(F.lit(">"), F.expr(f"right(word, {known})")))
    cells = dealt_groups(vocabulary.select("word", "n", F.explode(ends).alias("cell")), "cell", "word", CELL)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", CELL):
            groups = defaultdict(lambda: ([], []))
            columns = (table[name].to_pylist() for name in ("cell", "low", "high", "tile", "word", "n"))
            for cell, low, high, tile, word, n in zip(*columns):
                groups[cell, low, high][tile != low].append((word, n))
            found = []
            for (cell, low, high), (one, two) in groups.items():
                index = PositionIndex([word for word, _ in (one if low == high else two)])
                others = one if low == high else two
                met = defaultdict(list)
                for word, n in one:
                    for place in index.near(word, known if cell[0] == ">" else 0):
                        other, m = others[place]
                        met[word].append((-m, other))
                        if low != high:
                            met[other].append((-n, word))
                found += [(word, len(near), -min(near)[0], min(near)[1]) for word, near in met.items()]
            word, n_near, n, best = zip(*found) if found else ((),) * 4
            yield pa.record_batch(
                [pa.array(word, pa.string()), pa.array(n_near, pa.int64()), pa.array(n, pa.int64()), pa.array(best, pa.string())],
                names=["word", "n_near", "n", "best"],
            )

    found = cells.mapInArrow(compare, "word string, n_near bigint, n bigint, best string")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("best").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word leads to if forms are followed to the last.

    ``forms`` has ``word`` and ``form``, without circles. Every pass doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        onward = roots.join(onward, "root", "left")
        roots = stored(onward.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts (``text``) with the spelling that each is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each run of
    at least ``least_letters`` letters that occurs ``least_count`` times or more, A-Z in
    lower case. Near words differ by exactly one inserted, deleted or replaced letter.
    ``form`` is the most common near word (the first in code-point order of several) if it
    occurs ``DOMINANCE`` times as often, else null; ``root`` follows forms to the last, or is
    the word itself. Null and empty texts have no words; repeated rows count as often as
    they occur.
    """
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words, least_letters), "word", "left")
    variant = F.col("best.n") >= DOMINANCE * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("best")).alias("best"))
    near = stored(near.select("word", "n", "n_near", F.col("best.word").alias("form"), F.col("best.n").alias("form_n")), "near")
    rooted = near.join(last_forms(near.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
