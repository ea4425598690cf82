"""Find stretches of words that repeat periodically, and drop the repetitions.

Dictionary of basic factors: for every power of two all factors of that many words
get names, equal factors the same one. A pair of names of one length makes the name
of the double length, so longer factors cost a sort each and no comparison of words.
Where a factor comes again at equal steps no longer than itself, the step is a
period. Each period is read at the one power of two that is as long as it but not
twice as long; there the places of such factors follow each other without a gap from
the run's first word on, which gives its whole extent at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover.llm.common import in_parts

LEAST_REPEATS = 4
LEAST_WORDS = 6


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of numbers, by start and period.

    A run is a maximal stretch of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS``
    periods. Several texts can be searched at once if a number that occurs nowhere else
    stands after each; ``longest`` is the length of the longest one.
    """
    found = []
    at, names, length = np.arange(len(words)), words, 1
    while LEAST_REPEATS * (length // 2 + 1) <= longest:
        _, names, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = counts[names] > 1
        at, names = at[again], names[again]
        if not len(at):
            break
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        step = np.where(name[1:] == name[:-1], place[1:] - place[:-1], 0)
        steady = (step[1:] == step[:-1]) & (step[1:] <= length) & (step[1:] > length // 2)
        first, period = place[:-2][steady], step[1:][steady]
        order = np.lexsort((first, period))
        first, period = first[order], period[order]
        cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0))
        begins, ends = np.r_[0, cut + 1][: len(first)], np.r_[cut, len(first) - 1][: len(first)]
        found.append(np.stack([first[begins], first[ends] - first[begins] + 2 * period[begins] + length, period[begins]]))
        # The second half of a factor of the double length must come again too.
        named = np.full(len(words) + length, -1)
        named[at] = names
        second = named[at + length]
        at, names = at[second >= 0], (names * len(words) + second)[second >= 0]
        length *= 2
    start, size, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    kept = size >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    order = np.lexsort((period[kept], start[kept]))
    return start[kept][order], size[kept][order], period[kept][order]


def _runs_of_texts(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text, with words numbered from its first."""
    numbers, _ = pd.factorize(np.array([w for words in texts for w in (*words, b"")], dtype=object))
    ends = np.cumsum([len(words) + 1 for words in texts])
    numbers[ends - 1] = len(numbers) + np.arange(len(texts))
    start, length, period = find_runs(numbers, max(map(len, texts)))
    begins = np.r_[0, ends[:-1]]
    bounds = np.searchsorted(start, np.r_[begins, ends[-1]])
    for k, begin in enumerate(begins):
        own = slice(bounds[k], bounds[k + 1])
        yield list(zip((start[own] - begin).tolist(), length[own].tolist(), period[own].tolist()))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that lie in a run after its first period."""
    repeated = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        repeated[start + period : start + length] = True
    return [word for word, drop in zip(words, repeated.tolist()) if not drop]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` has ``start``, ``length`` (in words) and ``period`` of every run by start and
    period, ``collapsed`` the words that no run repeats, joined by one space. Words are
    compared exactly. A null text, and one without words, has no runs and an empty
    ``collapsed``. Every row is judged alone, so repeated rows and null ids change nothing.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            found = list(_runs_of_texts(texts))
            kept = [b" ".join(collapse(words, runs) if runs else words).decode() for words, runs in zip(texts, found)]
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(rows, schema.field("runs").type), pa.array(kept)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def run_fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the one that repeats most, and digests of all runs and of the text left.

    ``exponent_milli`` is how often the period fits into that run, in thousandths; of runs
    that repeat equally often the first counts, then the one with the smallest period. Without
    runs its columns are null.
    """
    found = collapse_runs(docs)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", none, lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
