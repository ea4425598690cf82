"""Score the quality of texts by how well good and bad examples help to compress them.

A compressor that knows a dictionary of good text shortens good text more than
one that knows bad text, and the other way round. The difference of the two
compressed sizes, divided by their sum, is turned into a probability by a
logistic curve fitted to labelled documents that are not in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drover.llm.common import labelled_sample, stored, text_or_empty

# Texts are compressed in blocks, so that the dictionaries count in every part of a long text.
BLOCK = 1024
DICTIONARY_BYTES = 112 << 10
# Code points of the pieces of text that a dictionary is made from.
PIECE = 512
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the logistic curve over the normalised size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


def build_dictionary(pieces: list[bytes]) -> bytes:
    """What occurs in many of the pieces; the pieces themselves if they are too few to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:DICTIONARY_BYTES]


def compressed_bytes(text: str, compressor: zstandard.ZstdCompressor) -> int:
    """Compressed size of the whole text, block by block."""
    data = text.encode()
    return sum(len(compressor.compress(data[at : at + BLOCK])) for at in range(0, len(data), BLOCK))


def size_difference(spark: SparkSession, text: Column, model: CompressionModel) -> Column:
    """(bad - good) / (bad + good) of the text's two compressed sizes; 0 for a null or empty text."""
    shared = spark.sparkContext.broadcast((model.good, model.bad))

    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = map(_compressor, shared.value)
        for texts in batches:
            sizes = [(compressed_bytes(t.as_py(), good), compressed_bytes(t.as_py(), bad)) for t in texts]
            yield pa.array([(b - g) / max(b + g, 1) for g, b in sizes], pa.float64())

    return difference(F.coalesce(text, F.lit("")))


def fit(docs: DataFrame, labels: DataFrame, documents: int = 20_000, pieces: int = 12_000) -> CompressionModel:
    """A model from at most ``documents`` random labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Half of the
    documents, told apart by a hash of the id, feed the dictionaries: from each
    class a random sample of at most ``pieces`` pieces of text. The others set
    the curve; only their size differences reach the driver. Without both classes
    the model scores 0.5 everywhere.
    """
    rows = stored(labelled_sample(docs, labels, documents).withColumn("text", text_or_empty()), "labelled")
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("text")), F.lit(PIECE))
    cut = rows.where(~for_curve & (F.col("text") != "")).select(
        "quality", F.explode(F.transform(starts, lambda at: F.substring("text", at, F.lit(PIECE)))).alias("piece")
    )
    dictionary = {}
    for quality in (1, 0):
        sample = cut.where(F.col("quality") == quality).orderBy(F.xxhash64("piece"), "piece").limit(pieces).collect()
        dictionary[quality] = build_dictionary([r.piece.encode() for r in sample])
    if min(map(len, dictionary.values())) < 8:
        return CompressionModel(b" " * 8, b" " * 8, 0.0, 0.0)
    model = CompressionModel(dictionary[1], dictionary[0])
    difference = size_difference(docs.sparkSession, F.col("text"), model)
    points = np.array(rows.where(for_curve).select(difference, F.col("quality").cast("double")).collect(), dtype=float).reshape(-1, 2)
    return CompressionModel(model.good, model.bad, *logistic_curve(points[:, 0], points[:, 1]))


def logistic_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic regression of ``y`` on ``x``, by Newton's method with a slight ridge."""
    if len(x) == 0 or y.min() == y.max():
        return 0.0, 0.0
    scale = max(float(np.abs(x).max()), 1e-9)
    design = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * w
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        move = np.linalg.solve(bend, slope)
        w += move
        if np.abs(move).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Adds ``size_difference`` and ``score`` (0 to 1, higher is better) to ``docs``.

    Reads every whole ``text`` and nothing else. Null and empty texts have no
    size difference and get the curve's value at 0.
    """
    docs = docs.drop("size_difference", "score")
    docs = docs.withColumn("size_difference", size_difference(docs.sparkSession, F.col("text"), model))
    return docs.withColumn("score", 1 / (1 + F.exp(-(F.col("size_difference") * model.slope + model.offset))))
