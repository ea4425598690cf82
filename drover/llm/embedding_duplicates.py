"""Find near-duplicate vectors with products of 8-bit numbers and exact checks where those can't decide.

Vectors are dealt into cells by the signs of random projections, several times
over, and a cell is compared tile by tile. Inside a tile every vector is rounded
to 8-bit numbers. The length of what rounding took away bounds how far the
product of two rounded vectors can be from their cosine, so only pairs that may
reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover.llm.common import connected_components, stored

COSINE = 0.95
CELL = 1024
TILE = 1024
MISSED = 1e-4


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit numbers, the scale of each row, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12
    return codes, scale, error


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into the rows of ``a`` and ``b`` (unit length, double precision) with at least this cosine.

    With x = X + e and y = Y + f, X and Y the rounded vectors, x.y differs from
    X.Y by at most |e| |y| + |X| |f|, and |X| is at most 1 + |e|. Sums of 8-bit
    products are whole numbers that 32-bit floats hold exactly up to 1,040
    dimensions, so the fast float product gives the exact whole-number result.
    """
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    rough = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None].astype(kind)
    rough *= sb[None, :].astype(kind)
    bound = (ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-6).astype(kind)
    i, j = np.nonzero(rough + bound >= cosine)
    parts = [slice(at, at + 16_384) for at in range(0, len(i), 16_384)]
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[p]], b[j[p]]) >= cosine for p in parts] or [np.zeros(0, bool)])
    return i[exact], j[exact]


def local_groups(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``size`` points is connected with by the pairs ``i``, ``j``."""
    found = np.arange(size)
    while True:
        lower = np.minimum(found[i], found[j])
        moved = found.copy()
        np.minimum.at(moved, i, lower)
        np.minimum.at(moved, j, lower)
        moved = moved[moved]
        if np.array_equal(moved, found):
            return found
        found = moved


def cell_plan(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """Signs per cell code and number of codes, for cells of about ``CELL`` vectors.

    Two vectors at the threshold's angle agree in one sign with probability
    1 - angle/pi; the number of codes makes the probability that they share no
    cell at all less than ``MISSED``.
    """
    bits = max(1, min(30, round(math.log2(max(2, vectors / CELL)))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with at least this cosine, and a
    component is what links connect, named by its smallest id. Null, empty and
    zero vectors and those with null or non-finite numbers are linked with
    nothing. Vectors of different length are never linked. Equal vectors are
    compared once. Rows that share an id are one vector (the smallest is taken).
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0), F.lit(False)
    )
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "vectors")
    bits, codes = cell_plan(classes.count(), cosine)

    @F.pandas_udf("array<bigint>")
    def cells(embedding: pd.Series) -> pd.Series:
        found = np.empty(len(embedding), dtype=object)
        lengths = embedding.map(len).to_numpy()
        for n in np.unique(lengths):
            planes = np.random.default_rng(n).standard_normal((n, bits * codes))
            at = np.nonzero(lengths == n)[0]
            signs = (np.stack(embedding.iloc[at]).astype(float) @ planes > 0).reshape(len(at), codes, bits)
            found[at] = list((signs * (1 << np.arange(bits))).sum(axis=2) + (int(n) << 32))
        return pd.Series(found)

    placed = stored(classes.withColumn("cells", cells("embedding")), "cells")
    dealt = placed.select("*", F.posexplode("cells").alias("code", "cell"))
    tiles = stored(
        dealt.groupBy("code", "cell").agg(F.count("*").alias("size")).where("size > 1")
        .select("code", "cell", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")),
        "tiles",
    )
    # Each tile of a cell meets itself and each later one, in a group of their own.
    dealt = dealt.join(tiles, ["code", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: F.struct(F.least("tile", k).alias("low"), F.greatest("tile", k).alias("high")))
    dealt = dealt.select("id", "copies", "embedding", "cells", "code", "cell", "tile", F.inline(others))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high, code = int(group["low"].iloc[0]), int(group["high"].iloc[0]), int(group["code"].iloc[0])
        one, two = group[group["tile"] == low], group[group["tile"] == high]
        empty = pd.DataFrame({"id": [], "near": [], "links": []}).astype("int64")
        if one.empty or two.empty:
            return empty

        def unit(part: pd.DataFrame) -> np.ndarray:
            x = np.stack(part["embedding"]).astype(float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            return x / np.linalg.norm(x, axis=1, keepdims=True)

        i, j = similar_pairs(unit(one), unit(two), cosine)
        if low == high:
            i, j = i[i < j], j[i < j]
        # A pair that shares several cells counts in the first of them.
        x, y = np.stack(one["cells"]), np.stack(two["cells"])
        seen = np.zeros(len(i), dtype=bool)
        for k in range(code):
            seen |= x[i, k] == y[j, k]
        i, j = i[~seen], j[~seen]
        if not len(i):
            return empty
        a, b = one["id"].to_numpy()[i], two["id"].to_numpy()[j]
        ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        a_at, b_at = place[: len(a)], place[len(a) :]
        links = np.bincount(a_at, two["copies"].to_numpy()[j], len(ids)) + np.bincount(b_at, one["copies"].to_numpy()[i], len(ids))
        return pd.DataFrame({"id": ids, "near": ids[local_groups(len(ids), a_at, b_at)], "links": links.astype("int64")})

    found = stored(dealt.groupBy("code", "cell", "low", "high").applyInPandas(compare, "id bigint, near bigint, links bigint"), "near")
    groups = connected_components(found.select("id", "near"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    named = rows.join(
        classes.select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "embedding",
    )
    result = vectors.select("vec_id").join(named.drop("embedding"), "vec_id", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
