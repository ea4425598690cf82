"""Vector links against all cosines in double precision."""

import numpy as np

from drover.llm.embedding_duplicates import link_vectors, quantise, similar_pairs


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((300, 32))
    x = np.concatenate([centres[rng.integers(0, 300, 900)] + 0.18 * rng.standard_normal((900, 32)), np.repeat(centres[:1], 40, 0) + 0.01 * rng.standard_normal((40, 32))])
    x = np.concatenate([x, x[:5], x[:5] * 2]).astype(np.float32)
    y = unit(x.astype(float))
    linked = y @ y.T >= 0.95
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(x))
    while True:
        new = np.array([min(lowest[i], *lowest[linked[i]]) if linked[i].any() else lowest[i] for i in range(len(x))])
        if (new == lowest).all():
            break
        lowest = new
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert found == {i: (int(linked[i].sum()), int(lowest[i])) for i in range(len(x))}


def test_rounding_never_hides_a_pair():
    rng = np.random.default_rng(1)
    a = unit(rng.standard_normal((200, 16)))
    b = unit(a + rng.standard_normal((200, 16)) * rng.uniform(0, 0.15, (200, 1)))
    i, j = similar_pairs(a, b)
    assert set(zip(i, j)) == set(zip(*np.nonzero(np.einsum("ik,jk->ij", a, b) >= 0.95)))
    codes, scale, error = quantise(a)
    assert (np.linalg.norm(a - codes * scale[:, None], axis=1) <= error).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, nan]), (6, [1.0, inf]), (7, [1.0, 0.0]), (8, [2.0, 0.0]), (8, [2.0, 0.0]), (9, [1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in link_vectors(df).collect())
    assert found == [(0, 0, None)] + [(i, 0, i) for i in range(1, 7)] + [(7, 1, 7), (8, 1, 7), (8, 1, 7), (9, 0, 9)]
    assert link_vectors(df.limit(0)).collect() == []
