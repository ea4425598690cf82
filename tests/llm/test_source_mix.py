"""Source targets against a plain loop, and how close the mix comes to them."""

import random

import pytest

from drover.llm.source_mix import mix_sources, take_mix


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop full sources, share again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, found = sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        for s in full or open_:
            found[s] = most * sizes[s] if full else weight[s] * level
        if not full:
            break
        left -= sum(found[s] for s in full)
        open_ -= full
    return found


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    sources = [None, "a", "b", "é", "Z", "zz"][: 3 + seed]
    docs = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choices(sources, [50, 3, 9, 9, 9, 2][: 3 + seed])[0]) for i in range(1500)]
    docs += [(9000, None, "a"), (None, "x y", "b"), (None, "x y", "b")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    rows = mix_sources(df).collect()
    assert len(rows) == len(docs)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    want = targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 60
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(df.repartition(5)).collect()))


def test_taken_documents_are_repeated_whole(spark):
    df = spark.createDataFrame([(i, "one two three", s, "e") for s in "ab" for i in range(ord(s), ord(s) + 20)], "doc_id bigint, text string, source string, size string")
    mixed = take_mix(df)
    assert mixed.columns == df.columns
    assert abs(mixed.count() - 40) <= 2


def test_empty_and_wordless_tables(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(df).collect() == []
    df = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id bigint, text string, source string")
    assert [r.size for r in mix_sources(df).collect()] == [0, 0]


def test_longer_documents_are_likelier_and_columns_may_clash(spark):
    docs = [(i, " ".join(["w"] * (5 if i % 2 else 200)), "ab"[i % 20 == 0], i, i) for i in range(4000)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string, wanted int, inclusion int")
    rows = [r for r in mix_sources(df).collect() if r.source == "a"]
    assert all(r.wanted == r.inclusion == r.doc_id for r in rows)
    mean = lambda size: sum(r.copies for r in rows if r.size == size) / sum(r.size == size for r in rows)
    assert rows[0].target < rows[0].source_size and mean(5) < mean(200) < 1
