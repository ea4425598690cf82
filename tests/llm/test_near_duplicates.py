"""Near-duplicate groups against comparing all pairs of shingle sets."""

import random

import pytest

from drover.llm import near_duplicates
from drover.llm.near_duplicates import group_near_duplicates


def groups(docs, words):
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    ids = sorted(sets)
    found = {i: i for i in ids}
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return {i: (len(sets[i]), found[i]) for i in ids}


def family(rng, size, length, edits, vocabulary):
    """Copies of copies, each with a few other words."""
    base = rng.choices(vocabulary, k=length)
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(length)] = rng.choice(vocabulary)
        yield " ".join(copy)
        if rng.random() < 0.4:
            base = copy


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(spark, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)] + ["the"] * 60 + ["of"] * 60
    texts = [None, "", " \n\t", "One", "one ", "one two", "ONE two", "one two three", "é \x85 x", "É \x85 x"]
    for _ in range(25):
        texts += family(rng, rng.randrange(1, 12), rng.randrange(3, 250), 12, vocabulary)
    texts += family(rng, 60, 120, 9, vocabulary)
    docs = list(enumerate(texts, 1))
    rng.shuffle(docs)
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(docs, words)


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs_in_crowded_lists(spark, monkeypatch, words):
    monkeypatch.setattr(near_duplicates, "CROWDED", 0)
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(60)]
    docs = list(enumerate([text for length in (20, 70, 120, 200) for text in family(rng, 40, length, length // 8, vocabulary)], 1))
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(docs, words)


def test_texts_that_share_much_but_too_little_are_not_all_compared(spark, monkeypatch):
    compared = []
    confirmed = near_duplicates.confirmed_pairs
    monkeypatch.setattr(near_duplicates, "confirmed_pairs", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    docs = [(i, " ".join([f"all{k}" for k in range(120)] + [f"own{i}-{k}" for k in range(20)])) for i in range(100)]
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), 1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(100)}
    # The second comparison is that of texts in different groups; all pairs would be 4,950.
    assert compared[1] < 1000


def test_copies_that_are_only_close_to_their_original_are_not_all_compared(spark, monkeypatch):
    compared = []
    confirmed = near_duplicates.confirmed_pairs
    monkeypatch.setattr(near_duplicates, "confirmed_pairs", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    rng = random.Random(3)
    original = [f"w{k}" for k in range(140)]
    docs = [(0, " ".join(original))]
    for i in range(1, 150):
        replaced = set(rng.sample(range(140), 15))
        docs.append((i, " ".join(f"own{i}-{k}" if k in replaced else w for k, w in enumerate(original))))
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), 1).collect()
    assert {r.component_id for r in found} == {0}
    # All pairs would be 11,175.
    assert sum(compared) < 1500, compared


def test_texts_just_below_and_above_the_size_of_a_sketch(spark):
    docs = []
    for i in range(200):
        words = [f"p{i}w{k}" for k in range(78)]
        docs += [(2 * i, " ".join(words[:63])), (2 * i + 1, " ".join(words))]
    found = group_near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), 1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (2, "A B\tc"), (9, None)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in group_near_duplicates(docs, 2).collect() if r.doc_id)
    assert found == [(2, 2, 2), (3, 2, 2), (3, 2, 2), (9, 0, 9)]
    assert group_near_duplicates(docs, 2).where("doc_id is null").collect()[0].component_id is None
    assert group_near_duplicates(docs.limit(0), 2).collect() == []
