"""Periodic runs against trying every period at every place."""

import random
from hashlib import sha256

from drover.llm.periodic_runs import collapse_runs, run_fingerprints


def all_runs(words):
    found = []
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            if end - start >= max(6, 4 * period):
                smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
                if not smaller:
                    found.append((start, end - start, period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "x " * 97, "A a A a A a A a", "é é é é é é"]
    for _ in range(300):
        words = rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(30))
        for _ in range(rng.randrange(4)):
            part = rng.choices("abcdefgh", k=rng.randrange(1, 12))
            words += (part * 9)[: rng.randrange(1, 9 * len(part))] + rng.choices("abc", k=rng.randrange(4))
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    docs = [(i if i % 50 else None, text) for i, text in enumerate(texts)]
    found = collapse_runs(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)).collect()
    assert [r.doc_id for r in found] == [i for i, _ in docs]
    some = 0
    for (_, text), row in zip(docs, found):
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs, text
        assert row.collapsed == collapsed(words, runs)
        some += len(runs)
    assert some > 200


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id bigint, text string, runs int")).collect() == []


def test_fingerprints(spark):
    docs = [(1, "x a b a b a b a b a c c c c c c"), (2, "one two"), (3, None)]
    one, two, three = run_fingerprints(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 10, 6, 1, 6000, digest("1,9,2\n10,6,1\n"), digest("x a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("one two"))
    assert tuple(three)[6:] == (digest(""), digest(""))
