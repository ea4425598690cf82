"""Spelling variants against comparing every word with all others."""

import random
import re
from collections import Counter

from drover.llm import spelling_variants
from drover.llm.spelling_variants import group_spellings


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c < "\x7f" else c for c in run) for run in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if differ_by_one(w, v))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        found[w] = (form[1] if form else None, n, len(near), -form[0] if form else None)

    def root(w):
        return root(found[w][0]) if found[w][0] else w

    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in found.items()}


def misspelt(rng, word):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randrange(2) :]


def made_up_texts():
    """Made-up words over few letters, some misspelt several times over, so that many are near each other."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abc", k=rng.randrange(5, 10))) for _ in range(150)]
    weights = [1] * len(words)
    for _ in range(3):
        for word, weight in list(zip(words, weights)):
            words.append(misspelt(rng, word))
            weights.append(weight * rng.choice([1, 6, 7]))
    drawn = rng.choices(words, weights, k=30_000)
    drawn = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w in drawn]
    texts = [rng.choice([" ", ", ", "1", "\n"]).join(drawn[i : i + 100]) for i in range(0, len(drawn), 100)]
    return [None, "", "ÀÉ×÷ßÿ " * 5, *texts]


def test_variants_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    want = expected(texts)
    assert sum(form is not None for _, form, *_ in want) > 20
    assert any(form is not None and form != root for _, form, root, *_ in want)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in group_spellings(docs).collect()} == want
    # The same with cells so small that nearly all are split.
    monkeypatch.setattr(spelling_variants, "CELL", 7)
    assert {tuple(r) for r in group_spellings(docs).collect()} == want


def test_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "text string, word string, n int")).collect() == []
