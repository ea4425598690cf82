"""Removal of repeated passages against looking up every 50 bytes of every text."""

import random

import numpy as np
import pytest

from drover.llm import repeated_passages
from drover.llm.repeated_passages import MATCH, remove_repeated, sort_suffixes


def expected(docs):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - MATCH + 1):
            if i is not None:
                part = data[at : at + MATCH]
                first[part] = min(i, first.get(part, i))
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - MATCH + 1):
            if i is not None and first[data[at : at + MATCH]] < i:
                gone[at : at + MATCH] = b"\1" * MATCH
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        yield i, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)


def made_up_docs(count):
    """Made-up texts that share passages, in part word for word and in part with an edit, and repeat letters."""
    rng = random.Random(count)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(12)] + ["a" * 130, "ab" * 70, "\0" * 60]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 9000, "é" * 30]
    while len(texts) < count:
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage))
            parts += rng.choice([[passage], [passage[:at], passage[at + 1 :]], [passage[at:]], rng.choices(words, k=30)])
        texts.append(rng.choice(["", " "]).join(parts))
    docs = [(i, text) for i, text in enumerate(texts)]
    docs += [(5, "x" * 60), (7, docs[-1][1]), (7, docs[-1][1]), (None, docs[-2][1]), (None, None)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("cell", [16_384, 5])
def test_removed_bytes_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(repeated_passages, "CELL", cell)
    docs = made_up_docs(250 if cell > 5 else 60)
    found = remove_repeated(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    got = [(r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in found]
    assert sorted(got, key=repr) == sorted(expected(docs), key=repr)


def test_suffix_order():
    rng = random.Random(1)
    for letters in (b"a", b"ab", b"abc\0\xff", bytes(range(256))):
        data = bytes(rng.choices(letters, k=700))
        wanted = np.array(rng.choices([True, False], k=700 - MATCH) + [False] * MATCH)
        order = sort_suffixes(data, wanted).tolist()
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        parts = [data[i : i + MATCH] for i in order]
        assert parts == sorted(parts)


def test_no_rows(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id bigint, text string, content int, key int")).collect() == []
