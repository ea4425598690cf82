"""Text statistics against plain counting, and what the learned list rejects, on made-up texts."""

import random
import re

import numpy as np

from drover.llm.quality_rules import COUNTS, SHARES, fit_rules, judge_quality, learn_rules, text_counts


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_match_plain_counting():
    rng = random.Random(1)
    pieces = ["a", "b", "é", "A#", " ", "\n", "\t", "\x0b", "\x85", "　", "𝄞", "a b a b", "|", "x\n"]
    for text in ["", "a a a a"] + [" ".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]:
        assert text_counts(text)[:5] == counted(text), repr(text)


def made_up(rng, bad):
    words = [rng.choice("abcdefgh") + str(rng.randrange(5000)) for _ in range(rng.randrange(60, 200))]
    return " ".join(w.upper() + "!!" if bad == 1 else w + "***" if bad == 2 else w for w in words)


def test_learned_list_rejects_what_is_labelled_bad(spark):
    rng = random.Random(3)
    kinds = [i % 6 if i % 6 < 3 else 0 for i in range(900)]
    docs = spark.createDataFrame([(i, made_up(rng, k)) for i, k in enumerate(kinds)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(k == 0)) for i, k in enumerate(kinds[:600])] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    rules = fit_rules(docs, labels)
    found = {r.doc_id: r.kept for r in judge_quality(docs, rules).collect()}
    assert all(found[i] == (kinds[i] == 0) for i in range(600, 900))


def test_noise_teaches_nothing():
    rng = np.random.default_rng(0)
    assert learn_rules({k: rng.random(500) for k in SHARES}, rng.random(500) < 0.2) == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "w " * 60, 3), (2, " ".join(map(str, range(60))), 4)], "doc_id bigint, text string, n_words int")
    found = judge_quality(docs, []).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in found] == [(0, True, False), (0, True, False), (60, True, False), (60, False, True)]
    assert set(COUNTS) < set(found[0].asDict())
    assert fit_rules(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")) == []
