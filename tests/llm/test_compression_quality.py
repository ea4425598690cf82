"""The compression classifier on made-up text: held-out accuracy and odd rows."""

import random

import numpy as np

from drover.llm.compression_quality import fit, logistic_curve, score_quality

GOOD = "the river runs past old stone houses while people talk about weather and bread in quiet streets".split()
BAD = "BUY!! NOW!! $$$ free||| click### win*** CASH!! offer%%% HURRY!! deal&&& <<< >>>".split()


def made_up(rng, words):
    return " ".join(rng.choices(words, k=rng.randrange(20, 400)))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, GOOD if i % 4 else BAD), int(i % 4 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit(df, df.where("doc_id < 400"))
    found = score_quality(df.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, "é" * 200_000, "c")], "doc_id bigint, text string, score string")
    model = fit(odd, spark.createDataFrame([], "doc_id bigint, quality int"))
    found = score_quality(odd, model).collect()
    assert [r.score for r in found] == [0.5] * 4
    assert score_quality(odd.limit(0), model).collect() == []


def test_curve_separates_classes():
    x = np.linspace(-1, 1, 200)
    slope, offset = logistic_curve(x, (x + np.sin(50 * x) / 5 > 0.3).astype(float))
    assert slope > 0 and 0.1 < -offset / slope < 0.5
