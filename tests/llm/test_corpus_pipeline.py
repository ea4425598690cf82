"""Stages of the corpus pipeline on made-up documents."""

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    docs = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (None, d), (5, ""), (6, None)]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, row string")
    kept = keep_one_of_each_group(spark, df, "")
    assert kept.columns == df.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [(0, b), (1, a), (3, c), (4, d), (5, ""), (6, "")]
