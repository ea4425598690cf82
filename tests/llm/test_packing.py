"""Packed sequences give back every document's tokens and have little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from drover.llm.packing import pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_round_trip_and_padding(spark, vocabulary):
    rng = random.Random(2)
    words = "Tion therean ÉCOLE été don't 1234 $$$ x\ty <|endoftext|>  z   ΑΣ naïve's".split(" ")
    texts = [None, "", " ", "\n\n a  b \n", "word " * 9000] + [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7) * 20) % 3000)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    rows = pack_documents(docs, vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(pieces[i])
        assert sum((p[1] for p in parts), []) == want
        assert {p[2] for p in parts} == {len(want)}
        assert [p[0] for p in parts] == [sum(len(q[1]) for q in parts[:k]) for k in range(len(parts))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    used = sum(r.length for r in rows)
    assert len(sequences) * 2048 <= used * 1.01 + 2 * 2048


def test_odd_ids_and_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a"), (2**60 + 1, "a"), (2**60 + 1, "a")], "doc_id bigint, text string")
    assert sorted(str(r.doc_id) for r in pack_documents(docs, vocabulary).collect()) == [str(2**60 + 1)] * 2 + ["None"]
    assert pack_documents(docs.limit(0), vocabulary).collect() == []
