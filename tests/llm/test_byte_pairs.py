"""Byte-pair encoding against the tiktoken library; the texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken

from kvlake.llm import byte_pairs
from kvlake.llm.byte_pairs import ID_TYPE, SPLIT_PATTERN, PairEncoder, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LETTERS = ["a", "b", "e", "th", "ing", " ", " ", "  ", "\n", "\t", "é", "1", "!", ".", ")", "'s", "\x85", "\xa0", "　", "\x1c", "漢", "\0", "�"]


@pytest.fixture(scope="module")
def reference():
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    return lambda texts: [np.array(encoding.encode_ordinary(t or ""), ID_TYPE).tobytes() for t in texts]


def test_ids_equal_the_library(reference):
    r, encoder = random.Random(4), PairEncoder(RANKS)
    for n in (1, 3, 300):
        for _ in range(600 // n):
            texts = [None if r.random() < 0.05 else "".join(r.choices(LETTERS, k=r.randint(0, 25))) for _ in range(n)]
            assert encoder.encode(texts) == reference(texts)


def test_long_pieces_and_texts(reference):
    r, encoder = random.Random(5), PairEncoder(RANKS)
    letters = ["".join(r.choices("acdeilmnorst", k=k)) for k in (2, 31, 32, 33, 1024, 1025, 40_000)]
    prose = " ".join("".join(r.choices("aeinst", k=r.randint(1, 9))) for _ in range(400_000))  # over 2 MB
    texts = [*letters, "a" * 5000, prose, "\n" * 3000 + " x"]
    ids = encoder.encode(texts)
    assert ids == reference(texts)
    assert [encoder.decode(i).decode() for i in ids] == texts


def test_rows_keep_their_other_columns(spark, reference):
    rows = [(1, "ab cd", "x", 3), (1, "ab cd", "x", 3), (None, None, None, None), (2, "", "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, value int").drop("ids").withColumnRenamed("value", "row")
    found = byte_pairs.encoded(docs, RANKS)
    assert found.columns == ["doc_id", "row", "ids"]
    assert sorted([(r.doc_id, r.row, bytes(r.ids)) for r in found.collect()], key=str) == sorted(
        [(d, v, reference([t])[0]) for d, t, _, v in rows], key=str
    )
    back = byte_pairs.decoded(found, RANKS)
    assert sorted([(r.doc_id, bytes(r.text).decode()) for r in back.collect()], key=str) == sorted([(d, t or "") for d, t, _, _ in rows], key=str)
    assert byte_pairs.decoded(byte_pairs.encoded(docs.limit(0), RANKS), RANKS).count() == 0
