"""Stages of the pipeline on small texts that are made up for the tests."""

import corpus_pipeline


def test_one_row_of_repeated_documents_stays_whole(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    near_d = d.rsplit(" ", 1)[0] + " end"
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, d), (4, near_d), (5, e), (5, "other words"), (None, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    left = corpus_pipeline.one_of_each_class(spark, docs, "")
    want = [(1, a), (None, b), (None, c), (3, d), (5, e), (5, "other words"), (None, "")]
    assert sorted([(r.doc_id, r.text) for r in left.collect()], key=str) == sorted(want, key=str)
    whole = corpus_pipeline.without_repeated_passages(spark, left, "")
    assert sorted([(r.doc_id, r.text) for r in whole.collect()], key=str) == sorted(want, key=str)
