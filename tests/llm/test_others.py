"""Transcripts, archives and vector search; turns and pages added here are made up for the tests."""

import base64
import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kvlake.llm import archive, chat, neighbours
from kvlake.llm.components import components


def test_only_maximal_conversations_stay(spark):
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, turns in {1: "ab", 2: "abcd", 3: "abcd", 4: "abx", 5: "b", 6: "bcd"}.items() for i, t in enumerate(turns)]
    rows += [(2, 0, "user", "a"), (None, 0, "user", "a"), (7, None, None, None)]  # a repeated row, no id, nothing known
    got = {r.conv_id: (r.n_turns, r.transcript) for r in chat.transcripts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: n for k, (n, _) in got.items()} == {2: 4, 4: 3, 6: 3, 7: 1}
    assert got[4][1] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n<|im_start|>user\nx<|im_end|>"
    assert got[7][1] == "<|im_start|>unknown\n<|im_end|>"


@pytest.mark.parametrize("segment", [archive.SEGMENT_BYTES, 500])
def test_archives_hold_every_page(spark, table, segment):
    start = "WARC/1.1\r\n"
    htmls = [f"{start}ab", f"a\r\n\r\n{start}b\r\n", "", "\r\n", "a\r\n\r\n", None, f"a\r\n\r\n{start}{start}\r\n\r\n\r\n{start}" * 3]
    pages = table("pages").unionByName(spark.createDataFrame([(10**6 + i, None, h) for i, h in enumerate(htmls)], table("pages").schema))
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "archives")
    archive.write_archives(pages.repartition(3), path, segment_bytes=segment)
    first, want = {}, []
    for r in sorted(pages.collect(), key=lambda r: r.page_id):
        payload = (r.html or "").encode()
        origin = first.setdefault(payload, r.page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((r.page_id, len(payload), digest, *(("response", None) if origin == r.page_id else ("revisit", origin))))
    assert sorted(map(tuple, archive.archive_index(spark, path).collect())) == want


def test_archives_keep_repeated_large_pages_apart(spark):
    texts = [(1, "a" * 1200), (1, "a" * 1200), (1, "b" * 1700), (2, "a" * 1200), (None, "c" * 900), (3, "b" * 1700), (4, "d" * 500)]
    pages = spark.createDataFrame([(i, None, t) for i, t in texts], "page_id long, url string, html string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "archives")
    archive.write_archives(pages, path, segment_bytes=500)
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in archive.archive_index(spark, path).collect()]
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for _, t in texts}
    assert sorted(found, key=str) == sorted([(i, len(t), digest[t], 1 if i in (2, 3) else None) for i, t in texts], key=str)
    records = archive.read_chunks(spark, path)
    assert records.agg(F.max(F.octet_length("payload"))).first()[0] == 500
    archive.write_archives(pages.limit(0), path + "-empty")
    assert archive.archive_index(spark, path + "-empty").count() == 0


def test_nearest_vectors(table):
    vectors = table("embeddings")
    rows = [(r.vec_id, np.array(r.embedding, dtype=float)) for r in vectors.collect() if r.embedding and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    ids, data = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    found = neighbours.nearest(vectors, lambda: F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        apart = np.sqrt(((data - data[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, apart)) if ids[i] != query][:10]
        assert len(own) == 10
        assert np.allclose(own.sort_values("rank").score, np.sort(own.score))
        hits += len(set(ids[order]) & set(own.vec_id))
    assert found.query_id.nunique() == (ids % 100 == 0).sum()
    assert hits >= 0.9 * len(found)


def test_crowded_cells_are_split(spark):
    r = np.random.default_rng(2)
    data = r.normal(size=(5000, 200)) * r.uniform(1, 3, (5000, 1))  # the shortest pivots are the nearest of most vectors
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(data)], "node long, vec binary")
    cells = neighbours._cells(nodes, "<f8", len(data)).groupBy("place", "block").count().toPandas()
    assert cells["count"].sum() == 3 * len(data)
    assert cells.groupby("place")["count"].sum().max() > 2 * neighbours.CELL_BLOCK
    assert cells["count"].max() < 1.2 * neighbours.CELL_BLOCK


def test_few_or_equal_vectors(spark):
    rows = [(i, [1.0, 2.0] if i % 2 else [3.0, 1.0]) for i in range(6)] + [(6, None), (8, [0.0, 0.0]), (10, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, lambda: F.col("vec_id") == 0).orderBy("rank")
    assert [r.vec_id for r in found.collect()] == [2, 4, 1, 3, 5]
    assert neighbours.nearest(vectors.limit(0), lambda: F.col("vec_id") == 0).count() == 0


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (103, 101), (200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}
