"""Header CSV written by the library reads back unchanged with an all-text schema.

The values are made up for the test to cover what CSV usually mangles.
"""

import os
import tempfile

from kvlake.sources.parquet import read_csv_batch, write_csv_batch

AWKWARD = [
    ("1", "  padded  ", "comma, inside"),
    ("2", 'say "hi"', "O'Brien"),
    ("3", "line one\nline two", "tab\there"),
    ("4", "Zoë Ångström", "東京"),
    ("5", None, "trailing space "),
    ("6", "", "x"),
]


def test_awkward_text_survives_a_csv_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, "id string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "csv")
    write_csv_batch(df, path)
    back = {r.id: (r.a, r.b) for r in read_csv_batch(spark, path, ["id", "a", "b"]).collect()}
    for i, a, b in AWKWARD:
        got_a, got_b = back[i]
        assert got_b == b
        if a == "":
            assert got_a in ("", None)  # an empty string may come back as NULL
        else:
            assert got_a == a


def test_one_folder_per_batch(spark):
    df = spark.createDataFrame([(7, "x"), (7, "y"), (8, "z")], "batch_id bigint, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "csv")
    write_csv_batch(df, path, partition_by=["batch_id"])
    assert sorted(d for d in os.listdir(path) if d.startswith("batch_id=")) == ["batch_id=7", "batch_id=8"]
    back = read_csv_batch(spark, path, ["v"])
    assert sorted((r.batch_id, r.v) for r in back.collect()) == [(7, "x"), (7, "y"), (8, "z")]
