"""Importing a table from the old storage layout."""

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from kvlake import BatchRejected
from kvlake.plans.old_store import import_old_store, recovered

PAYLOAD = StructType().add("id", "string").add("v", "string")


def test_every_stored_version_arrives_once(spark):
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    days = {
        "20240101": [("a", "a1", "999"), ("b", "b1", "999"), ("a", "a2", "1000")],
        "20240103": [("a", "a3", "20000"), ("A", "other", "20000")],
        "20240103_1": [("a", "a3", "20000")],  # left by a compaction that stopped
        "20240104_1": [("b", "b2", "100000")],  # the copy alone is left
    }
    for day, rows in days.items():
        spark.createDataFrame(rows, "id string, v string, EVENT_TIMESTAMP string").write.parquet(f"{base}/old/{day}")
    index = spark.createDataFrame([("a", "1000"), ("a", "999"), ("b", "999"), ("A", "20000")], "id string, EVENT_TIMESTAMP string")
    before = {(d, f, os.path.getmtime(os.path.join(d, f))) for d, _, files in os.walk(f"{base}/old") for f in files}

    table = import_old_store(spark, f"{base}/old", f"{base}/new", ["id"], PAYLOAD)
    assert table.history().count() == 6
    got = sorted((r.id, r.v, r.row_version, str(r.ingest_date), r.shown_version) for r in recovered(table, index).collect())
    assert got == [
        ("A", "other", 20000, "2024-01-03", 20000),
        ("a", "a3", 20000, "2024-01-03", 1000),
        ("b", "b2", 100000, "2024-01-04", 999),
    ]
    assert before == {(d, f, os.path.getmtime(os.path.join(d, f))) for d, _, files in os.walk(f"{base}/old") for f in files}
    with pytest.raises(BatchRejected):
        table.delete(spark.createDataFrame([("a",)], "id string"), 100000)
    table.delete(spark.createDataFrame([("a",)], "id string"), 100001)
    assert table.snapshot().count() == 2
    with pytest.raises(BatchRejected):
        import_old_store(spark, f"{base}/old", f"{base}/new", ["id"], PAYLOAD)
