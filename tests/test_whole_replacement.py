"""Publishing whole datasets, compacting single dates and matching events with records."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from kvlake import BatchRejected, KeyedTable
from kvlake.operators.as_of import as_of
from kvlake.sources.published import PublishedDataset
from kvlake.streaming.landed import LandedStreamApplier


def new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "data")


def test_a_failed_check_keeps_what_was_published_before(spark):
    dataset = PublishedDataset(spark, new_folder())
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.publish(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), ["id"])
    for bad in ([(1, "x"), (1, "x")], [(None, "x")]):
        with pytest.raises(BatchRejected):
            dataset.publish(spark.createDataFrame(bad, "id long, v string"), ["id"])
        assert sorted(map(tuple, dataset.read().collect())) == [(1, "a"), (2, "b")]
    dataset.publish(dataset.read().where("id = 2").withColumn("w", F.lit(0)), ["id"])  # made from what it replaces
    assert list(map(tuple, dataset.read().collect())) == [(2, "b", 0)]


def data_files(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files if "ingest_date=" in d}


def test_compacting_dates_leaves_other_files_alone(spark, monkeypatch):
    table = KeyedTable(spark, new_folder(), ["id"])
    for day in (1, 2, 3):
        for version in (10 * day, 10 * day + 1):
            rows = [(i, f"v{version}") for i in range(day, 6)]
            table.upsert(spark.createDataFrame(rows, "id long, v string"), version, f"2024-01-0{day}")
    table.delete(spark.createDataFrame([(4,)], "id long"), 40, "2024-01-01")
    before, snapshot = table.history().count(), sorted(map(tuple, table.snapshot().collect()))
    files = data_files(table.path)
    day = table.history().agg(F.min("ingest_date")).first()[0]

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_commit", stop)
        with pytest.raises(RuntimeError):
            table.compact_dates([day])
    assert table.history().count() == before

    table.compact_dates([day])
    per_day = {str(r.ingest_date): r["count"] for r in table.history().groupBy("ingest_date").count().collect()}
    assert per_day == {"2024-01-01": 2, "2024-01-02": 8, "2024-01-03": 6}  # the row of id 1 and the tombstone are left
    assert sorted(map(tuple, table.snapshot().collect())) == snapshot
    assert files.items() <= data_files(table.path).items()
    assert all("ingest_date=2024-01-01" in f for f in data_files(table.path).keys() - files.keys())
    table.upsert(spark.createDataFrame([(4, "back")], "id long, v string"), 50, "2024-01-01")
    assert table.snapshot().where("id = 4").first().v == "back"
    table.compact_dates([day])
    assert table.history().where("ingest_date = '2024-01-01'").count() == 3
    assert sum(r.stored_rows for r in table.storage_by_date().collect()) == table.history().count()


def test_events_meet_the_record_of_their_time(spark):
    history = [(k, v, f"{k}{v}", v % 7 == 0) for k in "ab" for v in range(k == "b", 400, 3)]
    events = [(k, at, i) for k in ("a", "b", "c", None) for i, at in enumerate([*range(-5, 420, 2), 4, 4, None])]
    found = as_of(
        spark.createDataFrame(events, "k string, at long, record_no int").repartition(3),
        F.col("at"),
        spark.createDataFrame(history, "k string, row_version long, v string, is_deleted boolean"),
        ["k"],
        ["v"],
        block_ms=50,
    )
    want = []
    for k, at, i in events:
        fit = [h for h in history if h[0] == k and at is not None and h[1] <= at]
        want.append((k, at, i, max(fit, key=lambda h: h[1])[2] if fit else None))
    assert sorted([(r.k, r.at, r.record_no, r.record and r.record.v) for r in found.collect()], key=str) == sorted(want, key=str)


def test_a_busy_key_is_spread_over_time(spark):
    events = spark.range(20_000).select(F.lit("a").alias("k"), F.col("id").alias("at"))
    history = spark.range(0, 20_000, 7).select(F.lit("a").alias("k"), F.col("id").alias("row_version"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = as_of(events, F.col("at"), history, ["k"], [], block_ms=100)
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(per_task) < 12_000 and sum(per_task) == 20_000


def test_a_session_without_a_shared_folder_can_write():
    code = """
from pyspark.sql import SparkSession
from kvlake.session import new_work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext._jsc.sc().conf().remove("spark.checkpoint.dir")
path = new_work_dir(spark, "x")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3 and new_work_dir(spark, "y").rsplit("/", 2)[0] == path.rsplit("/", 2)[0]
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})


def test_the_table_is_current_after_every_part_of_a_stream(spark):
    """Two batches of one instant: the first, once it lands, takes the place of the second."""
    from kvlake.plans.landing import STAFF, Landing

    base = tempfile.mkdtemp(prefix="kvlake-test-")
    at = "TIMESTAMP_NTZ '2024-01-01 00:00:00.0001'"
    manifest = spark.sql(f"SELECT id AS batch_id, 'staff' AS target, 'upsert' AS op, {at} AS arrived_at, 'f' AS source_file, 'me' AS submitted_by FROM range(1, 3)")
    manifest.write.parquet(f"{base}/load_batches.parquet")
    rows = spark.createDataFrame([(2, 1, "a", "2a"), (2, 2, "b", "2b"), (1, 2, "c", "1c"), (1, 1, "a", "1a")], "batch_id long, line_no int, emp_id string, name string")
    rows.write.parquet(f"{base}/staff_rows.parquet")
    receipts = spark.createDataFrame([(1, 2), (2, 1)], "batch_id long, declared_rows long")
    applier = LandedStreamApplier(Landing(spark, base), STAFF, f"{base}/table", f"{base}/staging", receipts)
    seen = []
    for part, where in enumerate(["name = '2b'", "name = '2a'", "name = '1c'", "name = '1a'", "name = '1a'"]):
        applier(rows.where(where), min(part, 3), "stream")  # the last part comes twice, as after a restart
        seen.append((sorted(r.name for r in applier.current().collect()), [r.name for r in applier.late_rows().collect()], applier.incomplete().count()))
    assert seen == [([], [], 2), (["2a"], ["2b"], 1), (["2a"], ["2b"], 1), (["1a", "1c"], [], 0), (["1a", "1c"], [], 0)]
