"""Replays and streams that stop part way must end as one uninterrupted run would."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kvlake.plans import holding, staff
from kvlake.plans.landing import HOLDING, STAFF, Landing, replay
from kvlake.plans.table import KeyedTable
from kvlake.streaming.landed import LandedStreamApplier, landed_row_stream, start
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows


class Crash(RuntimeError):
    pass


def test_replay_crashing_before_commit_is_redone_without_duplicates(spark, monkeypatch):
    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "staff")
    replay(landing, STAFF, path, max_batches=2)

    real_commit = KeyedTable._commit

    def dying_commit(self, *args, **kwargs):
        raise Crash("stopped after the data files were written")

    monkeypatch.setattr(KeyedTable, "_commit", dying_commit)
    with pytest.raises(Crash):
        replay(landing, STAFF, path, max_batches=3)
    monkeypatch.setattr(KeyedTable, "_commit", real_commit)

    table = KeyedTable(spark, path, ["emp_id"])
    # the uncommitted rows are on disk but invisible
    raw = spark.read.parquet(path).count()
    assert raw > table.history().count()
    table = replay(landing, STAFF, path)
    got = spark_rows(table.history().select(*staff.STAFF_COLUMNS[2:], "batch_id", "row_version", "is_deleted", "ingest_date"))
    want = duck_rows(duck(folder), staff.STAFF_HISTORY_SQL)
    assert_same_rows(got, want, "history after crash and restart")
    # every batch is logged exactly once
    log = table.batch_log()
    assert log.count() == log.select("batch_id").distinct().count() == landing.batches(STAFF).count()


def test_replay_again_is_a_no_op(spark):
    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "holding")
    t = replay(landing, HOLDING, path)
    n = t.history().count()
    seq = t.commits().count()
    replay(landing, HOLDING, path)
    assert t.history().count() == n
    assert t.commits().count() == seq


@pytest.mark.parametrize("first", [0, 1])
def test_stream_applies_batches_whole_whatever_order_rows_come_in(spark, first):
    """Every batch is split over two files, with a restart between them."""
    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    rows = landing.rows(STAFF)
    applier = LandedStreamApplier(landing, STAFF, f"{base}/table", f"{base}/staging")
    for half in (first, 1 - first):
        rows.where(F.col("line_no") % 2 == half).coalesce(1).write.parquet(f"{base}/landing/h{half}")
        stream = landed_row_stream(spark, f"{base}/landing/*/*.parquet", rows.schema)
        start(stream, applier, f"{base}/ckpt").awaitTermination()
    want = duck_rows(duck(folder), staff.STAFF_SNAPSHOT_SQL)
    columns = staff.staff_snapshot(spark, folder).columns
    assert_same_rows(spark_rows(applier.current().select(*columns)), want, "current rows")
    table = applier.finish()
    assert_same_rows(spark_rows(table.snapshot().select(*columns)), want, "streamed snapshot")
    log = table.batch_log()
    assert log.count() == log.select("batch_id").distinct().count()


def test_restart_job_matches_one_run(spark):
    folder = data_dir("sf0.001")
    got = spark_rows(holding.holding_restart_replay(spark, folder))
    want = duck_rows(duck(folder), holding.HOLDING_HISTORY_SQL)
    assert_same_rows(got, want, "restart replay")


def test_reports_see_rows_that_land_between_two_calls(spark):
    folder = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    landing = Landing(spark, folder)
    rows = landing.rows(STAFF)
    landing.manifest.write.parquet(f"{base}/load_batches.parquet")
    rows.where("line_no % 2 = 0").write.parquet(f"{base}/staff_rows.parquet")
    before = staff.staff_history_write(spark, base).count()
    rows.where("line_no % 2 = 1").write.mode("append").parquet(f"{base}/staff_rows.parquet")
    got = spark_rows(staff.staff_history_write(spark, base))
    want = spark_rows(staff.staff_history_write(spark, folder))
    assert len(want) > before
    assert_same_rows(got, want, "history after more rows have landed")


def test_keyless_stream_appends_each_row_once_across_a_restart(spark):
    from kvlake.plans import audit
    from kvlake.plans.landing import AUDIT
    from kvlake.streaming.landed import KeylessStreamAppender

    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    rows = landing.rows(AUDIT)
    appender = KeylessStreamAppender(landing, AUDIT, f"{base}/table")
    halves = [rows.where("pmod(hash(batch_id, event_ts), 2) = 0"), rows.where("pmod(hash(batch_id, event_ts), 2) = 1")]
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{base}/landing/h{i}")
        q = start(landed_row_stream(spark, f"{base}/landing/*/*.parquet", rows.schema), appender, f"{base}/ckpt")
        q.awaitTermination()
    got = spark_rows(appender.table.rows().select(*audit.AUDIT_COLUMNS))
    assert_same_rows(got, duck_rows(duck(folder), audit.AUDIT_APPEND_BY_DATE_SQL), "streamed audit rows")


def test_a_second_checkpoint_on_one_table_hides_no_rows(spark):
    from kvlake.plans.landing import AUDIT
    from kvlake.streaming.landed import KeylessStreamAppender

    landing = Landing(spark, data_dir("sf0.001"))
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    rows = landing.rows(AUDIT)
    appender = KeylessStreamAppender(landing, AUDIT, f"{base}/table")
    for half in (0, 1):
        rows.where(F.col("batch_id") % 2 == half).write.parquet(f"{base}/landing{half}/rows")
        stream = landed_row_stream(spark, f"{base}/landing{half}/*/*.parquet", rows.schema)
        start(stream, appender, f"{base}/ckpt{half}").awaitTermination()
    from kvlake.plans.audit import appended

    assert appender.table.rows().count() == appended(spark, landing.folder).count()
