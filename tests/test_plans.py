"""The physical plans have the shape that scales: pushdown, pruning, early top-1, no Python."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kvlake.plans import holding, staff, tables
from kvlake.plans.landing import STAFF, Landing, replay
from support import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def staff_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "staff")
    return replay(Landing(spark, data_dir("sf0.001")), STAFF, path)


def test_key_filter_reaches_the_scan(staff_table):
    p = plan(staff_table.snapshot().where(F.col("emp_id") == "E000000001"))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(emp_id,E000000001)" in line for line in pushed)


def test_payload_filter_stays_above_the_ranking(staff_table):
    p = plan(staff_table.snapshot().where(F.col("dept") == "ENG"))
    assert "EqualTo(dept,ENG)" not in p.split("PushedFilters")[1].split("\n")[0]


def test_index_reads_only_key_and_bookkeeping_columns(staff_table):
    p = plan(staff_table.index())
    schemas = [line for line in p.splitlines() if "ReadSchema" in line]
    data_scan = [s for s in schemas if "emp_id" in s][0]
    for payload in ("name", "notes", "salary"):
        assert payload not in data_scan


def test_newest_row_is_limited_before_the_shuffle(staff_table):
    p = plan(staff_table.snapshot())
    assert p.count("WindowGroupLimit") >= 2


def test_date_filter_prunes_partitions(staff_table):
    p = plan(staff_table.history().where(F.col("ingest_date") == F.lit("2024-01-10").cast("date")))
    assert "PartitionFilters: [isnotnull(ingest_date" in p


@pytest.mark.parametrize(
    "job",
    [staff.staff_snapshot, holding.holding_market_value, holding.holding_tag_counts, tables.events_latest_per_user],
)
def test_no_python_in_the_plan(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "Python" not in p and "ArrowEval" not in p


def test_date_filter_on_the_snapshot_does_not_prune(staff_table):
    """Pruning dates before ranking would bring back versions a later date replaced."""
    snap = staff_table.snapshot(with_meta=True)
    p = plan(snap.where(F.col("ingest_date") == F.lit("2024-01-10").cast("date")))
    scans = [line for line in p.splitlines() if line.startswith("PartitionFilters")]
    assert all("ingest_date" not in line for line in scans)


def test_reports_read_only_the_columns_they_use(spark):
    p = plan(holding.holding_market_value(spark, data_dir("sf0.001")))
    row_scans = [line for line in p.splitlines() if line.startswith("ReadSchema") and "instr_id" in line and "batch_id" in line]
    assert row_scans and any("qty" in scan for scan in row_scans)
    assert all("comment" not in scan and "tags" not in scan for scan in row_scans)


def test_house_account_filter_reaches_the_scan(spark):
    p = plan(holding.holding_hot_account_summary(spark, data_dir("sf0.001")))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(acct_id,9007199254740993)" in line for line in pushed)
