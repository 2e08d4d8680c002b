"""Empty landings give empty results, and versions don't depend on the session's time zone."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kvlake.functions.columns import ntz_literal, version_from_time
from kvlake.plans import audit, staff, tables
from kvlake.plans.landing import Landing
from support import data_dir

JOBS = [
    staff.staff_history_write,
    staff.staff_snapshot,
    staff.staff_index_for_date,
    staff.staff_live_for_latest_date,
    staff.staff_compaction,
    audit.audit_append_by_date,
    audit.audit_rows_for_date,
]


@pytest.mark.parametrize("case", ["no batches", "all rejected"])
def test_jobs_on_a_landing_without_accepted_batches(spark, case):
    full = Landing(spark, data_dir("sf0.001"))
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    batches = full.manifest.withColumn("op", F.lit("unknown"))
    (batches.limit(0) if case == "no batches" else batches).write.parquet(f"{base}/load_batches.parquet")
    for name in ("staff_rows", "audit_rows"):
        full.table(name).limit(50).write.parquet(f"{base}/{name}.parquet")
    for job in JOBS:
        result = job(spark, base)
        assert result.count() == 0, job.__name__
        assert result.columns == job(spark, full.folder).columns


def test_empty_tables_load_as_empty(spark):
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    for name in ("conversations", "events", "lineitem"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    for job in (tables.conversations_keyed_load, tables.append_rows, tables.lineitem_duplicate_keys):
        assert job(spark, base).count() == 0


def test_versions_in_a_zone_that_skips_the_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = {"2024-03-10 02:30:00": 1710037800000, "2024-01-01 00:00:00.001999": 1704067200001, "1969-12-31 23:59:59.999500": -1}
        for text, version in times.items():
            assert spark.range(1).select(version_from_time(ntz_literal(text))).first()[0] == version
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
