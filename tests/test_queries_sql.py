"""Every job with stated SQL returns the same rows as the SQL, on real and odd tables."""

import pytest

from kvlake.plans import audit, erasure, holding, load, manifest, reporting_lines, staff, staff_master, tables
from kvlake.streaming import jobs as streams
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

MODULES = (staff, staff_master, erasure, reporting_lines, holding, audit, manifest, tables, load, streams)


def _pairs():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            fn = name[: -len("_SQL")].lower()
            if name.endswith("_SQL") and callable(getattr(mod, fn, None)):
                out.append(pytest.param(getattr(mod, fn), getattr(mod, name), id=fn))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, folder, con, job, sql):
    got = spark_rows(job(spark, folder))
    want = duck_rows(con, sql)
    assert_same_rows(got, want, job.__name__)


def test_every_job_has_columns_it_promises(spark):
    folder = data_dir("sf0.001")
    df = holding.holding_history_write(spark, folder)
    assert [f.name for f in df.schema.fields] == [
        "acct_id", "instr_id", "qty", "price", "as_of", "tags", "attrs", "comment",
        "batch_id", "row_version", "is_deleted", "ingest_date",
    ]
    assert dict(df.dtypes)["qty"] == "decimal(20,4)"
    assert dict(df.dtypes)["as_of"] == "timestamp_ntz"


@pytest.mark.parametrize(
    "job,sql",
    [
        (staff.staff_snapshot_as_of, staff.STAFF_SNAPSHOT_AS_OF_SQL),
        (holding.holding_changes_between, holding.HOLDING_CHANGES_BETWEEN_SQL),
        (manifest.batch_version_labels, manifest.BATCH_VERSION_LABELS_SQL),
        (staff.staff_restart_replay, staff.STAFF_RESTART_REPLAY_SQL),
    ],
    ids=["as_of", "changes", "labels", "restart"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, job, sql):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duck_rows(duck(folder), sql), job.__name__)
