"""The keyed table: the employee scenario and the edge cases it must refuse or survive.

All rows here are invented for the tests.
"""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from kvlake.operators.checks import BatchRejected
from kvlake.plans.table import KeyedTable

EMP = "emp_id bigint, name string, dept string"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def fresh(spark, keys, name="t"):
    return KeyedTable(spark, os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), name), keys)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def employees(spark):
    t = fresh(spark, ["emp_id"])
    t.upsert(spark.createDataFrame([(1, "a", "eng"), (2, "b", "ops"), (3, "c", "eng")], EMP), 1, D1)
    t.upsert(spark.createDataFrame([(2, "b", "eng"), (4, "d", "ops")], EMP), 2, D1)
    t.upsert(spark.createDataFrame([(1, "a", None)], EMP), 3, D2)
    t.delete(spark.createDataFrame([(3,), (3,), (4,), (99,)], "emp_id bigint"), 4, D2)
    t.upsert(spark.createDataFrame([(3, "c", "ops")], EMP), 5, D3)
    return t


def test_employee_snapshot(employees):
    assert rows(employees.snapshot()) == [(1, "a", None), (2, "b", "eng"), (3, "c", "ops")]


def test_employee_history_has_versions_and_tombstones(employees):
    h = employees.history()
    assert h.count() == 10
    assert h.where("is_deleted").count() == 3


def test_snapshot_as_of_earlier_version_is_a_history_prefix(employees):
    from kvlake.operators.versions import current_rows

    h = employees.history().where("row_version <= 2")
    got = rows(current_rows(h, ["emp_id"]).select("emp_id", "name", "dept"))
    assert got == [(1, "a", "eng"), (2, "b", "eng"), (3, "c", "eng"), (4, "d", "ops")]


def test_compaction_keeps_snapshot_and_is_idempotent(spark, employees):
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    once = employees.compact(os.path.join(base, "once"))
    assert once.stored().count() == 3
    assert rows(once.snapshot()) == rows(employees.snapshot())
    assert sorted(r.ingest_date for r in once.stored().collect()) == [D1, D2, D3]
    twice = once.compact(os.path.join(base, "twice"))
    assert rows(twice.stored()) == rows(once.stored())
    # later writes apply to the compacted table as to the original
    twice.upsert(spark.createDataFrame([(5, "e", "ops")], EMP), 6, D3)
    assert (5, "e", "ops") in rows(twice.snapshot())
    assert employees.history().count() == 10


def test_compact_refuses_overlapping_destination(employees):
    for dest in (employees.path, employees.path + "/inside", os.path.dirname(employees.path)):
        with pytest.raises(ValueError):
            employees.compact(dest)
    assert employees.history().count() == 10


def test_index_joins_back_to_current_rows(employees):
    from kvlake.operators.merge import current_versions

    idx = employees.index()
    assert [f.name for f in idx.schema.fields] == ["emp_id", "row_version", "ingest_date"]
    joined = current_versions(employees.history(), idx, ["emp_id"]).select("emp_id", "name", "dept")
    assert rows(joined) == rows(employees.snapshot())


def test_repeated_key_refuses_whole_batch(spark):
    t = fresh(spark, ["emp_id"])
    dup = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "b", "y")], EMP)
    with pytest.raises(BatchRejected) as err:
        t.upsert(dup, 1, D1)
    assert err.value.reason == "repeated_key"
    assert not t.exists()


def test_null_key_and_reserved_column_and_stale_version(spark):
    t = fresh(spark, ["emp_id"])
    with pytest.raises(BatchRejected) as err:
        t.upsert(spark.createDataFrame([(None, "a", "x")], EMP), 1, D1)
    assert err.value.reason == "null_key"
    with pytest.raises(BatchRejected) as err:
        t.upsert(spark.createDataFrame([(1, 5)], "emp_id bigint, row_version bigint"), 1, D1)
    assert err.value.reason == "reserved_column"
    t.upsert(spark.createDataFrame([(1, "a", "x")], EMP), 5, D1)
    with pytest.raises(BatchRejected) as err:
        t.upsert(spark.createDataFrame([(1, "b", "x")], EMP), 5, D1)
    assert err.value.reason == "stale_version"
    assert rows(t.snapshot()) == [(1, "a", "x")]


def test_schema_evolution_added_column_and_refused_type(spark):
    t = fresh(spark, ["emp_id"])
    t.upsert(spark.createDataFrame([(1, "a", "x")], EMP), 1, D1)
    t.upsert(spark.createDataFrame([(2, "b", "y", "Oslo")], EMP + ", city string"), 2, D1)
    assert rows(t.snapshot()) == [(1, "a", "x", None), (2, "b", "y", "Oslo")]
    t.upsert(spark.createDataFrame([(3, "c")], "emp_id bigint, name string"), 3, D1)
    assert (3, "c", None, None) in rows(t.snapshot())
    with pytest.raises(BatchRejected) as err:
        t.upsert(spark.createDataFrame([(4, 1.5, "z")], "emp_id bigint, name double, dept string"), 4, D1)
    assert err.value.reason == "type_change"
    assert t.max_version() == 3


def test_plain_append_to_keyed_table_refused(spark):
    t = fresh(spark, ["emp_id"])
    t.upsert(spark.createDataFrame([(1, "a", "x")], EMP), 1, D1)
    with pytest.raises(BatchRejected):
        KeyedTable(spark, t.path, None).append(spark.createDataFrame([(2, "b", "y")], EMP))


def test_empty_batch_changes_nothing(spark):
    t = fresh(spark, ["emp_id"])
    assert t.upsert(spark.createDataFrame([], EMP), 1, D1) is None
    assert not t.exists()


def test_delete_everything_compact_then_upsert(spark):
    t = fresh(spark, ["emp_id"])
    t.upsert(spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], EMP), 1, D1)
    t.delete(spark.createDataFrame([(1,), (2,)], "emp_id bigint"), 2, D1)
    dest = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "c")
    c = t.compact(dest)
    assert c.snapshot().count() == 0
    assert [f.name for f in spark.read.parquet(dest).schema.fields][:3] == ["emp_id", "name", "dept"]
    c.upsert(spark.createDataFrame([(3, "c", "z")], EMP), 3, D2)
    assert rows(c.snapshot()) == [(3, "c", "z")]


def test_keys_that_only_look_alike_stay_distinct(spark):
    t = fresh(spark, ["k"])
    t.upsert(spark.createDataFrame([(9007199254740992, "a"), (9007199254740993, "b")], "k bigint, v string"), 1, D1)
    t.upsert(spark.createDataFrame([(9007199254740993, "c")], "k bigint, v string"), 2, D1)
    assert rows(t.snapshot()) == [(9007199254740992, "a"), (9007199254740993, "c")]
    s = fresh(spark, ["k"])
    s.upsert(spark.createDataFrame([("1", "a"), ("01", "b"), ("E1 ", "c"), ("e1", "d")], "k string, v string"), 1, D1)
    assert s.snapshot().count() == 4


def test_key_columns_with_dots_and_spaces(spark):
    t = fresh(spark, ["a.b", "c d"])
    schema = "`a.b` bigint, `c d` string, v string"
    t.upsert(spark.createDataFrame([(1, "x", "p"), (1, "y", "q")], schema), 1, D1)
    t.delete(spark.createDataFrame([(1, "x")], "`a.b` bigint, `c d` string"), 2, D1)
    assert rows(t.snapshot()) == [(1, "y", "q")]


def test_nested_and_exotic_payloads_round_trip(spark):
    schema = T.StructType(
        [
            T.StructField("k", T.LongType()),
            T.StructField("s", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])),
            T.StructField("arr", T.ArrayType(T.StringType())),
            T.StructField("m", T.MapType(T.StringType(), T.DoubleType())),
            T.StructField("d", T.DecimalType(20, 4)),
            T.StructField("bin", T.BinaryType()),
            T.StructField("ts", T.TimestampNTZType()),
        ]
    )
    data = [
        (1, Row(a="x", b=1), ["p", None], {"q": 1.5}, decimal.Decimal("-1.2500"), b"\x00\x01", dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        (2, None, [], None, None, None, None),
        (3, Row(a=None, b=None), None, {}, decimal.Decimal("0.0000"), b"", dt.datetime(1969, 12, 31, 23, 59, 59)),
    ]
    t = fresh(spark, ["k"])
    t.upsert(spark.createDataFrame(data, schema), 1, D1)
    got = sorted(t.snapshot().collect(), key=lambda r: r.k)
    assert [tuple(r) for r in got] == [tuple(Row(*d)) for d in data]


def test_snapshot_with_meta_adds_version_and_date_once(employees):
    snap = employees.snapshot(with_meta=True)
    assert snap.columns == ["emp_id", "name", "dept", "row_version", "ingest_date"]
    assert sorted((r.emp_id, r.row_version, r.ingest_date) for r in snap.collect()) == [
        (1, 3, D2), (2, 2, D1), (3, 5, D3)
    ]


def test_only_a_missing_path_reads_as_empty(spark):
    from kvlake.sources.parquet import read_or_empty

    schema = T.StructType([T.StructField("a", T.LongType())])
    missing = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "nothing-here")
    assert read_or_empty(spark, missing, schema).count() == 0
    broken = tempfile.mkdtemp(prefix="kvlake-test-")
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # a corrupt file made up for this test
    with pytest.raises(Exception):
        read_or_empty(spark, broken, schema).collect()


def test_default_version_is_above_the_stored_maximum(spark):
    t = fresh(spark, ["emp_id"])
    far = 10**15  # a version far above the current clock in milliseconds
    t.upsert(spark.createDataFrame([(1, "a", "x")], EMP), far, D1)
    v = t.upsert(spark.createDataFrame([(1, "b", "x")], EMP))
    assert v == far + 1
    assert rows(t.snapshot()) == [(1, "b", "x")]


def test_publish_refuses_existing_and_overlapping_destinations(spark):
    from kvlake.sources.parquet import publish

    base = tempfile.mkdtemp(prefix="kvlake-test-")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    publish(df, os.path.join(base, "first"))
    with pytest.raises(Exception):
        publish(df, os.path.join(base, "first"))
    again = spark.read.parquet(os.path.join(base, "first"))
    with pytest.raises(ValueError):
        publish(again, os.path.join(base, "first", "inside"))
    assert again.count() == 1


def test_snapshot_before_a_version_travels_back(employees):
    assert rows(employees.snapshot(before_version=4)) == [(1, "a", None), (2, "b", "eng"), (3, "c", "eng"), (4, "d", "ops")]
    assert rows(employees.snapshot(before_version=1)) == []


def test_storage_by_date_counts_committed_files_and_rows(employees):
    got = {r.ingest_date: r for r in employees.storage_by_date().collect()}
    assert set(got) == {D1, D2, D3}
    assert sum(r.stored_rows for r in got.values()) == 10
    for day, r in got.items():
        folder = os.path.join(employees.path, f"ingest_date={day.isoformat()}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert r.n_files == len(files)
        assert r.n_bytes == sum(os.path.getsize(os.path.join(folder, f)) for f in files)


def test_merged_schema_read_and_date_pruning(spark):
    from kvlake.sources.parquet import read_by_date, rows_for_date, write_by_date

    path = os.path.join(tempfile.mkdtemp(prefix="kvlake-test-"), "d")
    write_by_date(spark.createDataFrame([(1, D1)], "k bigint, ingest_date date"), path)
    write_by_date(spark.createDataFrame([(2, "x", D2)], "k bigint, extra string, ingest_date date"), path)
    df = read_by_date(spark, path)
    assert sorted((r.k, r.extra) for r in df.collect()) == [(1, None), (2, "x")]
    assert [r.k for r in rows_for_date(df, D2).collect()] == [2]
