"""Laws that tie the operators together, on invented rows and on the landing tables."""

import datetime as dt

from pyspark.sql import functions as F

from kvlake.operators.merge import except_entries, matching_keys, merge_latest, remove_keys
from kvlake.operators.versions import index_entries, stamp
from kvlake.plans.landing import AUDIT, HOLDING, STAFF, Landing, registered_targets
from support import data_dir

EMP = "emp_id bigint, name string, dept string"


def test_folding_batches_equals_the_snapshot(spark):
    ups = {
        1: [(1, "a", "eng"), (2, "b", "ops"), (3, "c", "eng")],
        2: [(2, "b", "eng"), (4, "d", "ops")],
        3: [(1, "a", None)],
        5: [(3, "c", "ops")],
    }
    deletes = {4: [3, 3, 4, 99]}
    entries = spark.createDataFrame([], EMP + ", row_version bigint, ingest_date date")
    for v in sorted([*ups, *deletes]):
        if v in ups:
            batch = stamp(spark.createDataFrame(ups[v], EMP), v, dt.date(2024, 1, v))
            entries = merge_latest(entries, batch, ["emp_id"])
        else:
            doomed = spark.createDataFrame([(k,) for k in deletes[v]], "emp_id bigint")
            entries = remove_keys(entries, doomed, ["emp_id"])
    got = sorted(tuple(r)[:3] for r in entries.collect())
    assert got == [(1, "a", None), (2, "b", "eng"), (3, "c", "ops")]


def test_match_then_subtract_equals_remove(spark):
    hist = Landing(spark, data_dir("sf0.001")).rows(HOLDING).where("acct_id IS NOT NULL AND instr_id IS NOT NULL")
    index = index_entries(
        hist.select("acct_id", "instr_id", F.col("batch_id").alias("row_version"), F.current_date().alias("ingest_date")),
        ["acct_id", "instr_id"],
    ).dropDuplicates(["acct_id", "instr_id"])
    doomed = hist.where(F.col("line_no") % 3 == 0).select("acct_id", "instr_id")
    a = except_entries(index, matching_keys(index, doomed, ["acct_id", "instr_id"]))
    b = remove_keys(index, doomed, ["acct_id", "instr_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_registry_declares_the_known_targets(spark):
    targets = registered_targets(Landing(spark, data_dir("sf0.001")).registry)
    assert sorted(targets, key=lambda t: t.name) == sorted([STAFF, HOLDING, AUDIT], key=lambda t: t.name)


def test_history_plan_equals_what_a_replay_writes(spark):
    from kvlake.plans.landing import landed_history, replayed_table

    landing = Landing(spark, data_dir("odd"))
    for target in (STAFF, HOLDING):
        planned = landed_history(landing, target)
        written = replayed_table(landing, target).history().select(*planned.columns)
        assert sorted(map(tuple, planned.collect()), key=repr) == sorted(map(tuple, written.collect()), key=repr)
