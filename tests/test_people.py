"""Erasing deleted employees, and totals over reporting lines.  All people are made up for the tests."""

import decimal
import random
import tempfile

import pytest

from kvlake import KeyedTable
from kvlake.plans import erasure
from kvlake.plans.reporting_lines import reporting_lines
from kvlake.sources.published import PublishedFolder


def brute_force(staff):
    """Walk up from everyone, one manager at a time."""
    people = {p[0]: p for p in staff}
    found = {}
    for start, _, _, salary in staff:
        passed, who, steps = {start}, start, 0
        while (boss := people[who][2]) in people and boss not in passed:
            passed.add(boss)
            who, steps = boss, steps + 1
            row = found.setdefault(boss, [0, 0, 0, None])
            row[0] += steps == 1
            row[1] += 1
            row[2] = max(row[2], steps)
            if salary is not None:
                row[3] = (row[3] or 0) + salary
    return sorted((k, people[k][1], *v) for k, v in found.items())


def staff_of(managers, seed=0):
    pick = random.Random(seed)
    pay = [None, decimal.Decimal("0.00"), decimal.Decimal("10.25"), decimal.Decimal("9999999999.99")]
    return [(k, f"n{k}", m, pick.choice(pay)) for k, m in managers.items()]


def long_line(n):
    return {f"p{i:03}": f"p{i + 1:03}" for i in range(n)}


def random_managers(n, seed):
    pick = random.Random(seed)
    return {f"q{i}": pick.choice([None, "nobody", *[f"q{pick.randrange(n)}"] * 12]) for i in range(n)}


CASES = {
    "empty": {},
    "one person": {"a": None},
    "own manager": {"a": "a", "b": "a"},
    "two manage each other": {"a": "b", "b": "a"},
    "circle with lines below": {"a": "b", "b": "c", "c": "a", "d": "a", "e": "d", "f": "e", "g": "c", "h": "i", "i": "h"},
    "long line": long_line(100),
    "long circle": {**long_line(70), "p070": "p000", "x": "p033", "y": "x"},
    "random": random_managers(150, 1),
    "random again": {**random_managers(90, 2), **long_line(9)},
}


@pytest.mark.parametrize("case", CASES)
def test_reporting_lines_equal_walking_up(spark, case):
    staff = staff_of(CASES[case])
    rows = spark.createDataFrame(staff, "emp_id string, name string, manager_id string, salary decimal(12,2)")
    assert sorted(map(tuple, reporting_lines(rows).collect())) == brute_force(staff)


@pytest.fixture
def tables(spark):
    """Ann and Bob are deleted; Bob came back under another spelling of his id, so only Ann is gone."""
    tables = PublishedFolder(spark, tempfile.mkdtemp(prefix="kvlake-test-"))
    folder = tables.new()
    staff = KeyedTable(spark, f"{folder}/staff", ["emp_id"])
    first = [("ann", None, "x"), ("Bob", "ANN ", "y"), ("cy", "bob", None), ("dee", " ann", "z")]
    staff.upsert(spark.createDataFrame(first, "emp_id string, manager_id string, name string"), 1, "2024-01-01")
    staff.delete(spark.createDataFrame([("Bob",), ("ann",), ("Ann ",)], "emp_id string"), 2, "2024-01-02")
    staff.upsert(spark.createDataFrame([("BOB", "ann", "y")], "emp_id string, manager_id string, name string"), 3, "2024-01-03")
    refs = ["staff/ann", "staff/ANN", "staff/ANN", "Staff/ann", "staff/bob", "holding/ann", "staff/", None]
    events = KeyedTable(spark, f"{folder}/audit")
    events.append(spark.createDataFrame([(r, i) for i, r in enumerate(refs)], "object_ref string, n int"), "2024-01-02")
    tables.switch(folder)
    return tables


def test_erasure_leaves_everything_else(spark, tables):
    old = tables.current()
    report = erasure.erase_deleted_people(tables)
    assert list(map(tuple, report.collect())) == [("ANN", 3, 3, 3)]
    assert tables.current() != old
    staff = KeyedTable(spark, f"{tables.current()}/staff", ["emp_id"])
    left = sorted((r.emp_id, r.manager_id, r.name, r.row_version, str(r.ingest_date)) for r in staff.history().fillna("-").collect())
    assert left == [
        ("BOB", "-", "y", 3, "2024-01-03"),
        ("Bob", "-", "-", 2, "2024-01-02"),
        ("Bob", "-", "y", 1, "2024-01-01"),
        ("cy", "bob", "-", 1, "2024-01-01"),
        ("dee", "-", "z", 1, "2024-01-01"),
    ]
    events = KeyedTable(spark, f"{tables.current()}/audit").rows().orderBy("n").collect()
    assert [r.object_ref for r in events] == [None, None, None, "Staff/ann", "staff/bob", "holding/ann", "staff/", None]
    staff.upsert(spark.createDataFrame([("ann", "new")], "emp_id string, name string"), 4, "2024-01-04")
    assert staff.snapshot().where("emp_id = 'ann'").first().name == "new"
    staff.delete(spark.createDataFrame([("dee",)], "emp_id string"), 5, "2024-01-05")
    assert [tuple(r) for r in erasure.erase_deleted_people(tables).collect()] == [("DEE", 2, 0, 0)]


def test_a_trace_left_behind_keeps_the_old_tables(tables, monkeypatch):
    old = tables.current()
    monkeypatch.setattr(erasure, "unnamed", lambda rows, *_: rows)
    with pytest.raises(RuntimeError):
        erasure.erase_deleted_people(tables)
    assert tables.current() == old
