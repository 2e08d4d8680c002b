"""Routing of landed batches on a made-up manifest and registry."""

import datetime as dt

from kvlake.plans.landing import routes

T0 = dt.datetime(2024, 1, 1)


def test_routes_cover_every_case(spark):
    registry = spark.createDataFrame(
        [("staff", "emp_id", True), ("holding", " acct_id , instr_id ", True), ("audit", None, False)],
        "target string, key_cols string, keyed boolean",
    )
    manifest = spark.createDataFrame(
        [
            (1, "staff", " Upsert ", T0),
            (2, "staff", "DELETE", T0),
            (3, "staff", "append", T0),
            (4, "audit", "APPEND ", T0),
            (5, "audit", "upsert", T0),
            (6, "holding", "merge", T0),
            (7, "holding", None, T0),
            (8, "payroll", "upsert", T0),
            (9, "Staff", "upsert", T0),
            (10, "holding", "delete", T0),
        ],
        "batch_id bigint, target string, op string, arrived_at timestamp_ntz",
    )
    got = {r.batch_id: (r.route, r.key_cols) for r in routes(manifest, registry).collect()}
    assert got == {
        1: ("upsert", ["emp_id"]),
        2: ("delete", ["emp_id"]),
        3: ("reject", ["emp_id"]),
        4: ("append", None),
        5: ("reject", None),
        6: ("reject", ["acct_id", "instr_id"]),
        7: ("reject", ["acct_id", "instr_id"]),
        8: ("reject", None),
        9: ("reject", None),
        10: ("delete", ["acct_id", "instr_id"]),
    }
