"""Random upsert, delete and compact sequences against a Python dict model.

All rows are generated for the test.
"""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kvlake.plans.table import KeyedTable

SCHEMA = "k bigint, v string"
op = st.one_of(
    st.tuples(st.just("upsert"), st.dictionaries(st.integers(0, 6), st.one_of(st.none(), st.text("ab", max_size=2)), max_size=4)),
    st.tuples(st.just("delete"), st.lists(st.one_of(st.none(), st.integers(0, 8)), max_size=4)),
    st.tuples(st.just("compact"), st.none()),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(op, min_size=1, max_size=5))
def test_table_behaves_like_a_dict(spark, ops):
    base = tempfile.mkdtemp(prefix="kvlake-test-")
    table = KeyedTable(spark, os.path.join(base, "t0"), ["k"])
    model = {}
    for version, (kind, arg) in enumerate(ops, start=1):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=version // 2)
        if kind == "upsert":
            table.upsert(spark.createDataFrame(list(arg.items()), SCHEMA), version, day)
            model.update(arg)
        elif kind == "delete":
            table.delete(spark.createDataFrame([(k,) for k in arg], "k bigint"), version, day)
            for k in arg:
                model.pop(k, None)
        elif table.exists():
            table = table.compact(os.path.join(base, f"t{version}"))
    got = {r.k: r.v for r in table.snapshot().collect()} if table.exists() else {}
    assert got == model
