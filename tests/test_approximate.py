"""Sketch-based reports stay within their promised error of the exact answers."""

import pytest

from kvlake.plans import audit, holding
from support import data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_keys_estimate_within_five_percent(spark, sf):
    folder = data_dir(sf)
    got = {r.ingest_date: r.approx_keys for r in holding.holding_approx_distinct_keys_by_date(spark, folder).collect()}
    want = dict(duck(folder).execute(holding.HOLDING_DISTINCT_KEYS_BY_DATE_SQL).fetchall())
    assert set(got) == set(want)
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_objects_estimate_within_five_percent(spark, sf):
    folder = data_dir(sf)
    got = {r.ingest_date: r.approx_objects for r in audit.audit_approx_distinct_objects(spark, folder).collect()}
    want = dict(duck(folder).execute(audit.AUDIT_DISTINCT_OBJECTS_SQL).fetchall())
    assert set(got) == set(want)
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact


def test_quantiles_lie_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    snap = (
        holding.HOLDING_SNAPSHOT_SQL.replace("SELECT acct_id, instr_id, qty, price, as_of, tags, attrs, comment FROM snap", "")
        + """
SELECT i.asset_class, CAST(s.qty AS DOUBLE) AS q FROM snap s LEFT JOIN instruments i USING (instr_id)
WHERE s.qty IS NOT NULL"""
    )
    values = {}
    for cls, q in con.execute(snap).fetchall():
        values.setdefault(cls, []).append(q)
    out = holding.holding_qty_quantiles(spark, folder).collect()
    assert {r.asset_class for r in out} == set(values)
    for r in out:
        qs = sorted(values[r.asset_class])
        n = len(qs)
        assert r.n_rows == n
        for p, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in qs if x < v)
            hi = sum(1 for x in qs if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.asset_class, p, v)
