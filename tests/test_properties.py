"""Distributed formulations checked against brute-force sequential ones on generated input.

All manifests and rows here are generated for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kvlake.operators.sequence import neighbours
from kvlake.operators.validation import batch_key_stats, decide_keyed

EPOCH = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ops = st.sampled_from(["upsert", "delete", " Upsert ", "DELETE", "merge", None])
batch = st.tuples(
    ops,
    st.integers(min_value=0, max_value=6),  # arrival offset in milliseconds: collisions are likely
    st.integers(min_value=0, max_value=999),  # sub-millisecond microseconds
    st.lists(st.sampled_from(["k1", "k2", "k3", None]), max_size=4),  # the batch's key column
)


def brute_force(batches):
    """Walk batches in (arrived_at, batch_id) order, carrying the highest accepted version."""
    order = sorted(batches, key=lambda b: (b["arrived_at"], b["batch_id"]))
    hwm, out = None, {}
    for b in order:
        op = b["op"].strip().lower() if b["op"] is not None else None
        keys = b["keys"]
        version = (b["arrived_at"] - EPOCH) // dt.timedelta(milliseconds=1)
        if op not in ("upsert", "delete"):
            reason = "bad_op"
        elif not keys:
            reason = "empty"
        elif hwm is not None and version <= hwm:
            reason = "stale_version"
        elif op == "upsert" and any(k is None for k in keys):
            reason = "null_key"
        elif op == "upsert" and len(set(keys)) < len(keys):
            reason = "repeated_key"
        else:
            reason = None
        if reason is None:
            hwm = version
        out[b["batch_id"]] = reason
    return out


@SETTINGS
@given(st.lists(batch, min_size=1, max_size=8))
def test_window_decision_equals_sequential_walk(spark, generated):
    batches = [
        {
            "batch_id": 100 + i,
            "op": op,
            "arrived_at": EPOCH + dt.timedelta(milliseconds=ms, microseconds=us),
            "keys": keys,
        }
        for i, (op, ms, us, keys) in enumerate(generated)
    ]
    manifest = spark.createDataFrame(
        [(b["batch_id"], "t", b["op"], b["arrived_at"]) for b in batches],
        "batch_id bigint, target string, op string, arrived_at timestamp_ntz",
    )
    rows = spark.createDataFrame(
        [(b["batch_id"], k) for b in batches for k in b["keys"]], "batch_id bigint, k string"
    )
    got = {r.batch_id: r.reason for r in decide_keyed(manifest, batch_key_stats(rows, ["k"])).collect()}
    assert got == brute_force(batches)


history_row = st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=40), st.booleans())


@SETTINGS
@given(st.lists(history_row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_block_split_neighbours_equal_per_key_scan(spark, generated):
    df = spark.createDataFrame(generated, "k string, row_version bigint, is_deleted boolean")
    got = {
        (r.k, r.row_version): (r.prev_version, r.prev_deleted, r.next_upsert_version)
        for r in neighbours(df, ["k"], block_ms=7).collect()
    }
    want = {}
    for key in {g[0] for g in generated}:
        seq = sorted((v, d) for k, v, d in generated if k == key)
        for i, (v, d) in enumerate(seq):
            prev = seq[i - 1] if i else (None, None)
            nxt = next((w for w, e in seq[i + 1 :] if not e), None)
            want[(key, v)] = (prev[0], prev[1], nxt)
    assert got == want


prefix_row = st.tuples(st.sampled_from(["g1", "g2"]), st.integers(min_value=0, max_value=30), st.integers(-5, 5))


@SETTINGS
@given(st.lists(prefix_row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])))
def test_block_split_prefix_equals_running_scan(spark, generated):
    from pyspark.sql import functions as F

    from kvlake.operators.prefix import prefix_before

    df = spark.createDataFrame(generated, "g string, pos long, v long")
    block = F.floor(F.col("pos") / 7)
    got_max = {(r.g, r.pos): r.prior for r in prefix_before(df, ["g"], ["pos"], "v", block).collect()}
    got_sum = {(r.g, r.pos): r.prior for r in prefix_before(df, ["g"], ["pos"], "v", block, how="sum").collect()}
    for g, pos, _ in generated:
        earlier = [v for h, p, v in generated if h == g and p < pos]
        assert got_max[(g, pos)] == (max(earlier) if earlier else None)
        assert got_sum[(g, pos)] == sum(earlier)
