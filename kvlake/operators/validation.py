"""Deciding which landed batches may be applied, without a driver-side loop.

Batches of one target are applied in ``(arrived_at, batch_id)`` order and
each gets the version ``epoch_ms(arrived_at)``.  A batch is stale when its
version is not above that of an earlier accepted batch.  Because versions
never decrease along that order, an earlier accepted batch can only tie
with it, inside the same millisecond.  So staleness is decided by a window
over ``(target, row_version)`` groups, which hold a handful of batches:
the first batch of a group that passes its own checks is accepted, later
ones are stale.  The whole decision is one distributed plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import (
    INGEST_DATE,
    ROW_VERSION,
    any_null,
    cols,
    ingest_date_of,
    normalize_op,
    version_from_time,
)

KEYED_OPS = ("upsert", "delete")
KEYLESS_OPS = ("append",)


def batch_key_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch: row count, whether a key part is NULL, whether a key repeats.

    One partial aggregation on ``(batch_id, key)`` followed by a small one on
    ``batch_id``; a hot key is combined map-side before any shuffle.
    """
    per_key = rows.groupBy("batch_id", *cols(keys)).agg(F.count(F.lit(1)).alias("_n"))
    nulls = any_null(keys)
    return per_key.groupBy("batch_id").agg(
        F.sum("_n").alias("n_rows"),
        F.max(nulls).alias("has_null_key"),
        F.max(~nulls & (F.col("_n") > 1)).alias("has_repeated_key"),
    )


def batch_row_counts(rows: DataFrame) -> DataFrame:
    """Per batch: the number of landed rows."""
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def with_versions(batches: DataFrame) -> DataFrame:
    """Manifest rows with the normalised op, their version and ingest date."""
    return batches.select(
        "batch_id",
        "target",
        normalize_op(F.col("op")).alias("op"),
        "arrived_at",
        version_from_time(F.col("arrived_at")).alias(ROW_VERSION),
        ingest_date_of(F.col("arrived_at")).alias(INGEST_DATE),
    )


def decide_keyed(batches: DataFrame, stats: DataFrame, prior_max_version: int | None = None) -> DataFrame:
    """Accept or reject every batch of keyed targets.

    ``batches`` are manifest rows (``batch_id, target, op, arrived_at``),
    ``stats`` the result of ``batch_key_stats``.  ``prior_max_version`` is the
    highest version already applied, for a replay that resumes.  Reasons, the
    first that applies: bad_op, empty, stale_version, null_key, repeated_key.
    Deletes never fail on keys.
    """
    b = with_versions(batches).join(stats, "batch_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    bad_op = F.col("op").isNull() | ~F.col("op").isin(*KEYED_OPS)
    empty = n_rows == 0
    is_upsert = F.col("op") == "upsert"
    key_reason = F.when(is_upsert & F.coalesce("has_null_key", F.lit(False)), F.lit("null_key")).when(
        is_upsert & F.coalesce("has_repeated_key", F.lit(False)), F.lit("repeated_key")
    )
    b = b.withColumn("n_rows", n_rows).withColumn("_bad_op", bad_op).withColumn("_empty", empty)
    b = b.withColumn("_key_reason", key_reason)
    group = Window.partitionBy("target", ROW_VERSION)
    b = b.withColumn("_pos", F.row_number().over(group.orderBy("arrived_at", "batch_id")))
    ok = ~F.col("_bad_op") & ~F.col("_empty") & F.col("_key_reason").isNull()
    b = b.withColumn("_first_ok", F.min(F.when(ok, F.col("_pos"))).over(group))
    stale = F.col("_first_ok") < F.col("_pos")
    if prior_max_version is not None:
        stale = stale | (F.col(ROW_VERSION) <= F.lit(int(prior_max_version)))
    reason = (
        F.when(F.col("_bad_op"), F.lit("bad_op"))
        .when(F.col("_empty"), F.lit("empty"))
        .when(stale, F.lit("stale_version"))
        .otherwise(F.col("_key_reason"))
    )
    return _finish(b, reason)


def decide_keyless(batches: DataFrame, counts: DataFrame) -> DataFrame:
    """Accept or reject every batch of a keyless (append-only) target.

    Only ``append`` is valid; an empty batch is refused; nothing else is checked.
    """
    b = with_versions(batches).join(counts, "batch_id", "left")
    b = b.withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long"))
    bad_op = F.col("op").isNull() | ~F.col("op").isin(*KEYLESS_OPS)
    reason = F.when(bad_op, F.lit("bad_op")).when(F.col("n_rows") == 0, F.lit("empty"))
    return _finish(b, reason)


def _finish(b: DataFrame, reason: Column) -> DataFrame:
    return b.withColumn("reason", reason).select(
        "batch_id",
        "target",
        "op",
        "arrived_at",
        ROW_VERSION,
        INGEST_DATE,
        "n_rows",
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )
