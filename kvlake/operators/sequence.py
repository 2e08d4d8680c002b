"""Neighbouring versions of a key, computed without one task per key.

Questions like "was this key live just before the delete" or "which upsert
restored it" need, for every stored version of a key, the previous version
and the next upsert.  A window partitioned by the key alone would send
every version of a hot key to one task.  Instead versions are cut into
blocks of ``block_ms`` milliseconds: a window per ``(key, block)`` answers
within a block, a tiny per-key window over block summaries (one row per
block) answers across blocks, and the two are joined on ``(key, block)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import IS_DELETED, ROW_VERSION, cols

DAY_MS = 86_400_000


def neighbours(
    history: DataFrame,
    keys: Sequence[str],
    block_ms: int = DAY_MS,
    carry: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Key, version and deletion flag of each stored row, plus its neighbours.

    Adds ``prev_version`` and ``prev_deleted`` (the key's previous stored row,
    NULL for the first) and ``next_upsert_version`` (the key's first later
    non-tombstone row, NULL if none).  ``carry`` columns ride along; for those
    also listed in ``previous``, the previous row's value is added as
    ``prev_<name>``.
    """
    h = history.select(*cols(keys), ROW_VERSION, IS_DELETED, *cols(carry)).withColumn(
        "_block", F.floor(F.col(ROW_VERSION) / F.lit(block_ms)).cast("long")
    )
    part = [*keys, "_block"]
    within = Window.partitionBy(*cols(part)).orderBy(ROW_VERSION)
    after = within.rowsBetween(1, Window.unboundedFollowing)
    upsert_version = F.when(~F.col(IS_DELETED), F.col(ROW_VERSION))
    h = (
        h.withColumn("_prev_v", F.lag(ROW_VERSION).over(within))
        .withColumn("_prev_d", F.lag(IS_DELETED).over(within))
        .withColumn("_next_u", F.min(upsert_version).over(after))
        .withColumns({f"_prev_of_{c}": F.lag(c).over(within) for c in previous})
    )
    blocks = h.groupBy(*cols(part)).agg(
        F.max(ROW_VERSION).alias("_last_v"),
        F.max_by(IS_DELETED, ROW_VERSION).alias("_last_d"),
        F.min(upsert_version).alias("_first_u"),
        *[F.max_by(c, ROW_VERSION).alias(f"_last_of_{c}") for c in previous],
    )
    across = Window.partitionBy(*cols(keys)).orderBy("_block")
    blocks = blocks.select(
        *cols(part),
        F.lag("_last_v").over(across).alias("_blk_prev_v"),
        F.lag("_last_d").over(across).alias("_blk_prev_d"),
        F.min("_first_u").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_blk_next_u"),
        *[F.lag(f"_last_of_{c}").over(across).alias(f"_blk_prev_of_{c}") for c in previous],
    )
    j = h.join(blocks, on=part)
    first_in_block = F.col("_prev_v").isNull()
    return j.select(
        *cols(keys),
        ROW_VERSION,
        IS_DELETED,
        *cols(carry),
        F.when(first_in_block, F.col("_blk_prev_v")).otherwise(F.col("_prev_v")).alias("prev_version"),
        F.when(first_in_block, F.col("_blk_prev_d")).otherwise(F.col("_prev_d")).alias("prev_deleted"),
        F.coalesce(F.col("_next_u"), F.col("_blk_next_u")).alias("next_upsert_version"),
        *[
            F.when(first_in_block, F.col(f"_blk_prev_of_{c}")).otherwise(F.col(f"_prev_of_{c}")).alias(f"prev_{c}")
            for c in previous
        ],
    )


def removed_live_key() -> Column:
    """True on a tombstone whose key's previous stored row was live."""
    return F.col(IS_DELETED) & F.col("prev_version").isNotNull() & ~F.col("prev_deleted")


def removals(history: DataFrame, keys: Sequence[str], block_ms: int = DAY_MS, carry: Sequence[str] = ()) -> DataFrame:
    """Tombstones that removed a live key, with the version they removed.

    A tombstone removes something only when the key's previous stored row is
    a live (non-tombstone) row.
    """
    n = neighbours(history, keys, block_ms, carry)
    return n.where(removed_live_key()).select(
        *cols(keys),
        *cols(carry),
        F.col(ROW_VERSION).alias("deleted_version"),
        F.col("prev_version").alias("removed_version"),
        "next_upsert_version",
    )
