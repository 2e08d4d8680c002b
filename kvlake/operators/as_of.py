"""Matching events with the record that held when they happened.

A range join would compare every event of a key with every version of it, and a
window over a key would put all of a busy key's events into one task.  Here
events and versions are cut into blocks of time: a window per key and block
finds the version within the block, and a small one over the last version of
each block finds it for events that come before the first version of theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import ROW_VERSION, col, cols
from kvlake.operators.sequence import DAY_MS


def as_of(
    events: DataFrame, at: Column, history: DataFrame, keys: Sequence[str], carry: Sequence[str], block_ms: int = DAY_MS
) -> DataFrame:
    """``events`` with ``record``: the row of ``history`` with the same key and the highest version not above ``at``.

    ``record`` is a struct of the version and the ``carry`` columns, NULL
    where there is no such row or a key or ``at`` is NULL.  Every event comes
    back once for each time that it occurs.
    """
    record = F.struct(col(ROW_VERSION), *cols(carry))
    versions = history.select(*cols(keys), col(ROW_VERSION).alias("_at"), record.alias("_record"))
    moments = events.select(*cols(keys), at.alias("_at"), F.struct(*cols(events.columns)).alias("_event"))
    both = moments.unionByName(versions, allowMissingColumns=True)
    both = both.withColumn("_block", F.floor(F.col("_at") / F.lit(block_ms)).cast("long"))
    # a version counts for events of the same instant
    order = Window.partitionBy(*cols(keys), "_block").orderBy("_at", F.col("_event").isNotNull())
    up_to_now = order.rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_within", F.last("_record", ignorenulls=True).over(up_to_now)).where(F.col("_event").isNotNull())
    blocks = both.groupBy(*cols(keys), "_block").agg(F.max_by("_record", F.when(F.col("_record").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(*cols(keys)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    joined = found.join(blocks, [*keys, "_block"], "left")
    known = F.col("_at").isNotNull()
    return joined.select("_event.*", F.when(known, F.coalesce("_within", "_before")).alias("record"))
