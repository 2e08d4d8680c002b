"""Running totals over earlier rows of a group, without one task per group.

"The greatest cut-off among earlier batches of this target" or "rows
landed before this batch" are prefix aggregates in an order.  A window over
the whole group would send a big group to one task.  Rows are cut into
ordered blocks (for example arrival days): a window per ``(group, block)``
covers earlier rows of the same block, a small window over one summary row
per block covers all earlier blocks, and the two parts are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": (F.max, F.greatest), "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))}


def prefix_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    how: str = "max",
    out: str = "prior",
) -> DataFrame:
    """Adds ``out``: the ``how`` aggregate of ``value`` over earlier rows of the group.

    Earlier means before in ``order``; ``block`` must not decrease along
    that order (a day of the ordering timestamp, say).  NULL ``max`` means
    no earlier row; ``sum`` starts at 0.
    """
    agg, combine = _AGGS[how]
    d = df.withColumn("_block", block)
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_block", agg(value).over(within))
    blocks = d.groupBy(*group, "_block").agg(agg(value).alias("_blk"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*group, "_block", agg("_blk").over(before).alias("_prev_blocks"))
    d = d.join(blocks, [*group, "_block"])
    return d.withColumn(out, combine(F.col("_in_block"), F.col("_prev_blocks"))).drop(
        "_block", "_in_block", "_prev_blocks"
    )
