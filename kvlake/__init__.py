"""kvlake: keyed, versioned tables on partitioned Parquet, built on PySpark DataFrames.

The main entry points:

* ``KeyedTable``: upsert, delete, append, snapshot, index and compaction of
  one table.
* ``Landing``, ``validate``, ``replay``: deciding and applying landed
  batches from a manifest and row tables.
* ``kvlake.streaming.landed``: the same from a Structured Streaming source.
"""

from kvlake.operators.checks import BatchRejected
from kvlake.plans.landing import AUDIT, HOLDING, STAFF, Landing, Target, registered_targets, replay, replayed_table, validate
from kvlake.plans.table import KeyedTable
from kvlake.session import tune

__all__ = [
    "AUDIT",
    "BatchRejected",
    "HOLDING",
    "KeyedTable",
    "Landing",
    "STAFF",
    "Target",
    "registered_targets",
    "replay",
    "replayed_table",
    "tune",
    "validate",
]
