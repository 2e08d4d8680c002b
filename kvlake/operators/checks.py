"""Checks that guard a keyed table: repeated keys, ties and version order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvlake.functions.columns import RESERVED, ROW_VERSION, any_null, col, cols


class BatchRejected(ValueError):
    """A batch that may not be applied; nothing of it has been written."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def duplicate_keys(df: DataFrame, keys: Sequence[str], skip_null: bool = True) -> DataFrame:
    """Key values that occur on two or more rows, identical rows included.

    ``n_rows`` is how often each occurs.  Counting is a partial aggregation,
    so a key with millions of rows is combined map-side before the shuffle.
    """
    src = df.where(~any_null(keys)) if skip_null else df
    return (
        src.groupBy(*cols(keys))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def tied_keys(entries: DataFrame, keys: Sequence[str], version: str = ROW_VERSION) -> DataFrame:
    """Keys with more than one non-NULL version among one-per-key entries."""
    return (
        entries.groupBy(*cols(keys))
        .agg(F.count(col(version)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def unique_key_summary(entries: DataFrame, keys: Sequence[str], version: str = ROW_VERSION) -> DataFrame:
    """One row: distinct keys, keys holding more than one version, and the verdict."""
    per_key = entries.groupBy(*cols(keys)).agg(F.count(col(version)).alias("n"))
    return per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("n") > 1, True)).alias("n_tied_keys"),
    ).withColumn("is_unique", F.col("n_tied_keys") == 0)


def is_unique(entries: DataFrame, keys: Sequence[str], version: str = ROW_VERSION) -> bool:
    """True when no key holds more than one non-NULL version."""
    return tied_keys(entries, keys, version).isEmpty()


def max_value(df: DataFrame, column: str):
    """The global maximum of one column (one partial aggregate per task)."""
    return df.agg(F.max(col(column)).alias("m")).first()["m"]


def validate_batch(df: DataFrame, keys: Sequence[str]) -> int:
    """Raise ``BatchRejected`` unless the batch can be upserted on ``keys``; return its row count.

    Refuses reserved column names, missing key columns, NULL key parts and
    repeated keys (identical rows included).  One aggregation pass answers
    the NULL, the repeat and the row-count question.
    """
    reserved = [c for c in df.columns if c in RESERVED]
    if reserved:
        raise BatchRejected("reserved_column", ", ".join(reserved))
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise BatchRejected("missing_key", ", ".join(missing))
    per_key = df.groupBy(*cols(keys)).agg(F.count(F.lit(1)).alias("n"))
    verdict = per_key.agg(
        F.max(any_null(keys).cast("int")).alias("null_key"),
        F.max((F.col("n") > 1).cast("int")).alias("repeated"),
        F.sum("n").alias("rows"),
    ).first()
    if verdict["null_key"]:
        raise BatchRejected("null_key", "a key column holds NULL")
    if verdict["repeated"]:
        raise BatchRejected("repeated_key", "a key occurs on more than one row")
    return int(verdict["rows"] or 0)
