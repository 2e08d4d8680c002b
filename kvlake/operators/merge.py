"""Folding and removing entries of one-row-per-key tables, and matching joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kvlake.functions.columns import ROW_VERSION, cols
from kvlake.operators.versions import latest_per_key


def union_entries(a: DataFrame, b: DataFrame) -> DataFrame:
    """All entries of both inputs, duplicates kept, matched by column name."""
    return a.unionByName(b, allowMissingColumns=True)


def except_entries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct entries of ``a`` that are not in ``b`` (a set difference)."""
    return a.subtract(b.select(*a.columns))


def merge_latest(current: DataFrame, batch: DataFrame, keys: Sequence[str], version: str = ROW_VERSION) -> DataFrame:
    """Fold a batch into one-row-per-key entries; the newest version wins, ties kept.

    Folding batches one at a time gives the same result as folding them all
    at once, because the highest version of a key does not depend on order.
    """
    return latest_per_key(union_entries(current, batch), keys, version)


def remove_keys(current: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the listed keys; absent, repeated and NULL keys in the list are harmless."""
    return current.join(doomed.select(*cols(keys)), on=list(keys), how="left_anti").select(*cols(current.columns))


def matching_keys(index: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Index entries named by a list of keys (what a delete would remove)."""
    return index.join(doomed.select(*cols(keys)), on=list(keys), how="left_semi").select(*cols(index.columns))


def current_versions(history: DataFrame, index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History rows whose key and version are in the index.

    Joining on the version as well spreads the versions of a hot key over
    many partitions.
    """
    on = [*keys, ROW_VERSION]
    return history.join(index.select(*cols(on)), on=on, how="left_semi").select(*cols(history.columns))


def live_for_date(history: DataFrame, index: DataFrame, keys: Sequence[str], day) -> DataFrame:
    """The current rows written on one ingest date (both sides pruned to that date)."""
    from kvlake.operators.versions import index_for_date
    from kvlake.sources.parquet import rows_for_date

    return current_versions(rows_for_date(history, day), index_for_date(index, day), keys)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on a single or composite key given as exact column names."""
    return left.join(right, on=list(keys), how=how)
