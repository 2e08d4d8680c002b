"""Keeping a downstream copy of a table equal to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kvlake.operators.differences import repaired, repairs
from kvlake.session import new_work_dir
from kvlake.sources.parquet import publish


def stored(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` to the new folder ``path`` and read it back."""
    publish(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mend_copy(spark: SparkSession, table_path: str, copy_path: str, mended_path: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Write a mended version of the copy to ``mended_path``, which must not exist yet.

    Returns the changes that were made and those that a second comparison still
    finds necessary; the latter has rows only if one of the tables changed meanwhile.
    """
    table, copy = spark.read.parquet(table_path), spark.read.parquet(copy_path)
    changes = stored(repairs(table, copy, keys), new_work_dir(spark, "copy_repairs"))
    mended = stored(repaired(copy, changes, keys), mended_path)
    return changes, repairs(table, mended, keys)
