"""Version stamping and newest-version selection.

The newest-row selections use a window with a rank filter.  Catalyst turns
``rank == 1`` into a ``WindowGroupLimit`` that runs before and after the
shuffle, so superseded versions are dropped map-side and a key with many
versions reaches the final task as one row per map partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, RESERVED, ROW_VERSION, col, cols


def stamp(df: DataFrame, version: int, ingest_date: dt.date | str) -> DataFrame:
    """Add one constant version and ingest date to every row of a batch."""
    return df.withColumn(ROW_VERSION, F.lit(int(version)).cast("long")).withColumn(
        INGEST_DATE, F.lit(str(ingest_date)).cast("date")
    )


def index_entries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key, version and ingest date only: the narrow index of a keyed table."""
    return df.select(*cols(keys), col(ROW_VERSION), col(INGEST_DATE))


def drop_meta(df: DataFrame) -> DataFrame:
    """Remove the bookkeeping columns, leaving the user's columns."""
    return df.drop(*RESERVED)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = ROW_VERSION) -> DataFrame:
    """Rows whose version is the highest of their key, ties all kept.

    NULL key values form groups of their own; a NULL version never wins
    while the key has a non-NULL one.
    """
    w = Window.partitionBy(*cols(keys)).orderBy(col(version).desc_nulls_last())
    return df.withColumn("_rank", F.dense_rank().over(w)).where("_rank = 1").drop("_rank")


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence = ()) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (default newest version)."""
    order = list(order) or [col(ROW_VERSION).desc()]
    w = Window.partitionBy(*cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest stored row of every key that is not a tombstone.

    The tombstone filter runs after the ranking: filtering first would bring
    back the version a delete superseded.
    """
    return newest_per_key(history, keys).where(~col(IS_DELETED))


def index_for_date(index: DataFrame, day) -> DataFrame:
    """Index entries that point at one ingest date; none if there is no date."""
    return index.where(col(INGEST_DATE) == F.lit(None if day is None else str(day)).cast("date"))
