"""Turning accepted landed batches into versioned history rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, ROW_VERSION, any_null, col, cols


def history_rows(
    rows: DataFrame,
    decisions: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    carry: Sequence[str] = ("batch_id",),
    cluster_deletes: bool = False,
) -> DataFrame:
    """History rows for the accepted batches in ``decisions``.

    Every row of an accepted upsert is kept as landed, stamped with its
    batch's version and ingest date.  An accepted delete becomes one
    tombstone per distinct key it names (keys with a NULL part name nothing),
    with NULL payload.  ``carry`` columns (such as ``batch_id``) are kept on
    both kinds of rows.  ``cluster_deletes`` puts tombstones in date order
    first, so that each task writes those of one or two dates.
    """
    accepted = decisions.where(F.col("accepted")).select(
        "batch_id", F.col("op").alias("_op"), ROW_VERSION, INGEST_DATE
    )
    joined = rows.join(accepted, "batch_id")
    meta = [*cols(carry), col(ROW_VERSION)]
    upserts = joined.where(F.col("_op") == "upsert").select(
        *cols(keys), *cols(payload), *meta, F.lit(False).alias(IS_DELETED), col(INGEST_DATE)
    )
    types = dict(rows.dtypes)
    deletes = (
        joined.where((F.col("_op") == "delete") & ~any_null(keys))
        .select(*cols(keys), *meta, col(INGEST_DATE))
        .dropDuplicates(["batch_id", *keys] if "batch_id" in carry else [*keys, ROW_VERSION])
    )
    if cluster_deletes:
        deletes = deletes.repartitionByRange(col(INGEST_DATE), *cols(keys))
    deletes = deletes.select(
        *cols(keys),
        *[F.lit(None).cast(types[p]).alias(p) for p in payload],
        *meta,
        F.lit(True).alias(IS_DELETED),
        col(INGEST_DATE),
    )
    return upserts.unionByName(deletes)
