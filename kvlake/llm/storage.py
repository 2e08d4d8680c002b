"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvlake.session import new_work_dir


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send long texts to Python in batches of ``rows`` rows, unless the session has a setting of its own.

    Spark's default of 10,000 rows takes tens of megabytes for each copy of a batch.
    """
    if spark.conf.get(ARROW_ROWS, None) is None:
        spark.conf.set(ARROW_ROWS, str(rows))


def saved(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return a frame that reads it back.

    The lineage ends at files that survive a lost executor, costly steps run
    once, and the planner sees the table's real size, so it broadcasts the
    table only when that is small.  A lower zstd ``level`` takes less time.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": level}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
