"""Moving a keyed table out of the old storage layout.

The old layout keeps data in one folder per day, named ``yyyyMMdd``, with each
row's version as text in ``EVENT_TIMESTAMP``, and an index, all text, that says
which version of a key readers see.  Compactions that stopped half way left
copies of folders, with ``_`` and a number after the name.  The index was never
told of updates on later days, so the data holds newer rows than it shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, ROW_VERSION, col, cols
from kvlake.operators.checks import BatchRejected
from kvlake.plans.table import KeyedTable

VERSION_TEXT = "EVENT_TIMESTAMP"
DAY_FOLDER = r"/([0-9]{8})(_[0-9]+)?/[^/]+$"


def old_versions(spark: SparkSession, data: str, schema: T.StructType) -> DataFrame:
    """Every row stored below ``data``, copies included, with a numeric version and its folder's date."""
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(data)
    day = F.to_date(F.regexp_extract("_metadata.file_path", DAY_FOLDER, 1), "yyyyMMdd")
    return rows.select(
        *cols(c for c in rows.columns if c != VERSION_TEXT),
        col(VERSION_TEXT).cast("long").alias(ROW_VERSION),
        F.lit(False).alias(IS_DELETED),
        day.alias(INGEST_DATE),
    )


def import_old_store(spark: SparkSession, data: str, dest: str, keys: Sequence[str], payload: T.StructType) -> KeyedTable:
    """A new keyed table at ``dest`` that holds each version stored below ``data`` once.

    ``payload`` names the stored columns, keys included, without the version.
    Rows are written in order of date and key, so a date takes few files.  The
    old store is only read.  Deletes never reached it, so every key is live.
    """
    table = KeyedTable(spark, dest, keys)
    if table.exists():
        raise BatchRejected("destination_exists", dest)
    stored = old_versions(spark, data, T.StructType([*payload.fields, T.StructField(VERSION_TEXT, T.StringType())]))
    rows = stored.dropDuplicates([*keys, ROW_VERSION]).repartitionByRange(col(INGEST_DATE), *cols(keys))
    newest = stored.agg(F.max(ROW_VERSION)).first()[0]
    table.write_rows(rows, "import", newest)
    table.keep_schema_if_empty()
    return table


def recovered(table: KeyedTable, index: DataFrame) -> DataFrame:
    """The newest row of every key, with the version that the old ``index`` showed as ``shown_version``."""
    now = table.snapshot(with_meta=True)
    keys = [col(k).cast(now.schema[k].dataType).alias(k) for k in table.keys]
    shown = index.select(*keys, col(VERSION_TEXT).cast("long").alias("shown_version"))
    shown = shown.groupBy(*cols(table.keys)).agg(F.max("shown_version").alias("shown_version"))
    return now.join(shown, table.keys, "left")
