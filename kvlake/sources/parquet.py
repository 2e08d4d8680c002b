"""Reading and writing Parquet, CSV and catalog tables.

Thin, explicit wrappers around ``spark.read`` and ``DataFrame.write`` that
add the checks a keyed table needs: empty sources, destinations that overlap
their inputs, and text-only CSV loads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvlake.functions.columns import INGEST_DATE, col
from kvlake.sources.paths import check_destination


def read_source(spark: SparkSession, name: str) -> DataFrame:
    """A batch from a table or temp view registered in the session."""
    return spark.table(name)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One Parquet dataset; the schema comes from the footers unless given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_by_date(
    spark: SparkSession, path: str, merge_schema: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """A dataset partitioned by ``ingest_date``, with partition discovery.

    With ``merge_schema`` the footers of all files are merged so that a
    column added later reads as NULL for older files.  Passing ``schema``
    skips footer reads altogether.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def rows_for_date(history: DataFrame, day) -> DataFrame:
    """Rows written on one ingest date; the filter prunes partitions at the scan."""
    return history.where(col(INGEST_DATE) == F.lit(day).cast("date"))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset, or an empty frame with ``schema`` if the path is missing.

    Only a missing path counts as empty; any other read error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_by_date(df: DataFrame, path: str, date_col: str = INGEST_DATE) -> None:
    """Append rows under ``path/<date_col>=<day>/``.

    No repartition by date: each task writes the dates it holds, so a single
    busy day is still written by many tasks in parallel.
    """
    df.write.mode("append").partitionBy(date_col).parquet(path)


def publish(df: DataFrame, dest: str, partition_by: Sequence[str] = ()) -> None:
    """Write a complete dataset to ``dest``, which must not exist yet.

    Replacing data in place would delete it before a plan that reads it has
    finished, so a new dataset always goes to a new path (readers switch
    to it), and the files behind ``df`` are compared with ``dest`` first.
    """
    sources = {re.sub(r"(/[^/=]+=[^/]*)*/[^/]+$", "", f) for f in df.inputFiles()}  # without partition folders
    check_destination(dest, sources)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


def text_schema(columns: Iterable[str]) -> T.StructType:
    """An all-string schema, for loading landed text files without inference."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_batch(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A header CSV batch read with an explicit all-text schema.

    Multi-line values, quotes and apostrophes survive because the reader and
    ``write_csv_batch`` agree on quoting and escaping.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_checked(spark: SparkSession, path: str, columns: Sequence[str], damaged: str = "damaged_text") -> DataFrame:
    """Like ``read_csv_batch``, but a record with too few or too many fields doesn't pass for a row.

    Such a record has its whole text, without the line end, in ``damaged`` and
    NULL in all columns; readable records have NULL there.  Partition columns
    of the path are filled either way.
    """
    reader = spark.read.schema(text_schema([*columns, damaged])).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", damaged)
    rows = reader.options(header="true", multiLine="true", quote='"', escape='"', encoding="UTF-8", enforceSchema="true").options(
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    values = [F.when(col(damaged).isNull(), col(c)).alias(c) for c in columns]
    return rows.select(*[c for c in rows.columns if c not in (*columns, damaged)], *values, col(damaged))


def write_csv_batch(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as header CSV that ``read_csv_batch`` reads back unchanged.

    Every value is quoted, so leading and trailing spaces, commas, quotes and
    line breaks stay part of the value; NULL is written as an empty field.
    """
    writer = (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
