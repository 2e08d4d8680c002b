"""Where two stored tables with the same keys differ, and what mends the second one.

Rows are dealt to parts by a hash of their key, and each part is summed up by
checksums.  Only rows of parts whose checksums differ are shuffled and compared,
so the effort after one scan follows the number of differences, not the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvlake.functions.columns import col, cols
from kvlake.session import new_work_dir
from kvlake.sources.parquet import publish

PART_ROWS = 1000


def with_nulls(value: Column, kind: T.DataType) -> Column:
    """The value in a form whose hash tells NULLs apart; Spark's hashes skip them."""
    if isinstance(kind, T.StructType):
        return F.struct(value.isNull(), *[with_nulls(value.getField(f.name), f.dataType) for f in kind])
    if isinstance(kind, T.ArrayType):
        return F.struct(value.isNull(), F.size(value), F.transform(value, lambda x: with_nulls(x, kind.elementType)))
    return F.struct(value.isNull(), value)


def part_checksums(rows: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """``part``, its number of rows and 128 bits that stand for their contents, in any order."""
    values = [with_nulls(col(f.name), f.dataType) for f in sorted(rows.schema, key=lambda f: f.name)]
    return rows.groupBy(_part(keys, parts).alias("part")).agg(
        F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*values)), F.bit_xor(F.xxhash64(F.lit("second"), *values))).alias("sums")
    )


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*cols(keys)), F.lit(parts))


def differing_parts(table: DataFrame, copy: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """The parts in which the two tables hold different rows."""
    ours, theirs = (part_checksums(t, keys, parts) for t in (table, copy))
    both = ours.join(theirs.withColumnRenamed("sums", "other_sums"), "part", "full")
    return both.where(~F.col("sums").eqNullSafe(F.col("other_sums"))).select("part")


def repairs(table: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What to ``insert``, ``update`` or ``delete`` in ``copy`` to make it equal to ``table``.

    One row per differing key: the keys, ``change``, and the other columns as
    ``table`` has them, NULL for a delete.  Both tables have the same columns
    and hold each key once, without NULLs.  Equal tables give no rows.
    """
    spark = table.sparkSession
    payload = [c for c in table.columns if c not in keys]
    parts = max(table.count(), copy.count()) // PART_ROWS + 1
    path = new_work_dir(spark, "differing_parts")
    publish(differing_parts(table, copy, keys, parts), path)  # stored, so that the planner knows its size
    differing = spark.read.schema("part long").parquet(path)

    def suspects(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.withColumn("_part", _part(keys, parts)).join(differing.withColumnRenamed("part", "_part"), "_part", "left_semi")
        return rows.select(*cols(keys), F.struct(*cols(payload)).alias(name))

    both = suspects(table, "_ours").join(suspects(copy, "_theirs"), list(keys), "full")
    change = (
        F.when(F.col("_theirs").isNull(), "insert")
        .when(F.col("_ours").isNull(), "delete")
        .when(~F.col("_ours").eqNullSafe(F.col("_theirs")), "update")
    )
    return both.select(*cols(keys), change.alias("change"), "_ours.*").where("change IS NOT NULL")


def repaired(copy: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``copy`` with the changes that ``repairs`` found."""
    kept = copy.join(changes.select(*cols(keys)), list(keys), "left_anti")
    return kept.select(*cols(copy.columns)).unionByName(changes.where("change != 'delete'").drop("change"))
