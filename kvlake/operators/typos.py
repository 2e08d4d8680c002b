"""Finding texts that one typing error tells apart, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import col, cols

TOGETHER = 100_000
"""Groups of up to this many texts are searched in one task each."""


def _without(text: Column, place: Column) -> Column:
    """The text without the character at ``place``, counted from 1; the whole text at 0."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _shared_rests(texts: DataFrame, group: Sequence[str], text: str) -> DataFrame:
    """Each text whole and without each of its characters, if another row of its group leaves the same (by hash)."""
    parts = texts.select(*cols(group), col(text), F.explode(F.sequence(F.lit(0), F.length(col(text)))).alias("_place"))
    parts = parts.withColumn("_hash", F.hash(_without(col(text), F.col("_place"))))
    return parts.withColumn("_n", F.count("*").over(Window.partitionBy(*cols(group), "_hash"))).where("_n > 1").drop("_n")


def one_edit_apart(rows: DataFrame, group: Sequence[str], text: str, together: int = TOGETHER) -> DataFrame:
    """Pairs of texts of one group that differ by one character, missing, added or replaced.

    Two texts differ by a replaced character if they are equal without the
    character at the same place, and by a missing one if the shorter equals the
    longer without some character.  So each text meets only its matches.
    Groups of up to ``together`` texts are shuffled as they are and taken apart
    in one task each; the texts of larger ones are taken apart first and spread
    by what is left of them.  ``text`` is the smaller by code point,
    ``other_<text>`` the larger; equal rows count once, NULLs match nothing.
    """
    other = f"other_{text}"
    texts = rows.select(*cols(group), col(text)).where(reduce(and_, [c.isNotNull() for c in cols([*group, text])])).distinct()
    large = texts.groupBy(*cols(group)).agg(F.count("*").alias("_n")).where(F.col("_n") > together).drop("_n")
    large = F.broadcast(large)  # each of these groups has many texts, so they are few
    small = texts.join(large, [*group], "left_anti").repartition(*cols(group))
    parts = _shared_rests(small, group, text).unionByName(_shared_rests(texts.join(large, [*group], "left_semi"), group, text))

    one, two, i, j = col(text), col(other), F.col("_place"), F.col("_other_place")
    replaced = (i == j) & (one < two)
    first_of_run = (j == 1) | (F.substring(two, j, F.lit(1)) != F.substring(two, j - 1, F.lit(1)))
    missing = (i == 0) & (j > 0) & first_of_run  # any character of a run leaves the same text
    pairs = parts.join(parts.withColumnsRenamed({text: other, "_place": "_other_place"}), [*group, "_hash"])
    pairs = pairs.where((replaced | missing) & (_without(one, i) == _without(two, j)))
    return pairs.select(*cols(group), F.least(one, two).alias(text), F.greatest(one, two).alias(other))
