"""Render logged conversations as chat transcripts, each one once and at its full length.

Chat logs often hold a snapshot after every turn, so short conversations are
beginnings of longer ones.  A rolling hash of every conversation's first n
turns finds them: a conversation whose last hash is also the hash of n turns
of a longer one adds nothing and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns as 128-bit hashes, without their texts."""
    parts = [F.col("role"), F.col("role").isNull(), F.col("text"), F.col("text").isNull()]
    rows = turns.where("conv_id IS NOT NULL")
    return rows.select("conv_id", "turn", F.xxhash64(*parts).alias("h1"), F.xxhash64(*parts[::-1]).alias("h2")).distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no longer one begins with.

    Of conversations with equal turns, the one with the smallest id stays.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    numbered = _turn_hashes(turns).withColumn("n", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "h1")).over(so_far).alias("p1"),
        F.bit_xor(F.xxhash64("h2", "n")).over(so_far).alias("p2"),
        (F.lead("n").over(in_order)).isNull().alias("complete"),
    )
    whole = prefixes.where("complete").groupBy("n", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("NOT complete").select("n", "p1", "p2").distinct()
    return whole.join(continued, ["n", "p1", "p2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def _rendered_turn(turn: Column) -> Column:
    # a text can't start or end a turn of its own
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), text, F.lit(END))


def transcripts(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``transcript`` of every maximal conversation.

    Turns are ordered by number, null numbers last; repeated rows count once;
    different turns with one number all stay.  A null role reads ``unknown``,
    a null text is empty, and rows without a conversation id are left out.
    An empty table gives an empty result.  A conversation must fit in a row.
    """
    turns = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    kept = maximal_conversations(turns)
    parts = [F.col("role"), F.col("role").isNull(), F.col("text"), F.col("text").isNull()]
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", F.xxhash64(*parts).alias("h1"), F.xxhash64(*parts[::-1]).alias("h2"), "role", "text"
    )
    logs = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    return logs.select("conv_id", "n_turns", F.array_join(F.transform("turns", _rendered_turn), "\n").alias("transcript"))
