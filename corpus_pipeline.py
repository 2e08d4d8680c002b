"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what is left of ``docs``
with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.llm import language, mixing, near, repeats
from kvlake.llm.queries import packed_pieces
from kvlake.llm.storage import saved

LEAST_SCORE = 0.1
"""Texts of which a language knows a smaller share of the n-grams are no prose in any of them."""


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    found = language.identified(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near duplicates, the one with the smallest id."""
    return near.one_of_each_class(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that recur in the corpus; documents that consist of nothing else go."""
    cut = repeats.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*[changed.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
