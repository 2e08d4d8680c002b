"""Quality rules whose cut-offs come from the corpus instead of fixed numbers.

Every document is measured once.  Quantile sketches of the measures are built
for each pair of language and source and merged upwards, per language and over
all documents, so that small groups borrow the cut-offs of a larger one.  A
document is then held against the cut-offs of its own group by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import Words, line_prints, mix, read_words, slices

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


@dataclass(frozen=True)
class Rule:
    """A rate whose usual range is learned; outside it a document fails.

    The range reaches ``reach`` times the spread (the distance between the
    quartiles, but at least ``least_spread``) beyond the quartiles.
    """

    name: str
    over: str
    per: str
    least_spread: float
    low: bool = False
    """Whether unusually small values fail too."""

    @property
    def value(self) -> Column:
        return F.col(self.over) / F.greatest(F.col(self.per), F.lit(1))


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", 0.05),
    Rule("chars_per_word", "word_chars", "n_words", 0.5, low=True),
    Rule("upper_case_share", "n_upper", "word_chars", 0.05),
    Rule("repeated_lines_per_word", "n_dup_lines", "n_words", 0.02),
)


def _repeated(group: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group-specific keys, and which of them occur more than once."""
    keys = prints ^ mix(group.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    return keys, np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])


def measure(words: Words) -> dict[str, np.ndarray]:
    """The measures of each text, as ``measured`` describes them."""
    data, n_docs = words.data, len(words.first) - 1
    in_word = ~np.isin(data, [9, 10, 11, 12, 13, 32])
    doc, prints = line_prints(words)
    keys, twice = _repeated(doc, prints)
    repeats = np.zeros(n_docs, dtype=np.int64)
    if twice.any():
        _, first = np.unique(keys, return_index=True)
        later = np.ones(len(keys), dtype=bool)
        later[first] = False
        repeats = np.bincount(doc[later], minlength=n_docs)
    begin, prints = words.windows(WINDOW)
    word_doc = words.doc
    _, twice = _repeated(word_doc[begin], prints)
    covered = words.covered(begin[twice], WINDOW)
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": words.count_bytes(_IS_SYMBOL[data]),
        "n_dup_lines": repeats,
        "n_repeat_words": np.bincount(word_doc[covered], minlength=n_docs),
        "n_upper": words.count_bytes(_IS_UPPER[data]),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the measures of every whole text, as long values.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words in windows of eight words that
    occur twice or more in the text, the first one included; ``n_upper``,
    capitals A to Z.  A null or empty text has zeros.  Windows and lines are
    compared by 64-bit fingerprints within one text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(read_words(part.column("text")))
                keys = [part.column(c) for c in ("doc_id", "lang", "source")]
                yield pa.RecordBatch.from_arrays(
                    keys + [pa.array(found[m], pa.int64()) for m in MEASURES], ["doc_id", "lang", "source", *MEASURES]
                )

    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def _ranges(sketches: DataFrame, keys: list[str], prefix: str, reach: float) -> DataFrame:
    """The usual range of each rule, from merged sketches."""

    def quantile(rule: Rule, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))

    out = [*keys, F.col("n").alias(f"{prefix}_n")]
    for rule in RULES:
        low, high = quantile(rule, 0.25), quantile(rule, 0.75)
        margin = reach * F.greatest(high - low, F.lit(rule.least_spread))
        out.append(F.struct((low - margin).alias("low"), (high + margin).alias("high")).alias(f"{prefix}_{rule.name}"))
    return sketches.select(*out)


def usual_ranges(measures: DataFrame, reach: float = 3.0, least_documents: int = 200) -> DataFrame:
    """The usual range of every rule for each pair of language and source.

    A pair with fewer than ``least_documents`` documents takes the ranges of
    its language, and a language with fewer takes those of all documents.
    """
    pairs = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r.value).alias(r.name) for r in RULES]
    )
    pairs = saved(pairs, "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return pairs.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r.name).alias(r.name) for r in RULES])

    everything = _ranges(merged().where("n > 0"), [], "all", reach).first()  # one row
    languages = _ranges(merged("lang"), ["lang"], "lang", reach).withColumnRenamed("lang", "language")
    chosen = _ranges(pairs, ["lang", "source"], "own", reach).join(languages, F.col("lang").eqNullSafe(F.col("language")))
    out = [F.col("lang").alias("range_lang"), F.col("source").alias("range_source")]
    for rule in RULES:
        total = everything[f"all_{rule.name}"] if everything else None
        low, high = (total["low"], total["high"]) if total else (0.0, 0.0)
        overall = F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))
        out.append(
            F.when(F.col("own_n") >= least_documents, F.col(f"own_{rule.name}"))
            .when(F.col("lang_n") >= least_documents, F.col(f"lang_{rule.name}"))
            .otherwise(overall)
            .alias(f"range_{rule.name}")
        )
    return saved(chosen.select(*out), "quality-ranges")


def judged(docs: DataFrame, reach: float = 3.0, least_documents: int = 200) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Adds to ``measured``: ``base_failed``, true for fewer than 20 words or
    when over 30% of the words are in repeated windows; ``failed_rules``, the
    names of the rules whose usual range the document leaves; ``kept``, true
    if neither applies.  Ranges are learned from documents that pass the base
    rules.  Null languages and sources form groups of their own, repeated
    rows are judged one by one, and an empty table gives an empty result.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = saved(measured(docs).withColumn("base_failed", base_failed), "quality-measures")
    ranges = usual_ranges(measures.where(~F.col("base_failed")), reach, least_documents)
    same_group = F.col("lang").eqNullSafe(F.col("range_lang")) & F.col("source").eqNullSafe(F.col("range_source"))
    fails = []
    for rule in RULES:
        usual = F.col(f"range_{rule.name}")
        outside = (rule.value > usual["high"]) | (F.lit(rule.low) & (rule.value < usual["low"]))
        fails.append(F.when(outside, F.lit(rule.name)))
    failed = F.filter(F.array(*fails), lambda name: name.isNotNull())
    return measures.join(ranges, same_group, "left").select(
        *measures.columns, failed.alias("failed_rules"), (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept")
    )
