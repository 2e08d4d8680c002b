"""Phrases whose words occur together more often than apart, best first.

Counting every run of three words costs a shuffle of nearly the whole corpus,
yet few of them can be among the best.  So pairs are counted first.  No phrase
``a b c`` scores above ``f(a b) / f(a)``, hence its first two words bound it.
Only pairs whose bound reaches a floor are extended, in another pass over the
texts.  Once enough phrases of a language have a score of at least its floor,
none of the others matters; otherwise its floor is lowered and the search goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import mix, run_prints, slices, span_prints

UNKNOWN = "und"
SCALE = 1_000_000
FILTER_BITS = 1 << 25
"""Size of the filter that marks pairs to extend; a fuller filter costs time, never a phrase."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_APART = _BREAK | np.isin(np.arange(256), [9, 32])
STARTS, ENDS = np.uint64(0x51), np.uint64(0xE5)


@dataclass
class Runs:
    """Words of a slice of texts, in lower case and one space apart."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    """Number of the piece that each word lies in; runs of words stay within one."""
    lang: np.ndarray
    """Number of each word's language in ``langs``."""
    langs: pa.Array
    prints: np.ndarray

    def first_words(self, n: int) -> np.ndarray:
        """Words at which a run of ``n`` words of one piece begins."""
        return np.flatnonzero(self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :]) if len(self.piece) >= n else np.zeros(0, np.int64)

    def run_prints(self, first: np.ndarray, n: int) -> np.ndarray:
        """Fingerprint of each run of ``n`` words, apart for each language."""
        return mix(run_prints(self.prints, first, first + n) ^ self.lang_prints[self.lang[first]]) if len(first) else np.zeros(0, np.uint64)

    @property
    def lang_prints(self) -> np.ndarray:
        data, bounds = _buffers(_closed(self.langs, " "))
        return span_prints(data, bounds[:-1], bounds[1:])

    def counted(self, first: np.ndarray, n: int) -> pa.RecordBatch:
        """The distinct runs of ``n`` words with their numbers of occurrences."""
        _, some, often = np.unique(self.run_prints(first, n), return_index=True, return_counts=True)
        first = first[some]
        begin, size = self.start[first], self.stop[first + n - 1] - self.start[first]
        ends = np.cumsum(size)
        data = self.data[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        phrases = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
        columns = [self.langs.take(pa.array(self.lang[first])), pa.array(np.full(len(first), n, np.int32)), phrases, pa.array(often.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(buffer, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _closed(texts: pa.Array, end: str) -> pa.Array:
    """Each text with ``end`` after it."""
    return pc.binary_join_element_wise(texts.cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar(end, pa.large_string()))


def read_runs(texts: pa.Array, langs: pa.Array) -> Runs:
    """Find the words of each text; a null text has none, a null language is ``und``."""
    data, bounds = _buffers(_closed(texts.fill_null(""), "\n"))
    word = ~_APART[data]
    before = np.concatenate([[False], word[:-1]])
    start, stop = np.flatnonzero(word & ~before), np.flatnonzero(~word & before)
    named = langs.cast(pa.string()).fill_null(UNKNOWN).dictionary_encode()
    lang = named.indices.to_numpy()[np.searchsorted(bounds, start, side="right") - 1]
    piece = np.cumsum(_BREAK[data])[start]
    # what follows a word directly stands for the space between it and the next one
    close = np.where(word, _LOWER[data], np.uint8(32))[word | before]
    size = stop - start
    stop = np.cumsum(size + 1) - 1
    prints = span_prints(close, stop - size, stop) if len(stop) else np.zeros(0, np.uint64)
    return Runs(close, stop - size, stop, piece, lang, named.dictionary, prints)


def _pair_counts(docs: DataFrame) -> DataFrame:
    """How often each word and each pair of neighbouring words occurs; size 0 counts all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                runs = read_runs(rows.column("text"), rows.column("lang"))
                yield runs.counted(runs.first_words(1), 1)
                yield runs.counted(runs.first_words(2), 2)
                total = np.bincount(runs.lang, minlength=len(runs.langs))
                n = len(total)
                yield pa.RecordBatch.from_arrays([runs.langs, pa.array([0] * n, pa.int32()), pa.array([""] * n), pa.array(total)], ["lang", "size", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _places(prints: np.ndarray, role: np.uint64) -> np.ndarray:
    """Three bits of the filter for each fingerprint."""
    mixed = mix(prints ^ role)
    return np.stack([mixed >> np.uint64(shift) for shift in (0, 20, 39)]) & np.uint64(FILTER_BITS - 1)


def _filter_bits(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter of pairs that may start a phrase, and of those with ``as_end`` that may end one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = read_runs(batch.column("phrase"), batch.column("lang"))
            prints = runs.run_prints(np.arange(0, len(runs.start), 2), 2)
            ends = batch.column("as_end").to_numpy(zero_copy_only=False)
            places = np.unique(np.concatenate([_places(prints, STARTS).ravel(), _places(prints[ends], ENDS).ravel()]))
            masks = (np.uint64(1) << (places & np.uint64(31))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(5)).astype(np.int32)), pa.array(masks)], ["at", "mask"])

    # at most FILTER_BITS / 32 rows
    found = pairs.select("phrase", "lang", "as_end").mapInArrow(run, "at int, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bits[found["at"].to_numpy()] = found["mask"].to_numpy().astype(np.uint32)
    return bits


def _triple_counts(docs: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Exact numbers of all runs of three words that begin with one of ``pairs``, or end with one marked ``as_end``."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter_bits(pairs))

    def marked(prints: np.ndarray, role: np.uint64) -> np.ndarray:
        places = _places(prints, role)
        return (shared.value[places >> np.uint64(5)] >> (places & np.uint64(31)).astype(np.uint32) & 1).all(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                runs = read_runs(rows.column("text"), rows.column("lang"))
                first = runs.first_words(3)
                keep = marked(runs.run_prints(first, 2), STARTS) | marked(runs.run_prints(first + 1, 2), ENDS)
                yield runs.counted(first[keep], 3)

    found = docs.mapInArrow(run, "lang string, size int, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return found.where(F.col("a") >= least)


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact for counts below 10 ** 12."""
    a, left, right = (f"CAST({x} AS DECIMAL(12, 0))" for x in (a, left, right))
    return F.expr(f"({a} * {a} * {SCALE}) DIV ({left} * {right})")


def _scored_pairs(counts: DataFrame) -> DataFrame:
    """Pairs with the counts of their words, their score and the bound on phrases that they begin."""
    words = counts.where("size = 1").select("lang", F.col("phrase").alias("word"), F.col("n").alias("own"))
    pairs = counts.where("size = 2").select("lang", "phrase", F.col("n").alias("a"))
    for side, end in (("l", 1), ("r", -1)):
        own = words.withColumnRenamed("own", side)
        pairs = pairs.withColumn("word", F.substring_index("phrase", " ", end)).join(own, ["lang", "word"]).drop("word")
    return pairs.withColumn("score", _score("a", "l", "r")).withColumn("bound", F.expr(f"a * {SCALE} DIV l"))


def _floors(pairs: DataFrame, depth: int) -> DataFrame:
    """Per language, a score that at least ``depth`` pairs reach; 0 if there are fewer."""
    step = SCALE // 1000
    steps = pairs.groupBy("lang", F.expr(f"score DIV {step} * {step}").alias("floor")).agg(F.count(F.lit(1)).alias("n"))
    from_top = Window.partitionBy("lang").orderBy(F.desc("floor"))  # at most 1,001 rows
    steps = steps.withColumn("reached", F.sum("n").over(from_top) >= depth)
    return steps.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached"), F.col("floor"))), F.lit(0)).alias("floor"))


def _survivors(pairs: DataFrame, triples: DataFrame, floors: DataFrame) -> DataFrame:
    """All phrases that reach their language's floor and don't mostly occur within a longer one."""
    known = pairs.select("lang", F.col("phrase").alias("part"), F.col("a").alias("both"), "l", "r")
    ends = [F.substring_index("phrase", " ", n) for n in (2, -2)]
    parts = triples.select("lang", "a", F.explode(F.array(*ends)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    short = pairs.join(floors, "lang").where("score >= floor").join(parts, ["lang", "phrase"], "left")
    short = short.where("longer IS NULL OR 100 * longer < 50 * a").select("lang", "phrase", "a", "l", "r", "score")

    first = known.select("lang", "part", F.col("both").alias("first_two"), F.col("l").alias("first"))
    last = known.select("lang", "part", F.col("both").alias("last_two"), F.col("r").alias("last"))
    long = triples.withColumn("part", ends[0]).join(first, ["lang", "part"]).withColumn("part", ends[1]).join(last, ["lang", "part"])
    long = long.withColumn("early", _score("a", "first", "last_two")).withColumn("late", _score("a", "first_two", "last"))
    early = F.col("early") <= F.col("late")
    long = long.select(
        "lang",
        "phrase",
        "a",
        F.when(early, F.col("first")).otherwise(F.col("first_two")).alias("l"),
        F.when(early, F.col("last_two")).otherwise(F.col("last")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    return short.unionByName(long.join(floors, "lang").where("score >= floor").drop("floor"))


def phrases(docs: DataFrame, most: int = 2000, least: int = 10, depth: int | None = None) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language.

    ``docs`` has ``text`` and ``lang``; a null text has no words, a null
    language is ``und``.  A to Z count as lower case.  Phrases lie between
    marks of ``.,;:!?`` and line ends, and occur ``least`` times or more.  A
    phrase scores ``a * a / (l * r)`` in millionths: ``a`` counts it, ``l`` and
    ``r`` the two parts of the cut with the lowest score, the earliest of equal
    ones.  Pairs that lie in a run of three words at least half as frequent are
    left out.  Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``; ties go to the more frequent
    phrase, then by bytes.  ``depth`` is how many pairs the first floor lets in.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    counts = saved(_pair_counts(texts).where(f"n >= {int(least)} OR size = 0"), "phrase-counts")
    pairs = saved(_scored_pairs(counts), "phrase-pairs")
    open_langs, depth, found = None, depth or 2 * most, []
    while True:
        left = pairs if open_langs is None else pairs.join(open_langs, "lang", "left_semi")
        floors = saved(_floors(left, depth), "phrase-floors")
        reach = left.join(floors, "lang").where("bound >= floor").withColumn("as_end", F.expr("score >= floor"))
        own = texts if open_langs is None else texts.join(open_langs, "lang", "left_semi")
        triples = saved(_triple_counts(own, reach, least), "phrase-triples")
        best = saved(_survivors(left, triples, floors), "phrases")
        enough = best.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= most)
        unsettled = saved(floors.where("floor > 0").join(enough, "lang", "left_anti").select("lang"), "phrase-langs")
        found.append(best.join(unsettled, "lang", "left_anti"))
        if unsettled.isEmpty():
            break
        open_langs, depth = unsettled, depth * 8
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
