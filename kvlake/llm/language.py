"""Name the language of a text by looking up its n-grams in a filter of language bitmasks.

The filter is a Bloom filter sliced by language: a slot holds one bit per
language, and the bitwise AND of an n-gram's slots gives all languages that use
the n-gram at once.  A text's hits are counted per language and corrected for
the hits that chance alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import field, mix, slices

GRAM_BYTES = 5
SLOT_BITS = 20
UNKNOWN = "und"
MASK_BITS = 64


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of lower-case UTF-8 bytes, and where each text's begin."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64)
    bounds = bounds - bounds[0]
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    codes = data[:n].copy()
    for i in range(1, GRAM_BYTES):
        codes |= data[i : n + i] << np.uint64(8 * i)
    inside = np.ones(n, dtype=bool)
    for i in range(1, GRAM_BYTES):  # not across two texts
        cut = bounds[1:-1] - i
        inside[cut[(cut >= 0) & (cut < n)]] = False
    sums = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], sums[np.minimum(bounds, n)]


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix(codes)
    return mixed >> np.uint64(64 - SLOT_BITS), mixed & np.uint64((1 << SLOT_BITS) - 1)


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter; its size depends on the number of languages only."""

    languages: list[str]
    masks: np.ndarray
    """A row for every 64 languages, with one 64-bit language mask per slot."""
    shares: list[float]
    """Each language's share of the labelled documents, which decides where a text has no evidence."""

    @cached_property
    def by_chance(self) -> list[float]:
        """For each language, the share of foreign n-grams that it seems to know."""
        bits = [(self.masks[i // MASK_BITS], np.uint64(1 << i % MASK_BITS)) for i in range(len(self.languages))]
        return [np.count_nonzero(masks & bit) ** 2 / len(masks) ** 2 for masks, bit in bits]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Per text the language, ``und`` without letters, and the share of its n-grams that the language knows.

        A text that no language knows anything of gets the most frequent one;
        if it is too short for an n-gram, its score is that language's share.
        """
        codes, first = _grams(texts)
        a, b = _slots(codes)
        total = np.diff(first)
        hits = np.zeros((len(self.languages), len(total)))
        for i, by_chance in enumerate(self.by_chance):
            if i % MASK_BITS == 0:
                found = self.masks[i // MASK_BITS][a] & self.masks[i // MASK_BITS][b]
            bit = np.uint64(1 << i % MASK_BITS)
            counted = np.diff(np.concatenate([[0], np.cumsum((found & bit) != 0)])[first])
            hits[i] = (counted - by_chance * total) / (1 - by_chance)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        best = hits.argmax(axis=0) if len(hits) else np.zeros(len(total), dtype=int)
        score = hits.max(axis=0, initial=0.0) / np.maximum(total, 1)
        if self.languages:
            usual = int(np.argmax(self.shares))
            best = np.where(score > 0, best, usual)
            score = np.where(total > 0, score, self.shares[usual])
        known = lettered & bool(self.languages)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)]
        return names, np.where(known, np.clip(score, 0.0, 1.0), 0.0)


def fit(training: DataFrame, documents_per_language: int = 3000, grams_per_language: int = 40_000) -> LanguageFilter:
    """Learn all languages of ``training`` from ``text`` and non-null ``lang``.

    At most about ``documents_per_language`` documents of each language are
    read, chosen by a hash of the text.  An n-gram counts as a language's own
    if it is at least a tenth as frequent there as in the language that uses
    it most; the most frequent ``grams_per_language`` are kept, which bounds
    the filter.  A language with little text is known by all its n-grams.
    """
    labelled = training.select("text", F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = saved(labelled.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    found = {r["lang"]: r["n"] for r in sizes.collect()}  # one row per language
    languages = sorted(found)
    shares = [found[lang] / sum(found.values()) for lang in languages]
    masks = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOT_BITS), dtype=np.uint64)
    if not languages:
        return LanguageFilter([], masks, [])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = labelled.join(sizes, "lang").where(draw < F.floor(F.lit(1_000_000 * documents_per_language) / F.col("n"))).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 8 << 20):
                for lang in pc.unique(rows.column("lang")).to_pylist():
                    own = rows.filter(pc.equal(rows.column("lang"), lang))
                    codes, times = np.unique(_grams(own.column("text"))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(times)],
                        ["lang", "gram", "times"],
                    )

    counts = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    counts = saved(counts, "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang")  # one row per language
    rates = rates.withColumn("rate", F.col("times") / F.col("total"))
    own = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("rate >= most / 10")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    chosen = own.withColumn("place", place).where(F.col("place") <= grams_per_language).select("lang", "gram")
    chosen = saved(chosen, "language-filter")
    for row, mask in enumerate(masks):  # 64 languages at a time, which bounds what is collected
        group = languages[row * MASK_BITS : (row + 1) * MASK_BITS]
        grams = chosen.where(F.col("lang").isin(group)).toPandas()
        for i, lang in enumerate(group):
            for slots in _slots(grams.gram[grams.lang == lang].to_numpy(dtype=np.int64).view(np.uint64)):
                mask[slots] |= np.uint64(1 << i)
    return LanguageFilter(languages, masks, shares)


def identified(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, with ``lang_pred`` and ``score`` for the whole ``text``.

    A null text or one without letters is ``und`` with score 0.  Only the text
    is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB for every 64 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "doc.text"):
                names, scores = shared.value.predict(field(rows, "doc.text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"]
                )

    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")
