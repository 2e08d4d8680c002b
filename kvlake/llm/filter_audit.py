"""How text filters interact: what each removes, alone and in every order.

Texts are measured in one pass of a table-driven transducer over their UTF-8
bytes.  Its state is whether it is inside a word, which depends on the last
byte alone, so the states of all bytes are one table lookup, and a second table
gives what to count at each byte.  The word spans that it finds go into a hash
table that compares the bytes themselves, which counts distinct words exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import small_batches
from kvlake.llm.text import mix, slices

CAPITAL, SYMBOL, CODE_POINT, WORD_START, WORD_END = (np.uint8(1 << i) for i in range(5))
SYMBOLS = b"#$%&*|"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what each byte means in either state."""
    byte = np.arange(256)
    inside = ~np.isin(byte, [9, 10, 11, 12, 13, 32])
    means = ((byte >= 65) & (byte <= 90)) * CAPITAL | np.isin(byte, list(SYMBOLS)) * SYMBOL | (byte & 0xC0 != 0x80) * CODE_POINT
    return inside.astype(np.uint8), np.stack([means | inside * WORD_START, means | ~inside * WORD_END]).astype(np.uint8)


STATE, MEANS = _tables()
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def distinct_words(data: np.ndarray, start: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word span, whether it is the one that stands for all equal words of its text.

    All words enter an open hash table at once.  One of those that meet in a
    free slot gets it; the others leave the table if they equal it byte for
    byte, and go on to the next slot if not.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = stop - start

    def part(words: np.ndarray, at: int) -> np.ndarray:
        return eight[start[words] + at] & _KEEP[np.minimum(size[words] - at, 8)]

    prints = mix(doc.astype(np.uint64) << np.uint64(32) ^ size.astype(np.uint64))
    left, at = np.arange(len(start)), 0
    while len(left):
        prints[left] = mix(prints[left] ^ part(left, at))
        at += 8
        left = left[size[left] > at]

    slots = 1 << (2 * len(start)).bit_length()
    table = np.full(slots, -1, dtype=np.int64)
    slot = (prints & np.uint64(slots - 1)).astype(np.int64)
    owns = np.zeros(len(start), dtype=bool)
    waiting = np.arange(len(start))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        owner = table[slot[waiting]]
        owns[waiting[owner == waiting]] = True
        same = (doc[owner] == doc[waiting]) & (size[owner] == size[waiting])
        left, at = np.flatnonzero(same & (owner != waiting)), 0
        while len(left):
            equal = part(waiting[left], at) == part(owner[left], at)
            same[left[~equal]] = False
            at += 8
            left = left[equal & (size[waiting[left]] > at)]
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (slots - 1)
    return owns


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    full = np.flatnonzero(np.diff(bounds))
    state = np.zeros(len(data) + 1, dtype=np.uint8)
    state[1:] = STATE[data]
    in_word_at_end = state[bounds[full + 1]].astype(bool)
    state[bounds] = 0  # every text begins outside a word
    found = MEANS[state[:-1], data]

    def per_text(flag: np.uint8) -> np.ndarray:
        out = np.zeros(len(texts), dtype=np.int64)
        if len(full):
            out[full] = np.add.reduceat(found & flag != 0, bounds[full], dtype=np.int64)
        return out

    start = np.flatnonzero(found & WORD_START)
    stop = np.sort(np.concatenate([np.flatnonzero(found & WORD_END), bounds[full + 1][in_word_at_end]]))
    doc = np.searchsorted(bounds, start, side="right") - 1
    owns = distinct_words(data, start, stop, doc)
    return {
        "n_words": np.bincount(doc, minlength=len(texts)),
        "n_distinct": np.bincount(doc[owns], minlength=len(texts)),
        "n_capitals": per_text(CAPITAL),
        "n_code_points": per_text(CODE_POINT),
        "n_symbols": per_text(SYMBOL),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the measures of ``measure`` and ``digest``, a hash of the whole text.

    Every row stays, repeated ones too.  A null text counts as an empty one,
    a null source as the empty string.
    """
    names = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                text = rows.column("text")
                found = measure(text)
                digests = [hashlib.sha256((t or "").encode()).digest()[:16] for t in text.to_pylist()]
                columns = [rows.column("doc_id"), rows.column("source"), *[pa.array(found[n], pa.int64()) for n in names], pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", *names, "digest"])

    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, source string, {', '.join(f'{n} long' for n in names)}, digest binary"
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string"))
    return texts.mapInArrow(run, schema)


def interactions(docs: DataFrame, filters: dict[str, Column], copies: str, marks: dict[str, Column]) -> DataFrame:
    """Counts for each source, each order of the filters and each step of it.

    ``docs`` has ``doc_id``, ``source``, ``digest`` and what the conditions
    need.  ``filters`` maps one letter to the condition under which a document
    fails; the letter ``copies`` stands for one more filter, which every row
    fails whose text a smaller ``doc_id`` has too.  Of rows with equal text and
    id one counts as the first; a null id is the smallest.  ``marks`` maps a
    column name to a condition: how many documents with it a step loses.

    Columns: ``part`` (the source), ``filter_order``, ``step`` from 1, ``kept``,
    ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails``
    (failing this filter alone), one column per mark, and ``shapley``: what the
    filter removes, summed over all orders.  No rows give no result.
    """
    letters = "".join(sorted([*filters, copies]))
    fails = F.concat(*[F.when(F.coalesce(c, F.lit(False)), F.lit(k)).otherwise(F.lit("")) for k, c in filters.items()])
    marked = [F.coalesce(c, F.lit(False)).alias(name) for name, c in marks.items()]
    rows = docs.select("doc_id", "digest", F.col("source").alias("part"), fails.alias("fails"), *marked)
    # documents with one text fall into few groups, of which the one with the smallest id holds the first
    groups = rows.groupBy("digest", "part", "fails", *marks).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"))
    by_id = Window.partitionBy("digest").orderBy("least", "part", *marks)
    groups = groups.withColumn("n_first", (F.row_number().over(by_id) == 1).cast("long"))
    totals = groups.groupBy("part", "fails", *marks).agg(F.sum("n_first").alias("n_first"), F.sum("n").alias("n"))
    kinds = F.array(
        F.struct(F.col("fails"), F.col("n_first").alias("n")),
        F.struct(F.concat("fails", F.lit(copies)).alias("fails"), (F.col("n") - F.col("n_first")).alias("n")),
    )
    sums = totals.select("part", *marks, F.explode(kinds).alias("k")).groupBy("part", "k.fails").agg(
        F.sum("k.n").alias("n"), *[F.sum(F.when(F.col(m), F.col("k.n")).otherwise(0)).alias(m) for m in marks]
    )

    orders = F.split(F.lit(",".join(map("".join, permutations(letters)))), ",")
    steps = sums.withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    hit = F.expr("instr(fails, filter) > 0")
    passed = F.expr("translate(substring(filter_order, 1, step - 1), fails, '') = substring(filter_order, 1, step - 1)")
    each_first = F.col("n") * F.lit(factorial(len(letters))) / F.length("fails")  # a failed filter comes first in so many orders

    def total(when: Column, what: Column | str = "n") -> Column:
        return F.sum(F.when(when, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(passed & ~hit).alias("kept"),
        total(passed & hit).alias("removed"),
        total(~passed & hit).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        *[total(passed & hit, m).alias(m) for m in marks],
        total(hit, each_first.cast("long")).alias("shapley"),
    )


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of five common filters over whole documents, with the good and toxic ones that each loses.

    A: under 50 words.  B: under 65% distinct words.  C: over 5% capitals.
    D: a symbol of ``#$%&*|``.  E: a copy.  ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; of several labels of a document any may set a
    mark, and documents without one have no mark.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic")
    )
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
    }
    marks = {"good_lost": F.col("_good"), "toxic_lost": F.col("_toxic")}
    return interactions(measured(docs).join(known, "doc_id", "left"), filters, "E", marks)
