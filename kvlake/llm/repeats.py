"""Remove passages that occur more than once in a corpus, word for word.

Windows of consecutive words are compared through their minimisers, the
smallest fingerprint among the short word runs inside a window.  Equal windows
have equal minimisers, and neighbouring windows mostly share one, so a stretch
of windows travels as one packed string to the task that compares all windows
of its minimiser.  Stretches whose minimiser occurs nowhere else stay at home.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import Words, field, mix, read_words, slices

WINDOW = 35
RUN = 8
"""Words in the short runs that minimisers are chosen from."""

CROWD = 20_000
"""Above this many stretches, a minimiser's windows are spread over all tasks by their own fingerprints."""

_KEY = ("doc_id", "text_hash")


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["text_hash"].eqNullSafe(right["text_hash"])


def stretches(words: Words, window: int = WINDOW, run: int = RUN) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share a minimiser: first window, number of windows, minimiser, and whether it recurs in the text."""
    lowest = np.full(len(words.start), np.iinfo(np.uint64).max, dtype=np.uint64)
    begin, prints = words.windows(run)
    in_text = np.sort(prints ^ mix(words.doc[begin].astype(np.uint64)))
    recurring = in_text[1:][in_text[1:] == in_text[:-1]]
    lowest[begin] = prints
    span, need = 1, window - run + 1
    while span < need:  # lowest[i] covers the runs that start at i to i + span - 1
        step = min(span, need - span)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        span += step
    begin, _ = words.windows(window)
    if not len(begin):
        return begin, begin, lowest[:0], begin > 0
    value, doc = lowest[begin], words.doc[begin]
    cuts = np.flatnonzero((value[1:] != value[:-1]) | (doc[1:] != doc[:-1])) + 1
    first = np.append(0, cuts)
    recurs = np.isin(value[first] ^ mix(doc[first].astype(np.uint64)), recurring)
    return begin[first], np.diff(np.append(first, len(begin))), value[first], recurs



def _window_prints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin of each window and 128 bits that stand for it."""
    begin, first = words.windows(window)
    other = Words(words.data, words.bounds, words.start, words.stop, words.first, mix(words.prints ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return begin, first, other.windows(window)[1]


def repeated_ranges(docs: DataFrame, window: int = WINDOW, run: int = RUN, crowd: int = CROWD) -> DataFrame:
    """Word ranges ``[begin, end)`` of each document that repeated windows cover, keyed by ``doc_id`` and ``text_hash``.

    ``docs`` has ``doc_id``, ``text_hash`` and ``text``.  Ranges may overlap.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {id_type}, text_hash long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = read_words(rows.column("text"))
                first, count, value, recurs = stretches(words, window, run)
                doc = np.searchsorted(words.first, first, side="right") - 1
                keys = [rows.column(c).take(pa.array(doc)) for c in _KEY]
                found = [pa.array((first - words.first[doc]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(value.view(np.int64)), pa.array(recurs)]
                yield pa.RecordBatch.from_arrays(keys + found, [*_KEY, "first", "windows", "minimiser", "recurs"])

    found = saved(docs.mapInArrow(find, f"{key}, first int, windows int, minimiser long, recurs boolean"), "passage-stretches")
    shared = found.groupBy("minimiser").agg(F.count("*").alias("n"), F.max("recurs").alias("recurring")).where("n > 1 OR recurring")
    wanted = found.join(shared, "minimiser").groupBy(*_KEY)
    wanted = wanted.agg(F.collect_set(F.struct("first", "windows", "minimiser", (F.col("n") > crowd).alias("crowded"))).alias("stretches"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_KEY, "first", "minimiser", "packed", "p1", "p2"]
        for batch in batches:
            for rows in slices(batch, "text"):
                out: list[tuple] = []
                for i, (text, own) in enumerate(zip(rows.column("text").to_pylist(), rows.column("stretches").to_pylist(), strict=True)):
                    words = text.encode().split()
                    for s in own:
                        packed = b" ".join(words[s["first"] : s["first"] + s["windows"] + window - 1])
                        if not s["crowded"]:
                            out.append((i, s["first"], s["minimiser"], packed, None, None))
                            continue
                        begin, p1, p2 = _window_prints(read_words(pa.array([packed.decode()])), window)
                        for b, x, y in zip(begin.tolist(), p1.view(np.int64).tolist(), p2.view(np.int64).tolist(), strict=True):
                            out.append((i, s["first"] + b, s["minimiser"], None, x, y))
                if out:
                    i, first, value, packed, p1, p2 = zip(*out, strict=True)
                    arrays = [pa.array(first, pa.int32()), pa.array(value, pa.int64()), pa.array(packed, pa.binary()), pa.array(p1, pa.int64()), pa.array(p2, pa.int64())]
                    yield pa.RecordBatch.from_arrays([rows.column(c).take(pa.array(i)) for c in _KEY] + arrays, names)

    sent = docs.join(wanted, _same_document(docs, wanted)).select(docs["doc_id"], docs["text_hash"], "text", "stretches")
    sent = saved(sent.mapInArrow(pack, f"{key}, first int, minimiser long, packed binary, p1 long, p2 long"), "passage-windows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by minimiser; whole groups are compared at a time."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            value = rows.column("minimiser").to_numpy()
            whole = int(np.searchsorted(value, value[-1]))
            if whole:
                yield from repeated(rows.slice(0, whole))
                held = [rows.slice(whole)]
        if held:
            yield from repeated(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def repeated(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = read_words(batch.column("packed").cast(pa.large_string()))
        begin, prints = words.windows(window)
        ordered = np.sort(prints)
        begin = begin[np.isin(prints, ordered[1:][ordered[1:] == ordered[:-1]])]  # all others are unique
        text = words.data.tobytes()
        spans = zip(words.start[begin].tolist(), words.stop[begin + window - 1].tolist(), strict=True)
        exact = [text[a:b] for a, b in spans]
        times = Counter(exact)
        begin = begin[np.fromiter((times[w] > 1 for w in exact), bool, len(exact))]
        if len(begin):
            covered = np.flatnonzero(words.covered(begin, window))
            row = words.doc[covered]
            cuts = np.flatnonzero((np.diff(covered) > 1) | (np.diff(row) > 0)) + 1
            low, high = np.append(0, cuts), np.append(cuts, len(covered)) - 1
            row = row[low]
            shift = batch.column("first").to_numpy()[row] - words.first[row]
            ranges = [pa.array((covered[low] + shift).astype(np.int32)), pa.array((covered[high] + shift + 1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(row)) for c in _KEY] + ranges, [*_KEY, "begin", "end"])

    packed = sent.where("packed IS NOT NULL").select(*_KEY, "first", "minimiser", "packed")
    packed = packed.repartition("minimiser").sortWithinPartitions("minimiser")
    ranges = packed.mapInArrow(compare, f"{key}, begin int, end int")
    crowded = sent.where("packed IS NULL").select(*_KEY, "first", "p1", "p2")
    twice = crowded.groupBy("p1", "p2").agg(F.count("*").alias("n")).where("n > 1")
    crowded = crowded.join(twice, ["p1", "p2"]).select(*_KEY, F.col("first").alias("begin"), (F.col("first") + window).alias("end"))
    return ranges.unionByName(crowded)


def without_repeats(docs: DataFrame, window: int = WINDOW, run: int = RUN, crowd: int = CROWD) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words occurring twice or more in the corpus.

    All occurrences go, the first one too, and windows are judged on the input.
    Returns the row in the struct ``doc`` with ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay joined by single spaces.  A null or
    short text loses nothing, repeated rows repeat each other's windows, and
    an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    ranges = repeated_ranges(keyed, window, run, crowd).groupBy(*_KEY).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "doc.text"):
                counts, removed, kept = [], [], []
                for text, ranges in zip(field(rows, "doc.text").to_pylist(), rows.column("ranges").to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    stays = np.ones(len(words), dtype=bool)
                    for r in ranges or ():
                        stays[r["begin"] : r["end"]] = False
                    left = words if not ranges else [words[i] for i in np.flatnonzero(stays)]
                    counts.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left).decode())
                found = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), *found], ["doc", "n_words", "n_removed", "kept_text"])

    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(text).alias("text_hash"))
    rows = rows.join(ranges, _same_document(rows, ranges), "left").select("doc", "ranges")
    return rows.mapInArrow(cut, f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")
