"""Pack documents into training sequences next to documents that share their words.

Every window's worth of a long document is a sequence of its own.  What is left
of each document, its tail, goes with related tails.  The tails of every
hundredth document are centres: each tail, wherever it is stored, is compared
with all of them over all its tokens and goes to the best BM25 match.  Tails of
one centre follow each other and are packed in runs of bounded size.  There, a
seed is compared with every unused tail of the run, again over all tokens, and
the best matches fill the rest of the seed's window.

All of that works on rows with a tail's length and distinct tokens, which are
counted while the texts are encoded.  The token ids are moved once, when the
finished places are joined to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import slices
from kvlake.llm.tokens import ID_TYPE, worker_tokenizer

SHARD_TOKENS = 3_000_000
CENTRE_STEP = 100
"""Documents whose id is divisible by this are centres."""
CENTRES_AT_ONCE = 1 << 15
"""Tails are compared with this many centres in one pass, so that memory stays bounded; more centres take more passes."""
MOST_PARTITIONS = 20_000
SHARED_SEQUENCES = 1 << 62
"""Sequences of several documents are numbered from here, whole windows of one document from 0."""

_K1, _B = 1.2, 0.75


def _runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut an array into binary values of ``sizes`` items; Spark moves these faster than lists."""
    ends = np.append(0, np.cumsum(sizes)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def _items(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of 32-bit items in each binary value, and all items."""
    runs = runs.cast(pa.large_binary())
    ends = np.frombuffer(runs.buffers()[1], dtype=np.int64)[runs.offset : runs.offset + len(runs) + 1] // 4
    return np.diff(ends), np.frombuffer(runs.buffers()[2] or b"", dtype=np.int32)[ends[0] : ends[-1]]


class Bm25:
    """The weight of a term in a document of ``length`` tokens that has it ``count`` times; 0 if no other has it."""

    def __init__(self, found_in: np.ndarray, segments: int, mean: float):
        rarity = np.log1p((segments - found_in + 0.5) / (found_in + 0.5))
        self._rarity = np.where(found_in > 1, rarity, 0).astype(np.float32)
        self._found_in, self._mean = found_in, mean

    def __call__(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each row has, all rows' terms, and their weights."""
        each, terms = _items(rows.column("terms"))
        _, count = _items(rows.column("counts"))
        norm = _K1 * (1 - _B + _B * np.repeat(rows.column("length").to_numpy(), each) / self._mean)
        return each, terms, (self._rarity[terms] * count * (_K1 + 1) / (count + norm)).astype(np.float32)

    def rarest(self, each: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The rarest term of each row that another document has too, or -1."""
        row, found = np.repeat(np.arange(len(each)), each), self._found_in[terms]
        useful = np.flatnonzero(found > 1)
        order = useful[np.lexsort((terms[useful], found[useful], row[useful]))]
        rows, first = np.unique(row[order], return_index=True)
        rarest = np.full(len(each), -1, dtype=np.int32)
        rarest[rows] = terms[order[first]]
        return rarest


class ShardIndex:
    """BM25 weights of a bounded number of documents.

    ``each`` has the number of terms of every document; ``terms`` and their
    ``weights`` follow each other, document by document.  Frequent terms are
    columns of a matrix, the others have lists of their documents.
    """

    def __init__(self, each: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self._each, self._terms_of, self._terms = each, np.append(0, np.cumsum(each)), terms
        found = np.bincount(terms, minlength=1)
        frequent = found * 16 > len(each)
        self._column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        doc, column = np.repeat(np.arange(len(each)), each), self._column[terms]
        dense = column >= 0
        self._matrix = np.zeros((len(each), np.count_nonzero(frequent)), dtype=np.float32)
        self._matrix[doc[dense], column[dense]] = weights[dense]
        order = np.flatnonzero(~dense)
        order = order[np.argsort(terms[order], kind="stable")]
        self._doc, self._weight = doc[order], weights[order]
        self._end = np.cumsum(np.where(frequent, 0, found))
        self._found = np.where(frequent, 0, found)
        self._ready: dict[int, np.ndarray] = {}

    def scores(self, each: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """How well every document (column) matches all terms of each question (row)."""
        question = np.repeat(np.arange(len(each)), each)
        known = terms < len(self._column)
        question, terms = question[known], terms[known]
        column = self._column[terms]
        asked = np.zeros((len(each), self._matrix.shape[1]), dtype=np.float32)
        asked[question[column >= 0], column[column >= 0]] = 1
        score = asked @ self._matrix.T
        found = self._found[terms]
        at = np.arange(found.sum()) + np.repeat(self._end[terms] - np.cumsum(found), found)
        np.add.at(score.reshape(-1), np.repeat(question, found) * score.shape[1] + self._doc[at], self._weight[at])
        return score

    def neighbours(self, seed: int, left: np.ndarray) -> Iterator[int]:
        """Documents with tokens ``left`` that share terms with the seed, best match first."""
        if seed not in self._ready:  # the next seeds are among the next documents, and many at once take less time
            seeds = np.append(seed, np.flatnonzero(left[seed + 1 : seed + 1024])[:31] + seed + 1)
            terms = np.concatenate([self._terms[self._terms_of[i] : self._terms_of[i + 1]] for i in seeds])
            self._ready = dict(zip(seeds.tolist(), self.scores(self._each[seeds], terms), strict=True))
        score = self._ready[seed]
        docs = np.flatnonzero((score > 0) & (left > 0))
        score = -score[docs]
        if len(docs) > 64:  # these mostly fill the window, so the others are sorted only when needed
            best = np.argpartition(score, 64)
            first = best[:64]
            yield from docs[first[np.lexsort((first, score[first]))]].tolist()
            docs, score = docs[best[64:]], score[best[64:]]
        yield from docs[np.lexsort((docs, score))].tolist()


def _unused(left: np.ndarray, first: int, step: int = 1024) -> Iterator[int]:
    """Documents from ``first`` on that have tokens left."""
    for at in range(first, len(left), step):
        yield from (np.flatnonzero(left[at : at + step]) + at).tolist()


def fill_windows(lengths: np.ndarray, index: ShardIndex, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces ``(document, start, length)``; every token lies in exactly one.

    Each document is a seed or fills a seed's window; the last one to fit is
    cut, and its rest stays available.  Only the last sequence can be short,
    and it is split at powers of two, so that no padding is needed.
    """
    start, left = np.zeros(len(lengths), dtype=np.int64), lengths.copy()
    next_seed, pieces = 0, []
    while True:
        while next_seed < len(left) and not left[next_seed]:
            next_seed += 1
        if next_seed == len(left):
            break
        pieces, room = [], window
        for i in chain([next_seed], index.neighbours(next_seed, left), _unused(left, next_seed + 1)):
            if left[i]:
                length = int(min(left[i], room))
                pieces.append((i, int(start[i]), length))
                start[i] += length
                left[i] -= length
                room -= length
                if not room:
                    break
        if not room:
            yield pieces
            pieces = []
    size = window
    while pieces:  # the last window, filled in part
        total = sum(length for _, _, length in pieces)
        while size > total:
            size //= 2
        head, room = [], size
        while room:
            i, at, length = pieces.pop(0)
            head.append((i, at, min(length, room)))
            if length > room:
                pieces.insert(0, (i, at + room, length - room))
            room -= head[-1][2]
        yield head


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The token ids of every text and the end, in segments of ``window`` tokens; a text's last one may be shorter.

    Every segment has a ``row`` number of its own.  Tails also have their
    distinct tokens but the end as ``terms``, and their ``counts``.  Rows
    without a number hold in ``counts`` in how many segments of their partition
    each token occurs.
    """
    names = ["doc_id", "row", "start", "length", "doc_tokens", "ids", "terms", "counts"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = worker_tokenizer(tokenizer), TaskContext.get().partitionId() << 40
        found_in, id_kind = np.zeros(1 << 16, dtype=np.int32), None
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, cuts = encoder.encode_flat(rows.column("text"))
                ids, tokens = np.insert(ids, cuts[1:], end_id), np.diff(cuts) + 1
                segments = -(-tokens // window)
                owner = np.repeat(np.arange(len(tokens)), segments)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)) * window
                length = np.minimum(tokens[owner] - start, window)
                vocabulary = int(ids.max()) + 1
                keys = np.arange(len(owner)) * vocabulary
                keys = np.repeat(keys.astype(np.uint32 if len(owner) * vocabulary < 1 << 32 else np.uint64), length)
                keys += ids
                keys.sort()
                first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
                segment, token = np.divmod(keys[first].astype(np.int64), vocabulary)
                count = np.diff(first, append=len(keys))
                own = np.bincount(token, minlength=len(found_in)).astype(np.int32)
                own[: len(found_in)] += found_in
                found_in = own
                of_tail = (length[segment] < window) & (token != end_id)
                sizes = np.bincount(segment[of_tail], minlength=len(owner))
                terms, counts = (_runs(x[of_tail].astype(np.int32), sizes) for x in (token, count))
                numbers = [np.arange(row, row + len(owner)), start, length, tokens[owner]]
                id_kind = rows.column("doc_id").type
                arrays = [rows.column("doc_id").take(pa.array(owner)), *map(pa.array, numbers), _runs(ids, length), terms, counts]
                yield pa.RecordBatch.from_arrays(arrays, names)
                row += len(owner)
        if id_kind is not None:
            nulls = [pa.nulls(1, t) for t in (id_kind, *[pa.int64()] * 4, *[pa.binary()] * 2)]
            yield pa.RecordBatch.from_arrays([*nulls, _runs(found_in, np.array([len(found_in)]))], names)

    rows = docs.select("doc_id", F.col("text").cast("string"))
    kinds = f"doc_id {id_type}, row long, start long, length long, doc_tokens long, ids binary, terms binary, counts binary"
    return saved(rows.mapInArrow(run, kinds), "packing-tokens", level=1)


def segment_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many segments each token occurs; as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts"):
                found = np.frombuffer(counts.as_buffer(), dtype=np.int32)
                token = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(found[token].astype(np.int64))], ["token", "n"])

    counts = encoded.where("row IS NULL").select("counts").mapInArrow(run, "token long, n long")
    counts = counts.groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(int(counts.token.max()) + 1 if len(counts) else 1, dtype=np.int64)
    frequencies[counts.token.to_numpy(dtype=np.int64)] = counts.n
    return frequencies


def _best_centres(tails: DataFrame, weigh: Broadcast[Bm25]) -> DataFrame:
    """The best match of each ``row`` among all centres: its row as ``root`` and its rarest term as ``topic``.

    A row that shares no term with any centre has a topic of its own.
    """
    number = F.col("doc_id") if isinstance(tails.schema["doc_id"].dataType, IntegralType) else F.xxhash64("doc_id")
    centres = tails.where(number % CENTRE_STEP == 0)
    parts = max(1, -(-centres.count() // CENTRES_AT_ONCE))
    found = []
    for part in range(parts):
        own = centres.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).select("row", "length", "terms", "counts").toArrow()
        shared = tails.sparkSession.sparkContext.broadcast(own.sort_by("row").combine_chunks())

        def run(batches: Iterator[pa.RecordBatch], shared: Broadcast[pa.Table] = shared) -> Iterator[pa.RecordBatch]:
            held, bm25 = [batch for batch in shared.value.to_batches() if len(batch)], weigh.value
            if held:
                each, terms, weights = bm25(held[0])
                index, topic, root = ShardIndex(each, terms, weights), bm25.rarest(each, terms), held[0].column("row").to_numpy()
            for batch in batches:
                for at in range(0, len(batch), 250):
                    rows = batch.slice(at, 250)
                    asked = _items(rows.column("terms"))
                    score = index.scores(*asked) if held else np.zeros((len(rows), 1), dtype=np.float32)
                    best = score.argmax(axis=1)
                    score = score[np.arange(len(best)), best]
                    topics, roots = (topic[best], root[best]) if held else (np.zeros(len(rows), dtype=np.int32), best)
                    if (alone := score <= 0).any():
                        topics[alone], roots[alone] = bm25.rarest(*asked)[alone], -1
                    arrays = [rows.column("row"), *map(pa.array, (score, topics, roots))]
                    yield pa.RecordBatch.from_arrays(arrays, ["row", "score", "topic", "root"])

        found.append(saved(tails.select("row", "terms").mapInArrow(run, "row long, score float, topic int, root long"), "packing-matches"))
        shared.destroy()
    best = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.max(F.struct("score", -F.col("root"), "root", "topic")).alias("best"))
    return best.select("row", "best.root", "best.topic")


def _together(tails: DataFrame, weigh: Broadcast[Bm25], partitions: int) -> DataFrame:
    """All tails, dealt out and sorted so that those of a centre follow each other, and centres with the same rarest term too."""
    order = ["topic", "root", "row"]
    places = _best_centres(tails, weigh).repartitionByRange(partitions, *order).withColumn("run", F.spark_partition_id())
    placed = tails.select("row", "length", "terms", "counts").join(saved(places, "packing-places"), "row")
    return placed.repartitionById(partitions, "run").sortWithinPartitions(*order).select("row", "length", "terms", "counts")


def _shared_windows(tails: DataFrame, weigh: Broadcast[Bm25], window: int, shard_tokens: int) -> DataFrame:
    """Pack tails in their order: ``row``, ``at`` and ``size`` of every piece, its ``sequence_id`` and ``offset``."""
    names = ["row", "at", "size", "sequence_id", "offset"]

    def pack(held: list[pa.RecordBatch], sequence: int) -> pa.RecordBatch:
        shard = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        index = ShardIndex(*weigh.value(shard))
        pieces = []
        for own in fill_windows(shard.column("length").to_numpy(), index, window):
            offset = 0
            for i, at, size in own:
                pieces.append((i, at, size, sequence, offset))
                offset += size
            sequence += 1
        i, *rest = np.array(pieces, dtype=np.int64).T
        return pa.RecordBatch.from_arrays([shard.column("row").take(pa.array(i)), *map(pa.array, rest)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = SHARED_SEQUENCES + (TaskContext.get().partitionId() << 40)
        held, total = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                total += int(batch.column("length").to_numpy().sum())
            if total >= shard_tokens:
                yield pack(held, sequence)
                sequence += total // window + window.bit_length()
                held, total = [], 0
        if held:
            yield pack(held, sequence)

    return saved(tails.mapInArrow(run, ", ".join(f"{n} long" for n in names)), "packing-pieces")


def packed(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every whole text, ``end_id`` after it, into sequences of at most ``window`` tokens (a power of two).

    One row per piece of a document: ``doc_id``; ``start``, its tokens before
    the piece; ``length``; ``doc_tokens``; ``sequence_id`` and the piece's
    ``offset`` there; ``ids``, the tokens as little-endian unsigned 32-bit
    integers.  Sequences are full, or as long as a smaller power of two; their
    pieces come in any order.  A null text has only the end id, repeated rows
    are packed one by one, and an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    encoded = _encoded(docs, tokenizer, end_id, window)
    segments, tokens, in_tails = encoded.agg(F.count("row"), F.sum("length"), F.sum(F.when(F.col("length") < window, F.col("length")))).first()
    tails = encoded.where(F.col("length") < window)
    weigh = docs.sparkSession.sparkContext.broadcast(Bm25(segment_frequencies(encoded), segments, (tokens or 1) / (segments or 1)))
    partitions = min((in_tails or 0) // shard_tokens + 1, MOST_PARTITIONS)
    pieces = _shared_windows(_together(tails, weigh, partitions), weigh, window, shard_tokens)

    width = ID_TYPE.itemsize
    whole = encoded.where(F.col("length") == window).select(
        "doc_id", "start", "length", "doc_tokens", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"
    )
    ids = F.substr("ids", (F.col("at") * width + 1).cast("int"), (F.col("size") * width).cast("int")).alias("ids")
    shared = tails.join(pieces, "row").select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), F.col("size").alias("length"), "doc_tokens", "sequence_id", "offset", ids
    )
    return whole.unionByName(shared)
