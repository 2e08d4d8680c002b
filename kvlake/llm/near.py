"""Find near-duplicate documents: pairs whose sets of five-word shingles are at least 80% alike.

Candidates come from banded MinHash.  Every band hashes a short signature, and
documents with the same hash meet.  Signatures are so short that a pair at the
threshold meets in at least one band with the wanted probability; the length
follows from a formula and is the same for all data.  All pairs of documents that meet, directly or
through others, are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvlake.llm.components import components
from kvlake.llm.storage import saved, small_batches
from kvlake.llm.text import Words, field, mix, read_words, run_prints, slices

SHINGLE = 5
TRIES = 20
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 2_000_000


def prefix_length(threshold: float, recall: float, tries: int = TRIES, longest: int = 8) -> int:
    """The longest prefix by which a pair of similarity ``threshold`` meets in some trie with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** tries < recall:
        length -= 1
    return length


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's begin.

    A text of one to four words is one shingle; a text without words has none.
    """
    begin, prints = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        begin = np.concatenate([begin, words.first[short]])
        prints = np.concatenate([prints, run_prints(words.prints, words.first[short], words.first[short + 1])])
        order = np.argsort(begin, kind="stable")
        begin, prints = begin[order], prints[order]
    first = np.searchsorted(begin, words.first)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        prints[a:b].sort()
    new = np.ones(len(prints), dtype=bool)
    new[1:] = prints[1:] != prints[:-1]
    new[first[:-1][first[:-1] < len(prints)]] = True
    return prints[new], np.concatenate([[0], np.cumsum(new)])[first]


def set_digests(prints: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128 bits that stand for each text's set of shingles; null for an empty set."""
    halves = []
    for salt in (0, 0x5851F42D4C957F2D):
        sums = np.zeros(len(prints) + 1, dtype=np.uint64)
        np.cumsum(mix(prints ^ np.uint64(salt)), out=sums[1:])
        halves.append(sums[first[1:]] - sums[first[:-1]])
    data = np.stack(halves, axis=1).astype(">u8").tobytes()
    return [data[16 * i : 16 * i + 16] if n else None for i, n in enumerate(np.diff(first))]


def trie_nodes(prints: np.ndarray, first: np.ndarray, length: int, tries: int) -> np.ndarray:
    """For each non-empty set and trie, the node that the set's MinHash prefix leads to."""
    begin = first[:-1][np.diff(first) > 0]
    nodes = np.zeros((len(begin), tries), dtype=np.uint64)
    factors = np.random.default_rng(7).integers(0, 1 << 63, (tries, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for t in range(tries if len(begin) else 0):
        nodes[:, t] = t
        for factor in factors[t]:
            nodes[:, t] = mix(nodes[:, t] ^ np.minimum.reduceat(prints * factor, begin))
    return nodes


def _signatures(docs: DataFrame, length: int, tries: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                prints, first = shingles(read_words(rows.column("text")))
                sizes = np.diff(first)
                nodes = trie_nodes(prints, first, length, tries)
                cuts = np.concatenate([[0], np.cumsum(np.where(sizes > 0, tries, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(nodes.ravel().view(np.int64)))
                digests = pa.array(set_digests(prints, first), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), digests, pa.array(sizes), lists], ["doc_id", "text_hash", "node", "size", "tries"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, text_hash long, node binary, size long, tries array<long>")


def shared_shingles(rows: list[np.ndarray]) -> np.ndarray:
    """How many shingles every pair of sets has in common."""
    n = len(rows)
    common = np.zeros((n, n), dtype=np.float32)
    if n <= 6:
        for i in range(n):
            for j in range(i, n):
                common[i, j] = common[j, i] = len(np.intersect1d(rows[i], rows[j], assume_unique=True))
        return common
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    values = np.concatenate(rows)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    held_by = np.diff(np.append(start, len(values)))
    # shingles of many sets by matrix products, the others pair by pair
    many = np.repeat(held_by > 32, held_by)
    column = np.repeat(np.cumsum(held_by > 32) - 1, held_by)[many]
    rows_of = owner[many]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        inside = slice(*np.searchsorted(column, [at, at + 4096]))
        matrix = np.zeros((n, 4096), dtype=np.float32)
        matrix[rows_of[inside], column[inside] - at] = 1
        common += matrix @ matrix.T
    few_owner, few_value = owner[~many], values[~many]
    for step in range(1, 33):
        same = np.flatnonzero(few_value[step:] == few_value[:-step])
        if not len(same):
            break
        pairs = few_owner[same] * n + few_owner[same + step]
        counted = np.bincount(pairs, minlength=n * n).reshape(n, n)
        common += counted + counted.T
    np.fill_diagonal(common, [len(r) for r in rows])
    return common


def _compare(keys: dict[str, np.ndarray], rows: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a block pair, the documents linked to it and the smallest linked set, or itself."""
    sizes = np.array([len(r) for r in rows], dtype=np.float32)
    common = shared_shingles(rows)
    linked = np.zeros(common.shape, dtype=bool)
    parts = [slice(at, at + 256) for at in range(0, len(rows), 256)]  # bounds the memory for intermediate results
    for part in parts:
        shared = common[part].astype(np.float64)
        linked[part] = shared >= threshold * (sizes[part, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    side = keys["side"]
    if side.any():  # two different blocks: only pairs across
        linked &= side[:, None] != side[None, :]
    near = np.arange(len(rows))
    while True:  # smallest index reachable through links
        reached = [np.where(linked[part], near[None, :], len(rows)).min(axis=1) for part in parts]
        lower = np.minimum(near, np.concatenate(reached))
        lower = lower[lower]
        if (lower == near).all():
            return linked @ keys["copies"], near
        near = lower


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999, tries: int = TRIES) -> DataFrame:
    """``doc_id``, ``class_id`` and ``links`` of every document.

    Two documents are linked if their shingle sets have a Jaccard similarity
    of ``threshold`` or more; documents with equal sets are always linked.
    ``links`` counts a document's partners, and ``class_id`` is the smallest
    ``doc_id`` among all documents it is connected with.  A document without
    words, or with a null text, has no partner.  Repeated rows are partners of
    each other.  An empty table gives an empty result.
    """
    signed, found = _classes(docs, threshold, recall, tries)
    return signed.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.coalesce("class_first.doc_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def one_of_each_class(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999, tries: int = TRIES) -> DataFrame:
    """One row of every class of near duplicates, with all columns: the one with the smallest ``doc_id``.

    Null ids come last, and repeated rows count as one.  Ids may be shared by
    different texts.  Documents without words have no duplicates, so all stay.
    """
    signed, found = _classes(docs, threshold, recall, tries)
    own = signed.select("doc_id", "text_hash", "node").join(found, "node", "left")
    first = F.col("text_hash").eqNullSafe(F.col("class_first.text_hash")) & F.col("doc_id").eqNullSafe(F.col("class_first.doc_id"))
    kept = own.where(F.col("node").isNull() | first).groupBy(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = saved(kept.agg(F.count("node").alias("copies")), "kept")
    rows = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"), F.struct("*").alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    single = rows.join(kept.where("copies < 2"), same, "left_semi")
    # a table of its own, mostly so small that only repeated rows are shuffled for it
    repeated = rows.join(saved(kept.where("copies > 1"), "kept-repeated"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return single.unionByName(repeated).select("doc.*")


def _classes(docs: DataFrame, threshold: float, recall: float, tries: int) -> tuple[DataFrame, DataFrame]:
    """The signature of every row, and for each ``node``, a distinct set of shingles, its ``links`` and ``class_first``.

    ``class_first`` names the class's first document by ``doc_id`` and ``text_hash``.
    """
    small_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = saved(_signatures(texts, prefix_length(threshold, recall, tries), tries), "near-signatures")
    sets = signed.where("node IS NOT NULL").groupBy("node")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    sets = saved(sets.agg(F.min(first).alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("tries").alias("tries")), "near-sets")

    below = sets.select("node", F.explode("tries").alias("trie"))
    shared = below.groupBy("trie").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    meet = below.join(shared, "trie").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = components(meet)
    roots = groups.select(F.col("root").alias("node"), "root").distinct()
    members = saved(groups.unionByName(roots).join(sets.select("node", "first", "copies", "size"), "node"), "near-members")

    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    compared = _linked_sets(texts, placed, threshold)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    stars = compared.where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    classes = components(stars)
    found = sets.select("node", "first", "copies").join(links, "node", "left").join(classes, "node", "left")
    found = found.withColumn("root", F.coalesce("root", "node"))
    names = found.groupBy("root").agg(F.min("first").alias("class_first"))
    found = found.join(names, "root").select("node", "class_first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return signed, saved(found, "near-classes")


def _linked_sets(texts: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of a group, in pairs of blocks; ``node``, ``links`` and ``low`` per block pair."""
    named = [F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")]
    wanted = placed.select(*named, F.struct("node", "root", "copies", "block", "blocks").alias("member"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes = field(batch, "member.node").to_pylist()
            new = {n: i for i, n in enumerate(nodes) if n not in seen}  # repeated rows need no second comparison
            seen.update(new)
            batch = batch.take(pa.array(new.values(), pa.int64()))
            for rows in slices(batch, "text"):
                prints, first = shingles(read_words(rows.column("text")))
                own = pa.array(set_digests(prints, first), pa.binary())
                data = [prints[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("member"), own, pa.array(data, pa.binary())], ["member", "own", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by pair of blocks."""
        held, pair = [], None
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["root"], row["i"], row["j"])
                if key != pair:
                    yield from links(held)
                    held, pair = [], key
                held.append(row)
        yield from links(held)

    def links(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = list({r["node"]: r for r in rows}.values())
        if len(rows) > 1:
            keys = {"copies": np.array([r["copies"] for r in rows]), "side": np.array([r["block"] != r["i"] for r in rows])}
            count, near = _compare(keys, [np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows], threshold)
            some = np.flatnonzero(count)
            nodes = [r["node"] for r in rows]
            low = [nodes[near[i]] for i in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in some], pa.binary()), pa.array(count[some].astype(np.int64)), pa.array(low, pa.binary())], ["node", "links", "low"]
            )

    rows = texts.join(wanted, (F.col("text_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text", "member")
    rows = rows.mapInArrow(sets, f"member {wanted.schema['member'].dataType.simpleString()}, own binary, shingles binary")
    rows = rows.where("own = member.node").select("member.*", "shingles")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "shingles"
    )
    rows = rows.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "node")
    return rows.mapInArrow(compare, "node binary, links long, low binary")
