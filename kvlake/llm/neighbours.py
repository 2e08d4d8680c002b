"""Approximate nearest neighbours from a graph that improves itself.

Every vector starts with neighbours from small cells.  Then each round brings
the neighbours of a vector together, since they are likely to be neighbours of
each other, and keeps the closest ones found (NN-descent).  A search walks the
graph: from the best vectors found so far to their neighbours, until nothing
closer turns up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import saved

DEGREE = 20
BEAM = 300
QUERY_BLOCK = 20_000
"""Queries searched together; their vectors are sent to all executors."""

CELL = 250
MOST_PIVOTS = 1024
CELL_BLOCK = 6 * CELL
"""A cell is compared in blocks of about this many vectors at most."""

CROWD = 60
"""A vector's neighbourhood is compared in blocks of about this many vectors."""


def _matrix(rows: Iterable[bytes], kind: str) -> np.ndarray:
    rows = list(rows)
    return np.frombuffer(b"".join(rows), dtype=kind).reshape(len(rows), -1 if rows else 1)


def _vectors(batch: pa.RecordBatch, column: str, kind: str) -> np.ndarray:
    return _matrix(batch.column(column).to_pylist(), kind).astype(np.float64)


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``node`` and ``vec`` of all usable vectors; equal vectors share a node, their smallest ``vec_id``.

    Null and zero vectors, those with null or non-finite components and those
    of another length than most take no part.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding")
            cuts = values.offsets.to_numpy()
            flat = values.values.to_numpy(zero_copy_only=False).astype(kind)
            rows = [flat[a:b] + flat.dtype.type(0) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]  # -0.0 becomes 0.0
            vec = [r.tobytes() if np.isfinite(r).all() and r.any() else None for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vec, pa.binary())], ["vec_id", "vec"])

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    rows = saved(rows.mapInArrow(run, "vec_id long, vec binary").where("vec IS NOT NULL"), "vectors")
    usual = rows.groupBy(F.octet_length("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.octet_length("vec") == (usual["n"] if usual else 0))
    nodes = rows.groupBy("vec").agg(F.min("vec_id").alias("node"))
    return saved(rows.join(nodes, "vec").select("vec_id", "node", "vec"), "vector-nodes")


def _closest(rows: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` closest ``b`` of each ``by``, ties to the smaller one."""
    place = F.row_number().over(Window.partitionBy(by).orderBy("distance", "b"))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _compared(rows: DataFrame, kind: str, degree: int) -> DataFrame:
    """Compare all vectors of each small group; ``a``, ``b`` and ``distance`` of those closer than a vector's ``radius``.

    ``rows`` has ``place`` and ``block``, which name the group, and ``node``, ``vec`` and ``radius``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            group = np.stack([rows.column("place").to_numpy(), rows.column("block").to_numpy()])
            whole = int(np.argmax((group == group[:, -1:]).all(axis=0)))
            if whole:
                yield from compare(rows.slice(0, whole), group[:, :whole])
            held = [rows.slice(whole)]
        if held:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            yield from compare(rows, np.stack([rows.column("place").to_numpy(), rows.column("block").to_numpy()]))

    def compare(rows: pa.RecordBatch, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        node, radius = rows.column("node").to_numpy(), rows.column("radius").to_numpy()
        vec = _vectors(rows, "vec", kind)
        cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
        found = []
        for i, j in zip(np.append(0, cuts).tolist(), np.append(cuts, len(node)).tolist(), strict=True):
            v = vec[i:j]
            norm = (v * v).sum(axis=1)
            apart = np.sqrt(np.maximum(norm[:, None] + norm[None, :] - 2 * v @ v.T, 0))
            apart[node[i:j, None] == node[None, i:j]] = np.inf
            if j - i > degree:
                apart[apart > np.partition(apart, degree - 1, axis=1)[:, degree - 1 : degree]] = np.inf
            a, b = np.nonzero(apart < radius[i:j, None])
            found.append((node[i + a], node[i + b], apart[a, b]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b", "distance"])

    rows = rows.select("place", "block", "node", "vec", "radius").repartition("place", "block").sortWithinPartitions("place", "block", "node")
    return rows.mapInArrow(run, "a long, b long, distance double")


def _cells(nodes: DataFrame, kind: str, count: int) -> DataFrame:
    """Put every vector into the cells of its three nearest pivots; large cells are split at random."""
    n_pivots = min(MOST_PIVOTS, max(1, count // CELL))
    drawn = nodes.orderBy(F.xxhash64("node")).limit(n_pivots).select("vec").collect()  # at most MOST_PIVOTS vectors
    pivots = np.stack([np.frombuffer(r["vec"], dtype=kind) for r in drawn]).astype(np.float64)
    each = min(3, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (pivots * pivots).sum(axis=1) - 2 * _vectors(batch, "vec", kind) @ pivots.T
            places = np.argpartition(near, each - 1, axis=1)[:, :each].ravel()
            node = np.repeat(batch.column("node").to_numpy(), each)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64)), pa.array(node)], ["place", "node"])

    placed = saved(nodes.select("node", "vec").mapInArrow(run, "place long, node long"), "cells")
    sizes = placed.groupBy("place").agg(F.ceil(F.count("*") / CELL_BLOCK).alias("blocks"))
    placed = placed.join(F.broadcast(sizes), "place")  # one row per pivot
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node", "place"), F.col("blocks"))).drop("blocks")
    return placed.join(nodes.select("node", "vec"), "node").withColumn("radius", F.lit(float("inf")))


def neighbour_graph(nodes: DataFrame, kind: str, degree: int = DEGREE, most_rounds: int = 6, settled: float = 0.1) -> DataFrame:
    """The ``degree`` closest vectors found for each ``node``: ``a``, ``b`` and ``distance``.

    Rounds go on until fewer than ``settled`` of the edges are new.
    """
    count = nodes.count()
    if not count:
        return saved(_compared(nodes.selectExpr("node AS place", "0L AS block", "node", "vec", "0D AS radius"), kind, degree), "graph")
    graph = saved(_closest(_compared(_cells(nodes, kind, count), kind, degree).distinct(), "a", degree), "graph")
    for _ in range(most_rounds):
        edges = graph.select(F.col("a").alias("place"), F.col("b").alias("node"))
        around = edges.unionByName(edges.select(F.col("node").alias("place"), F.col("place").alias("node"))).distinct()
        around = around.unionByName(nodes.select(F.col("node").alias("place"), "node"))
        sizes = around.groupBy("place").agg(F.ceil(F.count("*") / CROWD).alias("blocks"))
        around = around.join(sizes, "place").withColumn("block", F.pmod(F.xxhash64("node", "place"), F.col("blocks"))).drop("blocks")
        radius = graph.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n"), F.max("distance").alias("farthest"))
        known = nodes.select("node", "vec").join(radius, "node", "left")
        known = known.withColumn("radius", F.when(F.col("n") >= degree, F.col("farthest")).otherwise(float("inf")))
        found = _compared(around.join(known, "node"), kind, degree)
        merged = found.unionByName(graph.select("a", "b", "distance")).groupBy("a", "b").agg(F.min("distance").alias("distance"))
        before, graph = graph, saved(_closest(merged, "a", degree), "graph")
        if graph.join(before, ["a", "b"], "left_anti").count() < settled * degree * count:
            break
    return graph


def _walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, kind: str, beam: int) -> DataFrame:
    """The ``beam`` closest nodes found for each of at most ``QUERY_BLOCK`` query nodes: ``query``, ``b``, ``distance``."""
    block = queries.sort("node").toPandas()
    vecs = _matrix(block["vec"], kind)
    shared = queries.sparkSession.sparkContext.broadcast((block["node"].to_numpy(dtype=np.int64), vecs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, query_vecs = shared.value
        for batch in batches:
            asked = batch.column("asked")
            each = np.diff(asked.offsets.to_numpy())
            query, vec = asked.flatten().to_numpy(), _vectors(batch, "vec", kind)
            row = np.repeat(np.arange(len(batch)), each)
            for at in range(0, len(row), 50_000):
                i, q = row[at : at + 50_000], query[at : at + 50_000]
                apart = vec[i] - query_vecs[np.searchsorted(ids, q)]
                distance = np.sqrt((apart * apart).sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(batch.column("b").to_numpy()[i]), pa.array(distance)], ["query", "b", "distance"])

    best = saved(queries.selectExpr("node AS query", "node AS b", "0D AS distance", "false AS walked"), "search")
    while True:
        ahead = best.where("NOT walked").select("query", F.col("b").alias("a"))
        if ahead.isEmpty():
            return best.select("query", "b", "distance")
        reached = ahead.join(graph, "a").select("query", "b").distinct().join(best, ["query", "b"], "left_anti")
        asked = reached.groupBy("b").agg(F.collect_list("query").alias("asked"))
        asked = asked.join(nodes.select(F.col("node").alias("b"), "vec"), "b").select("b", "vec", "asked")
        found = asked.mapInArrow(measure, "query long, b long, distance double").withColumn("walked", F.lit(False))
        best = saved(_closest(best.withColumn("walked", F.lit(True)).unionByName(found), "query", beam), "search")


def nearest(
    vectors: DataFrame, is_query: Callable[[], Column], k: int = 10, degree: int = DEGREE, beam: int = BEAM
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` gives the
    condition on ``vec_id`` that selects the queries.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the exact distance; ties go to
    the smaller ``vec_id``.  All usable vectors are indexed (see
    ``clean_vectors``), equal ones as one node of the graph.  An empty table
    gives an empty result.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else "<f8"
    rows = clean_vectors(vectors)
    nodes = rows.where("vec_id = node")
    graph = neighbour_graph(nodes, kind, max(degree, k))
    queries = saved(rows.where(is_query()).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "queries")
    edges = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = saved(edges, "graph-edges")
    asked = saved(nodes.join(queries, nodes["node"] == queries["query"], "left_semi"), "query-nodes")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    in_block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    best = reduce(DataFrame.unionByName, [_walk(edges, nodes, asked.where(in_block == i), kind, beam) for i in range(blocks)])
    # of equal vectors, only the smallest ids can be among the k nearest
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = rows.select("vec_id", "node").withColumn("place", place).where(F.col("place") <= k + 1)
    found = best.join(copies, best["b"] == copies["node"]).select("query", "vec_id", "distance")
    found = queries.join(found, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", F.col("distance").alias("score")).where(F.col("rank") <= k)
