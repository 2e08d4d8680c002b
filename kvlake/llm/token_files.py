"""Token ids of a corpus as ORC files that can be read stripe by stripe.

Ids are an integer array column, which ORC stores run-length encoded.  Rows are
in document order across files, so the row index statistics of ``doc_id`` and
its Bloom filter let a reader skip the stripes that don't hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvlake.llm.storage import small_batches
from kvlake.llm.text import slices
from kvlake.llm.tokens import ID_TYPE, worker_tokenizer

STRIPE_BYTES = 64 << 20


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    cuts = np.cumsum([0] + [len(e) // ID_TYPE.itemsize for e in encoded], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write its ids, ``end_id`` last, in ascending ``doc_id`` order.

    Columns: ``doc_id``; ``part`` and ``part_start``, the writing task and the
    ids of earlier documents in it; ``ids``.  A null text has only the end id,
    a null ``doc_id`` comes first, rows with equal ids stay separate.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = _id_lists([e + end for e in encoder.encode(rows.column("text"))])
                offsets = ids.offsets.to_numpy()
                starts = pa.array(start + offsets[:-1].astype(np.int64))
                start += int(offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, dtype=np.int32)), starts, ids],
                    ["doc_id", "part", "part_start", "ids"],
                )

    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = ordered.mapInArrow(run, f"doc_id {id_type}, part int, part_start long, ids array<int>")
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES).option(
        "compression", "zstd"
    ).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files``; filters on ``doc_id`` skip stripes."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies in the corpus: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            cuts = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), dtype=ID_TYPE)).cast("B")
            sums = [zlib.crc32(data[a:b]) for a, b in zip((cuts[:-1] * 4).tolist(), (cuts[1:] * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "part", "part_start")]
                + [pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    stored = read_token_files(spark, path)
    id_type = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.mapInArrow(run, f"doc_id {id_type}, part int, part_start long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    # one row per writing task, so a broadcast stays small
    rows = rows.join(F.broadcast(parts), "part")
    return rows.select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
