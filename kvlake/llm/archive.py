"""Web pages as WARC archives, written and read as a table of record chunks.

A payload above the segment size is spread over several rows, each a record
identifier, a chunk number and a bounded piece of the payload.  Spark cuts it
before Python sees it, and reading never puts it together again: the digest is
carried from chunk to chunk.  In the archive the chunks are a response and its
continuation records.  Pages whose payload an earlier page has already stored
are revisit records without one.

A record is named by its page and its payload's digest, so a page that comes
with several payloads has as many records.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.llm.storage import saved, small_batches

SEGMENT_BYTES = 16 << 20
_BREAK = b"\r\n\r\n"
_VERSION = b"WARC/1.1\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_URN = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _gathered(rows: Iterator[tuple], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches; a batch ends once its last columns, the payloads, have ``limit`` bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 64
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: five hexadecimal digits make four of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def segment_ends(block: memoryview) -> list[int]:
    """Where to end the segments of a chunk: inside every record start it contains, and at its end.

    So the bytes that begin a record never occur in a segment, and a reader can
    split an archive at them.
    """
    starts = [m.start() for m in re.finditer(re.escape(_VERSION), block)]
    return [*[at + 3 for at in starts if block[max(0, at - 4) : at] in (_BREAK, b"")], len(block)]


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one WARC record per page, its ``html`` in UTF-8 as payload, to gzip files under ``path``.

    Among pages with equal payloads the one with the smallest ``page_id`` is
    the response and the others refer to it.  Repeated rows are written one by
    one.  A null ``html`` is an empty payload; null urls are left out of the record.
    """
    small_batches(pages.sparkSession)
    rows = pages.select("page_id", F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    repeated = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # written first, so that payloads needn't be shuffled when few of them repeat
    rows = rows.join(saved(repeated, "repeated-payloads"), "digest", "left").withColumn("first_id", F.coalesce("first_id", "page_id"))

    def head(fields: dict[str, object]) -> bytes:
        lines = [f"{k}: {v}\r\n" for k, v in fields.items() if v is not None]
        return _VERSION + "".join(lines).encode() + b"\r\n"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The chunks of a payload follow each other."""
        number, total = 0, 0
        for batch in batches:
            for page, url, digest, first_id, chunk, chunks, payload in zip(*[batch.column(c) for c in batch.schema.names], strict=True):
                page, url, digest, first_id, chunk, chunks = (v.as_py() for v in (page, url, digest, first_id, chunk, chunks))
                record, revisit = f"<{_URN}{'' if page is None else page}:{digest}>", page != first_id
                if chunk == 0:
                    number, total = 0, 0
                block = memoryview((b"" if chunk else _HTTP) + payload.as_py())
                ends = segment_ends(block)
                for a, b in zip([0, *ends], ends, strict=False):
                    number, total = number + 1, total + b - a
                    fields = {
                        "WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
                        "WARC-Record-ID": record if number == 1 else f"{record[:-1]}:{number}>",
                        "WARC-Date": date,
                        "Content-Length": b - a,
                    }
                    if number == 1:
                        fields |= {
                            "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
                            "WARC-Payload-Digest": f"sha1:{digest}",
                            "WARC-Refers-To": f"<{_URN}{first_id}:{digest}>" if revisit else None,
                            "WARC-Profile": _SAME_PAYLOAD if revisit else None,
                            "Content-Type": "application/http; msgtype=response",
                        }
                    last = chunk + 1 == chunks and b == len(block)
                    if number > 1 or not last:
                        fields |= {"WARC-Segment-Number": number}
                    if number > 1:
                        fields |= {"WARC-Segment-Origin-ID": record, "WARC-Segment-Total-Length": total if last else None}
                    yield (head(fields) + bytes(block[a:b]),)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered(written(batches), pa.schema([("record", pa.binary())]))

    stored = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), F.col("payload")).otherwise(F.lit(b""))
    last = F.floor(F.greatest(F.octet_length(stored) - 1, F.lit(0)) / segment_bytes).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substr(stored, i * segment_bytes + 1, F.lit(segment_bytes)))
    rows = rows.select("page_id", "url", "digest", "first_id", (last + 1).alias("chunks"), F.posexplode(chunks).alias("chunk", "payload"))
    records = rows.select("page_id", "url", "digest", "first_id", "chunk", "chunks", "payload").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", _BREAK.decode()).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records as rows, one per chunk of a payload.

    ``page_id``; ``chunk``, from 1; ``chunks_follow``, whether it is one of
    several; ``record_type`` (of a continuation: ``continuation``);
    ``declared_digest``; ``refers_to``; ``payload``.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record in batch.column("value"):
                record = record.as_py().removeprefix(_VERSION)
                head, _, rest = record.partition(_BREAK)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                payload = rest[: int(fields["Content-Length"])]
                kind, number = fields["WARC-Type"], fields.get("WARC-Segment-Number")
                if kind != "continuation":
                    payload = payload[len(_HTTP) :]
                page, digest = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])[len(_URN) + 1 : -1].split(":")
                refers = fields.get("WARC-Refers-To")
                refers = refers and refers[len(_URN) + 1 : -1].split(":")[0]
                yield page or None, int(number or 1), number is not None, kind, digest, refers, payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.binary()]
        names = ["page_id", "chunk", "chunks_follow", "record_type", "declared_digest", "refers_to", "payload"]
        return _gathered(parsed(batches), pa.schema(list(zip(names, types, strict=True))))

    records = spark.read.option("lineSep", (_BREAK + _VERSION).decode()).text(path).select(F.col("value").cast("binary"))
    schema = "page_id string, chunk int, chunks_follow boolean, record_type string, declared_digest string, refers_to string, payload binary"
    return records.mapInArrow(run, schema)


def _streamed_digests(chunks: DataFrame) -> DataFrame:
    """Digest and size of payloads in several chunks, carried from chunk to chunk.

    A page that was written twice with the same payload has every chunk twice;
    it is read once and reported twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            values = [record[0], kind, refers, size, b32encode(digest.digest()).decode()]
            return pa.RecordBatch.from_arrays([pa.array([v] * copies, t) for v, t in zip(values, types, strict=True)], names)

        record, digest, copies, last = None, None, 0, 0
        for batch in batches:
            for page, declared, number, kind_now, refers_now, payload in zip(*[batch.column(c) for c in batch.schema.names], strict=True):
                own, number = (page.as_py(), declared.as_py()), number.as_py()
                if own != record:
                    if digest:
                        yield rows()
                    record, kind, refers = own, kind_now.as_py(), refers_now.as_py()
                    size, digest, copies, last = 0, hashlib.sha1(), 0, 0
                copies += number == 1
                if number != last:
                    digest.update(payload.as_buffer())
                    size += len(payload.as_buffer())
                    last = number
        if digest:
            yield rows()

    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    key = ["page_id", "declared_digest"]
    ordered = chunks.select(*key, "chunk", "record_type", "refers_to", "payload").repartition(*key).sortWithinPartitions(*key, "chunk")
    return ordered.mapInArrow(run, "page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest are those of the stored payload; a revisit has those of
    the response it refers to.  A page that was written twice has two rows, and
    archives of an empty table give none.
    """
    chunks = read_chunks(spark, path)
    digest = F.when(F.col("record_type") == "revisit", F.col("declared_digest")).otherwise(base32_sha1(F.col("payload")))
    single = chunks.where("NOT chunks_follow").select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest")
    )
    records = single.unionByName(_streamed_digests(chunks.where("chunks_follow")))
    stored = records.where("record_type = 'response'")
    original = stored.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes"), F.col("payload_digest")).distinct()
    again = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "payload_digest").join(original, ["refers_to", "payload_digest"])
    return stored.unionByName(again).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )
