"""Applying landed rows that arrive as a stream.

Rows of the landing row tables are read with Structured Streaming and
handled in ``foreachBatch``:

1. Stage: each micro-batch's rows are appended to a keyless staging table,
   tagged with the stream's checkpoint and the micro-batch id.  A micro-batch
   replayed after a restart finds its tag committed and is skipped, so no row
   is staged twice, and another checkpoint never hides its rows.
2. Apply: every landed batch that the micro-batch has rows of is decided again
   from all its rows staged so far, together with batches of the same version,
   whose decisions depend on each other.  Their history is written anew; of
   each batch only the last write counts.

So the table is current after each micro-batch, whatever order rows come in.
Receipts, if there are any, say how many lines a batch has: then a batch is
applied once these have landed, and later lines are set aside.

Keyless targets need no completeness: rows are appended as they come,
filtered by the manifest's operation, with the same per-micro-batch tag.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvlake.functions.columns import INGEST_DATE, ingest_date_of, normalize_op, version_from_time
from kvlake.operators.history import history_rows
from kvlake.operators.validation import KEYLESS_OPS
from kvlake.operators.versions import current_rows, drop_meta
from kvlake.plans.landing import Landing, Target, decide, replay
from kvlake.plans.table import KeyedTable


class LandedStreamApplier:
    """``foreachBatch`` handler that keeps a keyed target current from a row stream.

    ``receipts`` (``batch_id``, ``declared_rows``) closes batches: one counts
    only when its lines from 1 to the declared number have all landed, and is
    decided by these lines alone.  Without receipts each row counts at once.
    """

    def __init__(self, landing: Landing, target: Target, table_path: str, staging_path: str, receipts: DataFrame | None = None):
        if not target.keyed:
            raise ValueError("use KeylessStreamAppender for keyless targets")
        self.landing = landing
        self.target = target
        self.table_path = table_path.rstrip("/")
        self.table = KeyedTable(landing.spark, f"{self.table_path}/current", target.keys)
        self.staging = KeyedTable(landing.spark, staging_path, None)
        self.receipts = receipts

    def __call__(self, df: DataFrame, epoch_id: int, stream: str = "") -> None:
        tag = f"{stream}:{epoch_id}"
        if not self.staging.has_tag(tag):
            # rows of batches the manifest does not list for this target can never apply
            known = self.landing.batches(self.target).select("batch_id", ingest_date_of(F.col("arrived_at")).alias(INGEST_DATE))
            self.staging.append(df.join(known, "batch_id"), tag=tag)
        if not self.table.has_tag(tag):
            self._apply(df, tag)

    def _apply(self, df: DataFrame, tag: str) -> None:
        """Decide the batches of these rows again, and those of the same version, in one commit."""
        batches = self.landing.batches(self.target).withColumn("_version", version_from_time(F.col("arrived_at")))
        touched = batches.join(df.select("batch_id"), "batch_id", "left_semi").select("_version")
        batches = batches.join(touched, "_version", "left_semi").drop("_version")
        span = batches.select(ingest_date_of(F.col("arrived_at")).alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        if span["first"] is None or not self.staging.exists():
            return
        rows = self.staging.rows().where(F.col(INGEST_DATE).between(span["first"], span["last"])).drop(INGEST_DATE)
        rows = rows.join(batches.select("batch_id"), "batch_id", "left_semi")
        if self.receipts is not None:
            rows = self._declared(rows).drop("declared_rows")
            batches = batches.join(rows.select("batch_id"), "batch_id", "left_semi")
        write_id = uuid.uuid4().hex
        logged = self.table.log_batches(decide(batches, rows, self.target), write_id)
        history = history_rows(rows, logged, self.target.keys, self.target.payload(rows))
        self.table.write_rows(history, "stream", None, write_id=write_id, tag=tag)

    def _declared(self, rows: DataFrame) -> DataFrame:
        """The declared lines of batches that have all of them."""
        lines = rows.join(self.receipts.select("batch_id", "declared_rows"), "batch_id").where("line_no BETWEEN 1 AND declared_rows")
        landed = lines.groupBy("batch_id", "declared_rows", "line_no").agg(F.lit(1).alias("one")).groupBy("batch_id", "declared_rows")
        complete = landed.agg(F.count(F.lit(1)).alias("n")).where("n = declared_rows")
        return lines.join(complete.select("batch_id"), "batch_id", "left_semi")

    def staged_rows(self) -> DataFrame:
        """All rows that have reached the stream."""
        if not self.staging.exists():
            return self.landing.rows(self.target).limit(0)
        return self.staging.rows().drop(INGEST_DATE)

    def current(self) -> DataFrame:
        """The current rows according to what has landed so far."""
        if not self.table.exists():
            return self.landing.rows(self.target).limit(0).drop("line_no")
        return drop_meta(current_rows(self.table.revised_history(), self.target.keys))

    def late_rows(self) -> DataFrame:
        """Rows beyond the declared number of lines of a batch that has been applied, as landed."""
        applied = self.table.last_decisions().where("accepted").select("batch_id")
        applied = self.receipts.join(applied, "batch_id", "left_semi").select("batch_id", "declared_rows")
        return self.staged_rows().join(applied, "batch_id").where("line_no > declared_rows").drop("declared_rows")

    def incomplete(self) -> DataFrame:
        """Batches of the manifest that lack a receipt or declared lines, with how many lines have landed."""
        landed = self.staged_rows().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_landed"))
        complete = self._declared(self.staged_rows()).select("batch_id")
        rest = self.landing.batches(self.target).join(self.receipts.select("batch_id", "declared_rows"), "batch_id", "left")
        rest = rest.where("declared_rows IS NULL OR declared_rows > 0").join(complete, "batch_id", "left_anti").join(landed, "batch_id", "left")
        return rest.select("batch_id", "source_file", "submitted_by", "declared_rows", F.coalesce("n_landed", F.lit(0)).alias("n_landed"))

    def finish(self) -> KeyedTable:
        """Apply every landed batch to a new table below ``table_path`` and return it.

        Unlike the table that the stream keeps, it holds each batch once and
        also records batches without rows.  May be called again after more
        rows have landed; the new table then takes them into account.
        """
        path = f"{self.table_path}/{uuid.uuid4().hex[:12]}"
        return replay(self.landing, self.target, path, rows=self.staged_rows())


class KeylessStreamAppender:
    """``foreachBatch`` handler appending a keyless target's rows as they land."""

    def __init__(self, landing: Landing, target: Target, table_path: str):
        if target.keyed:
            raise ValueError("use LandedStreamApplier for keyed targets")
        self.landing = landing
        self.target = target
        self.table = KeyedTable(landing.spark, table_path, None)

    def __call__(self, df: DataFrame, epoch_id: int, stream: str = "") -> None:
        tag = f"{stream}:{epoch_id}"
        if self.table.has_tag(tag):
            return
        ok = self.landing.batches(self.target).where(normalize_op(F.col("op")).isin(*KEYLESS_OPS))
        ok = ok.select("batch_id", ingest_date_of(F.col("arrived_at")).alias(INGEST_DATE))
        self.table.append(df.join(ok, "batch_id"), tag=tag)


def start(
    rows_stream: DataFrame,
    handler,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream of landed rows into ``handler`` with a checkpoint.

    ``available_now`` processes what has landed and stops (scheduled
    catch-up runs); otherwise the query keeps running.
    """
    writer = rows_stream.writeStream.foreachBatch(lambda df, epoch_id: handler(df, epoch_id, checkpoint)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_row_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """A stream over Parquet landing files under ``path`` (a folder or glob)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


__all__ = ["KeylessStreamAppender", "LandedStreamApplier", "landed_row_stream", "start"]
