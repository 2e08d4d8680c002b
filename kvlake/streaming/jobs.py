"""Jobs that read a landed row table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvlake.plans.audit import AUDIT_COLUMNS
from kvlake.plans.landing import AUDIT, HOLDING, STAFF, Landing, Target
from kvlake.plans.landing_sql import keyed_validation_body
from kvlake.plans.staff import STAFF_COLUMNS
from kvlake.session import new_work_dir
from kvlake.streaming.landed import KeylessStreamAppender, LandedStreamApplier, landed_row_stream, start


def _stream(landing: Landing, target: Target, handler, checkpoint: str) -> None:
    """Hand everything that has landed for ``target`` to ``handler``."""
    rows = landed_row_stream(landing.spark, f"{landing.folder}/{target.rows_table}*.parquet", landing.rows(target).schema)
    start(rows, handler, checkpoint).awaitTermination()


def _stream_upsert(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    landing = Landing(spark, folder)
    base = new_work_dir(spark, f"{target.name}_stream")
    applier = LandedStreamApplier(landing, target, f"{base}/table", f"{base}/staging")
    _stream(landing, target, applier, f"{base}/checkpoint")
    return applier.current().select(*target.keys, *target.payload(landing.rows(target)))


def holding_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings after their landed rows have been applied from a stream."""
    return _stream_upsert(spark, folder, HOLDING)


def staff_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The staff table after its landed rows have been applied from a stream."""
    return _stream_upsert(spark, folder, STAFF)


INCOMPLETE_VIEW = "staff_incomplete_batches"


def staff_stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows that came after their batch had been applied, for the loaders to resend.

    A batch is applied once all lines that its receipt declares have landed.
    The view ``staff_incomplete_batches`` lists those that never got there.
    """
    landing = Landing(spark, folder)
    base = new_work_dir(spark, "staff_late")
    applier = LandedStreamApplier(landing, STAFF, f"{base}/table", f"{base}/staging", landing.table("batch_receipts"))
    _stream(landing, STAFF, applier, f"{base}/checkpoint")
    applier.incomplete().createOrReplaceTempView(INCOMPLETE_VIEW)
    loaders = landing.manifest.select("batch_id", "source_file", "submitted_by")
    return applier.late_rows().join(loaders, "batch_id").select(*STAFF_COLUMNS, "source_file", "submitted_by")


STAFF_STREAM_LATE_ROWS_SQL = (
    """WITH RECURSIVE
lines AS (SELECT r.*, declared_rows FROM staff_rows r JOIN batch_receipts USING (batch_id) WHERE line_no BETWEEN 1 AND declared_rows),
whole AS (SELECT batch_id FROM lines GROUP BY batch_id, declared_rows HAVING count(DISTINCT line_no) = declared_rows),
declared AS (SELECT * FROM lines WHERE batch_id IN (SELECT batch_id FROM whole)),"""
    + keyed_validation_body("staff", "declared", ["emp_id"])
    + f"""
SELECT {", ".join(f"r.{c}" for c in STAFF_COLUMNS)}, m.source_file, m.submitted_by
FROM staff_rows r JOIN v USING (batch_id) JOIN batch_receipts d USING (batch_id) JOIN load_batches m USING (batch_id)
WHERE v.reason IS NULL AND r.line_no > d.declared_rows"""
)


def audit_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows appended from a stream, partitioned by ingest date."""
    landing = Landing(spark, folder)
    base = new_work_dir(spark, "audit_stream")
    appender = KeylessStreamAppender(landing, AUDIT, f"{base}/table")
    _stream(landing, AUDIT, appender, f"{base}/checkpoint")
    if not appender.table.exists():
        return landing.rows(AUDIT).limit(0).selectExpr(*AUDIT_COLUMNS[:-1], "CAST(NULL AS DATE) AS ingest_date")
    return appender.table.rows().select(*AUDIT_COLUMNS)
