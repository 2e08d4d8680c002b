"""Jobs for the keyless ``audit`` table: appended as landed, never keyed.

Rows are kept exactly as landed, repeated rows and re-delivered files
included; only batches with an invalid operation or no rows are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, ROW_VERSION, version_from_time
from kvlake.operators.as_of import as_of
from kvlake.plans.landing import AUDIT, STAFF, Landing, landed_history, replayed_table, validate
from kvlake.plans.landing_sql import AUDIT_VALIDATION_BODY, AUDIT_VALIDATION_CTES, MILLIS, STAFF_HISTORY_CTES

AUDIT_COLUMNS = ["batch_id", "event_ts", "actor", "action", "object_ref", "status_code", "detail", INGEST_DATE]
EVENT_COLUMNS = ["event_ts", "actor", "action", "object_ref", "status_code", "detail"]
# Relative standard deviation of the distinct-count sketch: errors stay well inside 5%.
SKETCH_RSD = 0.01


def audit_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept every audit batch whose op is 'append' and that has rows."""
    return validate(Landing(spark, folder), AUDIT).select(
        "batch_id", "op", INGEST_DATE, "n_rows", "accepted", "reason"
    )


AUDIT_BATCH_VALIDATION_SQL = (
    AUDIT_VALIDATION_CTES + "\nSELECT batch_id, op, ingest_date, n_rows, reason IS NULL AS accepted, reason FROM v"
)


def audit_append_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Append every accepted audit batch to the keyless table and read it back."""
    return replayed_table(Landing(spark, folder), AUDIT).rows().select(*AUDIT_COLUMNS)


AUDIT_APPEND_BY_DATE_SQL = AUDIT_VALIDATION_CTES + "\nSELECT " + ", ".join(AUDIT_COLUMNS) + " FROM appended"


def appended(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all accepted batches with their ingest date."""
    return landed_history(Landing(spark, folder), AUDIT).select(*AUDIT_COLUMNS)


def audit_rows_for_date(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows appended on the latest ingest date of any accepted batch.

    Reads the written table; the date filter prunes to one partition.
    """
    table = replayed_table(Landing(spark, folder), AUDIT)
    day = table.batch_log().where("accepted").agg(F.max(INGEST_DATE)).first()[0]
    return table.rows().where(F.col(INGEST_DATE) == F.lit(day)).select(*AUDIT_COLUMNS)


AUDIT_ROWS_FOR_DATE_SQL = (
    AUDIT_VALIDATION_CTES
    + "\nSELECT "
    + ", ".join(AUDIT_COLUMNS)
    + " FROM appended WHERE ingest_date = (SELECT max(ingest_date) FROM v WHERE reason IS NULL)"
)


def audit_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ingest date and lag in days, for events dated before their append date."""
    rows = appended(spark, folder).where(F.col("event_ts").isNotNull())
    lag = F.datediff(F.col(INGEST_DATE), F.col("event_ts").cast("date"))
    return (
        rows.select(INGEST_DATE, lag.alias("lag_days"))
        .where(F.col("lag_days") >= 1)
        .groupBy(INGEST_DATE, "lag_days")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


AUDIT_LATE_EVENTS_SQL = (
    AUDIT_VALIDATION_CTES
    + """,
l AS (SELECT ingest_date, CAST(date_diff('day', CAST(event_ts AS DATE), ingest_date) AS INTEGER) AS lag_days
      FROM appended WHERE event_ts IS NOT NULL)
SELECT ingest_date, lag_days, count(*) AS n_rows FROM l WHERE lag_days >= 1 GROUP BY 1, 2"""
)


def audit_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Events recorded more than once (equal in all six event columns, NULL equal to NULL)."""
    rows = appended(spark, folder)
    return (
        rows.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("batch_id").alias("n_batches"))
        .where(F.col("n_copies") >= 2)
    )


AUDIT_EXACT_DUPLICATES_SQL = (
    AUDIT_VALIDATION_CTES
    + "\nSELECT "
    + ", ".join(EVENT_COLUMNS)
    + ", count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches FROM appended GROUP BY ALL HAVING count(*) >= 2"
)


def audit_daily_actor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events and failed events (status 400 or above) per event date and actor."""
    events = appended(spark, folder).select(*EVENT_COLUMNS)
    # a detail can be several KB long; its digest tells events apart as well
    events = events.withColumn("detail", F.sha2("detail", 256)).dropDuplicates()
    return events.groupBy(F.col("event_ts").cast("date").alias("event_date"), "actor").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("status_code") >= 400, True)).alias("n_failed"),
    )


AUDIT_DAILY_ACTOR_COUNTS_SQL = (
    AUDIT_VALIDATION_CTES
    + ",\ne AS (SELECT DISTINCT "
    + ", ".join(EVENT_COLUMNS)
    + """ FROM appended)
SELECT CAST(event_ts AS DATE) AS event_date, actor, count(*) AS n_events,
       count(*) FILTER (WHERE status_code >= 400) AS n_failed
FROM e GROUP BY 1, 2"""
)


def audit_approx_distinct_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct object references per ingest date (HyperLogLog++ sketch)."""
    rows = appended(spark, folder)
    return rows.groupBy(INGEST_DATE).agg(
        F.approx_count_distinct("object_ref", SKETCH_RSD).cast("double").alias("approx_objects")
    )


# Exact distinct objects per date, which the estimate must approach within 5%.
AUDIT_DISTINCT_OBJECTS_SQL = (
    AUDIT_VALIDATION_CTES
    + "\nSELECT ingest_date, CAST(count(DISTINCT object_ref) AS DOUBLE) AS approx_objects FROM appended GROUP BY 1"
)


STAFF_REFERENCE = "staff/"


def audit_staff_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """Events about employees, with the department and title that each employee had at that time."""
    landing = Landing(spark, folder)
    events = landed_history(landing, AUDIT).where(F.col("object_ref").startswith(STAFF_REFERENCE))
    kept = ["batch_id", "event_ts", "actor", "action", "status_code", INGEST_DATE]
    events = events.select(*kept, F.expr(f"substring(object_ref, {len(STAFF_REFERENCE) + 1})").alias("emp_id"))
    staff = landed_history(landing, STAFF)
    found = as_of(events, version_from_time(F.col("event_ts")), staff, ["emp_id"], [IS_DELETED, "dept", "title"])
    live = ~F.col(f"record.{IS_DELETED}")
    return found.select(
        *kept,
        "emp_id",
        F.when(live, F.col(f"record.{ROW_VERSION}")).alias("staff_version"),
        F.when(live, F.col("record.dept")).alias("dept"),
        F.when(live, F.col("record.title")).alias("title"),
    )


AUDIT_STAFF_AT_EVENT_SQL = (
    STAFF_HISTORY_CTES
    + ","
    + AUDIT_VALIDATION_BODY
    + f""",
e AS (
  SELECT r.*, a.ingest_date, r.object_ref[7:] AS emp_id, {MILLIS.format(c="r.event_ts")} AS at
  FROM audit_rows r JOIN au_v a USING (batch_id) WHERE a.reason IS NULL AND r.object_ref[1:6] = 'staff/'
)
SELECT e.batch_id, e.event_ts, e.actor, e.action, e.status_code, e.ingest_date, e.emp_id,
       CASE WHEN NOT h.is_deleted THEN h.row_version END AS staff_version,
       CASE WHEN NOT h.is_deleted THEN h.dept END AS dept, CASE WHEN NOT h.is_deleted THEN h.title END AS title
FROM e ASOF LEFT JOIN hist h ON e.emp_id = h.emp_id AND e.at >= h.row_version"""
)
