"""Jobs for the ``staff`` keyed table (key ``emp_id``, landed as all-text CSV).

Every function takes ``(spark, folder)``, where ``folder`` holds the landing
tables as ``<name>.parquet``, and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over those tables and are
used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, ROW_VERSION, WHITESPACE, folded_key, ntz_literal, version_from_time
from kvlake.operators.merge import current_versions, except_entries, live_for_date, matching_keys, union_entries
from kvlake.operators.versions import current_rows, drop_meta, index_entries
from kvlake.plans import keyed_jobs as kj
from kvlake.plans.landing import STAFF, Landing
from kvlake.plans.landing_sql import STAFF_HISTORY_CTES, WS, change_feed_ctes, keyed_validation_ctes, snapshot_cte
from kvlake.sources.parquet import read_csv_batch, read_csv_checked, write_csv_batch
from kvlake.session import new_work_dir

AS_OF = dt.datetime(2024, 3, 1)
LOOKUP_KEY = "E000000001"
SNAPSHOT_VIEW = "staff_snapshot"
PAYLOAD = "name, dept, title, salary, manager_id, hire_date, location, email, notes"


def staff_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every landed staff batch, in arrival order, with the reason."""
    return kj.validation(spark, folder, STAFF)


STAFF_BATCH_VALIDATION_SQL = (
    keyed_validation_ctes("staff", "staff_rows", ["emp_id"])
    + "\nSELECT batch_id, op, row_version, ingest_date, n_rows, reason IS NULL AS accepted, reason FROM v"
)


def staff_history_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every staff batch into an append-only history and read it back."""
    return kj.history_write(spark, folder, STAFF)


STAFF_HISTORY_SQL = (
    STAFF_HISTORY_CTES
    + f"\nSELECT emp_id, {PAYLOAD}, batch_id, row_version, is_deleted, ingest_date FROM hist"
)


def staff_restart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay in several resumed runs; the history equals that of one run."""
    return kj.restart_replay(spark, folder, STAFF)


STAFF_RESTART_REPLAY_SQL = STAFF_HISTORY_SQL


def staff_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every live employee, also published as view ``staff_snapshot``."""
    return kj.snapshot(spark, folder, STAFF, view=SNAPSHOT_VIEW)


STAFF_SNAPSHOT_SQL = (
    STAFF_HISTORY_CTES + snapshot_cte("snap", "hist", ["emp_id"]) + f"\nSELECT emp_id, {PAYLOAD} FROM snap"
)


def staff_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each live employee key with the version and ingest date of its current row."""
    return kj.index(spark, folder, STAFF)


STAFF_INDEX_SQL = (
    STAFF_HISTORY_CTES + snapshot_cte("snap", "hist", ["emp_id"]) + "\nSELECT emp_id, row_version, ingest_date FROM snap"
)


def staff_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the staff history to a new location and read the result back."""
    return kj.compaction(spark, folder, STAFF)


STAFF_COMPACTION_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + f"\nSELECT emp_id, {PAYLOAD}, batch_id, row_version, ingest_date FROM snap"
)


def staff_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows as they were current at 2024-03-01 00:00 UTC."""
    return kj.snapshot_as_of(spark, folder, STAFF, AS_OF)


STAFF_SNAPSHOT_AS_OF_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + f"\nSELECT emp_id, {PAYLOAD} FROM snap"
)


def staff_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys inserted, updated or deleted since 2024-03-01 00:00 UTC."""
    return kj.changes_between(spark, folder, STAFF, AS_OF)


_DIFF = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PAYLOAD.split(", "))
STAFF_CHANGES_BETWEEN_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("old", "hist", ["emp_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + snapshot_cte("new", "hist", ["emp_id"])
    + f"""
SELECT coalesce(o.emp_id, n.emp_id) AS emp_id,
       CASE WHEN o.emp_id IS NULL THEN 'insert' WHEN n.emp_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM old o FULL OUTER JOIN new n ON o.emp_id = n.emp_id
WHERE o.emp_id IS NULL OR n.emp_id IS NULL OR {_DIFF}"""
)


def staff_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """What each employee record said, from when and until when."""
    return kj.validity_periods(spark, folder, STAFF)


STAFF_VALIDITY_PERIODS_SQL = (
    STAFF_HISTORY_CTES
    + change_feed_ctes(["emp_id"], PAYLOAD.split(", "))
    + f""",
p AS (SELECT *, lead(row_version) OVER (PARTITION BY emp_id ORDER BY row_version) AS until FROM feed)
SELECT emp_id, {PAYLOAD}, make_timestamp(row_version * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM p WHERE change <> 'delete'"""
)


def staff_dead_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date, stored staff rows that are current and that compaction would drop."""
    return kj.dead_rows_by_date(spark, folder, STAFF)


STAFF_DEAD_ROWS_BY_DATE_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + """
SELECT h.ingest_date, count(*) AS history_rows, count(s.emp_id) AS live_rows,
       count(*) - count(s.emp_id) AS dead_rows
FROM hist h LEFT JOIN snap s ON h.emp_id = s.emp_id AND h.row_version = s.row_version
GROUP BY h.ingest_date"""
)


def staff_index_for_date(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries whose current row was written on the latest ingest date of the history."""
    return kj.index_for_latest_date(spark, folder, STAFF)


STAFF_INDEX_FOR_DATE_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + "\nSELECT emp_id, row_version, ingest_date FROM snap WHERE ingest_date = (SELECT max(ingest_date) FROM hist)"
)


def staff_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version of employee E000000001, tombstones included."""
    return kj.key_history(spark, folder, STAFF, {"emp_id": LOOKUP_KEY})


STAFF_KEY_HISTORY_SQL = (
    STAFF_HISTORY_CTES
    + f"\nSELECT emp_id, {PAYLOAD}, batch_id, row_version, is_deleted, ingest_date FROM hist"
    + f" WHERE emp_id = '{LOOKUP_KEY}'"
)


def staff_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of employee E000000001, if live."""
    return kj.key_lookup(spark, folder, STAFF, {"emp_id": LOOKUP_KEY})


STAFF_KEY_LOOKUP_SQL = STAFF_SNAPSHOT_SQL + f" WHERE emp_id = '{LOOKUP_KEY}'"


def staff_manager_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees whose manager is not a current employee.

    ``case_match`` tells whether the manager id matches a live id once both
    are trimmed and upper-cased (a likely data-entry variant).
    """
    snap = kj.current(spark, folder, STAFF).select("emp_id", "manager_id")
    ids = snap.select(F.col("emp_id").alias("manager_id"))
    folded = snap.select(folded_key(F.col("emp_id")).alias("_f")).distinct().withColumn("case_match", F.lit(True))
    orphans = snap.where(F.col("manager_id").isNotNull()).join(ids, "manager_id", "left_anti")
    j = orphans.join(folded, folded_key(orphans["manager_id"]) == folded["_f"], "left")
    return j.select("emp_id", "manager_id", F.coalesce("case_match", F.lit(False)).alias("case_match"))


STAFF_MANAGER_ORPHANS_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + f"""
SELECT s.emp_id, s.manager_id,
       EXISTS (SELECT 1 FROM snap x WHERE upper(trim(x.emp_id, {WS})) = upper(trim(s.manager_id, {WS}))) AS case_match
FROM snap s
WHERE s.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snap x WHERE x.emp_id = s.manager_id)"""
)


def staff_restored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys removed by a delete and brought back by a later upsert."""
    return kj.restored_keys(spark, folder, STAFF)


STAFF_RESTORED_KEYS_SQL = (
    STAFF_HISTORY_CTES
    + """,
seq AS (
  SELECT emp_id, row_version, is_deleted,
         lag(is_deleted) OVER (PARTITION BY emp_id ORDER BY row_version) AS prev_deleted
  FROM hist
),
removal AS (SELECT emp_id, row_version FROM seq WHERE is_deleted AND prev_deleted = false)
SELECT r.emp_id, r.row_version AS deleted_version,
       (SELECT min(h.row_version) FROM hist h
        WHERE h.emp_id = r.emp_id AND NOT h.is_deleted AND h.row_version > r.row_version) AS restored_version
FROM removal r
WHERE EXISTS (SELECT 1 FROM hist h WHERE h.emp_id = r.emp_id AND NOT h.is_deleted AND h.row_version > r.row_version)"""
)


def staff_unknown_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted staff delete: keys named, keys it removed, keys it did not know."""
    return kj.delete_effect(spark, folder, STAFF)


STAFF_UNKNOWN_DELETES_SQL = (
    STAFF_HISTORY_CTES
    + """,
seq AS (
  SELECT emp_id, batch_id, is_deleted,
         lag(is_deleted) OVER (PARTITION BY emp_id ORDER BY row_version) AS prev_deleted
  FROM hist
),
per AS (
  SELECT batch_id, count(*) AS named_keys, count(*) FILTER (WHERE prev_deleted = false) AS matched_keys
  FROM seq WHERE is_deleted GROUP BY batch_id
)
SELECT v.batch_id, coalesce(p.named_keys, 0) AS named_keys, coalesce(p.matched_keys, 0) AS matched_keys,
       coalesce(p.named_keys, 0) - coalesce(p.matched_keys, 0) AS unknown_keys
FROM v LEFT JOIN per p USING (batch_id)
WHERE v.reason IS NULL AND v.op = 'delete'"""
)


def staff_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored employee ids that differ only in case or surrounding white space."""
    return kj.key_variants(spark, folder, STAFF, "emp_id")


STAFF_KEY_VARIANTS_SQL = (
    STAFF_HISTORY_CTES
    + f""",
raw AS (SELECT DISTINCT emp_id FROM hist WHERE NOT is_deleted AND emp_id IS NOT NULL)
SELECT upper(trim(emp_id, {WS})) AS norm_id, count(*) AS n_variants, list_sort(list(emp_id)) AS variants
FROM raw GROUP BY 1 HAVING count(*) >= 2"""
)


def staff_headcount_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Live employees per department, by SQL over the published snapshot view."""
    staff_snapshot(spark, folder)
    chars = WHITESPACE.replace("'", "")
    return spark.sql(
        f"""SELECT upper(trim(BOTH '{chars}' FROM dept)) AS dept, count(emp_id) AS headcount
            FROM {SNAPSHOT_VIEW} GROUP BY upper(trim(BOTH '{chars}' FROM dept))"""
    )


STAFF_HEADCOUNT_BY_DEPT_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + f"\nSELECT upper(trim(dept, {WS})) AS dept, count(emp_id) AS headcount FROM snap GROUP BY 1"
)


STAFF_COLUMNS = ["batch_id", "line_no", "emp_id", *PAYLOAD.split(", ")]


def staff_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Land staff rows as header CSV, one folder per batch, and load them back as text.

    Each value is written quoted so that spaces, commas, quotes and line
    breaks come back unchanged; only ``batch_id`` and ``line_no`` are cast.
    """
    rows = Landing(spark, folder).rows(STAFF)
    path = new_work_dir(spark, "staff_csv")
    text = rows.select(*[F.col(c).cast("string").alias(c) if c != "batch_id" else F.col(c) for c in STAFF_COLUMNS])
    write_csv_batch(text, path, partition_by=["batch_id"])
    back = read_csv_batch(spark, path, [c for c in STAFF_COLUMNS if c != "batch_id"])
    return back.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *STAFF_COLUMNS[2:],
    )


STAFF_CSV_ROUNDTRIP_SQL = f"SELECT batch_id, line_no, emp_id, {PAYLOAD} FROM staff_rows"


def load_checked_csv(spark: SparkSession, files: str, dest: str) -> DataFrame:
    """Load staff files of one folder per ``batch_id``, setting damaged records aside.

    Readable rows go to ``<dest>/damaged=false``, damaged records with their
    text to ``<dest>/damaged=true``; the result holds both, as stored.
    """
    found = read_csv_checked(spark, files, [c for c in STAFF_COLUMNS if c != "batch_id"])
    found = found.withColumns({"batch_id": F.col("batch_id").cast("long"), "line_no": F.col("line_no").cast("int")})
    found.withColumn("damaged", F.col("damaged_text").isNotNull()).write.partitionBy("damaged").parquet(dest)
    return spark.read.schema(found.schema).parquet(dest).select(*STAFF_COLUMNS, "damaged_text")


def staff_history_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored staff row version with the bookkeeping columns dropped."""
    _, table = kj.replayed(spark, folder, STAFF)
    return drop_meta(table.history())


STAFF_HISTORY_PAYLOAD_SQL = STAFF_HISTORY_CTES + f"\nSELECT emp_id, {PAYLOAD}, batch_id FROM hist"


def staff_current_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose key and version are in the index: the current rows with bookkeeping.

    Equal to the snapshot by construction; the join runs on key and version.
    """
    _, table = kj.replayed(spark, folder, STAFF)
    return current_versions(table.history(), table.index(), ["emp_id"]).drop(IS_DELETED)


STAFF_CURRENT_BY_INDEX_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + f"\nSELECT emp_id, {PAYLOAD}, batch_id, row_version, ingest_date FROM snap"
)


def staff_live_for_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows written on the latest ingest date; both sides are pruned to that date."""
    _, table = kj.replayed(spark, folder, STAFF)
    hist = table.history()
    day = hist.agg(F.max(INGEST_DATE)).first()[0]
    return live_for_date(hist, table.index(), ["emp_id"], day).drop(IS_DELETED)


STAFF_LIVE_FOR_LATEST_DATE_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"])
    + f"\nSELECT emp_id, {PAYLOAD}, batch_id, row_version, ingest_date FROM snap"
    + " WHERE ingest_date = (SELECT max(ingest_date) FROM hist)"
)


def _index_split(spark: SparkSession, folder: str):
    """Index entries as of the cut-off instant, and entries written after it."""
    hist = kj.stored_history(spark, folder, STAFF).select("emp_id", ROW_VERSION, IS_DELETED, INGEST_DATE)
    cut = version_from_time(ntz_literal(AS_OF))
    before = index_entries(current_rows(hist.where(F.col(ROW_VERSION) < cut), ["emp_id"]), ["emp_id"])
    after = hist.where(F.col(ROW_VERSION) >= cut)
    return before, after


def staff_entries_union(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries as of 2024-03-01 followed by the upsert entries written since, duplicates kept.

    Folding this union with ``merge_latest`` and then dropping the keys
    deleted since gives the final index.
    """
    before, after = _index_split(spark, folder)
    return union_entries(before, index_entries(after.where(~F.col(IS_DELETED)), ["emp_id"]))


STAFF_ENTRIES_UNION_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + """
SELECT emp_id, row_version, ingest_date FROM snap
UNION ALL
SELECT emp_id, row_version, ingest_date FROM hist
WHERE NOT is_deleted AND arrived_at >= TIMESTAMP '2024-03-01 00:00:00'"""
)


def staff_entries_except_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries as of 2024-03-01 minus those whose key a later delete named (set difference)."""
    before, after = _index_split(spark, folder)
    doomed = after.where(F.col(IS_DELETED)).select("emp_id")
    return except_entries(before, matching_keys(before, doomed, ["emp_id"]))


STAFF_ENTRIES_EXCEPT_DELETED_SQL = (
    STAFF_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["emp_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + """
SELECT emp_id, row_version, ingest_date FROM snap
EXCEPT
SELECT s.emp_id, s.row_version, s.ingest_date FROM snap s
WHERE s.emp_id IN (SELECT emp_id FROM hist WHERE is_deleted AND arrived_at >= TIMESTAMP '2024-03-01 00:00:00')"""
)
