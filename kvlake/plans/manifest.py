"""Jobs over the landing manifest as a whole: routing, versions, volume, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import ROW_VERSION, date_label, ingest_date_of, normalize_op, version_from_time
from kvlake.operators.prefix import prefix_before
from kvlake.plans.landing import HOLDING, STAFF, TARGETS, Landing, routes, validate
from kvlake.plans.landing_sql import ALL_VALIDATION_CTES, MILLIS, WS


def batch_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route each landed batch to its target's upsert, delete or append job, or reject it."""
    landing = Landing(spark, folder)
    return routes(landing.manifest, landing.registry)


BATCH_ROUTING_SQL = f"""
SELECT b.batch_id, b.target,
  CASE WHEN t.keyed AND lower(trim(b.op, {WS})) IN ('upsert', 'delete') THEN lower(trim(b.op, {WS}))
       WHEN t.keyed = false AND lower(trim(b.op, {WS})) = 'append' THEN 'append'
       ELSE 'reject' END AS route,
  CASE WHEN t.keyed THEN list_transform(string_split(t.key_cols, ','), lambda x: trim(x, {WS})) END AS key_cols
FROM load_batches b LEFT JOIN targets t ON b.target = t.target"""


def batch_version_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's version (arrival epoch milliseconds, UTC) and its yyyyMMdd date label."""
    m = Landing(spark, folder).manifest
    return m.select(
        "batch_id",
        version_from_time(F.col("arrived_at")).alias(ROW_VERSION),
        date_label(F.col("arrived_at")).alias("date_label"),
    )


BATCH_VERSION_LABELS_SQL = f"""
SELECT batch_id, {MILLIS.format(c="arrived_at")} AS row_version, strftime(arrived_at, '%Y%m%d') AS date_label
FROM load_batches"""


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files registered as two or more batches, with their batch ids."""
    m = Landing(spark, folder).manifest
    return (
        m.groupBy("source_file", "target")
        .agg(F.count(F.lit(1)).alias("n_batches"), F.sort_array(F.collect_list("batch_id")).alias("batch_ids"))
        .where(F.col("n_batches") >= 2)
    )


REDELIVERED_FILES_SQL = """
SELECT source_file, target, count(*) AS n_batches, list_sort(list(batch_id)) AS batch_ids
FROM load_batches GROUP BY 1, 2 HAVING count(*) >= 2"""


def out_of_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that arrived after a batch of the same target extracted later at the source."""
    m = Landing(spark, folder).manifest.select("batch_id", "target", "cut_at", "arrived_at")
    # running maximum per target, split into arrival days so one target is not one task
    r = prefix_before(m, ["target"], ["arrived_at", "batch_id"], "cut_at", ingest_date_of(F.col("arrived_at")))
    return r.where(F.col("cut_at") < F.col("prior")).select(
        "batch_id", "target", "cut_at", F.col("prior").alias("prior_max_cut_at")
    )


OUT_OF_ORDER_BATCHES_SQL = """
WITH r AS (
  SELECT batch_id, target, cut_at,
         max(cut_at) OVER (PARTITION BY target ORDER BY arrived_at, batch_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_cut_at
  FROM load_batches)
SELECT * FROM r WHERE cut_at < prior_max_cut_at"""


def _decisions(landing: Landing) -> DataFrame:
    parts = [validate(landing, t).select("batch_id", "target", "accepted", "n_rows") for t in TARGETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_volume_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, rows and rejected batches per arrival date and target."""
    landing = Landing(spark, folder)
    m = landing.manifest.select("batch_id", "target", ingest_date_of(F.col("arrived_at")).alias("arrival_date"))
    j = m.join(_decisions(landing), ["batch_id", "target"], "left")
    return j.groupBy("arrival_date", "target").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.when(~F.coalesce(F.col("accepted"), F.lit(False)), True)).alias("n_rejected"),
    )


LANDING_VOLUME_BY_DATE_SQL = (
    ALL_VALIDATION_CTES
    + """,
dec AS (
  SELECT batch_id, reason IS NULL AS accepted FROM st_v
  UNION ALL SELECT batch_id, reason IS NULL FROM ho_v
  UNION ALL SELECT batch_id, reason IS NULL FROM au_v
),
counts AS (
  SELECT batch_id, 'staff' AS target, count(*) AS n FROM staff_rows GROUP BY 1
  UNION ALL SELECT batch_id, 'holding', count(*) FROM holding_rows GROUP BY 1
  UNION ALL SELECT batch_id, 'audit', count(*) FROM audit_rows GROUP BY 1
)
SELECT CAST(b.arrived_at AS DATE) AS arrival_date, b.target, count(*) AS n_batches,
       coalesce(sum(c.n), 0) AS n_rows, count(*) FILTER (WHERE NOT coalesce(d.accepted, false)) AS n_rejected
FROM load_batches b
LEFT JOIN counts c ON c.batch_id = b.batch_id AND c.target = b.target
LEFT JOIN dec d ON d.batch_id = b.batch_id
GROUP BY 1, 2"""
)


def orphan_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose batch is missing from the manifest or registered for another target."""
    landing = Landing(spark, folder)
    m = landing.manifest.select("batch_id", F.col("target").alias("_manifest_target"))
    parts = []
    for t in TARGETS:
        counts = landing.rows(t).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        j = counts.join(m, "batch_id", "left")
        bad = F.col("_manifest_target").isNull() | (F.col("_manifest_target") != F.lit(t.name))
        parts.append(
            j.where(bad).select(
                F.lit(t.rows_table).alias("source_table"),
                "batch_id",
                F.col("_manifest_target").alias("target"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_LANDING_ROWS_SQL = """
WITH c AS (
  SELECT 'staff_rows' AS source_table, 'staff' AS expected, batch_id, count(*) AS n_rows FROM staff_rows GROUP BY batch_id
  UNION ALL SELECT 'holding_rows', 'holding', batch_id, count(*) FROM holding_rows GROUP BY batch_id
  UNION ALL SELECT 'audit_rows', 'audit', batch_id, count(*) FROM audit_rows GROUP BY batch_id
)
SELECT c.source_table, c.batch_id, b.target, c.n_rows
FROM c LEFT JOIN load_batches b USING (batch_id)
WHERE b.target IS NULL OR b.target <> c.expected"""


def max_version_per_target(spark: SparkSession, folder: str) -> DataFrame:
    """Highest accepted version and number of accepted batches of each keyed target."""
    landing = Landing(spark, folder)
    parts = [
        validate(landing, t)
        .agg(F.max(F.when(F.col("accepted"), F.col(ROW_VERSION))).alias("max_version"),
             F.count(F.when(F.col("accepted"), True)).alias("n_accepted"))
        .withColumn("target", F.lit(t.name))
        for t in (STAFF, HOLDING)
    ]
    return parts[0].unionByName(parts[1]).select("target", "max_version", "n_accepted")


MAX_VERSION_PER_TARGET_SQL = (
    ALL_VALIDATION_CTES
    + """
SELECT 'staff' AS target, max(row_version) FILTER (WHERE reason IS NULL) AS max_version,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted FROM st_v
UNION ALL
SELECT 'holding', max(row_version) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NULL) FROM ho_v"""
)


def quarantined_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed batch that was refused, with the reason, its loader and its file.

    Batches of the registered targets carry their validation reason;
    batches naming any other target are refused as ``unknown_target``.
    """
    landing = Landing(spark, folder)
    refused = None
    for t in TARGETS:
        part = validate(landing, t).where(~F.col("accepted")).select("batch_id", "op", "reason", "n_rows")
        refused = part if refused is None else refused.unionByName(part)
    m = landing.manifest
    known = F.col("target").isin(*[t.name for t in TARGETS])
    unknown = m.where(~known).select(
        "batch_id",
        normalize_op(F.col("op")).alias("op"),
        F.lit("unknown_target").alias("reason"),
        F.lit(0).cast("long").alias("n_rows"),
    )
    out = refused.unionByName(unknown).join(m.select("batch_id", "target", "source_file", "submitted_by", "arrived_at"), "batch_id")
    return out.select("batch_id", "target", "op", "reason", "n_rows", "source_file", "submitted_by", "arrived_at")


QUARANTINED_BATCHES_SQL = (
    ALL_VALIDATION_CTES
    + f""",
refused AS (
  SELECT batch_id, op, reason, n_rows FROM st_v WHERE reason IS NOT NULL
  UNION ALL SELECT batch_id, op, reason, n_rows FROM ho_v WHERE reason IS NOT NULL
  UNION ALL SELECT batch_id, op, reason, n_rows FROM au_v WHERE reason IS NOT NULL
  UNION ALL SELECT batch_id, lower(trim(op, {WS})), 'unknown_target', 0 FROM load_batches
            WHERE target IS NULL OR target NOT IN ('staff', 'holding', 'audit')
)
SELECT r.batch_id, b.target, r.op, r.reason, r.n_rows, b.source_file, b.submitted_by, b.arrived_at
FROM refused r JOIN load_batches b USING (batch_id)"""
)
