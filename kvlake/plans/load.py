"""Loading every landed batch of every target in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import IS_DELETED
from kvlake.operators.sequence import neighbours
from kvlake.plans.landing import TARGETS, Landing, replay
from kvlake.plans.landing_sql import ALL_VALIDATION_CTES
from kvlake.plans.table import KeyedTable
from kvlake.session import new_work_dir

COUNTS = ["n_inserted", "n_replaced", "n_deleted"]
UNKNOWN_TARGET = "unknown_target"


def batch_effects(table: KeyedTable) -> DataFrame:
    """Per applied batch: keys it inserted, live keys it replaced and live keys it deleted.

    A keyless table only gains rows, each as often as it occurs.
    """
    if not table.keys:
        applied = table.batch_log().where("accepted")
        return applied.select("batch_id", F.col("n_rows").alias(COUNTS[0]), *[F.lit(0).alias(c) for c in COUNTS[1:]])
    rows = neighbours(table.history(), table.keys, carry=["batch_id"])
    was_live = F.coalesce(~F.col("prev_deleted"), F.lit(False))
    effects = (~F.col(IS_DELETED) & ~was_live, ~F.col(IS_DELETED) & was_live, F.col(IS_DELETED) & was_live)
    return rows.groupBy("batch_id").agg(*[F.count_if(e).alias(c) for e, c in zip(effects, COUNTS, strict=True)])


def load_all(landing: Landing, base: str) -> DataFrame:
    """Apply all landed batches to tables below ``base`` and report on each batch.

    Tables lie under their target's name, refused batches with their reason in
    a folder of ``quarantine`` for each run, and the current rows of keyed targets become the views
    ``<target>_snapshot``.  A run that stops is resumed by calling this again:
    batches that are already applied stay as they are.
    """
    reports = []
    for target in TARGETS:
        table = replay(landing, target, f"{base}/{target.name}")
        if target.keyed:
            table.snapshot(view=f"{target.name}_snapshot")
        reports.append(table.batch_log().select("batch_id", "reason").join(batch_effects(table), "batch_id", "left"))
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    names = [t.name for t in TARGETS]
    others = landing.manifest.where(~F.col("target").isin(names)).select("batch_id", F.lit(UNKNOWN_TARGET).alias("reason"))
    report = report.unionByName(others, allowMissingColumns=True).join(landing.manifest.select("batch_id", "target"), "batch_id")
    report = report.select("batch_id", "target", "reason", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])
    run = uuid.uuid4().hex[:12]
    report.write.parquet(f"{base}/reports/{run}")
    done = landing.spark.read.schema(report.schema).parquet(f"{base}/reports/{run}")
    refused = landing.manifest.join(done.where("reason IS NOT NULL").select("batch_id", "reason"), "batch_id")
    refused.write.parquet(f"{base}/quarantine/{run}")
    return done


def landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """What each landed batch changed, after loading all of them into new tables."""
    return load_all(Landing(spark, folder), new_work_dir(spark, "landing_load"))


def _effect_ctes(p: str, rows: str, keys: str) -> str:
    no_null = " AND ".join(f"r.{k} IS NOT NULL" for k in keys.split(", "))
    return f""",
{p}h AS (
  SELECT DISTINCT {keys}, r.batch_id, v.row_version, v.op = 'delete' AS gone
  FROM {rows} r JOIN {p}v v USING (batch_id) WHERE v.reason IS NULL AND {no_null}
),
{p}w AS (SELECT *, coalesce(lag(NOT gone) OVER (PARTITION BY {keys} ORDER BY row_version), false) AS live FROM {p}h),
{p}e AS (
  SELECT batch_id, count(*) FILTER (WHERE NOT gone AND NOT live) AS n_inserted,
         count(*) FILTER (WHERE NOT gone AND live) AS n_replaced, count(*) FILTER (WHERE gone AND live) AS n_deleted
  FROM {p}w GROUP BY batch_id
)"""


LANDING_LOAD_SQL = (
    ALL_VALIDATION_CTES
    + _effect_ctes("st_", "staff_rows", "emp_id")
    + _effect_ctes("ho_", "holding_rows", "acct_id, instr_id")
    + """,
reasons AS (
  SELECT batch_id, reason FROM st_v UNION ALL SELECT batch_id, reason FROM ho_v UNION ALL SELECT batch_id, reason FROM au_v
),
effects AS (
  SELECT * FROM st_e UNION ALL SELECT * FROM ho_e
  UNION ALL SELECT batch_id, n_rows, 0, 0 FROM au_v WHERE reason IS NULL
)
SELECT b.batch_id, b.target,
       CASE WHEN b.target IN ('staff', 'holding', 'audit') THEN r.reason ELSE 'unknown_target' END AS reason,
       coalesce(n_inserted, 0) AS n_inserted, coalesce(n_replaced, 0) AS n_replaced, coalesce(n_deleted, 0) AS n_deleted
FROM load_batches b LEFT JOIN reasons r USING (batch_id) LEFT JOIN effects e USING (batch_id)"""
)
