"""Applying landed batches to their target tables.

Landing data arrives as a manifest (``load_batches``: one row per batch with
its target, operation and arrival time) and row tables holding the rows of
each batch.  A replay validates every batch of a target, writes the rows of
the accepted ones to the target's history (upserts as rows, deletes as
tombstones, appends as they are) and records the decision for every batch.

All batches pending in one run are handled by one distributed plan; the
commit unit is the run.  A replay that stops, in any place, resumes after
the last committed run and redoes an interrupted one without duplicates.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, ROW_VERSION, ntz_literal, split_names
from kvlake.operators.history import history_rows
from kvlake.operators.validation import batch_key_stats, batch_row_counts, decide_keyed, decide_keyless
from kvlake.plans.table import KeyedTable
from kvlake.session import new_work_dir

ROW_TABLE_META = ("batch_id", "line_no")


@dataclass(frozen=True)
class Target:
    """A registered target: its name, primary key (None when keyless) and row table."""

    name: str
    keys: tuple[str, ...] | None
    rows_table: str

    @property
    def keyed(self) -> bool:
        return self.keys is not None

    def payload(self, rows: DataFrame) -> list[str]:
        """The row table's columns other than batch bookkeeping and the key."""
        skip = set(ROW_TABLE_META) | set(self.keys or ())
        return [c for c in rows.columns if c not in skip]


STAFF = Target("staff", ("emp_id",), "staff_rows")
HOLDING = Target("holding", ("acct_id", "instr_id"), "holding_rows")
AUDIT = Target("audit", None, "audit_rows")
TARGETS = (STAFF, HOLDING, AUDIT)


def registered_targets(registry: DataFrame) -> list[Target]:
    """Targets as a registry table declares them (``target, key_cols, keyed``).

    The registry holds one row per target and does not grow with the data,
    so it is read to the driver once.
    """
    out = []
    for r in registry.select("target", "key_cols", "keyed").orderBy("target").collect():
        keys = tuple(k.strip() for k in r.key_cols.split(",")) if r.keyed and r.key_cols else None
        out.append(Target(r.target, keys, f"{r.target}_rows"))
    return out


class Landing:
    """The landing tables under one folder (``<folder>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._decided: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def manifest(self) -> DataFrame:
        return self.table("load_batches")

    @property
    def registry(self) -> DataFrame:
        return self.table("targets")

    def batches(self, target: Target) -> DataFrame:
        """Manifest rows whose target is exactly this target's name."""
        return self.manifest.where(F.col("target") == target.name)

    def rows(self, target: Target) -> DataFrame:
        """Landed rows of the target's row table."""
        return self.table(target.rows_table)


def routes(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Route every landed batch to the upsert, delete or append job, or reject it.

    The registry is a handful of rows; the join lets the planner broadcast it
    by its file size.
    """
    reg = registry.select(
        F.col("target").alias("_t"), "keyed", split_names(F.col("key_cols")).alias("_keys")
    )
    j = manifest.join(reg, manifest["target"] == reg["_t"], "left")
    op = F.lower(F.trim(F.col("op"), F.lit(" \t\n\r\f\u000b")))
    route = (
        F.when(F.col("keyed") & op.isin("upsert", "delete"), op)
        .when((F.col("keyed") == F.lit(False)) & (op == "append"), F.lit("append"))
        .otherwise(F.lit("reject"))
    )
    return j.select(
        "batch_id",
        "target",
        route.alias("route"),
        F.when(F.col("keyed"), F.col("_keys")).alias("key_cols"),
    )


def decide(batches: DataFrame, rows: DataFrame, target: Target, prior_max_version: int | None = None) -> DataFrame:
    """The accept/reject decision for each batch of one target."""
    mine = rows.join(batches.select("batch_id"), "batch_id", "left_semi")
    if target.keyed:
        return decide_keyed(batches, batch_key_stats(mine, target.keys), prior_max_version)
    return decide_keyless(batches, batch_row_counts(mine))


def validate(landing: Landing, target: Target) -> DataFrame:
    """Decisions for every landed batch of the target, in one plan."""
    return decide(landing.batches(target), landing.rows(target), target)


def decided(landing: Landing, target: Target) -> DataFrame:
    """The target's batch decisions, computed once and kept in the shared folder.

    Deciding aggregates every landed row by batch and key; writing the small
    result once lets every later use read it back instead of recomputing it,
    and gives the planner its real size when choosing a join strategy.
    """
    path = landing._decided.get(target.name)
    if path is None:
        path = new_work_dir(landing.spark, f"{target.name}_decisions")
        validate(landing, target).write.parquet(path)
        landing._decided[target.name] = path
    return landing.spark.read.parquet(path)


def landed_history(landing: Landing, target: Target, decisions: DataFrame | None = None) -> DataFrame:
    """The history a full replay would write, without writing the history itself.

    For keyless targets: the rows of accepted batches with their ingest date.
    """
    rows = landing.rows(target)
    decisions = decisions if decisions is not None else decided(landing, target)
    if target.keyed:
        return history_rows(rows, decisions, target.keys, target.payload(rows))
    acc = decisions.where("accepted").select("batch_id", INGEST_DATE)
    return rows.join(acc, "batch_id")


def _cutoff(batches: DataFrame, max_batches: int) -> DataFrame:
    """The first ``max_batches`` batches in arrival order (a top-k, then a filter)."""
    last = batches.select("arrived_at", "batch_id").orderBy("arrived_at", "batch_id").limit(max_batches)
    edge = last.orderBy(F.col("arrived_at").desc(), F.col("batch_id").desc()).first()
    if edge is None:
        return batches
    a, b = ntz_literal(edge["arrived_at"]), F.lit(edge["batch_id"])
    return batches.where((F.col("arrived_at") < a) | ((F.col("arrived_at") == a) & (F.col("batch_id") <= b)))


def replay(
    landing: Landing,
    target: Target,
    path: str,
    max_batches: int | None = None,
    batches: DataFrame | None = None,
    rows: DataFrame | None = None,
    until=None,
    state=None,
) -> KeyedTable:
    """Apply the target's pending landed batches to the table at ``path``.

    Pending means not yet recorded in the table's batch log.  With
    ``until`` (an instant) only batches that arrived before it are handled;
    with ``max_batches`` only that many pending batches, in arrival order.
    Either way a long backlog can be applied in steps.  Each run writes its
    batch decisions, then the history rows, then one commit row; a run that
    dies before its commit leaves nothing visible and is redone in full.
    Acceptance continues from the highest version already applied.
    """
    spark = landing.spark
    table = KeyedTable(spark, path, target.keys)
    state = state if state is not None else table.log_state()
    batches = batches if batches is not None else landing.batches(target)
    rows = rows if rows is not None else landing.rows(target)
    prior = None
    if state["seq"] is not None:
        done = table.batch_log().select("batch_id")
        batches = batches.join(done, "batch_id", "left_anti")
        prior = state["max_version"]
    if until is not None:
        batches = batches.where(F.col("arrived_at") < ntz_literal(until))
    if max_batches is not None:
        batches = _cutoff(batches, max_batches)
    if state["seq"] is not None or until is not None or max_batches is not None:
        ends = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
        if state["seq"] is not None and ends[0] is None:
            return table
        rows = rows.where(F.col("batch_id").between(*ends))  # skips files of batches applied before
    decisions = decide(batches, rows, target, prior)
    write_id = uuid.uuid4().hex
    logged = table.log_batches(decisions, write_id)
    top = logged.where("accepted").agg(F.max(ROW_VERSION)).first()[0]
    if target.keyed:
        out = history_rows(rows, logged, target.keys, target.payload(rows), cluster_deletes=True)
    else:
        acc = logged.where("accepted").select("batch_id", INGEST_DATE)
        out = rows.join(acc, "batch_id")
        out = out.withColumn(ROW_VERSION, F.lit(None).cast("long")).withColumn(IS_DELETED, F.lit(False))
    table.write_rows(out, "replay", top, state=state, write_id=write_id)
    return table


def replayed_table(landing: Landing, target: Target) -> KeyedTable:
    """A new table of this job's own, with everything applied that has landed by now."""
    return replay(landing, target, new_work_dir(landing.spark, f"{target.name}_table"))
