"""Jobs over a landed keyed target, shared by the staff and holding tables.

Each function takes the landing folder and returns a lazy DataFrame.  Reports
compute the history from what has landed, without writing it; jobs about
storage write a table of their own first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import (
    INGEST_DATE,
    IS_DELETED,
    ROW_VERSION,
    col,
    cols,
    folded_key,
    ntz_literal,
    time_from_version,
    version_from_time,
)
from kvlake.operators.checks import duplicate_keys
from kvlake.operators.sequence import neighbours, removals, removed_live_key
from kvlake.operators.versions import current_rows, index_entries, index_for_date, newest_per_key
from kvlake.plans.landing import Landing, Target, landed_history, replay, replayed_table, validate
from kvlake.plans.table import KeyedTable
from kvlake.session import new_work_dir

DECISION_COLUMNS = ["batch_id", "op", ROW_VERSION, INGEST_DATE, "n_rows", "accepted", "reason"]


def history_columns(target: Target, rows: DataFrame) -> list[str]:
    return [*target.keys, *target.payload(rows), "batch_id", ROW_VERSION, IS_DELETED, INGEST_DATE]


def snapshot_columns(target: Target, rows: DataFrame) -> list[str]:
    return [*target.keys, *target.payload(rows)]


def validation(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    return validate(Landing(spark, folder), target).select(*DECISION_COLUMNS)


def replayed(spark: SparkSession, folder: str, target: Target) -> tuple[Landing, KeyedTable]:
    """A table of this job's own, with every landed batch applied."""
    landing = Landing(spark, folder)
    return landing, replayed_table(landing, target)


def stored_history(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Every row version that a replay would store, tombstones included."""
    return landed_history(Landing(spark, folder), target)


def history_write(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    landing, table = replayed(spark, folder, target)
    return table.history().select(*cols(history_columns(target, landing.rows(target))))


def snapshot(spark: SparkSession, folder: str, target: Target, view: str | None = None) -> DataFrame:
    out = snapshot_as_of(spark, folder, target)
    if view:
        out.createOrReplaceTempView(view)
    return out


def index(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    narrow = stored_history(spark, folder, target).select(*cols(target.keys), ROW_VERSION, IS_DELETED, INGEST_DATE)
    return index_entries(current_rows(narrow, target.keys), target.keys)


def compaction(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    landing, table = replayed(spark, folder, target)
    compacted = table.compact(new_work_dir(spark, f"{target.name}_compacted"))
    out = [c for c in history_columns(target, landing.rows(target)) if c != IS_DELETED]
    return compacted.stored().select(*cols(out))


def restart_replay(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Replay in three runs: up to a third of the arrival span, up to two thirds, the rest.

    Each run resumes after the last committed one and decides acceptance
    from the highest version already applied; the result equals one
    uninterrupted replay.
    """
    landing = Landing(spark, folder)
    span = landing.batches(target).agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    path = new_work_dir(spark, f"{target.name}_restart")
    cuts = [None]
    if span["lo"] is not None:
        step = (span["hi"] - span["lo"]) / 3
        cuts = [span["lo"] + step, span["lo"] + 2 * step, None]
    for until in cuts:
        table = replay(landing, target, path, until=until)
    return table.history().select(*cols(history_columns(target, landing.rows(target))))


def current(spark: SparkSession, folder: str, target: Target, before: dt.datetime | None = None) -> DataFrame:
    """Current rows (with bookkeeping) from the lazy replay plan.

    With ``before``, only batches that arrived before that instant count.
    Versions are arrival milliseconds, so this is a version prefix of the
    history, filtered before ranking.
    """
    hist = stored_history(spark, folder, target)
    if before is not None:
        hist = hist.where(col(ROW_VERSION) < version_from_time(ntz_literal(before)))
    return current_rows(hist, target.keys)


def snapshot_as_of(spark: SparkSession, folder: str, target: Target, at: dt.datetime | None = None) -> DataFrame:
    rows = Landing(spark, folder).rows(target)
    return current(spark, folder, target, at).select(*cols(snapshot_columns(target, rows)))


def changes_between(spark: SparkSession, folder: str, target: Target, at: dt.datetime) -> DataFrame:
    """Keys inserted, updated or deleted between ``at`` and now.

    One aggregation per key picks both the newest stored row and the newest
    one written before ``at`` (``max_by`` skips rows whose ordering is NULL).
    It combines map-side, so a key with many versions is reduced before the
    single shuffle.  Payloads are compared as structs: NULL equals NULL,
    lists element-wise, structs field-wise, decimals by value.
    """
    rows = Landing(spark, folder).rows(target)
    payload = target.payload(rows)
    keys = list(target.keys)
    hist = stored_history(spark, folder, target)
    cut = version_from_time(ntz_literal(at))
    row = F.struct(col(IS_DELETED).alias("_deleted"), F.struct(*cols(payload)).alias("_payload"))
    per_key = hist.groupBy(*cols(keys)).agg(
        F.max_by(row, col(ROW_VERSION)).alias("_new"),
        F.max_by(row, F.when(col(ROW_VERSION) < cut, col(ROW_VERSION))).alias("_old"),
    )
    live_old = F.col("_old").isNotNull() & ~F.col("_old._deleted")
    live_new = ~F.col("_new._deleted")
    change = (
        F.when(live_new & ~live_old, F.lit("insert"))
        .when(live_old & ~live_new, F.lit("delete"))
        .when(live_old & live_new & ~F.col("_old._payload").eqNullSafe(F.col("_new._payload")), F.lit("update"))
    )
    return per_key.select(*cols(keys), change.alias("change")).where(F.col("change").isNotNull())


def change_feed(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Every insert, update and delete that the accepted batches made, with the values afterwards.

    A stored row counts if it changes its key's live row: repeating the live
    values or deleting a key that isn't live changes nothing.  Applied in
    version order to an empty table, the rows give the snapshot.
    """
    payload = target.payload(Landing(spark, folder).rows(target))
    hist = stored_history(spark, folder, target).withColumn("_payload", F.struct(*cols(payload)))
    rows = neighbours(hist, target.keys, carry=["batch_id", "_payload"], previous=["_payload"])
    was_live = F.coalesce(~F.col("prev_deleted"), F.lit(False))
    change = (
        F.when(~was_live & ~col(IS_DELETED), F.lit("insert"))
        .when(was_live & col(IS_DELETED), F.lit("delete"))
        .when(was_live & ~F.col("_payload").eqNullSafe(F.col("prev__payload")), F.lit("update"))
    )
    return rows.select(
        *cols(target.keys),
        ROW_VERSION,
        "batch_id",
        change.alias("change"),
        F.when(was_live, F.col("prev_version")).alias("prev_version"),
        "_payload.*",
    ).where(F.col("change").isNotNull())


def validity_periods(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """What each key's record said, from when and until when; ``valid_to`` is NULL while that is current.

    The window holds one row per change of a key, at most one for each batch.
    """
    feed = change_feed(spark, folder, target)
    following = F.lead(ROW_VERSION).over(Window.partitionBy(*cols(target.keys)).orderBy(ROW_VERSION))
    periods = feed.withColumn("_until", following).where("change != 'delete'")
    return periods.select(
        *[c for c in feed.columns if c not in (ROW_VERSION, "batch_id", "change", "prev_version")],
        time_from_version(col(ROW_VERSION)).alias("valid_from"),
        time_from_version(F.col("_until")).alias("valid_to"),
    )


def history_retention(spark: SparkSession, folder: str, target: Target, since: dt.datetime) -> DataFrame:
    """The history in a new table, without the versions that no reading as of ``since`` or later can return."""
    landing, table = replayed(spark, folder, target)
    kept = table.retain(new_work_dir(spark, f"{target.name}_retained"), version_from_time(ntz_literal(since)))
    return kept.history().select(*cols(history_columns(target, landing.rows(target))))


def partial_compaction(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """The history after compacting the ingest dates that hold more superseded rows than the average date."""
    landing, table = replayed(spark, folder, target)
    per_date = table.superseded().groupBy(INGEST_DATE).agg(F.count_if("superseded").alias("n")).collect()  # one row a day
    total = sum(r["n"] for r in per_date)
    table.compact_dates([r[INGEST_DATE] for r in per_date if r["n"] * len(per_date) > total])
    return table.history().select(*cols(history_columns(target, landing.rows(target))))


def dead_rows_by_date(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Per ingest date: stored rows, current rows and rows compaction would drop."""
    _, table = replayed(spark, folder, target)
    stored = table.stored().groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("history_rows"))
    counts = stored.join(live_rows_by_date(table), INGEST_DATE, "left").fillna(0, ["live_rows"])
    return counts.withColumn("dead_rows", F.col("history_rows") - F.col("live_rows"))


def live_rows_by_date(table: KeyedTable) -> DataFrame:
    """How many current rows were written on each ingest date."""
    return table.index().groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("live_rows"))


def index_for_latest_date(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Index entries whose current row was written on the latest stored ingest date."""
    _, table = replayed(spark, folder, target)
    day = table.stored().agg(F.max(INGEST_DATE)).first()[0]
    return index_for_date(table.index(), day)


def key_history(spark: SparkSession, folder: str, target: Target, key_values: dict) -> DataFrame:
    """Every stored version of one key, tombstones included; the filter reaches the scan."""
    landing, table = replayed(spark, folder, target)
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (col(k) == F.lit(v))
    return table.history().where(cond).select(*cols(history_columns(target, landing.rows(target))))


def key_lookup(spark: SparkSession, folder: str, target: Target, key_values: dict) -> DataFrame:
    """The current row of one key; the key filter is pushed below the ranking to the scan."""
    landing, table = replayed(spark, folder, target)
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (col(k) == F.lit(v))
    return table.snapshot().where(cond).select(*cols(snapshot_columns(target, landing.rows(target))))


def delete_matches(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """For each accepted delete, the live keys it removed and the version removed."""
    rem = removals(stored_history(spark, folder, target), target.keys, carry=["batch_id"])
    return rem.select("batch_id", *cols(target.keys), "removed_version")


def delete_effect(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Per accepted delete batch: keys named, keys that were live, keys unknown.

    Every tombstone is one named key; those whose previous stored row was
    live are the matched ones.  One aggregation over the neighbour rows.
    """
    _, table = replayed(spark, folder, target)
    n = neighbours(table.history(), target.keys, carry=["batch_id"]).where(F.col(IS_DELETED))
    per = n.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("named_keys"), F.count(F.when(removed_live_key(), True)).alias("matched_keys")
    )
    deletes = table.batch_log().where(F.col("accepted") & (F.col("op") == "delete")).select("batch_id")
    out = deletes.join(per, "batch_id", "left").select(
        "batch_id",
        F.coalesce("named_keys", F.lit(0)).cast("long").alias("named_keys"),
        F.coalesce("matched_keys", F.lit(0)).cast("long").alias("matched_keys"),
    )
    return out.withColumn("unknown_keys", F.col("named_keys") - F.col("matched_keys"))


def restored_keys(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Removals followed by a later upsert of the same key, with both versions."""
    hist = stored_history(spark, folder, target)
    rem = removals(hist, target.keys)
    return rem.where(F.col("next_upsert_version").isNotNull()).select(
        *cols(target.keys),
        "deleted_version",
        F.col("next_upsert_version").alias("restored_version"),
    )


def batch_key_conflicts(spark: SparkSession, folder: str, target: Target) -> DataFrame:
    """Keys that repeat within one landed batch, whatever the batch's op."""
    rows = Landing(spark, folder).rows(target)
    return duplicate_keys(rows, ["batch_id", *target.keys])


def key_variants(spark: SparkSession, folder: str, target: Target, key: str) -> DataFrame:
    """Stored key texts that differ only in case or surrounding white space."""
    hist = stored_history(spark, folder, target)
    raw = hist.where(~col(IS_DELETED) & col(key).isNotNull()).select(col(key).alias("raw")).distinct()
    return (
        raw.groupBy(folded_key(F.col("raw")).alias("norm_id"))
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("raw")).alias("variants"))
        .where(F.col("n_variants") >= 2)
    )


def latest_by(spark: SparkSession, folder: str, target: Target, order_col: str, columns: list[str]) -> DataFrame:
    """Per key, the stored upsert row with the greatest ``order_col`` (then version)."""
    hist = stored_history(spark, folder, target)
    rows = hist.where(~col(IS_DELETED) & col(order_col).isNotNull())
    best = newest_per_key(rows, target.keys, [col(order_col).desc(), col(ROW_VERSION).desc()])
    return best.select(*cols(target.keys), *cols(columns))
