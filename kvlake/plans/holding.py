"""Jobs for the ``holding`` keyed table (key ``acct_id, instr_id``).

``acct_id`` is a 64-bit integer and always compared as one (never through
floating point); ``instr_id`` is exact text.  Every function takes
``(spark, folder)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvlake.functions.columns import IS_DELETED, INGEST_DATE, ROW_VERSION, folded_key, normalize_op, ntz_literal, version_from_time
from kvlake.operators.checks import unique_key_summary
from kvlake.operators.merge import key_match
from kvlake.operators.typos import one_edit_apart
from kvlake.operators.versions import current_rows, latest_per_key
from kvlake.plans import keyed_jobs as kj
from kvlake.plans.landing import HOLDING, Landing, decided, landed_history
from kvlake.plans.landing_sql import HOLDING_HISTORY_CTES, MILLIS, WS, change_feed_ctes, keyed_validation_ctes, snapshot_cte

AS_OF = dt.datetime(2024, 3, 1)
HOUSE_ACCOUNT = 9007199254740993
SNAPSHOT_VIEW = "holding_snapshot"
PAYLOAD = "qty, price, as_of, tags, attrs, comment"
# Relative standard deviation of the distinct-count sketches: errors stay well inside 5%.
SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
TOP_KEYS = 100
TOP_ACCOUNTS = 20

_HSNAP = HOLDING_HISTORY_CTES + snapshot_cte("snap", "hist", ["acct_id", "instr_id"])


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The instrument reference list."""
    return Landing(spark, folder).table("instruments")


def holding_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every landed holding batch, in arrival order, with the reason."""
    return kj.validation(spark, folder, HOLDING)


HOLDING_BATCH_VALIDATION_SQL = (
    keyed_validation_ctes("holding", "holding_rows", ["acct_id", "instr_id"])
    + "\nSELECT batch_id, op, row_version, ingest_date, n_rows, reason IS NULL AS accepted, reason FROM v"
)


def holding_history_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every holding batch into an append-only history and read it back."""
    return kj.history_write(spark, folder, HOLDING)


HOLDING_HISTORY_SQL = (
    HOLDING_HISTORY_CTES
    + f"\nSELECT acct_id, instr_id, {PAYLOAD}, batch_id, row_version, is_deleted, ingest_date FROM hist"
)


def holding_restart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay in several resumed runs; the history equals that of one run."""
    return kj.restart_replay(spark, folder, HOLDING)


HOLDING_RESTART_REPLAY_SQL = HOLDING_HISTORY_SQL


def holding_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current holding of every live key, also published as view ``holding_snapshot``."""
    return kj.snapshot(spark, folder, HOLDING, view=SNAPSHOT_VIEW)


HOLDING_SNAPSHOT_SQL = _HSNAP + f"\nSELECT acct_id, instr_id, {PAYLOAD} FROM snap"


def holding_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each live key with the version and ingest date of its current row."""
    return kj.index(spark, folder, HOLDING)


HOLDING_INDEX_SQL = _HSNAP + "\nSELECT acct_id, instr_id, row_version, ingest_date FROM snap"


def holding_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the holding history to a new location and read the result back."""
    return kj.compaction(spark, folder, HOLDING)


HOLDING_COMPACTION_SQL = _HSNAP + f"\nSELECT acct_id, instr_id, {PAYLOAD}, batch_id, row_version, ingest_date FROM snap"


def holding_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings as they were current at 2024-03-01 00:00 UTC."""
    return kj.snapshot_as_of(spark, folder, HOLDING, AS_OF)


HOLDING_SNAPSHOT_AS_OF_SQL = (
    HOLDING_HISTORY_CTES
    + snapshot_cte("snap", "hist", ["acct_id", "instr_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + f"\nSELECT acct_id, instr_id, {PAYLOAD} FROM snap"
)


def holding_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """Holding keys inserted, updated or deleted since 2024-03-01 00:00 UTC."""
    return kj.changes_between(spark, folder, HOLDING, AS_OF)


_DIFF = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PAYLOAD.split(", "))
HOLDING_CHANGES_BETWEEN_SQL = (
    HOLDING_HISTORY_CTES
    + snapshot_cte("old", "hist", ["acct_id", "instr_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + snapshot_cte("new", "hist", ["acct_id", "instr_id"])
    + f"""
SELECT coalesce(o.acct_id, n.acct_id) AS acct_id, coalesce(o.instr_id, n.instr_id) AS instr_id,
       CASE WHEN o.acct_id IS NULL THEN 'insert' WHEN n.acct_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM old o FULL OUTER JOIN new n ON o.acct_id = n.acct_id AND o.instr_id = n.instr_id
WHERE o.acct_id IS NULL OR n.acct_id IS NULL OR {_DIFF}"""
)


def holding_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert, update and delete that the holding batches made, to keep copies elsewhere current."""
    return kj.change_feed(spark, folder, HOLDING)


HOLDING_CHANGE_FEED_SQL = (
    HOLDING_HISTORY_CTES
    + change_feed_ctes(["acct_id", "instr_id"], PAYLOAD.split(", "))
    + f"\nSELECT acct_id, instr_id, row_version, batch_id, change, prev_version, {PAYLOAD} FROM feed"
)


def holding_history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The holdings history without versions that only readings before 2024-03-01 00:00 UTC need."""
    return kj.history_retention(spark, folder, HOLDING, AS_OF)


_HISTORY_COLUMNS = f"acct_id, instr_id, {PAYLOAD}, batch_id, row_version, is_deleted, ingest_date"
HOLDING_HISTORY_RETENTION_SQL = (
    HOLDING_HISTORY_CTES
    + snapshot_cte("old", "hist", ["acct_id", "instr_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + f"""
SELECT {_HISTORY_COLUMNS} FROM hist WHERE arrived_at >= TIMESTAMP '2024-03-01 00:00:00'
UNION ALL SELECT {_HISTORY_COLUMNS} FROM old"""
)


def holding_partial_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The holdings history after compacting only the dates with the most dead rows."""
    return kj.partial_compaction(spark, folder, HOLDING)


HOLDING_PARTIAL_COMPACTION_SQL = (
    HOLDING_HISTORY_CTES
    + f""",
marked AS (
  SELECT *, NOT is_deleted AND row_version < max(row_version) OVER (PARTITION BY acct_id, instr_id) AS superseded FROM hist
),
per_date AS (SELECT ingest_date, count(*) FILTER (WHERE superseded) AS n FROM marked GROUP BY 1)
SELECT {_HISTORY_COLUMNS} FROM marked
WHERE NOT superseded OR ingest_date NOT IN (SELECT ingest_date FROM per_date WHERE n > (SELECT avg(n) FROM per_date))"""
)


def holding_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and total quantity of each asset class at the end of every day, days without batches included.

    Each key's last row of a day is compared with its last one before, which
    gives what the day changed; running sums over the changes give the totals.
    """
    hist = kj.stored_history(spark, folder, HOLDING).select(*HOLDING.keys, "qty", ROW_VERSION, IS_DELETED, INGEST_DATE)
    live = F.when(~F.col(IS_DELETED), F.struct("qty"))
    ends = hist.groupBy(*HOLDING.keys, INGEST_DATE).agg(F.max_by(F.struct(live.alias("row")), ROW_VERSION).alias("now"))
    before = F.lag("now.row").over(Window.partitionBy(*HOLDING.keys).orderBy(INGEST_DATE))  # a key has one row a day
    changes = ends.select("instr_id", INGEST_DATE, F.col("now.row").alias("now"), before.alias("was"))

    def change(count) -> Column:
        return F.sum(F.coalesce(count("now"), F.lit(0)) - F.coalesce(count("was"), F.lit(0)))

    by_day = _with_instruments(spark, folder, changes, ["asset_class"]).groupBy("asset_class", INGEST_DATE).agg(
        change(lambda side: F.when(F.col(side).isNotNull(), 1)).alias("positions"),
        change(lambda side: F.when(F.col(f"{side}.qty").isNotNull(), 1)).alias("valued"),
        change(lambda side: F.col(f"{side}.qty").cast("decimal(30,4)")).cast("decimal(30,4)").alias("qty"),
    )
    # from here on there is one row for each day and asset class; each holds until the next one
    by_class = Window.partitionBy("asset_class").orderBy(INGEST_DATE)
    until = F.coalesce(F.date_sub(F.lead(INGEST_DATE).over(by_class), 1), F.max(INGEST_DATE).over(Window.partitionBy()))
    totals = by_day.select(
        "asset_class",
        F.sequence(F.col(INGEST_DATE), until).alias("days"),
        *[F.sum(c).over(by_class).alias(c) for c in ("positions", "valued", "qty")],
    )
    return totals.where("positions > 0").select(
        F.explode("days").alias("day"),
        "asset_class",
        F.col("positions").cast("long").alias("n_positions"),
        F.when(F.col("valued") > 0, F.col("qty")).cast("decimal(30,4)").alias("total_qty"),
    )


HOLDING_DAILY_TOTALS_SQL = (
    HOLDING_HISTORY_CTES
    + """,
days AS (SELECT CAST(unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS DATE) AS day FROM hist),
top AS (
  SELECT day, acct_id, instr_id, arg_max(is_deleted, row_version) AS gone, arg_max({'q': qty}, row_version).q AS qty
  FROM days JOIN hist ON ingest_date <= day GROUP BY ALL
)
SELECT day, asset_class, count(*) AS n_positions, CAST(sum(qty) AS DECIMAL(30,4)) AS total_qty
FROM top LEFT JOIN instruments USING (instr_id) WHERE NOT gone GROUP BY ALL"""
)


REDELIVERED_VIEW = "holding_redelivered_batches"


def holding_redelivery_undo(spark: SparkSession, folder: str) -> DataFrame:
    """Current holdings as if no file had been applied a second time.

    The batches left out are listed in the view ``holding_redelivered_batches``.
    """
    landing = Landing(spark, folder)
    decisions = decided(landing, HOLDING)
    accepted = decisions.where("accepted").join(landing.manifest.select("batch_id", "source_file"), "batch_id")
    earlier = Window.partitionBy("source_file").orderBy("arrived_at", "batch_id")
    again = accepted.withColumn("nth", F.row_number().over(earlier)).where("nth > 1")
    again.select("batch_id", "source_file", "op", "arrived_at").createOrReplaceTempView(REDELIVERED_VIEW)
    kept = landed_history(landing, HOLDING, decisions).join(again.select("batch_id"), "batch_id", "left_anti")
    return current_rows(kept, HOLDING.keys).select(*HOLDING.keys, *PAYLOAD.split(", "), ROW_VERSION)


HOLDING_REDELIVERY_UNDO_SQL = (
    HOLDING_HISTORY_CTES
    + """,
again AS (
  SELECT a.batch_id FROM acc a JOIN load_batches f USING (batch_id)
  WHERE EXISTS (SELECT 1 FROM acc b JOIN load_batches g USING (batch_id)
                WHERE g.source_file = f.source_file AND (b.arrived_at, b.batch_id) < (a.arrived_at, a.batch_id))
),
kept AS (SELECT * FROM hist WHERE batch_id NOT IN (SELECT batch_id FROM again))"""
    + snapshot_cte("snap", "kept", ["acct_id", "instr_id"])
    + f"\nSELECT acct_id, instr_id, {PAYLOAD}, row_version FROM snap"
)


def holding_kept_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions held at 2024-03-01 00:00 UTC and still held now, with both quantities."""
    hist = kj.stored_history(spark, folder, HOLDING).select(*HOLDING.keys, "qty", ROW_VERSION, IS_DELETED)
    before = current_rows(hist.where(F.col(ROW_VERSION) < version_from_time(ntz_literal(AS_OF))), HOLDING.keys)
    before = before.select(*HOLDING.keys, F.col("qty").alias("qty_before"))
    now = current_rows(hist, HOLDING.keys).select(*HOLDING.keys, F.col("qty").alias("qty_now"))
    return key_match(before, now, HOLDING.keys)


HOLDING_KEPT_POSITIONS_SQL = (
    _HSNAP
    + snapshot_cte("old", "hist", ["acct_id", "instr_id"], "arrived_at < TIMESTAMP '2024-03-01 00:00:00'")
    + """
SELECT acct_id, instr_id, old.qty AS qty_before, snap.qty AS qty_now FROM old JOIN snap USING (acct_id, instr_id)"""
)


def holding_dead_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date, stored holding rows that are current and that compaction would drop."""
    return kj.dead_rows_by_date(spark, folder, HOLDING)


HOLDING_DEAD_ROWS_BY_DATE_SQL = (
    _HSNAP
    + """
SELECT h.ingest_date, count(*) AS history_rows, count(s.acct_id) AS live_rows,
       count(*) - count(s.acct_id) AS dead_rows
FROM hist h LEFT JOIN snap s
  ON h.acct_id = s.acct_id AND h.instr_id = s.instr_id AND h.row_version = s.row_version
GROUP BY h.ingest_date"""
)


def holding_delete_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted holding delete, the live keys it removed and the version removed."""
    return kj.delete_matches(spark, folder, HOLDING)


HOLDING_DELETE_MATCHES_SQL = (
    HOLDING_HISTORY_CTES
    + """,
seq AS (
  SELECT acct_id, instr_id, batch_id, row_version, is_deleted,
         lag(is_deleted) OVER w AS prev_deleted, lag(row_version) OVER w AS prev_version
  FROM hist WINDOW w AS (PARTITION BY acct_id, instr_id ORDER BY row_version)
)
SELECT batch_id, acct_id, instr_id, prev_version AS removed_version
FROM seq WHERE is_deleted AND prev_deleted = false"""
)


def holding_batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once within one landed holding batch."""
    return kj.batch_key_conflicts(spark, folder, HOLDING)


HOLDING_BATCH_KEY_CONFLICTS_SQL = """
SELECT batch_id, acct_id, instr_id, count(*) AS n_rows FROM holding_rows
WHERE acct_id IS NOT NULL AND instr_id IS NOT NULL
GROUP BY batch_id, acct_id, instr_id HAVING count(*) > 1"""


def merge_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert entries of every holding batch, accepted or not, with their versions."""
    landing = Landing(spark, folder)
    batches = landing.batches(HOLDING).where(normalize_op(F.col("op")) == "upsert")
    batches = batches.select("batch_id", version_from_time(F.col("arrived_at")).alias(ROW_VERSION))
    rows = landing.rows(HOLDING).where(F.col("acct_id").isNotNull() & F.col("instr_id").isNotNull())
    return rows.join(batches, "batch_id").select("acct_id", "instr_id", "batch_id", "line_no", ROW_VERSION)


def merge_latest_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Fold all holding upsert entries: per key, every entry of the newest version (ties kept)."""
    return latest_per_key(merge_entries(spark, folder), ["acct_id", "instr_id"])


_ENTRIES = f"""WITH e AS (
  SELECT r.acct_id, r.instr_id, r.batch_id, r.line_no, {MILLIS.format(c="b.arrived_at")} AS row_version
  FROM holding_rows r JOIN load_batches b USING (batch_id)
  WHERE b.target = 'holding' AND lower(trim(b.op, {WS})) = 'upsert'
    AND r.acct_id IS NOT NULL AND r.instr_id IS NOT NULL
),
m AS (
  SELECT e.* FROM e JOIN (SELECT acct_id, instr_id, max(row_version) AS row_version FROM e GROUP BY 1, 2) t
  USING (acct_id, instr_id, row_version)
)"""
MERGE_LATEST_HOLDINGS_SQL = _ENTRIES + "\nSELECT acct_id, instr_id, batch_id, line_no, row_version FROM m"


def holding_entries_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the folded holding entries hold at most one newest entry per key."""
    return unique_key_summary(merge_latest_holdings(spark, folder), ["acct_id", "instr_id"])


HOLDING_ENTRIES_UNIQUE_CHECK_SQL = (
    _ENTRIES
    + """,
k AS (SELECT acct_id, instr_id, count(*) AS n FROM m GROUP BY 1, 2)
SELECT count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_tied_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM k"""
)


def _with_instruments(spark: SparkSession, folder: str, snap: DataFrame, columns: list[str]) -> DataFrame:
    inst = instruments(spark, folder).select("instr_id", *columns)
    return snap.join(inst, "instr_id", "left")


def holding_instrument_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current holdings whose instrument code is not in the instrument list."""
    snap = kj.current(spark, folder, HOLDING).select("acct_id", "instr_id")
    inst = instruments(spark, folder)
    orphans = snap.join(inst.select("instr_id"), "instr_id", "left_anti")
    folded = inst.select(folded_key(F.col("instr_id")).alias("_f")).distinct().withColumn("case_match", F.lit(True))
    j = orphans.join(folded, folded_key(orphans["instr_id"]) == folded["_f"], "left")
    return j.select("acct_id", "instr_id", F.coalesce("case_match", F.lit(False)).alias("case_match"))


HOLDING_INSTRUMENT_ORPHANS_SQL = (
    _HSNAP
    + f"""
SELECT s.acct_id, s.instr_id,
       EXISTS (SELECT 1 FROM instruments i WHERE upper(trim(i.instr_id, {WS})) = upper(trim(s.instr_id, {WS}))) AS case_match
FROM snap s WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.instr_id = s.instr_id)"""
)


def mistyped_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Positions of one account whose instrument codes are one typing error apart.

    ``mistyped`` is the code that the instrument list lacks, NULL if it lacks
    both or neither.
    """
    pairs = one_edit_apart(keys, ["acct_id"], "instr_id")
    for side in ("instr_id", "other_instr_id"):
        listed = known.select(F.col("instr_id").alias(side), F.lit(True).alias(f"{side}_known"))
        pairs = pairs.join(listed, side, "left")
    first, other = F.col("instr_id_known").isNotNull(), F.col("other_instr_id_known").isNotNull()
    mistyped = F.when(~first & other, F.col("instr_id")).when(first & ~other, F.col("other_instr_id"))
    return pairs.select("acct_id", "instr_id", "other_instr_id", mistyped.alias("mistyped"))


def holding_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many current holdings carry each tag (a tag listed twice in a row counts once)."""
    snap = kj.current(spark, folder, HOLDING).select("tags")
    tags = snap.select(F.explode(F.array_distinct("tags")).alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))


HOLDING_TAG_COUNTS_SQL = (
    _HSNAP
    + """,
t AS (SELECT DISTINCT acct_id, instr_id, unnest(tags) AS tag FROM snap)
SELECT tag, count(*) AS n_rows FROM t WHERE tag IS NOT NULL GROUP BY tag"""
)


def holding_approx_distinct_keys_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys written per ingest date (HyperLogLog++ sketch)."""
    hist = kj.stored_history(spark, folder, HOLDING)
    key_hash = F.xxhash64("acct_id", "instr_id")
    return hist.groupBy(INGEST_DATE).agg(
        F.approx_count_distinct(key_hash, SKETCH_RSD).cast("double").alias("approx_keys")
    )


# Exact distinct keys per date, which the estimate must approach within 5%.
HOLDING_DISTINCT_KEYS_BY_DATE_SQL = (
    HOLDING_HISTORY_CTES
    + "\nSELECT ingest_date, CAST(count(DISTINCT (acct_id, instr_id)) AS DOUBLE) AS approx_keys FROM hist GROUP BY 1"
)


def holding_qty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of current quantity per asset class."""
    snap = kj.current(spark, folder, HOLDING).where(F.col("qty").isNotNull()).select("instr_id", "qty")
    j = _with_instruments(spark, folder, snap, ["asset_class"])
    q = F.percentile_approx(F.col("qty").cast("double"), [0.5, 0.99], QUANTILE_ACCURACY)
    out = j.groupBy("asset_class").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select("asset_class", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def holding_market_value(spark: SparkSession, folder: str) -> DataFrame:
    """Market value (qty times price, as double) of current holdings per account and currency."""
    snap = kj.current(spark, folder, HOLDING).select("acct_id", "instr_id", "qty", "price")
    j = _with_instruments(spark, folder, snap, ["ccy"])
    value = F.when(F.col("qty").isNotNull() & F.col("price").isNotNull(), F.col("qty").cast("double") * F.col("price"))
    return j.groupBy("acct_id", "ccy").agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum(value).alias("market_value")
    )


HOLDING_MARKET_VALUE_SQL = (
    _HSNAP
    + """
SELECT s.acct_id, i.ccy, count(*) AS n_positions, sum(CAST(s.qty AS DOUBLE) * s.price) AS market_value
FROM snap s LEFT JOIN instruments i ON s.instr_id = i.instr_id GROUP BY 1, 2"""
)


def holding_latest_by_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the stored upsert with the latest valuation time (then the newest version)."""
    return kj.latest_by(spark, folder, HOLDING, "as_of", ["qty", "price", "as_of", ROW_VERSION])


HOLDING_LATEST_BY_AS_OF_SQL = (
    HOLDING_HISTORY_CTES
    + """
SELECT acct_id, instr_id, qty, price, as_of, row_version FROM hist
WHERE NOT is_deleted AND as_of IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY acct_id, instr_id ORDER BY as_of DESC, row_version DESC) = 1"""
)


def holding_versions_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 keys with the most stored upsert versions (ties by acct_id, instr_id)."""
    hist = kj.stored_history(spark, folder, HOLDING).where(~F.col(IS_DELETED))
    counts = hist.groupBy("acct_id", "instr_id").agg(F.count(F.lit(1)).alias("n_versions"))
    return counts.orderBy(F.col("n_versions").desc(), "acct_id", "instr_id").limit(TOP_KEYS)


HOLDING_VERSIONS_TOP_KEYS_SQL = (
    HOLDING_HISTORY_CTES
    + """
SELECT acct_id, instr_id, count(*) AS n_versions FROM hist WHERE NOT is_deleted
GROUP BY 1, 2 ORDER BY n_versions DESC, acct_id, instr_id LIMIT 100"""
)


def holding_rows_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Skew report: the 20 accounts landing the most rows and their share of all rows."""
    rows = Landing(spark, folder).rows(HOLDING)
    counts = rows.groupBy("acct_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    top = counts.where(F.col("acct_id").isNotNull()).orderBy(F.col("n_rows").desc(), "acct_id").limit(TOP_ACCOUNTS)
    return top.withColumn("share", F.col("n_rows") / F.lit(total).cast("double"))


HOLDING_ROWS_PER_ACCOUNT_SQL = """
SELECT acct_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM holding_rows)::DOUBLE AS share
FROM holding_rows WHERE acct_id IS NOT NULL GROUP BY acct_id ORDER BY n_rows DESC, acct_id LIMIT 20"""


def holding_hot_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current positions of the house account per asset class.

    The account filter is pushed below the ranking, down to the row scan.
    """
    snap = kj.current(spark, folder, HOLDING).where(F.col("acct_id") == F.lit(HOUSE_ACCOUNT))
    j = _with_instruments(spark, folder, snap.select("instr_id", "qty"), ["asset_class"])
    return j.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("qty").cast("decimal(30,4)").alias("total_qty"),
        F.count(F.when(F.col("qty") < 0, True)).alias("n_short"),
    )


HOLDING_HOT_ACCOUNT_SUMMARY_SQL = (
    _HSNAP
    + f"""
SELECT i.asset_class, count(*) AS n_positions, CAST(sum(s.qty) AS DECIMAL(30,4)) AS total_qty,
       count(*) FILTER (WHERE s.qty < 0) AS n_short
FROM snap s LEFT JOIN instruments i ON s.instr_id = i.instr_id
WHERE s.acct_id = {HOUSE_ACCOUNT} GROUP BY 1"""
)


def holding_snapshot_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Current holdings with the batch, loader and landing file that wrote each row.

    The manifest is joined by batch id after the newest-row selection, so
    only live rows are enriched.
    """
    snap = kj.current(spark, folder, HOLDING).select("acct_id", "instr_id", "batch_id", ROW_VERSION, INGEST_DATE)
    m = Landing(spark, folder).manifest.select("batch_id", "source_file", "submitted_by", "arrived_at")
    return snap.join(m, "batch_id", "left").select(
        "acct_id", "instr_id", "batch_id", ROW_VERSION, INGEST_DATE, "source_file", "submitted_by", "arrived_at"
    )


HOLDING_SNAPSHOT_LINEAGE_SQL = (
    _HSNAP
    + """
SELECT s.acct_id, s.instr_id, s.batch_id, s.row_version, s.ingest_date, b.source_file, b.submitted_by, b.arrived_at
FROM snap s LEFT JOIN load_batches b USING (batch_id)"""
)


def holding_storage_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date: data files, bytes, stored rows and live rows of the holdings table.

    Dates with many files or a low share of live rows are the ones worth
    compacting.
    """
    _, table = kj.replayed(spark, folder, HOLDING)
    return table.storage_by_date().join(kj.live_rows_by_date(table), INGEST_DATE, "left").select(
        INGEST_DATE, "n_files", "n_bytes", "stored_rows", F.coalesce("live_rows", F.lit(0)).cast("long").alias("live_rows")
    )
