"""Jobs over ordinary tables: keyed loads, duplicate keys, newest rows, sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvlake.functions.columns import INGEST_DATE
from kvlake.operators.checks import BatchRejected, duplicate_keys
from kvlake.operators.versions import stamp
from kvlake.plans.table import KeyedTable
from kvlake.session import new_work_dir
from kvlake.sources.parquet import publish, read_or_empty, read_parquet, read_source, write_csv_batch

CONVERSATION_KEY = ["conv_id", "turn"]
LINEITEM_KEY = ["l_orderkey", "l_linenumber"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_load(spark: SparkSession, batch: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Load a whole table as one upsert batch into a new keyed table.

    A repeated or NULL key refuses the batch whole and nothing is written;
    the result is then empty with the batch's columns.
    """
    table = KeyedTable(spark, new_work_dir(spark, name), keys)
    try:
        written = table.upsert(batch, version=1)
    except BatchRejected:
        written = None
    if written is None:
        return spark.createDataFrame([], batch.schema)
    return table.snapshot().select(*batch.columns)


def conversations_keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations upserted as one batch on ``(conv_id, turn)``, or nothing if the key repeats."""
    return keyed_load(spark, _table(spark, folder, "conversations"), CONVERSATION_KEY, "conversations")


CONVERSATIONS_KEYED_LOAD_SQL = """
SELECT conv_id, turn, role, text FROM conversations
WHERE NOT EXISTS (SELECT 1 FROM conversations WHERE conv_id IS NULL OR turn IS NULL)
  AND NOT EXISTS (SELECT 1 FROM conversations GROUP BY conv_id, turn HAVING count(*) > 1)"""


def lineitem_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert lineitem on ``(l_orderkey, l_linenumber)``; the repeated keys if that is refused."""
    lineitem = _table(spark, folder, "lineitem")
    repeated = duplicate_keys(lineitem, LINEITEM_KEY)
    try:
        KeyedTable(spark, new_work_dir(spark, "lineitem"), LINEITEM_KEY).upsert(lineitem, version=1)
    except BatchRejected:
        return repeated
    return repeated.limit(0)


LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS n_rows FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""


def events_latest_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every event at its user's latest time, ties and repeated rows kept.

    The latest time per user is a partial aggregate; joining back on
    ``(user_id, ts)`` spreads a busy user's events over many partitions.
    NULL user ids form one group, matched NULL-safely.
    """
    events = _table(spark, folder, "events")
    latest = events.groupBy("user_id").agg(F.max("ts").alias("_ts")).where(F.col("_ts").isNotNull())
    latest = latest.withColumnRenamed("user_id", "_uid")
    cond = events["user_id"].eqNullSafe(latest["_uid"]) & (events["ts"] == latest["_ts"])
    return events.join(latest, cond, "left_semi")


EVENTS_LATEST_PER_USER_SQL = """
SELECT e.* FROM events e
JOIN (SELECT user_id, max(ts) AS ts FROM events GROUP BY user_id) m
  ON e.user_id IS NOT DISTINCT FROM m.user_id AND e.ts = m.ts"""


CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
CUSTOMER_SQL = "SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer"
CUSTOMER_VIEW = "customer"


def scan_view(spark: SparkSession, folder: str) -> DataFrame:
    """A batch read by name from a temp view registered over the customer table."""
    _table(spark, folder, "customer").createOrReplaceTempView(CUSTOMER_VIEW)
    return read_source(spark, CUSTOMER_VIEW).select(*CUSTOMER_COLUMNS)


SCAN_VIEW_SQL = CUSTOMER_SQL


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """One Parquet dataset read with its footer schema."""
    return read_parquet(spark, f"{folder.rstrip('/')}/customer.parquet").select(*CUSTOMER_COLUMNS)


SCAN_PARQUET_SQL = CUSTOMER_SQL


def scan_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows, read with an explicit schema; a missing path would give no rows.

    Also reads a path that does not exist yet, which contributes nothing.
    """
    schema = _table(spark, folder, "customer").schema
    present = read_or_empty(spark, f"{folder.rstrip('/')}/customer.parquet", schema)
    missing = read_or_empty(spark, new_work_dir(spark, "not_written_yet"), schema)
    return present.unionByName(missing).select(*CUSTOMER_COLUMNS)


SCAN_OR_EMPTY_SQL = CUSTOMER_SQL


def publish_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows published as a new dataset and read back.

    The destination is checked against the plan's input files first, and
    an existing destination is refused rather than replaced.
    """
    dest = new_work_dir(spark, "customer_copy")
    publish(_table(spark, folder, "customer"), dest)
    return read_parquet(spark, dest).select(*CUSTOMER_COLUMNS)


PUBLISH_COPY_SQL = CUSTOMER_SQL


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows landed as header CSV and loaded back with a typed schema, no inference."""
    path = new_work_dir(spark, "customer_csv")
    customer = _table(spark, folder, "customer")
    write_csv_batch(customer, path)
    back = (
        spark.read.schema(customer.schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return back.select(*CUSTOMER_COLUMNS)


SCAN_CSV_SQL = CUSTOMER_SQL


STAMP_VERSION = 1
STAMP_DATE = "2024-01-01"


def stamp_version(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows stamped with one constant version and ingest date, as an upsert does."""
    return stamp(_table(spark, folder, "customer").select(*CUSTOMER_COLUMNS), STAMP_VERSION, STAMP_DATE)


STAMP_VERSION_SQL = (
    f"SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment, CAST({STAMP_VERSION} AS BIGINT) AS row_version,"
    f" DATE '{STAMP_DATE}' AS ingest_date FROM customer"
)

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The events table appended as one batch to a keyless table, read back with its date.

    A keyless table takes rows as they are: repeated rows stay, no key is
    checked and no version is assigned.
    """
    table = KeyedTable(spark, new_work_dir(spark, "events_appended"), None)
    events = _table(spark, folder, "events")
    if not table.append(events, ingest_date=STAMP_DATE):
        return events.select(*EVENT_COLUMNS, F.lit(STAMP_DATE).cast("date").alias(INGEST_DATE))
    return table.rows().select(*EVENT_COLUMNS, INGEST_DATE)


APPEND_ROWS_SQL = (
    "SELECT event_id, ts, user_id, event_type, value, props, DATE '" + STAMP_DATE + "' AS ingest_date FROM events"
)
