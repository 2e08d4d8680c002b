"""Keyed and keyless tables kept as plain partitioned Parquet.

A table is one append-only dataset under ``path``: the user's columns,
``row_version``, ``is_deleted``, ``write_id`` and the partition column
``ingest_date``.  An upsert appends whole rows, a delete appends tombstones,
and the current row of a key is its newest stored row unless that row is a
tombstone (merge on read).  Nothing is ever rewritten in place; ``compact``
writes the current rows to a new path.

``path/_commits`` holds one small row per completed write: its id, the
table's keys, the highest version, and the table schema.  Rows are visible
only once their write is committed, so a write that dies half way leaves
nothing behind that a reader would see, and a retry cannot duplicate rows.
The stored schema also lets reads skip footer inference over many files.

A write can also replace all rows of some ingest dates: its commit names the
dates, and rows that earlier writes left there are no longer visible.  A writer
that decides a batch again when more of it lands writes the batch anew; then
only the rows of each batch's last write count (``revised_history``).

Single writer: the version check is not a lock.  Run one writer per table.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvlake.functions.columns import INGEST_DATE, IS_DELETED, RESERVED, ROW_VERSION, WRITE_ID, any_null, col, cols
from kvlake.operators.checks import BatchRejected, validate_batch
from kvlake.operators.versions import current_rows, index_entries
from kvlake.sources.parquet import read_or_empty, write_by_date
from kvlake.sources.paths import check_destination

COMMITS = "_commits"
BATCH_LOG = "_batches"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("max_version", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("tag", T.StringType()),
        T.StructField("replaced", T.ArrayType(T.DateType())),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField(ROW_VERSION, T.LongType()),
        T.StructField(INGEST_DATE, T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField(WRITE_ID, T.StringType()),
    ]
)

_META_FIELDS = [
    T.StructField(ROW_VERSION, T.LongType()),
    T.StructField(IS_DELETED, T.BooleanType()),
    T.StructField(WRITE_ID, T.StringType()),
    T.StructField(INGEST_DATE, T.DateType()),
]


def _shape(t: T.DataType) -> str:
    """A type's shape without nullability, for comparing stored and new columns."""
    return t.simpleString()


def merge_user_schema(stored: T.StructType | None, batch: T.StructType) -> T.StructType:
    """Stored user columns followed by new ones; a changed type is refused.

    Columns the batch omits stay in the schema and read as NULL in its rows.
    """
    fields = list(stored.fields) if stored is not None else []
    known = {f.name: f for f in fields}
    for f in batch.fields:
        if f.name in RESERVED:
            continue
        old = known.get(f.name)
        if old is None:
            fields.append(T.StructField(f.name, f.dataType, True))
            known[f.name] = f
        elif _shape(old.dataType) != _shape(f.dataType):
            raise BatchRejected(
                "type_change",
                f"column {f.name!r} is {_shape(old.dataType)}, batch has {_shape(f.dataType)}",
            )
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


def align(df: DataFrame, user: T.StructType) -> DataFrame:
    """Select the user columns in stored order; missing ones become typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in user.fields
        ],
        *[col(c) for c in df.columns if c in RESERVED and c != WRITE_ID],
    )


class KeyedTable:
    """A table on ``path`` with primary key ``keys`` (``None`` for keyless)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys) if keys else None

    # ----------------------------------------------------------------- log
    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{COMMITS}", COMMIT_SCHEMA)

    def log_state(self):
        """Latest commit number, highest version, keys and schema, in one small job.

        Writers read it once and pass it along, so an operation reads the
        commit log once.
        """
        return self.commits().agg(
            F.max("seq").alias("seq"),
            F.max("max_version").alias("max_version"),
            F.max_by("schema", "seq").alias("schema"),
            F.max_by("keys", "seq").alias("keys"),
            F.collect_list(WRITE_ID).alias("writes"),
            F.collect_list(F.when(F.size("replaced") > 0, F.struct("seq", "replaced"))).alias("replacements"),
            F.map_from_entries(F.collect_list(F.struct(WRITE_ID, "seq"))).alias("seqs"),
        ).first()

    def _committed(self, rows: DataFrame, state) -> DataFrame:
        """Rows of completed writes.

        There is one short id per write, so a filter does, without a join
        that would send all rows of one write to one task.
        """
        return rows.where(col(WRITE_ID).isin(state["writes"]))

    def _visible(self, rows: DataFrame, state) -> DataFrame:
        """Committed rows, without those that a later write replaced with their whole ingest date.

        A file holds the rows of one write, so its statistics let the scan skip it.
        """
        rows = self._committed(rows, state)
        last = {day: r["seq"] for r in sorted(state["replacements"], key=lambda r: r["seq"]) for day in r["replaced"]}
        for seq in sorted(set(last.values())):
            days = [day for day, at in last.items() if at == seq]
            older = [w for w, at in state["seqs"].items() if at < seq]
            rows = rows.where(~(col(INGEST_DATE).isin(days) & col(WRITE_ID).isin(older)))
        return rows

    def exists(self) -> bool:
        return self.log_state()["seq"] is not None

    def max_version(self) -> int | None:
        """Highest version ever written; the next write must exceed it."""
        return self.log_state()["max_version"]

    def user_schema(self) -> T.StructType | None:
        raw = self.log_state()["schema"]
        return T.StructType.fromJson(json.loads(raw)) if raw else None

    def _check_kind(self, state, keyed: bool) -> None:
        stored_keys = state["keys"]
        if state["seq"] is None:
            return
        if keyed and stored_keys is None:
            raise BatchRejected("keyless_table", "this table is append-only")
        if not keyed and stored_keys is not None:
            raise BatchRejected("keyed_table", "a plain append to a keyed table is refused")
        if keyed and list(stored_keys) != self.keys:
            raise BatchRejected("key_mismatch", f"table key is {list(stored_keys)}")

    def has_tag(self, tag: str) -> bool:
        """True when a committed write carries ``tag`` (idempotent writers check this first)."""
        return not self.commits().where(F.col("tag") == tag).isEmpty()

    def _commit(self, write_id: str, state, kind: str, max_version, user: T.StructType, tag=None, replaced=None) -> None:
        seq = (state["seq"] or 0) + 1
        row = (write_id, seq, kind, self.keys, max_version, user.json(), dt.datetime.now(dt.timezone.utc), tag, replaced)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/{COMMITS}"
        )

    def write_rows(
        self,
        rows: DataFrame,
        kind: str,
        max_version: int | None,
        state=None,
        write_id: str | None = None,
        tag: str | None = None,
        replaced: Sequence[dt.date] | None = None,
    ) -> str:
        """Append stored rows (user columns plus version, deletion flag and date), then commit.

        With ``replaced`` they stand for everything stored under these dates.

        Anything else written under the same ``write_id`` before this call
        (such as a batch log) becomes visible with the same commit.
        """
        state = state if state is not None else self.log_state()
        self._check_kind(state, keyed=self.keys is not None)
        stored = T.StructType.fromJson(json.loads(state["schema"])) if state["schema"] else None
        user = merge_user_schema(stored, rows.schema)
        write_id = write_id or uuid.uuid4().hex
        out = align(rows, user).withColumn(WRITE_ID, F.lit(write_id))
        out = out.select(*[col(f.name) for f in user.fields], *cols(f.name for f in _META_FIELDS))
        # The writer sorts each task's rows by date anyway; sorting by key within
        # the date as well costs no shuffle and lets Parquet min/max statistics
        # skip row groups on key lookups.
        out = out.sortWithinPartitions(col(INGEST_DATE), *cols(self.keys or ()))
        write_by_date(out, self.path)
        versions = [v for v in (state["max_version"], max_version) if v is not None]
        self._commit(write_id, state, kind, max(versions) if versions else None, user, tag, list(replaced or ()) or None)
        return write_id

    def log_batches(self, decisions: DataFrame, write_id: str) -> DataFrame:
        """Write batch decisions under ``write_id`` and return them as read back.

        They stay invisible until the write with that id commits.  Reading
        them back from storage gives later joins real file sizes to plan by.
        """
        path = f"{self.path}/{BATCH_LOG}"
        decisions.withColumn(WRITE_ID, F.lit(write_id)).select(
            *[f.name for f in BATCH_LOG_SCHEMA.fields]
        ).write.mode("append").parquet(path)
        return self.spark.read.schema(BATCH_LOG_SCHEMA).parquet(path).where(F.col(WRITE_ID) == write_id)

    # -------------------------------------------------------------- writes
    def _next_version(self, state, version: int | None) -> int:
        stored = state["max_version"]
        if version is None:
            now = int(time.time() * 1000)
            return max(now, (stored or 0) + 1)
        if stored is not None and version <= stored:
            raise BatchRejected("stale_version", f"version {version} is not above {stored}")
        return int(version)

    def upsert(self, batch: DataFrame, version: int | None = None, ingest_date=None) -> int | None:
        """Insert new keys and replace the whole row of existing ones.

        Refuses the batch whole, before writing, if a key repeats or has a
        NULL part, if it uses a reserved column name, or if its version is not
        above the stored maximum.  An empty batch changes nothing.
        Returns the version written, or ``None`` for an empty batch.
        """
        if not self.keys:
            raise BatchRejected("keyless_table", "upsert needs a primary key")
        state = self.log_state()
        self._check_kind(state, keyed=True)
        version = self._next_version(state, version)
        if state["schema"]:
            merge_user_schema(T.StructType.fromJson(json.loads(state["schema"])), batch.schema)
        if validate_batch(batch, self.keys) == 0:
            return None
        day = ingest_date or dt.datetime.now(dt.timezone.utc).date()
        rows = batch.withColumn(ROW_VERSION, F.lit(version).cast("long"))
        rows = rows.withColumn(IS_DELETED, F.lit(False)).withColumn(INGEST_DATE, F.lit(str(day)).cast("date"))
        self.write_rows(rows, "upsert", version, state=state)
        return version

    def delete(self, doomed: DataFrame, version: int | None = None, ingest_date=None) -> int | None:
        """Remove the listed keys from the current rows.

        Appends one tombstone per distinct key named; keys that are unknown,
        repeated or have a NULL part are harmless.  Key types are cast to the
        stored ones so that tombstones match.  A later upsert restores a key.
        """
        if not self.keys:
            raise BatchRejected("keyless_table", "delete needs a primary key")
        state = self.log_state()
        self._check_kind(state, keyed=True)
        if state["seq"] is None:
            return None
        version = self._next_version(state, version)
        user = T.StructType.fromJson(json.loads(state["schema"]))
        types = {f.name: f.dataType for f in user.fields}
        keys = doomed.select(*[col(k).cast(types[k]).alias(k) for k in self.keys])
        keys = keys.where(~any_null(self.keys)).dropDuplicates()
        if keys.isEmpty():
            return None
        day = ingest_date or dt.datetime.now(dt.timezone.utc).date()
        rows = keys.withColumn(ROW_VERSION, F.lit(version).cast("long"))
        rows = rows.withColumn(IS_DELETED, F.lit(True)).withColumn(INGEST_DATE, F.lit(str(day)).cast("date"))
        self.write_rows(rows, "delete", version, state=state)
        return version

    def append(
        self,
        batch: DataFrame,
        ingest_date=None,
        tag: str | None = None,
        max_version: int | None = None,
        n_rows: int | None = None,
    ) -> bool:
        """Append rows as they are to a keyless table, under the ingest date.

        A keyed table refuses a plain append: its rows would carry no version.
        ``tag`` marks the commit so that a retried writer can skip work already
        committed; ``max_version`` records the highest version the rows relate
        to; ``n_rows``, when the caller already knows it, saves the empty check.
        """
        if self.keys:
            raise BatchRejected("keyed_table", "a plain append to a keyed table is refused")
        state = self.log_state()
        self._check_kind(state, keyed=False)
        reserved = [c for c in batch.columns if c in RESERVED and c != INGEST_DATE]
        if reserved:
            raise BatchRejected("reserved_column", ", ".join(reserved))
        if (n_rows == 0) if n_rows is not None else batch.isEmpty():
            return False
        rows = batch
        if INGEST_DATE not in batch.columns:
            day = ingest_date or dt.datetime.now(dt.timezone.utc).date()
            rows = rows.withColumn(INGEST_DATE, F.lit(str(day)).cast("date"))
        rows = rows.withColumn(ROW_VERSION, F.lit(None).cast("long")).withColumn(IS_DELETED, F.lit(False))
        self.write_rows(rows, "append", max_version, state=state, tag=tag)
        return True

    # --------------------------------------------------------------- reads
    def stored(self) -> DataFrame:
        """Every committed stored row, bookkeeping columns included (not ``write_id``)."""
        state = self.log_state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table at {self.path}")
        user = T.StructType.fromJson(json.loads(state["schema"]))
        schema = T.StructType([*user.fields, *_META_FIELDS])
        data = self.spark.read.schema(schema).parquet(self.path)
        return self._visible(data, state).drop(WRITE_ID)

    def history(self) -> DataFrame:
        """All stored row versions, tombstones included."""
        return self.stored()

    def last_decisions(self) -> DataFrame:
        """The batch log with one row per batch, that of its last write."""
        log = read_or_empty(self.spark, f"{self.path}/{BATCH_LOG}", BATCH_LOG_SCHEMA)
        order = self.commits().select(WRITE_ID, "seq")
        newest = Window.partitionBy("batch_id").orderBy(F.desc("seq"))
        return log.join(order, WRITE_ID).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", "seq")

    def revised_history(self) -> DataFrame:
        """Stored rows as the last write of each batch left them; rows carry their ``batch_id``."""
        state = self.log_state()
        user = T.StructType.fromJson(json.loads(state["schema"]))
        data = self.spark.read.schema(T.StructType([*user.fields, *_META_FIELDS])).parquet(self.path)
        last = self.last_decisions().where("accepted").select("batch_id", WRITE_ID)
        return data.join(last, ["batch_id", WRITE_ID], "left_semi").select(*[c for c in data.columns if c != WRITE_ID])

    def rows(self) -> DataFrame:
        """A keyless table's rows with their ingest date."""
        return self.stored().drop(ROW_VERSION, IS_DELETED)

    def snapshot(self, with_meta: bool = False, view: str | None = None, before_version: int | None = None) -> DataFrame:
        """The current row of every live key.

        With ``with_meta`` the version and ingest date of each row are kept.
        With ``view`` the result is also published as a temp view for SQL.
        With ``before_version`` the rows current just before that version
        was written (time travel: a version prefix of the history, taken
        before ranking).
        """
        stored = self.stored()
        if before_version is not None:
            stored = stored.where(col(ROW_VERSION) < F.lit(int(before_version)))
        out = current_rows(stored, self.keys).drop(IS_DELETED)
        if not with_meta:
            out = out.drop(ROW_VERSION, INGEST_DATE)
        if view:
            out.createOrReplaceTempView(view)
        return out

    def index(self) -> DataFrame:
        """Each live key with the version and ingest date of its current row.

        Only the key and bookkeeping columns are read from storage.
        """
        narrow = self.stored().select(*cols(self.keys), ROW_VERSION, IS_DELETED, INGEST_DATE)
        return index_entries(current_rows(narrow, self.keys), self.keys)

    def storage_by_date(self) -> DataFrame:
        """Per ingest date: committed data files, their bytes and their rows.

        File paths and sizes come from the scan's hidden ``_metadata``
        column, so this is one pass over the narrow columns, no listing code.
        """
        state = self.log_state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table at {self.path}")
        data = self.spark.read.schema(T.StructType(_META_FIELDS)).parquet(self.path)
        files = data.select(
            INGEST_DATE, WRITE_ID, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")
        )
        files = self._visible(files, state)
        per_file = files.groupBy(INGEST_DATE, "_file", "_bytes").agg(F.count(F.lit(1)).alias("_rows"))
        return per_file.groupBy(INGEST_DATE).agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("_bytes").cast("long").alias("n_bytes"),
            F.sum("_rows").cast("long").alias("stored_rows"),
        )

    def batch_log(self) -> DataFrame:
        """Decisions for every landed batch handled by committed writes."""
        log = read_or_empty(self.spark, f"{self.path}/{BATCH_LOG}", BATCH_LOG_SCHEMA)
        return self._committed(log, self.log_state())

    # ---------------------------------------------------------- compaction
    def compact(self, dest: str, cluster: bool = True) -> "KeyedTable":
        """Write only the current rows to a new table at ``dest``.

        Rows keep their version, ingest date and other columns; dates are not
        merged.  ``dest`` may not equal, contain or lie inside this table,
        and the source is left untouched.  Reading ``dest`` gives the same
        snapshot, and later writes apply to it as to the original.

        With ``cluster`` the rows are range-partitioned by ingest date and key
        before writing: each task writes one or two dates instead of every
        date it happens to hold, and keys come out sorted, so Parquet min/max
        statistics let a key lookup skip most row groups.
        """
        return self.copied(dest, current_rows(self.stored(), self.keys), "compact", cluster)

    def retain(self, dest: str, since: int | Column) -> "KeyedTable":
        """Write a new table at ``dest`` that reads the same as of version ``since`` and later.

        Rows from ``since`` on stay, tombstones included, and so do the rows
        that were current just before it.  The same rules for ``dest`` hold
        as in ``compact``, and the source is left untouched.
        """
        stored, since = self.stored(), F.lit(since)
        before = current_rows(stored.where(col(ROW_VERSION) < since), self.keys)
        return self.copied(dest, stored.where(col(ROW_VERSION) >= since).unionByName(before), "retain")

    def superseded(self) -> DataFrame:
        """Narrow stored rows (key, version, flag, date) with ``superseded``: a live row that a later version replaced."""
        stored = self.stored().select(*cols(self.keys), ROW_VERSION, IS_DELETED, INGEST_DATE)
        newest = stored.groupBy(*cols(self.keys)).agg(F.max(ROW_VERSION).alias("_newest"))
        return stored.join(newest, self.keys).withColumn("superseded", ~col(IS_DELETED) & (col(ROW_VERSION) < F.col("_newest")))

    def compact_dates(self, days: Sequence[dt.date]) -> None:
        """Rewrite the given ingest dates without their superseded rows, in one commit.

        Tombstones stay, so the snapshot is the same and later writes apply
        as before.  Files of other dates are neither read for their payload
        nor touched; until the commit readers see the old rows, then the new.
        """
        if not days:
            return
        state = self.log_state()
        dead = self.superseded().where(F.col("superseded") & col(INGEST_DATE).isin(list(days)))
        rows = self.stored().where(col(INGEST_DATE).isin(list(days)))
        kept = rows.join(dead.select(*cols(self.keys), ROW_VERSION), [*self.keys, ROW_VERSION], "left_anti").select(*cols(rows.columns))
        kept = kept.repartitionByRange(col(INGEST_DATE), *cols(self.keys))
        self.write_rows(kept, "compact_dates", None, state=state, replaced=days)

    def copied(self, dest: str, rows: DataFrame, kind: str, cluster: bool = True) -> "KeyedTable":
        """A new table at ``dest`` with ``rows``, made from this table's stored rows, and its whole batch log.

        Later writes apply to it as to the original.
        """
        check_destination(dest, [self.path])
        target = KeyedTable(self.spark, dest, self.keys)
        if target.exists():
            raise BatchRejected("destination_exists", dest)
        state = self.log_state()
        if cluster:
            rows = rows.repartitionByRange(col(INGEST_DATE), *cols(self.keys)).sortWithinPartitions(
                col(INGEST_DATE), *cols(self.keys)
            )
        write_id = uuid.uuid4().hex
        target.log_batches(self.batch_log().drop(WRITE_ID), write_id)
        target.write_rows(rows, kind, state["max_version"], state=target.log_state(), write_id=write_id)
        target.keep_schema_if_empty()
        return target

    def keep_schema_if_empty(self) -> None:
        """Leave a schema-only file when the table has no data files.

        Plain ``spark.read.parquet(path)`` can then still infer the schema.
        """
        user = self.user_schema()
        if user is None:
            return
        schema = T.StructType([*user.fields, *_META_FIELDS])
        if self.spark.read.schema(schema).parquet(self.path).inputFiles():
            return
        day = dt.datetime.now(dt.timezone.utc).date().isoformat()
        empty = self.spark.createDataFrame([], T.StructType(schema.fields[:-1]))
        empty.coalesce(1).write.mode("append").parquet(f"{self.path}/{INGEST_DATE}={day}")
