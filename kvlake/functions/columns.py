"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed as surrounding white space.
WHITESPACE = " \t\n\r\f\u000b"

# Bookkeeping columns that a keyed table adds to every stored row.
ROW_VERSION = "row_version"
IS_DELETED = "is_deleted"
INGEST_DATE = "ingest_date"
WRITE_ID = "write_id"
RESERVED = (ROW_VERSION, IS_DELETED, INGEST_DATE, WRITE_ID)


def col(name: str) -> Column:
    """A column by its exact name, even if the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Sequence[str]) -> list[Column]:
    return [col(n) for n in names]


def version_from_time(ts: Column) -> Column:
    """Epoch milliseconds of a ``timestamp_ntz`` read as UTC, truncated toward the past.

    Works on exact microseconds, so 2024-01-01 00:00:00.001999 gives
    1704067200001, independent of the session time zone.
    """
    ts = ts.cast("timestamp_ntz")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    millis = F.floor(F.extract(F.lit("SECOND"), ts) * 1000)
    return (F.unix_date(ts.cast("date")).cast("long") * 86_400_000 + seconds * 1000 + millis).cast("long")


def time_from_version(version: Column) -> Column:
    """The ``timestamp_ntz`` in UTC that an epoch-millisecond version stands for."""
    seconds = (version.cast("decimal(15,0)") / 1000).cast("decimal(18,6)")
    return ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock instant (a naive datetime or its text).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def ingest_date_of(ts: Column) -> Column:
    """UTC calendar date of a ``timestamp_ntz``."""
    return ts.cast("timestamp_ntz").cast("date")


def date_label(ts: Column) -> Column:
    """The ``yyyyMMdd`` label of the UTC date of a timestamp."""
    return F.date_format(ingest_date_of(ts), "yyyyMMdd")


def strip(c: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.trim(c, F.lit(WHITESPACE))


def normalize_op(op: Column) -> Column:
    """Operation word trimmed and case-folded; NULL stays NULL."""
    return F.lower(strip(op))


def folded_key(c: Column) -> Column:
    """Text trimmed and upper-cased, for reporting near-identical keys."""
    return F.upper(strip(c))


def any_null(names: Sequence[str]) -> Column:
    """True when any of the named columns is NULL."""
    out = F.lit(False)
    for n in names:
        out = out | col(n).isNull()
    return out


def split_names(text: Column) -> Column:
    """Comma-separated column names as an array, each trimmed, in order."""
    return F.transform(F.split(text, ","), lambda x: strip(x))
