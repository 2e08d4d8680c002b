"""Scalar column functions: versions, date labels, text normalisation."""

from kvlake.functions.columns import (
    INGEST_DATE,
    IS_DELETED,
    RESERVED,
    ROW_VERSION,
    WRITE_ID,
    any_null,
    col,
    cols,
    date_label,
    folded_key,
    ingest_date_of,
    normalize_op,
    ntz_literal,
    split_names,
    strip,
    version_from_time,
)

__all__ = [
    "INGEST_DATE",
    "IS_DELETED",
    "RESERVED",
    "ROW_VERSION",
    "WRITE_ID",
    "any_null",
    "col",
    "cols",
    "date_label",
    "folded_key",
    "ingest_date_of",
    "normalize_op",
    "ntz_literal",
    "split_names",
    "strip",
    "version_from_time",
]
