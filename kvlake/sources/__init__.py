"""Sources and sinks: Parquet, CSV, catalog tables, and the landing area."""

from kvlake.sources.parquet import (
    publish,
    read_by_date,
    read_csv_batch,
    read_csv_checked,
    read_or_empty,
    read_parquet,
    read_source,
    rows_for_date,
    text_schema,
    write_by_date,
    write_csv_batch,
)
from kvlake.sources.paths import check_destination, overlaps

__all__ = [
    "publish",
    "check_destination",
    "overlaps",
    "read_by_date",
    "read_csv_batch",
    "read_csv_checked",
    "read_or_empty",
    "read_parquet",
    "read_source",
    "rows_for_date",
    "text_schema",
    "write_by_date",
    "write_csv_batch",
]
