"""Datasets that readers see whole: checked first, then replaced in one step.

Each publication writes a folder of its own.  Readers follow a small log with
one row per publication, so they see the dataset before or the one after, never
a mixture, and a publication that fails its check or dies half way changes
nothing for them.  Earlier folders stay, for readers that have begun with them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvlake.operators.checks import BatchRejected, duplicate_keys
from kvlake.sources.parquet import read_or_empty

LOG = "_published"
LOG_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("folder", T.StringType())])


class PublishedFolder:
    """Readers follow a log below ``path`` to the folder that counts now.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self):
        log = read_or_empty(self.spark, f"{self.path}/{LOG}", LOG_SCHEMA)
        return log.agg(F.max("seq").alias("seq"), F.max_by("folder", "seq").alias("folder")).first()

    def current(self) -> str:
        """The folder published last."""
        folder = self._latest()["folder"]
        if folder is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{folder}"

    def new(self) -> str:
        """A folder for the next publication, which no reader knows yet."""
        return f"{self.path}/data-{uuid.uuid4().hex[:12]}"

    def switch(self, folder: str) -> None:
        """Send readers to ``folder``, with everything in it, from now on."""
        row = ((self._latest()["seq"] or 0) + 1, folder.rsplit("/", 1)[1])
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/{LOG}")


class PublishedDataset(PublishedFolder):
    """A dataset below ``path`` that is only ever replaced as a whole."""

    def publish(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace the dataset by ``rows``, unless a key repeats or has a NULL part.

        The rows are written first and checked as written, so they are
        computed once and may come from the dataset that they replace.
        """
        folder = self.new()
        rows.write.parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder)
        if not written.where(" OR ".join(f"`{k}` IS NULL" for k in keys)).isEmpty():
            raise BatchRejected("null_key", "a key column holds NULL")
        if not duplicate_keys(written, keys).isEmpty():
            raise BatchRejected("repeated_key", "a key occurs on more than one row")
        self.switch(folder)

    def read(self) -> DataFrame:
        """The dataset published last."""
        return self.spark.read.parquet(self.current())
