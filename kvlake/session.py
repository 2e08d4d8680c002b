"""Session helpers: where jobs write, and a local session for tests and tools."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must see this folder, so on a cluster it has to be set
    (to HDFS, S3, ...).  Only a local-mode session without the setting gets
    a fresh local folder, which then is its checkpoint folder as well.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kvlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/kvlake-work/{name}-{uuid.uuid4().hex[:12]}"


# SQL settings the jobs are designed around.  ``tune`` applies each one only
# when the session has not set it, so cluster configuration always wins.
RECOMMENDED = {
    # re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and turn sort-merge joins into broadcasts when a side turns out small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # input splits and output files sized for large tables
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.files.maxRecordsPerFile": "20000000",
    "spark.sql.parquet.compression.codec": "zstd",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED`` settings that the session leaves unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects.

    UTC session time, AQE on (coalescing, skew-join splitting), Arrow for
    pandas transfer and no web UI.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("kvlake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
