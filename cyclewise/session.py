"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import math
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000

# Rows that one task sorts, groups or keeps at once: a few hundred MB of trip rows.
ROWS_PER_TASK = 500_000

DEFAULT_DATABASE = "cyclewise"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints under it, so that a lost
    executor or a restarted job finds them again.  Only a local session
    without the setting gets a fresh private folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        d = tempfile.mkdtemp(prefix="cyclewise-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def app_dir(spark: SparkSession) -> str:
    """This application's stable folder under the shared folder."""
    return f"{shared_dir(spark)}/cyclewise/{spark.sparkContext.applicationId}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Hint ``df`` for a broadcast join only after checking its size.

    The frame is counted up to ``max_rows + 1`` rows (a bounded job over a
    small, usually aggregated, frame).  Within the bound it comes back with
    a broadcast hint; beyond it, unhinted, so the join falls back to a
    shuffle (with AQE skew handling) instead of shipping an unbounded
    table to every executor.  Nothing is cached, so long sessions do not
    collect cached plans.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def enough_partitions(spark: SparkSession, n_rows: int) -> int:
    """How many partitions hold ``n_rows`` with about ``ROWS_PER_TASK`` in each, one for every core at least.

    Spark cuts files and merges shuffled partitions by compressed size.
    Repetitive rows need far more memory than that, so steps that hold all
    rows of a task are given their number of partitions instead.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def ensure_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and return a frame reading it.

    A reliable checkpoint survives lost executors and ends the lineage.
    Writing it runs the plan a second time unless the rows are kept, so
    they are persisted (memory, spilling to disk) just while the
    checkpoint is written.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
