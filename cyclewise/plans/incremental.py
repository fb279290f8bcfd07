"""Restartable ingest of landing files: each path is converted once, whatever the history.

Files are taken in batches.  A batch writes its rows into its own folder
and only then writes a completion record naming the batch and its paths.
Readers see rows of recorded batches only, so a run stopped between the
two writes leaves nothing visible, and the next run redoes exactly the
unrecorded paths under a new batch id.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cyclewise.operators.ingest import TRIP_ROW_COLUMNS, TRIP_ROW_SCHEMA
from cyclewise.plans import common as c
from cyclewise.plans.landing import convert_landing
from cyclewise.sources.landing import read_landing

COMPLETION_SCHEMA = StructType([StructField("path", StringType()), StructField("batch", StringType())])


def _completions(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMPLETION_SCHEMA).parquet(f"{store}/completed")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def ingest_pending(spark: SparkSession, landing: DataFrame, store: str,
                   max_bytes_per_batch: int | None = None, stop_after_batches: int | None = None) -> int:
    """Convert landing files whose path has no completion record yet; return batches run.

    What is pending is found from paths and lengths alone.  It is
    converted in one batch, or spread by a hash of the path over as many batches as
    ``max_bytes_per_batch`` asks for.  ``stop_after_batches`` ends the
    run early, as an interrupted run would.
    """
    done = _completions(spark, store)
    pending = landing if done is None else landing.join(done.select("path"), "path", "left_anti")
    n_bytes = pending.select(F.sum(F.coalesce("length", F.lit(0)))).first()[0]
    if n_bytes is None:
        return 0
    n_batches = 1 if not max_bytes_per_batch else max(1, -(-n_bytes // max_bytes_per_batch))
    bucket = F.pmod(F.xxhash64("path"), F.lit(n_batches))
    # Only the numbers of non-empty buckets reach the driver: at most one per batch.
    buckets = sorted(r[0] for r in pending.select(bucket.alias("b")).distinct().collect())
    for ran, b in enumerate(buckets[:stop_after_batches], 1):
        files = pending.where(bucket == b)
        batch = uuid.uuid4().hex
        convert_landing(spark, files, f"{store}/data/batch={batch}", f"{store}/rejects/batch={batch}")
        files.select("path", F.lit(batch).alias("batch")).write.mode("overwrite").parquet(f"{store}/completed/batch={batch}")
    return ran


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    """Trip rows of recorded batches only."""
    schema = StructType([*TRIP_ROW_SCHEMA.fields, StructField("batch", StringType())])
    done = _completions(spark, store)
    if done is None:
        return spark.createDataFrame([], TRIP_ROW_SCHEMA)
    try:
        data = spark.read.schema(schema).option("basePath", f"{store}/data").parquet(f"{store}/data")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], TRIP_ROW_SCHEMA)
        raise
    return data.join(done.select("batch").distinct(), "batch", "left_semi").select(*TRIP_ROW_COLUMNS)


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest about half of the new landing files, stop, and restart to completion; return all ingested rows.

    The store belongs to the data folder, so a later call takes in only files that are new by then.
    """
    store = c.lasting_path(spark, "incremental", data_dir)
    landing = read_landing(spark, c.landing_files_path(data_dir))
    half = landing.select(F.sum("length")).first()[0]
    ingest_pending(spark, landing, store, max_bytes_per_batch=(half or 0) // 2 + 1, stop_after_batches=1)
    ingest_pending(spark, landing, store)
    return read_ingested(spark, store)
