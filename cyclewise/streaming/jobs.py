"""Structured Streaming jobs: hourly counts, landing ingest and per-month delivery counts.

Each stream keeps its progress in a checkpoint folder under the shared
folder, and every sink write is keyed by the micro-batch id: a batch
replayed after a failure rewrites exactly the folder it wrote before, so
restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cyclewise.functions import parse_trip_time, source_month_of_file
from cyclewise.operators.ingest import TRIP_ROW_COLUMNS, TRIP_ROW_SCHEMA
from cyclewise.plans.common import lasting_path
from cyclewise.plans.landing import convert_landing
from cyclewise.sources.landing import LANDING_SCHEMA
from cyclewise.sources.rides import RIDES_SCHEMA
from cyclewise.session import cut_lineage

DELIVERY_STATE_SCHEMA = StructType([
    StructField("source_month", StringType()),
    StructField("source_file", StringType()),
    StructField("latest_landed_at", TimestampNTZType()),
    StructField("trips", LongType()),
    StructField("version", LongType()),
])


def _stream(spark: SparkSession, files: str, schema, files_per_batch: int | None) -> DataFrame:
    """New files of a path pattern; a folder that matches gives its part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_stream(spark: SparkSession, files: str, schema, step, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Give all new files of a path pattern to ``step(batch, batch_id)`` and return when none is left."""
    _run(_stream(spark, files, schema, files_per_batch).writeStream.foreachBatch(step), checkpoint)


def newest_version(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    """The newest version (below ``before``) of a state table that holds one folder per version; None if there is none."""
    try:
        versions = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.where(F.col("version") == versions.select(F.max("version")).scalar())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing what a failed attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ---- hourly trip counts -----------------------------------------------------------------------

def hourly_trip_counts(rides: DataFrame) -> DataFrame:
    """Trips per tumbling hour of parsed start time; rows that do not parse are left out.

    Without a watermark no row is ever dropped as late: the state keeps one
    running count per hour window for the life of the stream.
    """
    t = rides.select(parse_trip_time("starttime").alias("event_time")).where(F.col("event_time").isNotNull())
    return t.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("trips")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "trips")


def run_hourly_trip_counts(spark: SparkSession, files: str, out_path: str,
                           checkpoint: str, files_per_batch: int | None = None) -> None:
    """Stream landed rows and keep hourly counts; each batch writes the windows it updated."""
    counts = hourly_trip_counts(_stream(spark, files, RIDES_SCHEMA, files_per_batch))
    _run(counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, out_path, bid)), checkpoint)


def read_hourly_trip_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest count of every hour window across the written batches."""
    updates = spark.read.parquet(out_path)
    return updates.groupBy("window_start").agg(
        F.max_by("window_end", "batch_id").alias("window_end"),
        F.max_by("trips", "batch_id").alias("trips"))


# ---- landing files ----------------------------------------------------------------------------

def run_landing_stream(spark: SparkSession, files: str, table_path: str,
                       rejects_path: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Ingest arriving landing files, appending each batch's accepted trip rows to the table."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        convert_landing(spark, batch, f"{table_path}/batch_id={batch_id}",
                        f"{rejects_path}/batch_id={batch_id}")

    src = _stream(spark, files, LANDING_SCHEMA, files_per_batch)
    _run(src.writeStream.foreachBatch(ingest), checkpoint)


def read_landing_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    schema = StructType([*TRIP_ROW_SCHEMA.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_path).select(*TRIP_ROW_COLUMNS)


# ---- per-month delivery counts ----------------------------------------------------------------

def merge_delivery_counts(state: DataFrame | None, batch: DataFrame, version: int) -> DataFrame:
    """New per-month state from the previous state and one batch of landed rows.

    The batch is reduced to row counts per delivery first (map-side partial
    aggregation), so only a few rows per month meet the state.  A month
    keeps only its latest delivery: counts of the same delivery add up,
    a newer delivery replaces the count, an older one is ignored.
    """
    counts = batch.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n")).select(
        source_month_of_file("source_file").alias("source_month"), "source_file",
        F.col("landed_at").alias("latest_landed_at"), F.col("n").alias("trips"))
    if state is not None:
        counts = counts.unionByName(state.select(*counts.columns))
    per = counts.groupBy("source_month", "source_file", "latest_landed_at").agg(F.sum("trips").alias("trips"))
    newest = F.max("latest_landed_at").over(Window.partitionBy("source_month"))
    return per.withColumn("newest", newest).where(F.col("latest_landed_at") == F.col("newest")).select(
        *per.columns, F.lit(version).cast("long").alias("version"))


def run_delivery_stream(spark: SparkSession, files: str, state_path: str,
                        checkpoint: str, files_per_batch: int | None = None) -> None:
    """Stream landed rows and keep, per month, the row count of its latest delivery.

    The state is a versioned table: batch ``n`` reads the newest version
    below ``n`` and writes version ``n``.  Months whose count changed in
    the batch are also written to an updates log beside the state.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        prev = newest_version(spark, f"{state_path}/versions", DELIVERY_STATE_SCHEMA, batch_id)
        new = cut_lineage(merge_delivery_counts(prev, batch, batch_id))
        new.drop("version").write.mode("overwrite").parquet(f"{state_path}/versions/version={batch_id}")
        changed = new if prev is None else new.join(
            prev, ["source_month", "source_file", "latest_landed_at", "trips"], "left_anti")
        write_batch(changed.drop("version"), f"{state_path}/updates", batch_id)

    run_stream(spark, files, RIDES_SCHEMA, step, checkpoint, files_per_batch)


def read_delivery_counts(spark: SparkSession, state_path: str) -> DataFrame:
    return newest_version(spark, f"{state_path}/versions", DELIVERY_STATE_SCHEMA).select("source_month", "latest_landed_at", "trips")


# ---- jobs over a data folder ------------------------------------------------------------------
# Results and checkpoints belong to the data folder: a later call goes on where the last one stopped.

def _arrivals(data_dir: str, table: str) -> str:
    """A pattern that matches the table whether it is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def hourly_trip_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed trip rows into hourly counts and return the final counts."""
    base = lasting_path(spark, "hourly_stream", data_dir)
    run_hourly_trip_counts(spark, _arrivals(data_dir, "rides"), f"{base}/out", f"{base}/checkpoint")
    return read_hourly_trip_counts(spark, f"{base}/out")


def landing_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into the trip table and return its rows."""
    base = lasting_path(spark, "landing_stream", data_dir)
    run_landing_stream(spark, _arrivals(data_dir, "landing_files"), f"{base}/trips", f"{base}/rejects",
                       f"{base}/checkpoint")
    return read_landing_stream_table(spark, f"{base}/trips")


def monthly_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rows and return each month's latest-delivery row count."""
    base = lasting_path(spark, "delivery_stream", data_dir)
    run_delivery_stream(spark, _arrivals(data_dir, "rides"), f"{base}/state", f"{base}/checkpoint")
    return read_delivery_counts(spark, f"{base}/state")
