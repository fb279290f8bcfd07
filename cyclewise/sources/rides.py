"""Landed monthly trip rows and the choice of current deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclewise.session import broadcast_if_small

# Landed trip rows as stored: raw text kept where the files disagree on format.
RIDES_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("tripduration", LongType()),
    StructField("starttime", StringType()),
    StructField("stoptime", StringType()),
    StructField("start_station_id", StringType()),
    StructField("start_lat", DoubleType()),
    StructField("start_lon", DoubleType()),
    StructField("end_station_id", StringType()),
    StructField("end_lat", DoubleType()),
    StructField("end_lon", DoubleType()),
    StructField("bikeid", LongType()),
    StructField("usertype", StringType()),
    StructField("birth_year", StringType()),
    StructField("gender", LongType()),
])

# The thirteen trip columns of a row: everything but file and delivery metadata.
TRIP_COLUMNS = [f.name for f in RIDES_SCHEMA.fields if f.name not in ("source_file", "landed_at")]

STATIONS_SCHEMA = StructType([
    StructField("station_id", StringType()),
    StructField("station_name", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("capacity", IntegerType()),
])


SNAPSHOTS_SCHEMA = StructType([StructField("snapshot_at", TimestampNTZType()), *STATIONS_SCHEMA.fields])


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip rows, read with the explicit schema so no type is guessed."""
    return spark.read.schema(RIDES_SCHEMA).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station information snapshot."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(path)


def read_station_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The station snapshots taken over time, one row per station listed in a snapshot."""
    return spark.read.schema(SNAPSHOTS_SCHEMA).parquet(path)


def latest_deliveries(rides: DataFrame) -> DataFrame:
    """One row per monthly file with the ``landed_at`` of its latest delivery."""
    return rides.groupBy("source_file").agg(F.max("landed_at").alias("current_landed_at"))


def current_rides(rides: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery; exact repeats within it stay.

    The per-file delivery table has one row per monthly file, so it is
    broadcast (after a size check) and the big side never shuffles: the
    filter is a map-side semi join.
    """
    latest = latest_deliveries(rides).withColumnRenamed("source_file", "current_file")
    latest, _ = broadcast_if_small(latest)
    cond = (F.col("source_file") == F.col("current_file")) & (F.col("landed_at") == F.col("current_landed_at"))
    return rides.join(latest, cond, "left_semi")
