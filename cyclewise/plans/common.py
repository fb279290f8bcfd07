"""Shared inputs of the jobs: the landed tables of a data folder and their derivations.

A data folder holds ``rides.parquet``, ``recent_rides.parquet``, ``stations.parquet``,
``station_snapshots.parquet`` and ``landing_files.parquet``.  Everything here is lazy; nothing runs until
a job writes or a caller collects.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators.tables import (
    location_table,
    rider_table,
    trip_facts,
    trip_outer_join,
    wide_trip_table,
)
from cyclewise.session import app_dir, shared_dir
from cyclewise.sources.rides import current_rides, read_rides, read_station_snapshots, read_stations


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rides(spark, f"{data_dir.rstrip('/')}/rides.parquet")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations(spark, f"{data_dir.rstrip('/')}/stations.parquet")


def station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_station_snapshots(spark, f"{data_dir.rstrip('/')}/station_snapshots.parquet")


def recent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rides(spark, f"{data_dir.rstrip('/')}/recent_rides.parquet")


def landing_files_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/landing_files.parquet"


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rides(rides(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_facts(current(spark, data_dir))


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_trip_table(current(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_table(current(spark, data_dir))


def all_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide trip rows of all landed months, the recent ones included."""
    return wide(spark, data_dir).unionByName(wide_trip_table(current_rides(recent_rides(spark, data_dir))))


def all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location rows of all landed months, the recent ones included."""
    return locations(spark, data_dir).unionByName(location_table(current_rides(recent_rides(spark, data_dir))))


def riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_table(current(spark, data_dir))


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    return trip_outer_join(location_table(cur), rider_table(cur))


def table_path(spark: SparkSession, name: str) -> str:
    """Stable folder of a stored table of this application under the shared folder."""
    return f"{app_dir(spark)}/tables/{name}"


def lasting_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a store that belongs to a data folder and is found again by later applications."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cyclewise/stores/{name}-{key}"
