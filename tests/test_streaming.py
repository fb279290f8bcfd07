"""Streaming jobs: final results against DuckDB statements, across restarts and out-of-order arrivals."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from cyclewise.operators.ingest import TRIP_ROW_COLUMNS
from cyclewise.plans import trips_sql as sql
from cyclewise.sources.rides import RIDES_SCHEMA
from cyclewise.streaming import jobs
from frames import assert_same_rows, duck
from landing_plain import expected_trip_rows


def test_hourly_counts_match_sql(spark, sf001):
    assert_same_rows(jobs.hourly_trip_counts_stream(spark, sf001), duck(sf001, sql.HOURLY_TRIP_COUNTS))


def test_delivery_counts_match_sql(spark, sf001):
    assert_same_rows(jobs.monthly_delivery_stream(spark, sf001), duck(sf001, sql.MONTHLY_DELIVERY_COUNTS))


def test_landing_stream_matches_plain_python(spark, sf001):
    want = pd.DataFrame(expected_trip_rows(f"{sf001}/landing_files.parquet"), columns=TRIP_ROW_COLUMNS)
    assert_same_rows(jobs.landing_files_stream(spark, sf001), want)


def _split_rides(spark, src_dir, out_dir, parts):
    """Write rides as several files, newest deliveries first so older ones arrive late."""
    rides = spark.read.schema(RIDES_SCHEMA).parquet(f"{src_dir}/rides.parquet")
    ranked = rides.withColumn("part", F.abs(F.hash("source_file", "landed_at")) % parts)
    for p in range(parts - 1, -1, -1):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{out_dir}/in/p{p}")
        os.makedirs(f"{out_dir}/feed", exist_ok=True)
        for name in os.listdir(f"{out_dir}/in/p{p}"):
            if name.endswith(".parquet"):
                os.rename(f"{out_dir}/in/p{p}/{name}", f"{out_dir}/feed/rides-{p}.parquet")


def test_streams_survive_restart_and_late_deliveries(spark, sf0001, scratch):
    _split_rides(spark, sf0001, scratch, 4)
    feed = f"{scratch}/feed"
    first = sorted(os.listdir(feed))
    # First run sees only two files; the rest arrive before a restart on the same checkpoint.
    hold = f"{scratch}/hold"
    os.makedirs(hold)
    for name in first[2:]:
        os.rename(f"{feed}/{name}", f"{hold}/{name}")
    jobs.run_delivery_stream(spark, f"{feed}/rides-*.parquet", f"{scratch}/state", f"{scratch}/ck1")
    jobs.run_hourly_trip_counts(spark, f"{feed}/rides-*.parquet", f"{scratch}/hourly", f"{scratch}/ck2")
    for name in first[2:]:
        os.rename(f"{hold}/{name}", f"{feed}/{name}")
    for _ in range(2):
        jobs.run_delivery_stream(spark, f"{feed}/rides-*.parquet", f"{scratch}/state", f"{scratch}/ck1")
        jobs.run_hourly_trip_counts(spark, f"{feed}/rides-*.parquet", f"{scratch}/hourly", f"{scratch}/ck2")
    assert_same_rows(jobs.read_delivery_counts(spark, f"{scratch}/state"),
                     duck(sf0001, sql.MONTHLY_DELIVERY_COUNTS))
    assert_same_rows(jobs.read_hourly_trip_counts(spark, f"{scratch}/hourly"),
                     duck(sf0001, sql.HOURLY_TRIP_COUNTS))


def test_streams_read_folders_and_resume(spark, sf0001, scratch):
    data = f"{scratch}/data"
    spark.read.parquet(f"{sf0001}/rides.parquet").repartition(3).write.parquet(f"{data}/rides.parquet")
    spark.read.parquet(f"{sf0001}/landing_files.parquet").repartition(3).write.parquet(f"{data}/landing_files.parquet")
    landed = pd.DataFrame(expected_trip_rows(f"{sf0001}/landing_files.parquet"), columns=TRIP_ROW_COLUMNS)
    for _ in range(2):
        assert_same_rows(jobs.hourly_trip_counts_stream(spark, data), duck(sf0001, sql.HOURLY_TRIP_COUNTS))
        assert_same_rows(jobs.monthly_delivery_stream(spark, data), duck(sf0001, sql.MONTHLY_DELIVERY_COUNTS))
        assert_same_rows(jobs.landing_files_stream(spark, data), landed)
