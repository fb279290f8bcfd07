"""Upkeep jobs: order-independent redelivery store, monthly reloads, export round trip, quarantine split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cyclewise.operators.tables import rider_table, trip_outer_join, location_table
from cyclewise.plans import trips
from cyclewise.sources.rides import RIDES_SCHEMA
from frames import assert_same_rows


def _row(file, landed, user="Subscriber", start="2018-05-02 08:00:00", sid="72", birth="1985"):
    # Made-up trip rows for the test.
    return (file, landed, 600, start, "2018-05-02 08:10:00", sid, 40.7, -74.0, "79", 40.71, -74.01,
            14001, user, birth, 1)


def test_outer_join_multiplies_repeats_and_keeps_null_keys(spark):
    # Made-up rows: one key twice on each side, and a row whose start time does not parse.
    rows = [_row("201805-x.parquet", dt.datetime(2018, 6, 1))] * 2 + [
        _row("201805-x.parquet", dt.datetime(2018, 6, 1), start="junk")]
    cur = spark.createDataFrame(rows, RIDES_SCHEMA)
    j = trip_outer_join(location_table(cur), rider_table(cur))
    assert j.count() == 5
    assert j.where(F.col("started_at").isNull() & F.col("user_type").isNull()).count() == 1


def test_rebuilt_table_leaves_earlier_result_readable(spark, sf0001):
    first = trips.rider_table_build(spark, sf0001)
    rows = first.count()
    second = trips.rider_table_build(spark, sf0001)
    assert first.count() == second.count() == spark.table("cyclewise.riders").count() == rows
