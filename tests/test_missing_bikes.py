"""Alarms for missing bikes: final result against SQL, and raised, corrected and withdrawn alarms over several arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cyclewise.plans import trips_sql as sql
from cyclewise.sources.rides import RIDES_SCHEMA
from cyclewise.streaming import missing_bikes as mb
from frames import assert_same_rows, duck


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_final_alarms_match_sql(spark, data_root, dataset):
    for _ in range(2):
        assert_same_rows(mb.missing_bikes_stream(spark, f"{data_root}/{dataset}"), duck(f"{data_root}/{dataset}", sql.MISSING_BIKES))


def _arrive(spark, folder, name, trips):
    """Trips as (bike, start day of 2020, end day, end station), in one new file."""
    def at(day: float) -> str:
        return str(dt.datetime(2020, 1, 1) + dt.timedelta(days=day))

    rows = [("f", None, 1, at(a), at(b), "1", None, None, station, None, None, bike, None, None, None) for bike, a, b, station in trips]
    spark.createDataFrame(rows, RIDES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_alarms_follow_arrivals_across_restarts(spark, scratch):
    def run():
        mb.run_missing_bikes(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/checkpoint")
        found = {(r.bike_id, (r.unseen_from - dt.datetime(2020, 1, 1)).days): (r.last_station_id, r.back_at and (r.back_at - dt.datetime(2020, 1, 1)).days) for r in mb.read_alarms(spark, f"{scratch}/state").collect()}
        batches = sorted(os.listdir(f"{scratch}/state/changes"), key=lambda name: int(name.split("=")[1]))
        changes = {(r.bike_id, r.change) for r in spark.read.parquet(f"{scratch}/state/changes/{batches[-1]}").collect()}
        return found, changes, len(batches)

    _arrive(spark, f"{scratch}/in", "one", [(1, 0, 1, "b"), (1, 0, 1, "a.0"), (1, 0.5, 1, None), (2, 0, 2, "x"), (2, 0, 2, "x"), (None, 0, 1, "x"), (3, 5, 4, "x"), (4, 30, 31, "z")])
    assert run() == ({}, set(), 1)
    # Another bike's trip shows that time has passed: exactly thirty days are not enough.
    _arrive(spark, f"{scratch}/in", "two", [(5, 32, 33, "y")])
    assert run() == ({(1, 1): ("a", None)}, {(1, "raised")}, 2)
    assert run() == ({(1, 1): ("a", None)}, {(1, "raised")}, 2)
    _arrive(spark, f"{scratch}/in", "three", [(1, 40, 41, "c"), (5, 50, 51, "y")])
    assert run() == ({(1, 1): ("a", 40), (2, 2): ("x", None)}, {(1, "changed"), (2, "raised")}, 3)
    # A late row refutes bike 1's alarm; one for bike 2 moves its alarm.
    _arrive(spark, f"{scratch}/in", "four", [(1, 20, 21, "d"), (2, 10, 11, "w")])
    assert run() == ({(2, 11): ("w", None)}, {(1, "withdrawn"), (2, "withdrawn"), (2, "raised")}, 4)
