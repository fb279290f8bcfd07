"""Approximate and thresholded reports against exact computations of the same data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cyclewise.functions import source_month_of_file
from cyclewise.plans import common as c
from cyclewise.plans import trips


def test_distinct_bikes_within_five_percent(spark, sf001):
    got = {r["source_month"]: r for r in trips.approx_distinct_bikes_per_month(spark, sf001).collect()}
    exact = (c.current(spark, sf001).where(F.col("bikeid").isNotNull())
             .groupBy(source_month_of_file("source_file").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("bikeid").alias("d")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r["m"]]["trips"] == r["n"]
        assert abs(got[r["m"]]["approx_bikes"] - r["d"]) <= 0.05 * r["d"]


def test_duration_quantiles_meet_rank_bounds(spark, sf001):
    got = {r["user_type"]: r for r in trips.approx_duration_quantiles(spark, sf001).collect()}
    riders = c.riders(spark, sf001).select("user_type", "duration_min").toPandas()
    for user_type, g in riders.groupby("user_type"):
        v = np.sort(g["duration_min"].to_numpy())
        assert got[user_type]["trips"] == len(v)
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            x = got[user_type][col]
            assert x in set(v)
            assert (v < x).mean() <= q + 0.01 and (v <= x).mean() >= q - 0.01


def test_heavy_hitters_are_exactly_the_one_percent_stations(spark, odd):
    got = {r["station_id"]: r for r in trips.heavy_hitter_stations(spark, odd).collect()}
    loc = c.locations(spark, odd).where(F.col("start_station_id").isNotNull())
    total = loc.count()
    counts = {r[0]: r[1] for r in loc.groupBy("start_station_id").count().collect()}
    for sid, n in counts.items():
        if n / total >= 0.01:
            assert got[sid]["departures"] == n
        elif n / total < 0.008:
            assert sid not in got
