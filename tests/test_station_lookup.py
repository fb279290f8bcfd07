"""Nearest stations against a comparison with every station, and bike summaries against exact counts."""

from __future__ import annotations

import math
import random

from cyclewise.functions import EARTH_RADIUS_MI
from cyclewise.operators import bike_summaries
from cyclewise.operators.station_lookup import nearest_stations
from cyclewise.plans import common as c
from cyclewise.plans import trips


def _miles(a, b):
    lat, lon = (math.radians(b[i] - a[i]) for i in (0, 1))
    h = math.sin(lat / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(lon / 2) ** 2
    return 2 * EARTH_RADIUS_MI * math.asin(math.sqrt(min(h, 1)))


def test_nearest_station_equals_a_look_at_all(spark):
    """Around a city, the equator, the date line and a pole, with shared places, gaps and equal distances."""
    pick = random.Random(2)
    near = [(40.7, -74.0), (0.0, 0.0), (-17.0, 180.0), (89.998, 20.0)]

    def place(spread):
        lat, lon = pick.choice(near)
        lon += pick.uniform(-spread, spread) / max(math.cos(math.radians(lat)), 1e-3)
        return min(lat + pick.uniform(-spread, spread), 90.0), lon - 360 if lon > 180 and pick.random() < 0.5 else lon

    stations = {f"s{i}": place(0.03) for i in range(150)}
    stations |= {"s7b": stations["s7"], "a7": stations["s7"]}
    points = [place(0.04) for _ in range(400)] + [stations["s7"]]
    places = spark.createDataFrame([(i, *at) for i, at in stations.items()] + [("none", None, 1.0), ("nan", float("nan"), 1.0)], "station_id string, lat double, lon double")
    found = {(r.lat, r.lon): (r.station_id, r.offset_mi) for r in nearest_stations(
        spark.createDataFrame([*points, *points[:9], (None, 1.0), (float("nan"), 2.0)], "lat double, lon double"), places).collect()}
    expected = {}
    for p in points:
        offset, station = min((_miles(p, at), i) for i, at in stations.items())
        if offset <= 0.5:
            expected[p] = station, offset
    assert found.keys() == expected.keys() and 100 < len(found) < 400
    assert all(math.isclose(found[p][1], expected[p][1], abs_tol=1e-6) for p in found)
    assert found[stations["s7"]][0] == "a7"


def test_bike_estimates_are_close_and_ignore_repeats_and_order(spark, sf001):
    wide = c.wide(spark, sf001).select("started_at", "start_station_id", "bike_id").where("started_at IS NOT NULL AND start_station_id IS NOT NULL AND bike_id IS NOT NULL").cache()
    found = {(r.station_id, r.month_start): r for r in trips.station_bikes_any_period(spark, sf001).collect()}
    bikes = {}
    for r in wide.collect():
        bikes.setdefault((r.start_station_id, r.started_at.date().replace(day=1)), []).append(r.bike_id)
    assert found.keys() == bikes.keys()
    for (station, month), row in found.items():
        year = set()
        for back in range(12):
            number = month.year * 12 + month.month - 1 - back
            year |= set(bikes.get((station, month.replace(year=number // 12, month=number % 12 + 1)), []))
        assert row.departures == len(bikes[station, month])
        for estimate, exact in ((row.bikes_month, len(set(bikes[station, month]))), (row.bikes_year, len(year))):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
    again = bike_summaries.station_month_summaries(wide.union(wide).repartition(7))
    repeated = bike_summaries.station_bikes_by_month(again)
    assert {(r.station_id, r.month_start): (r.bikes_month, r.bikes_year) for r in repeated.collect()} == {k: (r.bikes_month, r.bikes_year) for k, r in found.items()}


def test_many_bikes_over_any_run_of_months(spark):
    """Large months, merged in one go and month by month, whatever the order of rows."""
    wide = spark.range(120_000).selectExpr(
        "add_months(date'2020-01-01', cast(id % 4 as int)) + interval '5' hour AS at", "'s' AS start_station_id", "(id * 7919) % 30011 AS bike_id").selectExpr("cast(at as timestamp_ntz) AS started_at", "start_station_id", "bike_id")
    one, other = (bike_summaries.station_month_summaries(wide.repartition(n)) for n in (1, 9))
    run = [bike_summaries.bikes_between(s, "2020-01-01", "2020-04-01").first() for s in (one, other)]
    assert run[0] == run[1] and abs(run[0].bikes - 30011) < 0.05 * 30011 and run[0].departures == 120_000
    months = [sorted(map(tuple, bike_summaries.station_bikes_by_month(s).collect())) for s in (one, other)]
    assert months[0] == months[1] and months[0][-1][-1] == run[0].bikes
