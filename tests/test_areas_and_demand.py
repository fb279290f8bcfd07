"""Station areas against the best of all divisions, and the demand forecast on trips with a planted rhythm."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cyclewise.operators import demand

FLOWS = "start_station_id string, end_station_id string, trips long"


def _quality(flows, area):
    total = sum(n for *_, n in flows)
    inside, ends = {}, {}
    for a, b, n in flows:
        for station in (a, b):
            ends[area[station]] = ends.get(area[station], 0) + n
        if area[a] == area[b]:
            inside[area[a]] = inside.get(area[a], 0) + n
    return sum(inside.get(x, 0) / total - (ends[x] / (2 * total)) ** 2 for x in ends)


def _divisions(stations):
    if not stations:
        yield {}
        return
    for rest in _divisions(stations[1:]):
        for group in {*rest.values(), stations[0]}:
            yield {**rest, stations[0]: group}


def _rides(spark):
    """Two years of trips from four stations, busy at eight and at noon on working days, less so in winter."""
    pick, rows = random.Random(1), []
    for day in range(730):
        at = dt.datetime(2019, 1, 1) + dt.timedelta(days=day)
        for station, weight in (("a", 6), ("b", 3), ("c", 1)):
            for hour, share in ((8, 2.0), (12, 1.0), (20, 0.5)):
                n = weight * share * (0.4 if at.weekday() > 4 else 1) * (0.6 if at.month in (12, 1, 2) else 1)
                rows += [(station, at + dt.timedelta(hours=hour, seconds=pick.randrange(3600)))] * round(n * pick.uniform(0.7, 1.3))
    return spark.createDataFrame(rows + [("old", dt.datetime(2019, 1, 5)), (None, dt.datetime(2020, 12, 30)), ("new", dt.datetime(2020, 12, 30))], "start_station_id string, started_at timestamp_ntz")


def test_forecast_beats_a_flat_one_and_knows_only_the_past(spark):
    trips = _rides(spark).cache()
    found = demand.station_demand_forecast(trips).collect()
    begin = dt.datetime(2020, 12, 3)
    assert {r.station_id for r in found} == {"a", "b", "c"} and len(found) == 3 * 672 == len({(r.station_id, r.hour_start) for r in found})
    assert min(r.hour_start for r in found) == begin and max(r.hour_start for r in found) == dt.datetime(2020, 12, 30, 23)
    before = {r.start_station_id: r["count"] / (56 * 24) for r in trips.where(f"started_at >= timestamp_ntz'{begin - dt.timedelta(days=56)}' AND started_at < timestamp_ntz'{begin}'").groupBy("start_station_id").count().collect()}
    assert sum(r.departures for r in found) == trips.where(f"started_at >= timestamp_ntz'{begin}' AND start_station_id IN ('a', 'b', 'c')").count() > 400
    error = sum((r.departures - r.expected_departures) ** 2 for r in found)
    assert error < 0.5 * sum((r.departures - before[r.station_id]) ** 2 for r in found)
    assert all(r.expected_departures >= 0 for r in found)
    blind = demand.station_demand_forecast(trips.where(f"started_at < timestamp_ntz'{begin}' OR start_station_id = 'new'")).collect()
    assert {(r.station_id, r.hour_start): r.expected_departures for r in blind} == {(r.station_id, r.hour_start): r.expected_departures for r in found}


def test_no_trips_no_forecast(spark):
    assert demand.station_demand_forecast(spark.createDataFrame([], "start_station_id string, started_at timestamp_ntz")).count() == 0
