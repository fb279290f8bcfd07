"""Cycles and breaks: planted ones are found, and results equal a plain computation over the same trips."""

from __future__ import annotations

import datetime as dt
import math
from functools import lru_cache

import numpy as np
import pytest

from cyclewise.operators import breaks, cycles
from cyclewise.plans import common as c
from cyclewise.plans import trips

START = dt.datetime(2019, 3, 30)


def _trips(spark, counts):
    """``counts[t]`` trips in hour t of a span."""
    hours = [(START + dt.timedelta(hours=t, minutes=5), int(n)) for t, n in enumerate(counts) if n]
    return spark.createDataFrame(hours, "started_at timestamp_ntz, n int").selectExpr("explode(array_repeat(started_at, n)) AS started_at")


def _shares_by_fft(counts):
    t = np.arange(len(counts))
    y = counts - np.polyval(np.polyfit(t, counts, 1), t)
    power = np.abs(np.fft.fft(y)) ** 2
    return {k: 2 * power[k] / (len(y) * (y ** 2).sum()) for k in range(1, (len(y) + 1) // 2)}


def _peaks(shares, hours):
    return {k: s for k, s in shares.items() if s >= 40 / hours and s > shares.get(k - 1, -1) and s > shares.get(k + 1, -1)}


def test_planted_cycles_are_found(spark):
    t = np.arange(24 * 7 * 20 + 5)
    counts = np.round(6 + 3 * np.sin(2 * np.pi * t / 24) + 2 * np.cos(2 * np.pi * t / 168) + t / 2000).astype(int)
    counts[100:400] = 0
    found = {r.cycles: r.share for r in cycles.trip_cycle_lengths(_trips(spark, counts)).collect()}
    expected = _peaks(_shares_by_fft(counts), len(counts))
    assert found.keys() == expected.keys() and {20, 140} <= found.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9) for k in found)


@pytest.mark.parametrize("counts", [[3] * 500, [2], [1, 2], list(range(1, 200)), []])
def test_flat_and_short_series_have_no_cycles(spark, counts):
    assert cycles.trip_cycle_lengths(_trips(spark, counts or [1]).limit(len(counts) * 200)).count() == 0


def test_cycles_of_landed_trips(spark, sf001):
    hours = [r.started_at for r in c.wide(spark, sf001).select("started_at").where("started_at IS NOT NULL").collect()]
    number = np.array([int((h - dt.datetime(1970, 1, 1)).total_seconds() // 3600) for h in hours])
    counts = np.bincount(number - number.min())
    expected = _peaks(_shares_by_fft(counts), len(counts))
    found = {r.cycles: r.share for r in trips.trip_cycle_lengths(spark, sf001).collect()}
    assert found.keys() == expected.keys() and all(math.isclose(found[k], expected[k], rel_tol=1e-7) for k in found)


def _cheapest(shares, penalty):
    """Least cost and number of segments over all divisions."""
    n = len(shares)
    price = penalty * math.log(n) * sum((a - b) ** 2 for a, b in zip(shares, shares[1:])) / (2 * (n - 1)) if n > 1 else 0

    def fit(a, b):
        mean = sum(shares[a:b]) / (b - a)
        return sum((x - mean) ** 2 for x in shares[a:b])

    @lru_cache(None)
    def best(end):
        return min((round(best(start)[0] + fit(start, end) + (price if start else 0), 9), best(start)[1] + 1) for start in range(end)) if end else (0.0, 0)

    return best(n), price, fit


@pytest.mark.parametrize("seed", range(6))
def test_division_is_cheapest(seed):
    pick = np.random.default_rng(seed)
    shares = np.concatenate([pick.normal(pick.uniform(1, 9), 0.5, pick.integers(1, 12)) for _ in range(4)]).round(2)
    (cost, segments), price, fit = _cheapest(tuple(shares.tolist()), 5.0)
    starts = breaks.steady_stretches(shares)
    ends = [*starts[1:], len(shares)]
    assert len(starts) == segments and starts[0] == 0
    assert math.isclose(sum(fit(a, b) for a, b in zip(starts, ends, strict=True)) + price * (segments - 1), cost, abs_tol=1e-6)


def test_equal_shares_are_one_stretch():
    assert breaks.steady_stretches(np.full(40, 100 / 3)) == breaks.steady_stretches(np.array([2.0])) == [0]


def test_a_lasting_change_is_found_and_common_growth_is_not(spark):
    """Station a halves its weight after a year; all stations grow; b pauses for a month and one month has no trips at all."""
    rows = []
    for m in range(24):
        for station, weight in (("a", 4 if m < 12 else 2), ("b", 0 if m == 5 else 3), ("c", 10)):
            if m != 8 and weight:
                rows.append((dt.datetime(2018 + m // 12, m % 12 + 1, 3), station, weight * (m + 5)))
    data = spark.createDataFrame(rows, "started_at timestamp_ntz, start_station_id string, n int").selectExpr("started_at", "start_station_id", "explode(array_repeat(0, n)) AS trip")
    found = breaks.station_share_breaks(data).orderBy("station_id", "first_month").collect()
    a = [r for r in found if r.station_id == "a"]
    assert [(r.first_month, r.last_month, r.months) for r in a] == [
        (dt.date(2018, 1, 1), dt.date(2018, 12, 1), 11), (dt.date(2019, 1, 1), dt.date(2019, 12, 1), 12)]
    assert sum(r.months for r in found if r.station_id == "b") == 23


def test_share_breaks_cover_every_month(spark, sf0001):
    found = trips.station_share_breaks(spark, sf0001)
    assert found.dtypes == [("station_id", "string"), ("first_month", "date"), ("last_month", "date"), ("months", "bigint"), ("mean_share", "double")]
    assert found.groupBy("station_id", "first_month").count().where("count > 1").count() == 0
    assert found.where("months < 1 OR first_month > last_month OR mean_share < 0").count() == 0
