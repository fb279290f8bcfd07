"""Classifier accuracy on held-out later trips, and the trend tools on series the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from cyclewise.operators import rhythms, trends
from cyclewise.plans import common as c


def _series(spark, values, start=dt.date(2014, 1, 1)):
    months = pd.date_range(start, periods=len(values), freq="MS").date
    return spark.createDataFrame(pd.DataFrame({"month_start": months, "trips": np.asarray(values, dtype="int64")}))


def _numpy_decomposition(y):
    n = len(y)
    trend = np.full(n, np.nan)
    for t in range(6, n - 6):
        trend[t] = (0.5 * y[t - 6] + y[t - 5:t + 6].sum() + 0.5 * y[t + 6]) / 12
    detr = y - trend
    raw = np.array([np.nanmean(detr[m::12]) for m in range(12)])
    seas = raw - raw.mean()
    return trend, np.array([seas[t % 12] for t in range(n)])


def test_decomposition_matches_numpy(spark):
    rng = np.random.default_rng(3)
    y = (1000 + 5 * np.arange(50) + 200 * np.sin(np.arange(50) * 2 * np.pi / 12)
         + rng.integers(0, 50, 50)).astype("int64")
    got = trends.decompose(_series(spark, y)).orderBy("month_start").toPandas()
    trend, seas = _numpy_decomposition(y.astype(float))
    assert np.allclose(got["trend"].to_numpy(dtype=float), trend, equal_nan=True)
    assert np.allclose(got["seasonal"].to_numpy(dtype=float), seas)


def test_forecast_extends_exact_trend_and_season(spark):
    season = np.array([-30, -20, -10, 0, 10, 20, 30, 20, 10, 0, -10, -20])
    y = np.array([500 + 4 * t + season[t % 12] for t in range(48)])
    got = trends.forecast(_series(spark, y), 12).orderBy("month_start").toPandas()
    want = np.array([500 + 4 * t + season[t % 12] for t in range(48, 60)])
    assert len(got) == 12
    assert got["month_start"].iloc[0] == dt.date(2018, 1, 1)
    assert np.allclose(got["forecast_trips"].to_numpy(dtype=float), want)


def test_stations_lie_nearest_to_their_own_groups_mean_rhythm(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        locations = c.locations(spark, f"{data_root}/{dataset}")
        rhythm = {r.station_id: (r.departures, np.array(r.rhythm)) for r in rhythms.station_rhythms(locations).collect()}
        found = rhythms.station_rhythm_groups(locations)
        rows = {r.station_id: r for r in found.collect()}
        assert rows.keys() == rhythm.keys()
        assert all(rows[s].departures == n and abs(shares.sum() - 1) < 1e-9 for s, (n, shares) in rhythm.items())
        means = {g: np.mean([rhythm[s][1] for s, r in rows.items() if r.group_id == g], axis=0) for g in {r.group_id for r in rows.values()}}
        assert sorted(means) == [0, 1, 2, 3]
        astray = 0
        for s, r in rows.items():
            distance = {g: np.linalg.norm(rhythm[s][1] - m) for g, m in means.items()}
            astray += min(distance.values()) < 0.99 * distance[r.group_id]
        assert astray <= max(1, 0.02 * len(rows))
        assert found.exceptAll(rhythms.station_rhythm_groups(locations)).count() == 0
