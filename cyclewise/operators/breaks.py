"""Lasting changes in a station's weight: breaks in its monthly share of all departures.

A share is not moved by growth or seasons that all stations have in common.
Each station's series is cut into stretches of steady share; more cuts fit the
series better but each has its price, so only changes that last are found.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import month_start
from cyclewise.operators.tables import where_parsed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monthly_shares(trips: DataFrame) -> DataFrame:
    """(station_id, month_start, n, share): a station's percentage of each month's departures, for its months with any.

    ``n`` numbers the calendar months in which any station has departures.
    """
    counts = where_parsed(trips, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), month_start("started_at").alias("month_start")).agg(F.count(F.lit(1)).alias("departures"))
    months = counts.groupBy("month_start").agg(F.sum("departures").alias("all_departures"))
    numbered = months.withColumn("n", F.row_number().over(Window.orderBy("month_start")))
    return counts.join(numbered, "month_start").select("station_id", "month_start", "n", (100 * F.col("departures") / F.col("all_departures")).alias("share"))


def steady_stretches(shares: np.ndarray, penalty: float = 5.0) -> list[int]:
    """Where the cheapest division of a series begins its segments.

    The cost is the squared distance of each value from its segment's mean plus, for each cut, ``penalty`` times the noise
    variance (from neighbouring values) times the logarithm of the length.  Of equally cheap divisions it is one with fewest cuts.
    Worked out by dynamic programming: the best division up to each value extends a best division up to an earlier one.
    """
    n = len(shares)
    x = shares - shares.mean()
    price = penalty * (np.diff(x) ** 2).mean() / 2 * math.log(n) if n > 1 else 0.0
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    near = 1e-12 * max(squares[-1], np.finfo(float).tiny)
    cost, cuts, origin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -price, -1
    for end in range(1, n + 1):
        start = np.arange(end)
        fit = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start), 0)
        total = cost[:end] + fit + price
        best = np.flatnonzero(total <= total.min() + near)
        origin[end] = best[np.argmin(cuts[best])]
        cost[end], cuts[end] = total[origin[end]], cuts[origin[end]] + 1
    starts = []
    while n:
        n = int(origin[n])
        starts.append(n)
    return starts[::-1]


def station_share_breaks(trips: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Each station's stretches of steady share: first and last month, number of months and mean share.

    A station's series runs from its first to its last month with departures; a month between in which only others have
    some counts as 0.  One station's months, a few hundred numbers at most, are divided in one task.
    """
    shares = monthly_shares(trips)
    months = shares.select("n", "month_start").distinct()

    def divide(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("n")
        series = np.zeros(int(station["n"].iloc[-1] - station["n"].iloc[0]) + 1)
        series[station["n"] - station["n"].iloc[0]] = station["share"]
        starts = steady_stretches(series, penalty)
        ends = [*starts[1:], len(series)]
        first = int(station["n"].iloc[0])
        return pd.DataFrame({"station_id": station["station_id"].iloc[0], "first": [first + s for s in starts], "last": [first + e - 1 for e in ends],
                             "mean_share": [series[s:e].mean() for s, e in zip(starts, ends, strict=True)]})

    found = shares.groupBy("station_id").applyInPandas(divide, "station_id string, first int, last int, mean_share double")
    begins, ends = (months.select(F.col("n").alias(n), F.col("month_start").alias(m)) for n, m in (("first", "first_month"), ("last", "last_month")))
    return found.join(begins, "first").join(ends, "last").select(
        "station_id", "first_month", "last_month", (F.col("last") - F.col("first") + 1).cast("long").alias("months"), "mean_share")
