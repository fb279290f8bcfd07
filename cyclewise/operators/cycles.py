"""The lengths of the cycles in the trip series, found without naming them beforehand.

Trips are first counted by clock hour.  The hourly series is then compared
with waves of every length that fits into it a whole number of times: tasks sum
sines and cosines over their own stretch of hours, and the sums of all stretches add
up to each wave's share of the variation.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.operators.reports import with_gaps_filled
from cyclewise.operators.tables import where_parsed
from cyclewise.session import cut_lineage

# Hours whose sums are formed together; their length does not change the result.
STRETCH = 2048
_INNER = 64
# A series whose deviations are this small beside its values is flat but for rounding.
FLAT = 1e-20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hourly_counts(trips: DataFrame) -> DataFrame:
    """(hour, trips) for every clock hour from the first to the last start, hours counted from 1970."""
    hour = F.datediff(F.to_date("started_at"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour("started_at")
    counts = where_parsed(trips, F.col("started_at").isNotNull()).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    return with_gaps_filled(counts, "hour", F.lit(1).cast("long"))


def _turns(steps: np.ndarray, cycles: np.ndarray, hours: int) -> np.ndarray:
    """exp(-2 pi i k t / hours) for each step t and number of cycles k, reduced to one turn in whole numbers."""
    return np.exp(-2j * np.pi / hours * (np.outer(steps, cycles) % hours))


def _wave_sums(hours: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums of value * exp(-2 pi i k t / hours) over a stretch, for every k below half the hours.

    The stretch is laid out in rows: the turns within a row are the same for all rows, so the
    bulk of the work is one matrix product.
    """
    def sums(stretch: pd.DataFrame) -> pd.DataFrame:
        first = int(stretch["t"].min()) // _INNER * _INNER
        values = np.zeros(-(-(int(stretch["t"].max()) + 1 - first) // _INNER) * _INNER)
        values[stretch["t"].to_numpy() - first] = stretch["value"]
        rows, found = values.reshape(-1, _INNER), []
        for low in range(1, (hours + 1) // 2, 4096):
            cycles = np.arange(low, min(low + 4096, (hours + 1) // 2))
            starts = first + np.arange(len(rows)) * _INNER
            total = (_turns(starts, cycles, hours) * (rows @ _turns(np.arange(_INNER), cycles, hours))).sum(axis=0)
            found.append(pd.DataFrame({"cycles": cycles, "re": total.real, "im": total.imag}))
        return pd.concat(found) if found else pd.DataFrame({"cycles": [], "re": [], "im": []})
    return sums


def wave_shares(series: DataFrame) -> DataFrame:
    """(cycles, period_hours, share, hours): for each whole number of cycles, its part of the variation around a straight line,
    beside the length of the series.

    ``series`` is (hour, trips) without gaps.  A flat series, or one too short for a cycle, gives no rows.
    """
    series = cut_lineage(series)
    t = F.col("hour") - F.lit(series.agg(F.min("hour")).first()[0])
    line = series.select(t.alias("t"), "trips").agg(F.count("*").alias("n"), F.regr_slope("trips", "t").alias("slope"),
                                                    F.regr_intercept("trips", "t").alias("level")).first()
    rest = F.col("trips") - F.lit(line.slope or 0.0) * t - F.lit(line.level or 0.0)
    level = series.select(t.alias("t"), rest.alias("value"), "trips")
    variation, size = level.agg(F.sum(F.col("value") ** 2), F.sum(F.col("trips").cast("double") ** 2)).first()
    if line.n < 3 or variation <= FLAT * size:
        return series.limit(0).select(F.col("hour").alias("cycles"), F.lit(0.0).alias("period_hours"), F.lit(0.0).alias("share"), F.col("hour").alias("hours"))
    waves = (level.groupBy(F.floor(F.col("t") / STRETCH).alias("stretch")).applyInPandas(_wave_sums(line.n), "cycles long, re double, im double")
             .groupBy("cycles").agg((F.sum("re") ** 2 + F.sum("im") ** 2).alias("power")))
    return waves.select("cycles", (F.lit(float(line.n)) / F.col("cycles")).alias("period_hours"),
                        (2 * F.col("power") / (line.n * variation)).alias("share"), F.lit(line.n).alias("hours"))


def trip_cycle_lengths(trips: DataFrame, factor: float = 20.0) -> DataFrame:
    """The cycles that stand out: at least ``factor`` times the average share, and more than both neighbours.

    (cycles, period_hours, share): how often the cycle repeats over the span, its length and its part of the variation.
    """
    shares = wave_shares(hourly_counts(trips))
    # At most half as many rows as the span has hours, so one window can hold them.
    beside = Window.orderBy("cycles")
    peaks = shares.withColumn("before", F.lag("share").over(beside)).withColumn("after", F.lead("share").over(beside))
    high = (F.col("share") >= 2 * factor / F.col("hours")) & (F.col("share") > F.coalesce("before", F.lit(-1.0))) & (F.col("share") > F.coalesce("after", F.lit(-1.0)))
    return peaks.where(high).select("cycles", "period_hours", "share")
