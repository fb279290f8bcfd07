"""Cyclical versus long-term movement of monthly trip volume.

Trips are first reduced to one row per calendar month (map-side partial
aggregation); the decomposition and the forecast then work on those few
rows with windows and regression aggregates, never on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.operators.reports import long_term_trend

PERIOD = 12


def monthly_series(wide: DataFrame) -> DataFrame:
    """Trips per calendar month of start, every month of the span present (0 if empty)."""
    return long_term_trend(wide).select("month_start", "trips")


def decompose(series: DataFrame) -> DataFrame:
    """Classical additive decomposition of a monthly series into trend, seasonal and remainder.

    trend: the centred 2x12 moving average (NULL for the first and last six
    months); seasonal: per calendar month, the mean of series minus trend,
    shifted so the twelve values sum to zero; remainder: what is left.
    """
    w = Window.orderBy("month_start")
    inner = F.sum("trips").over(w.rowsBetween(-(PERIOD // 2 - 1), PERIOD // 2 - 1))
    edges = F.lag("trips", PERIOD // 2).over(w) + F.lead("trips", PERIOD // 2).over(w)
    with_trend = series.select(
        "month_start", "trips", ((inner + 0.5 * edges) / PERIOD).alias("trend"),
        F.month("month_start").alias("month"))
    by_month = with_trend.groupBy("month").agg(F.avg(F.col("trips") - F.col("trend")).alias("raw_seasonal"))
    centred = by_month.select(
        "month", (F.col("raw_seasonal") - F.avg("raw_seasonal").over(Window.partitionBy())).alias("seasonal"))
    j = with_trend.join(centred, "month", "left")
    return j.select(
        "month_start", "trips", "trend", "seasonal",
        (F.col("trips") - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def forecast(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Trips for the ``horizon`` months after the series: linear trend plus seasonal index.

    The trend line is a least-squares fit (``regr_slope``/``regr_intercept``)
    of the seasonally adjusted series on the month index.
    """
    parts = decompose(series).withColumn("m0", F.min("month_start").over(Window.partitionBy()))
    idx = F.months_between("month_start", "m0").cast("int")
    adjusted = parts.select(
        idx.alias("t"), (F.col("trips") - F.coalesce("seasonal", F.lit(0.0))).alias("adj"), "month_start")
    fit = adjusted.agg(
        F.expr("regr_slope(adj, t)").alias("slope"), F.expr("regr_intercept(adj, t)").alias("intercept"),
        F.max("month_start").alias("last"), F.min("month_start").alias("m0"))
    future = fit.select("slope", "intercept", "m0", F.explode(F.sequence(
        F.add_months("last", 1), F.add_months("last", horizon), F.expr("interval 1 month"))).alias("month_start"))
    seasonal = parts.select(F.month("month_start").alias("month"), "seasonal").distinct()
    out = future.select(
        "month_start", F.month("month_start").alias("month"),
        (F.col("intercept") + F.col("slope") * F.months_between("month_start", "m0")).alias("trend"))
    return out.join(seasonal, "month", "left").select(
        "month_start", "trend", F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"),
        (F.col("trend") + F.coalesce("seasonal", F.lit(0.0))).alias("forecast_trips"))


def unusual_days(daily: DataFrame, factor: float = 2.0, weeks: int = 4) -> DataFrame:
    """Days whose trips stray from the median of the same weekday in the weeks around them.

    ``daily`` has a row for every day of the span.  The day itself is not
    part of its own median; a day without such neighbours gets no verdict.
    """
    same_weekday = Window.partitionBy(F.weekday("trip_date")).orderBy("trip_date")
    around = F.array_sort(F.array_compact(F.array(
        *(step("trips", i).over(same_weekday) for i in range(1, weeks + 1) for step in (F.lag, F.lead)))))
    days = daily.select("trip_date", "trips", around.alias("around"), F.size(around).alias("n"))
    middle = [F.get("around", F.floor(i / 2).cast("int")) for i in (F.col("n") - 1, F.col("n"))]
    usual = F.col("usual_trips")
    return days.select("trip_date", "trips", ((middle[0] + middle[1]) / 2).alias("usual_trips")).select(
        "trip_date", "trips", "usual_trips",
        F.try_divide(F.col("trips").cast("double"), F.when(usual != 0, usual)).alias("ratio"),
        F.when(usual.isNull(), None).when(F.col("trips") > factor * usual, "high")
        .when(F.col("trips") < usual / factor, "low").otherwise("usual").alias("verdict"))
