"""A forecast of departures per station and hour, beside what happened.

The forecast is a station's recent level, moved by the season as in earlier years and spread over the hours of the week.  How the
hours differ is learned from all stations together and corrected by the station's own trips, the more the more of them there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.tables import where_parsed
from cyclewise.session import cut_lineage

# Days that are forecast, that teach the rhythm of the week, and that give a station's level.  All are whole weeks.
PERIOD_DAYS, YEAR_DAYS, LEVEL_DAYS = 28, 364, 56
WEEK_HOURS = 7 * 24
# Trips in an hour of the week that weigh as much as the common rhythm.
TRUST = 8.0


def season_factor(past: DataFrame, begin: Column) -> float:
    """How much busier the forecast days were in earlier years than the days before them; 1 without earlier years."""
    back = F.datediff(begin, "day") % YEAR_DAYS
    earlier = past.where(F.datediff(begin, "day") > YEAR_DAYS - PERIOD_DAYS)
    # Counted back from the period, the same days of earlier years come right before a whole number of years is full.
    same, before = earlier.agg(F.sum(F.when((back == 0) | (back > YEAR_DAYS - PERIOD_DAYS), F.col("n"))), F.sum(F.when((back > 0) & (back <= LEVEL_DAYS), F.col("n")))).first()
    return (same / PERIOD_DAYS) / (before / LEVEL_DAYS) if same and before else 1.0


def station_demand_forecast(locations: DataFrame) -> DataFrame:
    """(station_id, hour_start, departures, expected_departures) for the last four weeks, hour by hour.

    The period ends with the day of the latest trip; stations with a departure in the year before it are forecast.
    Only trips from before the period enter the forecast.
    """
    starts = where_parsed(locations, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull())
    hours = cut_lineage(starts.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day"), F.hour("started_at").alias("hour"))
                        .agg(F.count(F.lit(1)).alias("n")))
    begin = F.lit(hours.agg(F.date_sub(F.max("day"), PERIOD_DAYS - 1)).first()[0]).cast("date")
    past = hours.where(F.col("day") < begin)
    year = past.where(F.col("day") >= F.date_sub(begin, YEAR_DAYS)).withColumn("weekday", F.weekday("day"))
    recent = F.when(F.col("day") >= F.date_sub(begin, LEVEL_DAYS), F.col("n")).otherwise(0)
    stations = year.groupBy("station_id").agg((F.sum(recent) / (LEVEL_DAYS * 24)).alias("level"), F.sum("n").alias("year_trips"))
    own = year.groupBy("station_id", "weekday", "hour").agg(F.sum("n").alias("own"))
    total = year.agg(F.sum("n").alias("total"))
    rhythm = year.groupBy("weekday", "hour").agg(F.sum("n").alias("common")).join(F.broadcast(total)).select(
        "weekday", "hour", (F.col("common") * WEEK_HOURS / F.col("total")).alias("rhythm"))
    days = F.explode(F.sequence(begin, F.date_add(begin, PERIOD_DAYS - 1)))
    grid = (stations.withColumn("day", days).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", F.weekday("day"))
            .join(F.broadcast(rhythm), ["weekday", "hour"], "left").join(own, ["station_id", "weekday", "hour"], "left")
            .join(hours, ["station_id", "day", "hour"], "left"))
    common = F.coalesce("rhythm", F.lit(0.0))
    correction = (F.coalesce("own", F.lit(0)) + TRUST) / (F.col("year_trips") / WEEK_HOURS * common + TRUST)
    return grid.select(
        "station_id", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour")).alias("hour_start"),
        F.coalesce("n", F.lit(0)).cast("long").alias("departures"),
        (F.col("level") * F.lit(season_factor(past, begin)) * common * correction).alias("expected_departures"))
