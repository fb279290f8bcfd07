"""How many different bikes left a station over any run of months, from one small summary per station and month.

A summary is a HyperLogLog sketch of the month's bikes.  Sketches of several
months merge into the sketch of all of them, in which a bike counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import month_start
from cyclewise.operators.tables import where_parsed

# log2 of the counters in a sketch: 4,096 counters err by 1.6% as a rule.
PRECISION = 12


def station_month_summaries(wide: DataFrame) -> DataFrame:
    """(station_id, month_start, departures, bikes) per station and calendar month, ``bikes`` being the sketch."""
    usable = F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull() & F.col("bike_id").isNotNull()
    return where_parsed(wide, usable).groupBy(F.col("start_station_id").alias("station_id"), month_start("started_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("departures"), F.hll_sketch_agg("bike_id", PRECISION).alias("bikes"))


def distinct_bikes(sketch: Column) -> Column:
    """The estimate of a sketch.

    Merged with itself first: an unmerged sketch estimates from the order in which bikes came, a merged one only from which
    came, so that neither repeats nor another order of rows or months change the estimate.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")


def bikes_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(station_id, departures, bikes) over the months from ``first_month`` to ``last_month`` (their first days), both included."""
    run = summaries.where(F.col("month_start").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return run.groupBy("station_id").agg(F.sum("departures").alias("departures"), distinct_bikes(F.hll_union_agg("bikes")).alias("bikes"))


def station_bikes_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each station and month, the different bikes of that month and of the ``months`` up to it."""
    number = F.year("month_start") * 12 + F.month("month_start")
    back = Window.partitionBy("station_id").orderBy(number).rangeBetween(1 - months, 0)
    return summaries.select("station_id", "month_start", "departures", distinct_bikes(F.col("bikes")).alias("bikes_month"),
                            F.hll_union_agg("bikes").over(back).alias("year")).withColumn("bikes_year", distinct_bikes(F.col("year"))).drop("year")
