"""Bike-level reports: daily use, rebalancing moves and bikes in service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import month_start, source_month_of_file
from cyclewise.operators.tables import where_parsed


def bike_daily_usage(facts: DataFrame) -> DataFrame:
    """Trips, seconds in use and distinct stations touched per bike and day."""
    t = where_parsed(facts, F.col("bike_id").isNotNull() & F.col("trip_date").isNotNull())
    return t.groupBy("bike_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_s").alias("total_duration_s"),
        F.size(F.array_union(F.collect_set("start_station_id"),
                             F.collect_set("end_station_id"))).cast("long").alias("stations_visited"),
    )


def bike_rebalancing_moves(wide: DataFrame) -> DataFrame:
    """Per month, bike transitions and moves where a bike restarts elsewhere than it stopped.

    A bike's trips are ordered by start, end and stations.  Trips of one
    (bike, day) pair up inside that day, which is then reduced to one row;
    a second window over a bike's days pairs each day's first trip with
    the last trip before it.  So no bike's whole history of trips sits in
    one task, and the trips are shuffled once.
    """
    keep = (F.col("bike_id").isNotNull() & F.col("started_at").isNotNull()
            & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    rows = (where_parsed(wide, keep).repartition("bike_id", "trip_date").dropDuplicates()
            .select("bike_id", "trip_date", F.struct("started_at", "ended_at", "start_station_id", "end_station_id").alias("trip")))
    day = Window.partitionBy("bike_id", "trip_date").orderBy("trip")
    moved = F.col("trip.start_station_id") != F.lag("trip.end_station_id").over(day)
    days = rows.withColumn("moved", moved).groupBy("bike_id", "trip_date").agg(
        (F.count(F.lit(1)) - 1).alias("transitions"), F.count(F.when(F.col("moved"), 1)).alias("moves"),
        F.min("trip").alias("first"), F.max("trip").alias("last"))
    across = F.col("first.start_station_id") != F.lag("last.end_station_id").over(Window.partitionBy("bike_id").orderBy("trip_date"))
    all_moves = F.col("moves") + F.coalesce(F.col("across").cast("int"), F.lit(0))
    return (days.withColumn("across", across)
            .select("bike_id", "trip_date", (F.col("transitions") + F.col("across").isNotNull().cast("int")).alias("transitions"), all_moves.alias("moves"))
            .where("transitions > 0")
            .groupBy(month_start("trip_date").alias("month_start"))
            .agg(F.sum("transitions").alias("transitions"), F.sum("moves").alias("moves"),
                 F.count_distinct(F.when(F.col("moves") > 0, F.col("bike_id"))).alias("bikes_moved")))


def approx_distinct_bikes_per_month(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per monthly file, exact trips and an estimate of distinct bikes (HyperLogLog++)."""
    t = current.where(F.col("bikeid").isNotNull())
    return t.groupBy(source_month_of_file("source_file").alias("source_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bikeid", rsd).cast("double").alias("approx_bikes"),
    )


def _hour_of(time: Column) -> Column:
    return F.struct(F.to_date(time).alias("date"), F.hour(time).alias("hour"))


def rider_return_rate(trips: DataFrame) -> DataFrame:
    """Per month, the share of customer trips that start where the same bike was left within the hour before.

    An earlier trip makes returns possible from its end (or just after its
    start, if its recorded end is not later) until an hour after its end.
    A departure is a return if, of the spans begun by then, the latest end
    is not over.  Spans and departures meet by bike, station and hour in one
    pass, so neither a busy bike nor trips without one fill a single task.
    """
    opens = F.greatest(F.col("ended_at"), F.col("started_at") + F.expr("interval 1 microsecond"))
    closes = F.col("ended_at") + F.expr("interval 1 hour")
    left = F.col("bike_id").isNotNull() & F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull() & (opens <= closes)

    def event(station: str, hour: Column, at: Column, until: Column) -> Column:
        return F.struct(F.col(station).alias("station_id"), hour.alias("hour"), at.alias("at"), until.alias("until"))

    never = F.lit(None).cast("timestamp_ntz")
    departure = F.when(F.col("user_type") == "Customer", F.array(event("start_station_id", _hour_of(F.col("started_at")), F.col("started_at"), never)))
    spans = F.when(left, F.transform(F.array_distinct(F.array(_hour_of(opens), _hour_of(closes))),
                                     lambda hour: event("end_station_id", hour, opens, closes)))
    events = (where_parsed(trips, F.col("started_at").isNotNull())
              .select("bike_id", F.explode(F.concat(F.coalesce(departure, F.array()), F.coalesce(spans, F.array()))).alias("e"))
              .select("bike_id", "e.*"))
    begun = Window.partitionBy("bike_id", "station_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = events.withColumn("returned", F.max("until").over(begun) >= F.col("at")).where(F.col("until").isNull())
    months = marked.groupBy(month_start("at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("customer_trips"), F.count(F.when(F.col("returned"), 1)).alias("returns"))
    return months.withColumn("share", F.col("returns") / F.col("customer_trips"))


def bikes_in_use_peak(wide: DataFrame) -> DataFrame:
    """Per day, the greatest number of trips under way at once and when it is first reached.

    Starts and ends are summed up per instant and day; one row per day then
    carries the trips still under way into the days after it.  Exact repeats
    of a trip count once.
    """
    recorded = [c for c in wide.columns if c not in ("trip_date", "day", "distance_mi", "age")]
    trips = where_parsed(wide.select(*recorded), F.col("started_at") < F.col("ended_at")).distinct()
    events = trips.select(F.explode(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("bikes"), F.lit(1).alias("started")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("bikes"), F.lit(0).alias("started")),
    )).alias("e")).select("e.*")
    moments = events.groupBy(F.to_date("at").alias("trip_date"), "at").agg(
        F.sum("bikes").alias("bikes"), F.sum("started").alias("started"))
    level = F.sum("bikes").over(Window.partitionBy("trip_date").orderBy("at"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    days = moments.withColumn("level", level).groupBy("trip_date").agg(
        F.sum("started").alias("trips_started"), F.sum("bikes").alias("net"),
        F.coalesce(F.sum(F.when(F.col("at") == midnight, F.col("bikes"))), F.lit(0)).alias("first"),
        F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top"))
    before = F.coalesce(F.sum("net").over(Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    highest = -F.col("top.below")
    return days.withColumn("before", before).where("trips_started > 0").select(
        "trip_date", "trips_started", (F.col("before") + F.col("first")).alias("at_midnight"),
        (F.col("before") + F.greatest("first", highest)).alias("peak"),
        F.when(F.col("first") >= highest, midnight).otherwise(F.col("top.at")).alias("peak_at"))
