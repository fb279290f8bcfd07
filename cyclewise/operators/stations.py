"""Station reports: rankings, flows, rebalancing signals and snapshot checks.

One start station can hold a large share of all trips.  Every report
here therefore aggregates by station first, where map-side partial
aggregation collapses a hot station to one row per task before the
shuffle, and only joins or windows the aggregated rows.  Joins with the
station snapshot broadcast it only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import haversine_miles
from cyclewise.session import broadcast_if_small, enough_partitions
from cyclewise.operators.reports import with_gaps_filled
from cyclewise.operators.tables import where_parsed


def _snapshot(stations: DataFrame, *cols: str) -> DataFrame:
    small, _ = broadcast_if_small(stations.select("station_id", *cols))
    return small


def top_start_stations(locations: DataFrame, top: int = 10) -> DataFrame:
    """The busiest start stations of each year, ranked without ties."""
    g = where_parsed(locations, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()).groupBy(
        F.year("started_at").alias("year"), F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    by_year = Window.partitionBy("year")
    ranked = g.select(
        "year", "station_id", "departures",
        F.row_number().over(by_year.orderBy(F.desc("departures"), F.asc("station_id"))).alias("rank"),
        (F.col("departures") / F.sum("departures").over(by_year)).alias("share_of_year"),
    )
    return ranked.where(F.col("rank") <= top).select(
        "year", F.col("rank").cast("int").alias("rank"), "station_id", "departures", "share_of_year")


def station_pair_flows(wide: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, mean duration and distance per station pair."""
    return where_parsed(wide, F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).groupBy(
        "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_min").alias("mean_duration_min"),
        F.avg("distance_mi").alias("mean_distance_mi"),
        F.count(F.when(F.col("user_type") == "Customer", 1)).alias("customer_trips"),
    )


def station_daily_net_flow(locations: DataFrame) -> DataFrame:
    """Departures, arrivals and net bikes gained per station and day.

    Each trip becomes two events (its departure and its arrival) in one
    scan, and one aggregation counts both sides.
    """
    events = locations.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("flow_date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("flow_date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    g = events.where(F.col("station_id").isNotNull() & F.col("flow_date").isNotNull()).groupBy(
        "station_id", "flow_date").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"))
    return g.select("station_id", "flow_date", "departures", "arrivals",
                    (F.col("arrivals") - F.col("departures")).alias("net"))


def station_activity_with_names(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per start station with snapshot name and capacity, retired stations kept."""
    g = where_parsed(locations, F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("departures"))
    snap = _snapshot(stations.withColumn("in_snapshot", F.lit(True)), "station_name", "capacity", "in_snapshot")
    j = g.join(snap, "station_id", "left")
    return j.select(
        "station_id", "departures",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
        "station_name", "capacity",
        F.try_divide(F.col("departures").cast("double"),
                     F.when(F.col("capacity") != 0, F.col("capacity"))).alias("departures_per_dock"),
    )


def hourly_station_departures(locations: DataFrame) -> DataFrame:
    """Departures and round trips per start station and hour."""
    hour_start = F.make_timestamp_ntz(
        F.year("started_at"), F.month("started_at"), F.dayofmonth("started_at"),
        F.hour("started_at"), F.lit(0), F.lit(0))
    return where_parsed(locations, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1)).alias("round_trips"))


def station_location_check(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Reported start positions per station against the snapshot position.

    Trips are first reduced to distinct (station, position) pairs with
    counts; only those few rows meet the snapshot.
    """
    pos = where_parsed(locations, 
        F.col("start_station_id").isNotNull() & F.col("start_lat").isNotNull()
        & F.col("start_lon").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), "start_lat", "start_lon").agg(
        F.count(F.lit(1)).alias("n"))
    snap = _snapshot(stations, "lat", "lon")
    j = pos.join(snap, "station_id", "left").withColumn(
        "offset", haversine_miles("start_lat", "start_lon", "lat", "lon"))
    return j.groupBy("station_id").agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("positions"),
        F.first("lat", ignorenulls=True).alias("snapshot_lat"),
        F.first("lon", ignorenulls=True).alias("snapshot_lon"),
        F.max("offset").alias("max_offset_mi"),
    ).select("station_id", "trips", "positions", "snapshot_lat", "snapshot_lon", "max_offset_mi")


def unknown_station_trips(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per monthly file, trips with a missing station id or one absent from the snapshot.

    Trips are pre-aggregated to (month, start id, end id) counts before
    they meet the snapshot, so the lookup touches pairs, not trips.
    """
    pairs = locations.groupBy("source_month", "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("n"))
    known = stations.select("station_id").distinct()
    s_known, _ = broadcast_if_small(known.select(F.col("station_id").alias("s_known"), F.lit(True).alias("s_hit")))
    e_known, _ = broadcast_if_small(known.select(F.col("station_id").alias("e_known"), F.lit(True).alias("e_hit")))
    j = (pairs.join(s_known, F.col("start_station_id") == F.col("s_known"), "left")
         .join(e_known, F.col("end_station_id") == F.col("e_known"), "left"))
    missing = F.col("start_station_id").isNull() | F.col("end_station_id").isNull()
    unknown = ~missing & (F.col("s_hit").isNull() | F.col("e_hit").isNull())
    g = j.groupBy("source_month").agg(
        F.sum("n").alias("trips"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing_id"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_id"),
    )
    return g.select("source_month", "trips", "missing_id", "unknown_id",
                    (F.col("trips") - F.col("missing_id") - F.col("unknown_id")).alias("known"))


def round_trip_share(wide: DataFrame) -> DataFrame:
    """Per start station and rider type, trips returning to their start and their share."""
    g = where_parsed(wide, F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), "user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1)).alias("round_trips"))
    return g.select("station_id", "user_type", "trips", "round_trips",
                    (F.col("round_trips") / F.col("trips")).alias("share"))


def station_peak_hour(wide: DataFrame) -> DataFrame:
    """The hour of day with most departures per start station and rider type."""
    g = where_parsed(wide, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), "user_type", F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("station_id", "user_type")
    ranked = g.select(
        "station_id", "user_type", "hour", "n",
        F.row_number().over(w.orderBy(F.desc("n"), F.asc("hour"))).alias("rk"),
        F.sum("n").over(w).alias("departures"),
    )
    return ranked.where(F.col("rk") == 1).select(
        "station_id", "user_type", F.col("hour").cast("int").alias("peak_hour"),
        F.col("n").alias("peak_departures"), "departures",
        (F.col("n") / F.col("departures")).alias("peak_share"))


def station_yearly_growth(locations: DataFrame) -> DataFrame:
    """Departures per station and year with the change from the year before, gaps as 0."""
    g = where_parsed(locations, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), F.year("started_at").alias("year")).agg(
        F.count(F.lit(1)).alias("departures"))
    filled = with_gaps_filled(g, "year", F.lit(1), by=["station_id"])
    prev = F.lag("departures").over(Window.partitionBy("station_id").orderBy("year"))
    return filled.select(
        "station_id", F.col("year").cast("int").alias("year"), "departures",
        (F.col("departures") - prev).alias("change"),
        F.try_divide((F.col("departures") - prev).cast("double"), F.when(prev != 0, prev)).alias("growth"),
    )


def heavy_hitter_stations(locations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Start stations each holding at least ``min_share`` of all departures, counted exactly."""
    g = where_parsed(locations, F.col("start_station_id").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy())
    return g.select("station_id", "departures", (F.col("departures") / total).alias("share")).where(
        F.col("share") >= min_share)


def station_id_spellings(rides: DataFrame, clean) -> DataFrame:
    """Station ids written in more than one way, with their raw texts and trip counts.

    Each row contributes its start and end ids in one pass; a row whose
    two ids clean to the same station counts once for that station.
    """
    s_raw, e_raw = F.col("start_station_id"), F.col("end_station_id")
    s_id, e_id = clean(s_raw), clean(e_raw)
    e_counts = F.when(s_id.isNull() | e_id.isNull() | (s_id != e_id), 1).otherwise(0)
    ids = rides.select(F.explode(F.array(
        F.struct(s_id.alias("station_id"), s_raw.alias("raw"), F.lit(1).alias("trip")),
        F.struct(e_id.alias("station_id"), e_raw.alias("raw"), e_counts.alias("trip")),
    )).alias("x")).select("x.*").where(F.col("raw").isNotNull() & F.col("station_id").isNotNull())
    g = ids.groupBy("station_id").agg(
        F.sort_array(F.collect_set("raw")).alias("raw_texts"),
        F.sum("trip").cast("long").alias("trips"),
    )
    return g.select("station_id", F.size("raw_texts").cast("long").alias("spellings"), "raw_texts", "trips")


def station_cumulative_balance(locations: DataFrame) -> DataFrame:
    """Each station's running net bike gain over its active days.

    Starting from the daily net flow (already one row per station and day),
    the running sum shows how far a station drifts without rebalancing.
    The window runs over a station's days, never over its trips.
    """
    daily = station_daily_net_flow(locations)
    w = Window.partitionBy("station_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("station_id", "flow_date", "net", F.sum("net").over(w).alias("cumulative_net"))


def station_history(snapshots: DataFrame) -> DataFrame:
    """Each station's periods of unchanged name, place and size.

    A period starts with the first snapshot that lists the station so and
    ends with the first later snapshot that does not (NULL: still valid).
    ``change`` tells a station's opening, its return after a snapshot
    without it, and a change of its name, place or size.
    """
    times = snapshots.select("snapshot_at").distinct()
    in_time = Window.orderBy("snapshot_at")
    numbered, _ = broadcast_if_small(times.select(
        "snapshot_at", F.row_number().over(in_time).alias("n"), F.lead("snapshot_at").over(in_time).alias("next_at")))
    listed = (snapshots.groupBy("station_id", "snapshot_at")
              .agg(F.max(F.struct("station_name", "lat", "lon", "capacity")).alias("as_listed"))
              .join(numbered, "snapshot_at"))
    of_station = Window.partitionBy("station_id").orderBy("n")
    before = F.lag("n").over(of_station)
    same = F.lag("as_listed").over(of_station).eqNullSafe(F.col("as_listed"))
    change = F.when(before.isNull(), "opened").when(before < F.col("n") - 1, "returned").when(~same, "changed")
    periods = (listed.withColumn("change", change)
               .withColumn("period", F.count("change").over(of_station))
               .groupBy("station_id", "period")
               .agg(F.min("snapshot_at").alias("valid_from"), F.max_by("next_at", "n").alias("valid_to"),
                    F.min_by("as_listed", "n").alias("as_listed"), F.min_by("change", "n").alias("change")))
    return periods.select("station_id", "valid_from", "valid_to", "as_listed.*", "change")


def station_rebalancing_need(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Per station and day, how far the running net flow of bikes swings against the docks.

    A swing wider than the capacity cannot be ridden out from any starting
    stock, so ``excess`` bikes had to be moved.  Events are summed up within
    a (station, day) first, in tasks of a bounded number of events; only the
    days are chained per station.
    """
    parts = enough_partitions(locations.sparkSession, 2 * locations.count())
    events = locations.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(-1).alias("bikes")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(1).alias("bikes")),
    )).alias("e")).select("e.*", F.to_date("e.at").alias("flow_date"))
    moments = (where_parsed(events, F.col("station_id").isNotNull() & F.col("at").isNotNull())
               .repartition(parts, "station_id", "flow_date")
               .groupBy("station_id", "flow_date", "at").agg(F.sum("bikes").alias("bikes")))
    level = F.sum("bikes").over(Window.partitionBy("station_id", "flow_date").orderBy("at"))
    days = moments.withColumn("level", level).groupBy("station_id", "flow_date").agg(
        F.sum("bikes").alias("net"), F.least(F.min("level"), F.lit(0)).alias("low"), F.greatest(F.max("level"), F.lit(0)).alias("high"))
    earlier = Window.partitionBy("station_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("opening", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    docks, _ = broadcast_if_small(history.select(F.col("station_id").alias("listed_id"), "valid_from", "valid_to", "capacity"))
    midnight = F.col("flow_date").cast("timestamp_ntz")
    valid = ((F.col("station_id") == F.col("listed_id")) & (F.col("valid_from") <= midnight)
             & (F.col("valid_to").isNull() | (midnight < F.col("valid_to"))))
    swing = F.col("high") - F.col("low") - F.col("capacity")
    excess = F.when(swing > 0, swing).when(swing <= 0, F.lit(0)).cast("long")
    return days.join(docks, valid, "left").select(
        "station_id", "flow_date", "opening",
        (F.col("opening") + F.col("low")).alias("low"), (F.col("opening") + F.col("high")).alias("high"),
        (F.col("opening") + F.col("net")).alias("closing"), "capacity",
        excess.alias("excess"), (excess > 0).alias("runs_out"))
