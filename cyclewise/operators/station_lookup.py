"""What is known about a trip's stations: their details at the time, or the station nearest to an unknown place.

Trips carry only a station id and coordinates.  Both lookups keep every trip
exactly once and bring the small station tables to the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import EARTH_RADIUS_MI, haversine_miles, nan_to_null
from cyclewise.session import broadcast_if_small, cut_lineage

SIDES = (("start", "started_at"), ("end", "ended_at"))
NEAREST_WITHIN_MI = 0.5


def trips_with_station_details(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the name and dock count that both its stations had when it started and ended.

    ``history`` has a row for each period of a station (valid_from included, valid_to not; none: still valid), and these never
    overlap.  A station not listed at the time leaves name and docks NULL; other periods are never used.
    """
    trips = locations
    for side, at in SIDES:
        periods, _ = broadcast_if_small(history.select(
            F.col("station_id").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.lit(True).alias("_listed"),
            F.col("station_name").alias(f"{side}_station_name"), F.col("capacity").alias(f"{side}_capacity")))
        valid = (F.col(f"{side}_station_id") == F.col("_id")) & (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
        trips = trips.join(periods, valid, "left").withColumn(f"{side}_listed", F.coalesce("_listed", F.lit(False))).drop("_id", "_from", "_to", "_listed")
    return trips.select("started_at", "ended_at", *(f"{side}_{column}" for side, _ in SIDES for column in ("station_id", "listed", "station_name", "capacity")), "source_month")


def _band(lat: Column, reach: float) -> Column:
    """The number of a strip of latitude as high as the reach (in degrees)."""
    return F.floor(lat / reach).cast("long")


def _cells_around(band: Column, reach: float) -> Column:
    """How many cells a strip of latitude has around the globe, none narrower than the reach."""
    furthest = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * reach, F.lit(90.0))
    widest = F.lit(360.0) * F.cos(F.radians(furthest)) / reach
    return F.greatest(F.floor(widest), F.lit(1)).cast("long")


def nearest_stations(points: DataFrame, stations: DataFrame, within_mi: float = NEAREST_WITHIN_MI) -> DataFrame:
    """(lat, lon, station_id, offset_mi) for each point that has a station within reach: the nearest, of equally near ones the smallest id.

    The globe is laid out in strips of latitude, each cut into cells; strips and cells are at least as wide as the reach.  A station
    is entered in its own strip and both beside it, a point looks into its own cell and both beside it.  Only
    what meets in a cell is measured.
    """
    reach = within_mi / EARTH_RADIUS_MI * 180 / 3.141592653589793 * 1.001

    def cell(lon: str) -> Column:
        turn = F.pmod(F.col(lon), F.lit(360.0)) / 360
        return F.least(F.floor(turn * F.col("around")).cast("long"), F.col("around") - 1)

    placed = (stations.select("station_id", F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).where(_on_map("at_lat", "at_lon"))
              .withColumn("band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: _band(F.col("at_lat"), reach) + step)))
              .withColumn("around", _cells_around(F.col("band"), reach)).withColumn("cell", cell("at_lon")))
    placed, _ = broadcast_if_small(placed.drop("around"))
    looking = (points.select("lat", "lon").where(_on_map("lat", "lon")).distinct()
               .withColumn("band", _band(F.col("lat"), reach)).withColumn("around", _cells_around(F.col("band"), reach))
               .withColumn("cell", F.explode(F.array_distinct(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.pmod(cell("lon") + step, F.col("around")))))))
    met = looking.join(placed, ["band", "cell"]).withColumn("offset_mi", haversine_miles("lat", "lon", "at_lat", "at_lon"))
    best = met.where(F.col("offset_mi") <= within_mi).groupBy("lat", "lon").agg(F.min(F.struct("offset_mi", "station_id")).alias("best"))
    return best.select("lat", "lon", "best.station_id", "best.offset_mi")


def _on_map(lat: str, lon: str) -> Column:
    """Both coordinates are there and small enough to be degrees."""
    return (F.abs(nan_to_null(lat)) <= 1e6) & (F.abs(nan_to_null(lon)) <= 1e6)


def fill_unknown_stations(locations: DataFrame, stations: DataFrame, within_mi: float = NEAREST_WITHIN_MI) -> DataFrame:
    """Trip ends whose station the snapshot does not know get the nearest one within reach.

    ``*_source`` says where an id comes from: 'given' (the snapshot knows it), 'nearest', or 'unknown' (left as it was).
    Each distinct place is looked up once, however many trips begin or end there.
    """
    known, _ = broadcast_if_small(stations.select(F.col("station_id").alias("_known")).distinct())
    trips = locations
    for side, _ in SIDES:
        trips = trips.join(known, F.col(f"{side}_station_id") == F.col("_known"), "left").withColumn(f"_{side}_given", F.col("_known").isNotNull()).drop("_known")
    unsure = [trips.where(~F.col(f"_{side}_given")).select(F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lon").alias("lon")) for side, _ in SIDES]
    nearest, _ = broadcast_if_small(cut_lineage(nearest_stations(unsure[0].union(unsure[1]), stations, within_mi)))
    for side, _ in SIDES:
        found = nearest.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("station_id").alias(f"_{side}_id"), F.col("offset_mi").alias(f"{side}_offset_mi"))
        here = ~F.col(f"_{side}_given") & (F.col(f"{side}_lat") == F.col("_lat")) & (F.col(f"{side}_lon") == F.col("_lon"))
        trips = trips.join(found, here, "left").drop("_lat", "_lon")
    sides = []
    for side, _ in SIDES:
        source = F.when(F.col(f"_{side}_given"), "given").when(F.col(f"_{side}_id").isNotNull(), "nearest").otherwise("unknown")
        sides += F.coalesce(f"_{side}_id", f"{side}_station_id").alias(f"{side}_station_id"), source.alias(f"{side}_source"), F.col(f"{side}_offset_mi")
    return trips.select("started_at", "ended_at", *sides, "source_month")
