"""Alarms, as trips arrive, for bikes not seen for a long time.

Trips may arrive in any order and years late, and a late one can refute an alarm.  The job therefore keeps, for every bike, the
stretches in which it was seen: trips with no longer pause between them are one stretch.  Stretches merge in any order and any
number of times with the same result.  Event-time timers would not do, since a late trip is dropped before it reaches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.functions import clean_station_id, parse_trip_time
from cyclewise.plans.common import lasting_path
from cyclewise.session import cut_lineage
from cyclewise.sources.rides import RIDES_SCHEMA
from cyclewise.streaming.jobs import newest_version, run_stream, write_batch

MISSING_HOURS = 720
SEEN_SCHEMA = "bike_id long, seen_from timestamp_ntz, seen_to timestamp_ntz, last_station_id string, latest_start timestamp_ntz, version long"


def trips_seen(rides: DataFrame) -> DataFrame:
    """Landed trips as stretches in which their bike was seen."""
    start, end = parse_trip_time("starttime"), parse_trip_time("stoptime")
    trips = rides.select(F.col("bikeid").alias("bike_id"), start.alias("seen_from"), end.alias("seen_to"), clean_station_id("end_station_id").alias("last_station_id"))
    return trips.where("bike_id IS NOT NULL AND seen_from <= seen_to").withColumn("latest_start", F.col("seen_from"))


def merge_stretches(seen: DataFrame, hours: int = MISSING_HOURS) -> DataFrame:
    """Stretches of a bike with at most ``hours`` between them joined into one, with the station where it ended.

    Where several trips end a stretch at the same moment, the smallest station id counts.
    """
    ends = seen.groupBy("bike_id", "seen_to").agg(F.min("seen_from").alias("seen_from"), F.min("last_station_id").alias("last_station_id"), F.max("latest_start").alias("latest_start"))
    by_start = Window.partitionBy("bike_id").orderBy("seen_from", "seen_to")
    so_far = F.max("seen_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("seen_from") > so_far + F.make_dt_interval(hours=F.lit(hours)), 1).otherwise(0)
    numbered = ends.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("bike_id", "stretch").agg(
        F.min("seen_from").alias("seen_from"), F.max("seen_to").alias("until"), F.max_by("last_station_id", "seen_to").alias("last_station_id"),
        F.max("latest_start").alias("latest_start")).withColumnRenamed("until", "seen_to").drop("stretch")


def alarms(seen: DataFrame, hours: int = MISSING_HOURS) -> DataFrame:
    """(bike_id, unseen_from, last_station_id, back_at) for every pause of over ``hours``, the last one lasting until the latest start of any trip."""
    now = seen.agg(F.max("latest_start").alias("now"))
    back = F.lead("seen_from").over(Window.partitionBy("bike_id").orderBy("seen_from"))
    pauses = seen.withColumn("back_at", back).join(F.broadcast(now))
    missing = F.coalesce("back_at", "now") > F.col("seen_to") + F.make_dt_interval(hours=F.lit(hours))
    return pauses.where(missing).select("bike_id", F.col("seen_to").alias("unseen_from"), "last_station_id", "back_at")


def alarm_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a batch did to the alarms: raised, changed (the bike is back, or its last station is another) or withdrawn."""
    key = ["bike_id", "unseen_from"]
    old = before.withColumnsRenamed({"last_station_id": "old_station", "back_at": "old_back"}).withColumn("was", F.lit(True))
    both = after.withColumn("is", F.lit(True)).join(old, key, "full_outer")
    same = F.col("last_station_id").eqNullSafe(F.col("old_station")) & F.col("back_at").eqNullSafe(F.col("old_back"))
    change = F.when(F.col("was").isNull(), "raised").when(F.col("is").isNull(), "withdrawn").when(~same, "changed")
    return both.select(*key, "last_station_id", "back_at", change.alias("change")).where("change IS NOT NULL")


def run_missing_bikes(spark: SparkSession, files: str, state_path: str, checkpoint: str, files_per_batch: int | None = None, hours: int = MISSING_HOURS) -> None:
    """Stream landed trips and keep the stretches in which each bike was seen.

    Batch ``n`` reads the newest version below ``n`` and writes version ``n``; what it did to the alarms is written
    beside it.  A batch repeated after a failure rewrites both, so no alarm is lost or raised twice.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        known = newest_version(spark, f"{state_path}/versions", SEEN_SCHEMA, batch_id)
        new = trips_seen(batch)
        before = known.drop("version") if known is not None else new.limit(0)
        merged = cut_lineage(merge_stretches(before.unionByName(new), hours))
        merged.write.mode("overwrite").parquet(f"{state_path}/versions/version={batch_id}")
        write_batch(alarm_changes(alarms(before, hours), alarms(merged, hours)), f"{state_path}/changes", batch_id)

    run_stream(spark, files, RIDES_SCHEMA, step, checkpoint, files_per_batch)


def read_alarms(spark: SparkSession, state_path: str, hours: int = MISSING_HOURS) -> DataFrame:
    """All alarms that stand after the batches so far."""
    return alarms(newest_version(spark, f"{state_path}/versions", SEEN_SCHEMA), hours)


def missing_bikes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed trips of all months as one feed and return the bikes that were missing for over thirty days."""
    base = lasting_path(spark, "missing_bikes", data_dir)
    run_missing_bikes(spark, f"{data_dir.rstrip('/')}/{{rides,recent_rides}}.parque[t]", f"{base}/state", f"{base}/checkpoint")
    return read_alarms(spark, f"{base}/state")
