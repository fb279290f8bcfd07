"""Groups of stations with a similar weekly rhythm of departures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.tables import where_parsed
from cyclewise.session import cut_lineage

HOURS = 24
# Clusterings tried, each from its own start, before the tightest one is taken.
STARTS = 5


def station_rhythms(locations: DataFrame) -> DataFrame:
    """Each station's departures and their shares per hour of day, working days first, then weekends."""
    slot = F.hour("started_at") + F.when(F.weekday("started_at") >= 5, HOURS).otherwise(0)
    counts = (where_parsed(locations, F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull())
              .groupBy(F.col("start_station_id").alias("station_id"), slot.alias("slot")).agg(F.count(F.lit(1)).alias("n")))
    per_slot = [F.coalesce(F.sum(F.when(F.col("slot") == i, F.col("n"))), F.lit(0)) for i in range(2 * HOURS)]
    stations = counts.groupBy("station_id").agg(F.sum("n").alias("departures"), F.array(*per_slot).alias("slots"))
    return stations.select("station_id", "departures", F.transform("slots", lambda n: n / F.col("departures")).alias("rhythm"))


def station_rhythm_groups(locations: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Put every station into one of ``k`` groups, by the nearest mean rhythm (k-means).

    Several starts are run until no station changes its group; the tightest
    clustering of those with the most groups in use is taken.  Stations are
    laid out by id, so the same input and seed give the same groups.
    """
    rhythms = station_rhythms(locations).withColumn("features", array_to_vector("rhythm"))
    rhythms = cut_lineage(rhythms.repartition("station_id").sortWithinPartitions("station_id"))
    if rhythms.isEmpty():
        return rhythms.select("station_id", "departures", F.lit(0).alias("group_id"))
    models = [KMeans(k=k, seed=seed + i, maxIter=200, tol=0.0).fit(rhythms) for i in range(STARTS)]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(rhythms).select("station_id", "departures", F.col("prediction").alias("group_id"))
