"""Data-quality reports over landed and derived trip rows.

Profiles, format audits, late and repeated rows, and outliers.  Each is
one scan with map-side partial aggregation; none brings rows to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from cyclewise.functions import birth_year_kind, source_month_of_file, time_format
from cyclewise.operators.tables import where_parsed
from cyclewise.session import broadcast_if_small, enough_partitions
from cyclewise.sources.rides import TRIP_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """Number of rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, present values, NULLs and NaNs of every column, in one scan.

    NaN and empty text count as present values.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"nn__{f.name}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count(F.when(F.isnan(F.col(f"`{f.name}`")), 1)).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan__{f.name}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"`nn__{f.name}`").alias("non_null"), F.col(f"`nan__{f.name}`").alias("nan_count"))
        for f in df.schema.fields
    ]
    return one.select(F.col("__rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.data_type", "e.non_null",
        (F.col("__rows") - F.col("e.non_null")).alias("nulls"), "e.nan_count")


def birth_year_audit(rides: DataFrame) -> DataFrame:
    """Per month, birth-year texts classed as numeric, missing or malformed."""
    t = rides.select(source_month_of_file("source_file").alias("source_month"),
                     birth_year_kind("birth_year").alias("kind"), "birth_year")
    return t.groupBy("source_month", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("birth_year")
         + F.max(F.col("birth_year").isNull().cast("long"))).alias("distinct_texts"),
    )


def timestamp_parse_audit(rides: DataFrame) -> DataFrame:
    """Per month, how many start times match each accepted time layout, or none."""
    return rides.groupBy(source_month_of_file("source_file").alias("source_month"),
                         time_format("starttime").alias("format")).agg(
        F.count(F.lit(1)).alias("rows"))


def late_rows_report(facts: DataFrame) -> DataFrame:
    """Per monthly file, trips starting before or after the file's month (never, if its name holds none), and unparsed times."""
    month = F.try_to_date(F.concat(F.col("source_month"), F.lit("01")), "yyyyMMdd")
    first, after = month.cast("timestamp_ntz"), F.add_months(month, 1).cast("timestamp_ntz")
    return facts.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("started_at") < first, 1)).alias("earlier"),
        F.count(F.when(F.col("started_at") >= after, 1)).alias("later"),
        F.count(F.when(F.col("started_at").isNull(), 1)).alias("unparsed"),
    )


def _dealt_by_value(rows: DataFrame) -> DataFrame:
    """Equal rows side by side, in partitions of a bounded number of rows; coordinates don't count, as -0.0 equals 0.0."""
    exact = [f.name for f in rows.schema.fields if not isinstance(f.dataType, (DoubleType, FloatType, StructType))]
    return rows.repartition(enough_partitions(rows.sparkSession, rows.count()), *exact)


def repeated_rows_report(rides: DataFrame) -> DataFrame:
    """Per monthly file: deliveries, rows, and exact repeats within its latest delivery.

    Rows are first counted per distinct value (all columns, NULL equal to
    NULL and NaN to NaN).  They are dealt out beforehand by all columns but
    the coordinates, so no key is hot and a task holds a bounded number of
    rows.  The per-delivery and per-file steps run on the counts.
    """
    distinct_rows = _dealt_by_value(rides).groupBy(*rides.columns).agg(F.count(F.lit(1)).alias("n"))
    per_delivery = distinct_rows.groupBy("source_file", "landed_at").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    g = per_delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("rows").alias("rows"),
        F.max_by("rows", "landed_at").alias("current_rows"),
        F.max_by("distinct_rows", "landed_at").alias("current_distinct"),
    )
    return g.select("source_file", "deliveries", "rows", "current_rows", "current_distinct",
                    (F.col("current_rows") - F.col("current_distinct")).alias("repeats"))


def implausible_speed_trips(wide: DataFrame, limit_mph: float = 20.0) -> DataFrame:
    """Trips whose distance over recorded duration exceeds a bicycle's plausible speed."""
    t = where_parsed(wide, F.col("distance_mi").isNotNull() & (F.col("duration_min") > 0))
    speed = F.col("distance_mi") / (F.col("duration_min") / 60.0)
    return t.select("source_month", "started_at", "start_station_id", "end_station_id",
                    "duration_min", "distance_mi", speed.alias("speed_mph")).where(
        F.col("speed_mph") > limit_mph)


def distance_extremes(locations: DataFrame) -> DataFrame:
    """Shortest and longest trip distance, trips with a distance, and zero-length trips."""
    return locations.agg(
        F.min("distance_mi").alias("min_mi"),
        F.max("distance_mi").alias("max_mi"),
        F.count("distance_mi").alias("trips_with_distance"),
        F.count(F.when(F.col("distance_mi") == 0, 1)).alias("zero_distance"),
    )


def approx_duration_quantiles(riders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile duration per rider type, from a bounded sketch.

    ``percentile_approx`` keeps a fixed-size summary per group, so a hot
    type costs no more memory than a rare one; the rank error is at most
    ``1 / accuracy`` of the group.
    """
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    g = riders.groupBy("user_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return g.select("user_type", "trips",
                    F.col("q")[0].alias("p50_min"), F.col("q")[1].alias("p90_min"),
                    F.col("q")[2].alias("p99_min"))


def quarantine_reason_counts(checked: DataFrame) -> DataFrame:
    """Per monthly file and broken rule, rejected rows and their share of the month's rows.

    ``checked`` holds one row per current row with its ``source_month`` and
    ``reason`` (NULL when the row is valid).  One aggregation counts both
    the month totals and the per-rule counts.
    """
    per = checked.groupBy("source_month", "reason").agg(F.count(F.lit(1)).alias("rows"))
    month_rows = F.sum("rows").over(Window.partitionBy("source_month"))
    return per.select("source_month", "reason", "rows", (F.col("rows") / month_rows).alias("share")).where(
        F.col("reason").isNotNull())


def delivery_corrections(rides: DataFrame) -> DataFrame:
    """The trip rows that each repeated delivery of a monthly file added, took away or repeated differently.

    Every row counts for its own delivery and, as the state before, for the
    next one, so one aggregation compares all neighbouring deliveries.
    Files delivered once are left out before the shuffle.
    """
    of_file = Window.partitionBy("source_file").orderBy("landed_at")
    deliveries = rides.select("source_file", "landed_at").distinct().select(
        "source_file", "landed_at", F.lag("landed_at").over(of_file).isNotNull().alias("repeated"),
        F.lead("landed_at").over(of_file).alias("next_at")).where("repeated or next_at is not null")
    deliveries, _ = broadcast_if_small(deliveries)
    sides = F.array(
        F.struct(F.when(F.col("repeated"), F.col("landed_at")).alias("landed_at"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct(F.col("next_at").alias("landed_at"), F.lit(1).alias("before"), F.lit(0).alias("after")))
    compared = (rides.join(deliveries, ["source_file", "landed_at"])
                .select("source_file", *TRIP_COLUMNS, F.explode(sides).alias("side"))
                .where("side.landed_at is not null"))
    counted = (_dealt_by_value(compared)
               .groupBy("source_file", F.col("side.landed_at").alias("landed_at"), *TRIP_COLUMNS)
               .agg(F.sum("side.before").alias("copies_before"), F.sum("side.after").alias("copies_after")))
    return counted.where("copies_before != copies_after")


def pair_duration_outliers(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Trips whose duration lies more than ``factor`` quartile ranges outside the quartiles of their station pair.

    Quartiles are exact: a pair's trips are first counted per duration, and
    only those counts are put in order.  The trips are then looked up by
    pair and outlying duration.
    """
    pair = ["start_station_id", "end_station_id"]
    trips = where_parsed(facts, F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                         & F.col("duration_s").isNotNull()).select("source_month", "started_at", *pair, "duration_s")
    counts = trips.groupBy(*pair, "duration_s").agg(F.count(F.lit(1)).alias("n"))
    of_pair = Window.partitionBy(*pair)
    placed = counts.select(*pair, "duration_s", F.sum("n").over(of_pair).alias("pair_trips"),
                           F.sum("n").over(of_pair.orderBy("duration_s")).alias("place"))

    def quartile(k: int) -> Column:
        return F.min(F.when(4 * F.col("place") >= k * F.col("pair_trips"), F.col("duration_s"))).over(of_pair)

    reach = factor * (F.col("q3") - F.col("q1"))
    outlying = (placed.withColumn("q1", quartile(1)).withColumn("q3", quartile(3))
                .select(*pair, "duration_s", "pair_trips", (F.col("q1") - reach).alias("low_s"), (F.col("q3") + reach).alias("high_s"))
                .where("duration_s < low_s or duration_s > high_s"))
    return trips.join(outlying, [*pair, "duration_s"]).select(
        "source_month", "started_at", *pair, "duration_s", "pair_trips", "low_s", "high_s")
