"""Dashboard reports and cyclical profiles.

Each report aggregates first (partial aggregation on the map side, then a
shuffle of small partial results) and only then applies windows, which
run over the few aggregated rows rather than over trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import age_band, weekday_name_of_number
from cyclewise.operators.tables import JOIN_KEYS, where_parsed


def _all_rows() -> Window:
    """A window over the whole (already aggregated, small) frame."""
    return Window.partitionBy()


def user_type_share(wide: DataFrame) -> DataFrame:
    """Trips per rider type and each type's percentage of all typed trips.

    The NULL type keeps a row with 0 trips and adds nothing to the total.
    """
    counts = wide.groupBy("user_type").agg(F.count("user_type").alias("trips"))
    total = F.sum("trips").over(_all_rows())
    return counts.select(
        "user_type", "trips",
        F.try_divide(F.col("trips") * F.lit(100.0), total).alias("pct"),
    )


def type_day_breakdown(wide: DataFrame) -> DataFrame:
    """Trips per rider type together with trips per rider type and weekday.

    One grouping-sets aggregation gives both grains in a single pass;
    ``grouping(day)`` tells a subtotal from a detail row whose day is NULL.
    """
    g = wide.groupingSets([["user_type"], ["user_type", "day"]], "user_type", "day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("day").alias("day_count"),
        (F.grouping("day") == 1).alias("is_subtotal"),
    )
    total = F.sum(F.when(F.col("is_subtotal"), F.col("trips"))).over(_all_rows())
    return g.select(
        "user_type", F.col("day").cast("int").alias("day"), "is_subtotal", "trips", "day_count",
        F.try_divide(F.col("trips") * F.lit(100.0), total).alias("pct"),
    )


def measure_summary(facts: DataFrame) -> DataFrame:
    """Default field aggregations per start year and rider type."""
    return facts.groupBy(F.year("started_at").alias("year"), "user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("user_type").alias("typed_trips"),
        F.sum("duration_s").alias("total_duration_s"),
        F.sum("distance_mi").alias("total_distance_mi"),
        F.count_distinct("bike_id").alias("bikes"),
    )


def dashboard_calculated_columns(wide: DataFrame) -> DataFrame:
    """The dashboard's calculated fields: a colour copy of the type and a zero anchor."""
    return wide.select(
        "user_type",
        F.col("user_type").alias("type_copy"),
        F.lit(0).cast("int").alias("anchor"),
        "started_at", "source_month",
    )


def hourly_profile(wide: DataFrame) -> DataFrame:
    """Trips and mean duration per rider type and start hour."""
    g = where_parsed(wide, F.col("started_at").isNotNull()).groupBy(
        "user_type", F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_min").alias("mean_duration_min"),
    )
    per_type = F.sum("trips").over(Window.partitionBy("user_type"))
    return g.select("user_type", "hour", "trips", "mean_duration_min",
                    (F.col("trips") / per_type).alias("share_of_type"))


def weekday_profile(wide: DataFrame) -> DataFrame:
    """Trips, mean duration and mean trips per calendar day, per type and weekday.

    Trips are first reduced to one row per (weekday, date, type); the
    number of dates per weekday is then counted over those few rows, so
    the trip table is scanned once.
    """
    daily = where_parsed(wide, F.col("day").isNotNull()).groupBy("day", "trip_date", "user_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_min").alias("dur_sum"),
        F.count("duration_min").alias("dur_n"),
    )
    first_of_date = F.row_number().over(
        Window.partitionBy("trip_date").orderBy(F.col("user_type").asc_nulls_first())) == 1
    daily = daily.withColumn("date_mark", first_of_date.cast("long"))
    daily = daily.withColumn("dates", F.sum("date_mark").over(Window.partitionBy("day")))
    g = daily.groupBy("user_type", "day").agg(
        F.sum("n").alias("trips"),
        (F.sum("dur_sum") / F.sum("dur_n")).alias("mean_duration_min"),
        F.max("dates").alias("dates"),
    )
    return g.select(
        "user_type", F.col("day").cast("int").alias("day"),
        weekday_name_of_number("day").alias("weekday_name"),
        "trips", "mean_duration_min",
        (F.col("trips") / F.col("dates")).alias("mean_daily_trips"),
    )


def seasonal_profile(wide: DataFrame) -> DataFrame:
    """Trips, years seen, mean duration and customer share per calendar month."""
    t = where_parsed(wide, F.col("started_at").isNotNull())
    per_year = t.groupBy(F.month("started_at").alias("month"), F.year("started_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_min").alias("dur_sum"),
        F.count("duration_min").alias("dur_n"),
        F.count(F.when(F.col("user_type") == "Customer", 1)).alias("customers"),
        F.count("user_type").alias("typed"),
    )
    g = per_year.groupBy("month").agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("years"),
        (F.sum("dur_sum") / F.sum("dur_n")).alias("mean_duration_min"),
        F.sum("customers").alias("customers"),
        F.sum("typed").alias("typed"),
    )
    return g.select(
        F.col("month").cast("int").alias("month"), "trips", "years",
        (F.col("trips") / F.col("years")).alias("mean_trips_per_year"),
        "mean_duration_min",
        F.try_divide(F.col("customers").cast("double"), F.col("typed")).alias("customer_share"),
    )


def with_gaps_filled(counts: DataFrame, period: str, step: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add the periods missing between the first and the last of ``counts``, with 0 in its other columns.

    Each row adds the periods up to the next row's, so the counts are
    computed once.  ``by`` names columns whose values have a series each.
    """
    following = F.lead(period).over(Window.partitionBy(*by).orderBy(period))
    until = counts.withColumn("_own", F.col(period)).withColumn("_next", following)
    filled = until.withColumn(period, F.explode(F.sequence(F.col(period), F.coalesce(F.col("_next") - step, F.col(period)), step)))
    return filled.select(*by, period, *(F.when(F.col(period) == F.col("_own"), F.col(c)).otherwise(0).cast("long").alias(c)
                                        for c in counts.columns if c not in (*by, period)))


def long_term_trend(wide: DataFrame) -> DataFrame:
    """Monthly trips, trailing twelve-month mean and year-on-year change, gaps as 0."""
    monthly = where_parsed(wide, F.col("started_at").isNotNull()).groupBy(
        F.trunc(F.to_date("started_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"))
    filled = with_gaps_filled(monthly, "month_start", F.expr("interval 1 month"))
    w = Window.orderBy("month_start")
    year_ago = F.lag("trips", 12).over(w)
    return filled.select(
        "month_start", "trips",
        F.avg("trips").over(w.rowsBetween(-11, 0)).alias("trailing_12_mean"),
        (F.col("trips") - year_ago).alias("yoy_change"),
        F.try_divide(F.col("trips").cast("double"), F.when(year_ago != 0, year_ago)).alias("yoy_ratio"),
    )


def daily_trip_counts(wide: DataFrame) -> DataFrame:
    """Daily trips by rider type over the whole span, days without trips as 0."""
    daily = where_parsed(wide, F.col("trip_date").isNotNull()).groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("user_type") == "Subscriber", 1)).alias("subscriber_trips"),
        F.count(F.when(F.col("user_type") == "Customer", 1)).alias("customer_trips"),
    )
    filled = with_gaps_filled(daily, "trip_date", F.expr("interval 1 day"))
    return filled.withColumn("untyped_trips", F.col("trips") - F.col("subscriber_trips") - F.col("customer_trips"))


def monthly_type_mix(wide: DataFrame) -> DataFrame:
    """Per monthly file, trips by rider type and the customer percentage."""
    g = wide.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("user_type") == "Subscriber", 1)).alias("subscribers"),
        F.count(F.when(F.col("user_type") == "Customer", 1)).alias("customers"),
    )
    return g.select(
        "source_month", "trips", "subscribers", "customers",
        (F.col("trips") - F.col("subscribers") - F.col("customers")).alias("untyped"),
        F.try_divide(F.col("customers") * F.lit(100.0),
                     F.col("subscribers") + F.col("customers")).alias("customer_pct"),
    )


def rider_mix_by_year(riders: DataFrame) -> DataFrame:
    """Rider trips by year, age band and gender with each group's share of its year."""
    g = riders.groupBy(F.year("started_at").alias("year"), "age_band", "gender").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("age").alias("mean_age"),
        F.avg("duration_min").alias("mean_duration_min"),
    )
    year_total = F.sum("trips").over(Window.partitionBy("year"))
    return g.select(
        "year", "age_band", "gender", "trips",
        (F.col("trips") * F.lit(100.0) / year_total).alias("pct_of_year"),
        "mean_age", "mean_duration_min",
    )


def long_trips_report(facts: DataFrame) -> DataFrame:
    """Per monthly file, trips of a day or more and under a minute, with shares."""
    g = facts.where(F.col("duration_s").isNotNull()).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("duration_s") >= 86400, 1)).alias("day_or_longer"),
        F.count(F.when(F.col("duration_s") < 60, 1)).alias("under_minute"),
        F.max("duration_s").alias("longest_s"),
    )
    return g.select("source_month", "trips", "day_or_longer", "under_minute", "longest_s",
                    (F.col("day_or_longer") / F.col("trips")).alias("long_share"))


def duration_by_age_band(facts: DataFrame) -> DataFrame:
    """Duration, distance and speed per rider type and age band over location rows joined to rider rows.

    Both sides come from the same trips, so no join is run: a rider row counts once for each trip with its stations and
    times, and takes their distances together.  One scan and one shuffle by these keys do it.
    """
    same_key = Window.partitionBy(*JOIN_KEYS)
    keyed = F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    matched = where_parsed(facts, keyed).select(
        "user_type", age_band("age").alias("age_band"), "duration_min", "reason", F.count(F.lit(1)).over(same_key).alias("n"),
        F.count("distance_mi").over(same_key).alias("measured"), F.sum("distance_mi").over(same_key).alias("miles"))
    moving = F.when(F.col("duration_min") > 0, F.col("measured"))
    g = matched.where(F.col("reason").isNull() & F.col("age_band").isNotNull()).groupBy("user_type", "age_band").agg(
        F.sum("n").alias("trips"),
        (F.sum(F.col("duration_min") * F.col("n")) / F.sum("n")).alias("mean_duration_min"),
        F.try_divide(F.sum("miles"), F.sum("measured")).alias("mean_distance_mi"),
        F.sum(F.when(moving > 0, F.col("miles"))).alias("dist_sum"),
        F.sum(F.when(moving > 0, F.col("duration_min") / 60.0 * moving)).alias("hours_sum"),
    )
    return g.select("user_type", "age_band", "trips", "mean_duration_min", "mean_distance_mi",
                    F.try_divide(F.col("dist_sum"), F.col("hours_sum")).alias("mean_speed_mph"))


def daily_station_use(facts: DataFrame) -> DataFrame:
    """Trips, time and distance per monthly file, day, start station and rider type."""
    return facts.groupBy("source_month", "trip_date", "start_station_id", "user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("duration_s").alias("timed_trips"), F.sum("duration_s").alias("total_duration_s"),
        F.count("distance_mi").alias("measured_trips"), F.sum("distance_mi").alias("total_distance_mi"))
