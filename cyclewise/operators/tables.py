"""Derived trip tables: facts, rider, location, wide, joined and quarantine.

All builders are narrow projections and filters over the current landed
rows, so they run in one pass without a shuffle and keep the input's
clustering by monthly file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import (
    AGE_BANDS,
    age_band,
    clean_station_id,
    duration_minutes,
    gender_label,
    haversine_miles,
    nan_to_null,
    parse_trip_time,
    parse_whole_number,
    rider_age,
    source_month_of_file,
    weekday_sunday1,
)

RIDER_COLUMNS = [
    "duration_min", "started_at", "ended_at", "start_station_id", "end_station_id",
    "user_type", "birth_year", "age", "gender", "age_band", "source_month",
]
LOCATION_COLUMNS = [
    "started_at", "ended_at", "start_station_id", "start_lat", "start_lon",
    "end_station_id", "end_lat", "end_lon", "distance_mi", "source_month",
]
WIDE_COLUMNS = [
    "duration_min", "started_at", "ended_at", "trip_date", "day", "start_station_id",
    "start_lat", "start_lon", "end_station_id", "end_lat", "end_lon", "distance_mi",
    "bike_id", "user_type", "birth_year", "age", "gender_code", "source_month",
]
JOIN_KEYS = ["start_station_id", "end_station_id", "started_at", "ended_at"]
MATCH_KEYS = [*JOIN_KEYS, "_spread"]
LOCATION_VALUES = ["start_lat", "start_lon", "end_lat", "end_lon", "distance_mi"]
RIDER_VALUES = ["duration_min", "user_type", "birth_year", "age", "gender", "age_band"]


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows on columns that were parsed from text, without parsing twice.

    Catalyst normally moves a filter below the projection that computes
    its columns, inlining their expressions, so a filter on a parsed time
    would re-run the parsing of every row before the projection runs it
    again.  A projection holding a nondeterministic value (here the task's
    partition id, which the condition also reads) is never crossed by a
    filter, so the parsed values are computed once and the filter reads
    them.
    """
    marker = "__task"
    return (df.withColumn(marker, F.spark_partition_id())
            .where(condition & (F.col(marker) >= 0)).drop(marker))


def _first_broken_rule(started: Column, stopped: Column, start_id: Column, end_id: Column,
                       coords: list[Column], duration: Column, bike: Column, user_type: Column,
                       birth: Column, gender: Column, max_age: int) -> Column:
    """The first rider-table rule broken by already parsed values, NULL when none is."""
    coords_ok = F.lit(True)
    for c in coords:
        coords_ok = coords_ok & c.isNotNull()
    checks = (
        ("bad_start_time", started.isNull()),
        ("bad_stop_time", stopped.isNull()),
        ("missing_station", ~(start_id.isNotNull() & end_id.isNotNull() & coords_ok)),
        ("missing_duration", duration.isNull()),
        ("missing_bike", bike.isNull()),
        ("missing_user_type", user_type.isNull()),
        ("bad_birth_year", birth.isNull()),
        ("bad_gender", ~F.coalesce(gender.isin(0, 1, 2), F.lit(False))),
        ("age_out_of_range", rider_age(started, birth) >= max_age),
    )
    expr = None
    for name, broken in checks:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def rejection_reason(max_age: int = AGE_BANDS[-1][0]) -> Column:
    """The first rider-table rule a raw current row breaks, NULL when it breaks none.

    Works on raw landed columns.  A row passes only when all thirteen trip
    columns are present (no NULL, no NaN, no empty station id), both times
    and the birth year parse, gender is 0-2 and the age is under ``max_age``.
    """
    return _first_broken_rule(
        parse_trip_time("starttime"), parse_trip_time("stoptime"),
        clean_station_id("start_station_id"), clean_station_id("end_station_id"),
        [nan_to_null(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")],
        F.col("tripduration"), F.col("bikeid"), F.col("usertype"),
        parse_whole_number("birth_year", "int"), F.col("gender"), max_age)


def _facts_from_parsed(df: DataFrame, max_age: int) -> DataFrame:
    """Derived trip columns from parsed base columns, plus the rider-table verdict."""
    return df.select(
        "source_month", "duration_s",
        duration_minutes("duration_s").alias("duration_min"),
        "started_at", "ended_at",
        F.to_date("started_at").alias("trip_date"),
        weekday_sunday1("started_at").alias("day"),
        "start_station_id", "start_lat", "start_lon", "end_station_id", "end_lat", "end_lon",
        haversine_miles("start_lat", "start_lon", "end_lat", "end_lon").alias("distance_mi"),
        "bike_id", "user_type", "birth_year",
        rider_age("started_at", "birth_year").cast("int").alias("age"),
        "gender_code",
        _first_broken_rule(
            F.col("started_at"), F.col("ended_at"), F.col("start_station_id"), F.col("end_station_id"),
            [F.col(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")],
            F.col("duration_s"), F.col("bike_id"), F.col("user_type"), F.col("birth_year"),
            F.col("gender_code"), max_age).alias("reason"),
    )


def parsed_trips(current: DataFrame) -> DataFrame:
    """Every current landed row with its trip columns parsed and cleaned, and the delivery it came in."""
    return current.select(
        "source_file", "landed_at",
        source_month_of_file("source_file").alias("source_month"),
        F.col("tripduration").alias("duration_s"),
        parse_trip_time("starttime").alias("started_at"),
        parse_trip_time("stoptime").alias("ended_at"),
        clean_station_id("start_station_id").alias("start_station_id"),
        nan_to_null("start_lat").alias("start_lat"), nan_to_null("start_lon").alias("start_lon"),
        clean_station_id("end_station_id").alias("end_station_id"),
        nan_to_null("end_lat").alias("end_lat"), nan_to_null("end_lon").alias("end_lon"),
        F.col("bikeid").alias("bike_id"),
        F.col("usertype").alias("user_type"),
        parse_whole_number("birth_year", "int").alias("birth_year"),
        F.col("gender").alias("gender_code"),
    )


def trip_facts(current: DataFrame, max_age: int = AGE_BANDS[-1][0]) -> DataFrame:
    """Every current landed row, parsed and cleaned, with all derived trip columns.

    This is the superset that the rider, location, wide and report frames
    select from.  It keeps ``duration_s`` so that sums stay exact integers,
    and ``reason``, the first rider-table rule the row breaks.
    """
    return _facts_from_parsed(parsed_trips(current), max_age)


def typed_trip_facts(trips: DataFrame, max_age: int = AGE_BANDS[-1][0]) -> DataFrame:
    """Trip facts from rows that are already typed, such as converted landing files."""
    return _facts_from_parsed(trips, max_age)


def riders_from_facts(facts: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Rider rows: facts breaking no rider-table rule, with gender text and age band."""
    return where_parsed(facts, F.col("reason").isNull()).select(
        "duration_min", "started_at", "ended_at", "start_station_id", "end_station_id",
        "user_type", "birth_year", "age",
        gender_label("gender_code").alias("gender"),
        age_band("age", bands).alias("age_band"),
        "source_month",
    )


def rider_table(current: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Complete current trips with known gender and age under the top band bound."""
    return riders_from_facts(trip_facts(current, bands[-1][0]), bands)


def quarantine_rows(current: DataFrame) -> DataFrame:
    """Current rows the rider table rejects, with raw values and the first broken rule."""
    checked = current.select(
        "source_file", "tripduration", "starttime", "stoptime", "start_station_id",
        "end_station_id", "bikeid", "usertype", "birth_year", "gender",
        rejection_reason().alias("reason"),
    )
    return where_parsed(checked, F.col("reason").isNotNull())


def location_table(current: DataFrame) -> DataFrame:
    """Every current trip with parsed times, clean ids, coordinates and distance."""
    return trip_facts(current).select(*LOCATION_COLUMNS)


def wide_trip_table(current: DataFrame) -> DataFrame:
    """The dashboard's wide table: every current trip, nothing dropped."""
    return trip_facts(current).select(*WIDE_COLUMNS)


def locations_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*LOCATION_COLUMNS)


def wide_from_facts(facts: DataFrame) -> DataFrame:
    return facts.select(*WIDE_COLUMNS)


def labelled_trips(current: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Every current trip with gender text and age band; undefined labels are NULL."""
    return trip_facts(current).select(
        "gender_code",
        gender_label("gender_code").alias("gender"),
        "age",
        age_band("age", bands).alias("age_band"),
    )


def _join_side(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The join keys and ``columns``, with a value that spreads rows whose keys never match.

    A NULL key never matches, but all NULL-key rows would hash to the same
    partition and pile onto one task.  Each row with a NULL key therefore
    gets a hash of its own columns as an extra join key (rows with full keys
    get 0), so those rows scatter over all partitions and still match
    nothing.  The hash is deterministic, so a retried task routes rows the same way.
    """
    keyed = F.lit(True)
    for k in JOIN_KEYS:
        keyed = keyed & F.col(k).isNotNull()
    spread = F.when(keyed, F.lit(0).cast("long")).otherwise(F.xxhash64(*JOIN_KEYS, *columns))
    return rows.select(*JOIN_KEYS, *columns, spread.alias("_spread"))


def location_side(locations: DataFrame) -> DataFrame:
    return _join_side(locations, LOCATION_VALUES)


def rider_side(riders: DataFrame) -> DataFrame:
    return _join_side(riders, RIDER_VALUES)


def match_trips(locations: DataFrame, riders: DataFrame) -> DataFrame:
    """Full outer join of both prepared sides."""
    return locations.join(riders, MATCH_KEYS, "full_outer").select(*JOIN_KEYS, *LOCATION_VALUES, *RIDER_VALUES)


def trip_outer_join(locations: DataFrame, riders: DataFrame) -> DataFrame:
    """Full outer join of location and rider rows on stations and times: one scan of each side, one shuffle join."""
    return match_trips(location_side(locations), rider_side(riders))
