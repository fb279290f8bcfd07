"""Typing the text fields of landed CSV lines into trip rows, and reports on CSV headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclewise.functions import (
    clean_station_id,
    file_name,
    parse_double,
    parse_trip_time,
    parse_whole_number,
    source_month,
)

# Converted trip rows: where each line came from, then its typed trip values.
TRIP_ROW_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    StructField("source_month", StringType()),
    StructField("duration_s", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("ended_at", TimestampNTZType()),
    StructField("start_station_id", StringType()),
    StructField("start_lat", DoubleType()),
    StructField("start_lon", DoubleType()),
    StructField("end_station_id", StringType()),
    StructField("end_lat", DoubleType()),
    StructField("end_lon", DoubleType()),
    StructField("bike_id", LongType()),
    StructField("user_type", StringType()),
    StructField("birth_year", IntegerType()),
    StructField("gender_code", IntegerType()),
])
TRIP_ROW_COLUMNS = TRIP_ROW_SCHEMA.fieldNames()

# Trip rows of either header layout: the newer one has two columns more about the ride.
_BEFORE_RIDE = TRIP_ROW_COLUMNS.index("duration_s")
EVERY_TRIP_ROW_SCHEMA = StructType([
    *TRIP_ROW_SCHEMA.fields[:_BEFORE_RIDE], StructField("ride_id", StringType()), StructField("rideable_type", StringType()), *TRIP_ROW_SCHEMA.fields[_BEFORE_RIDE:]])


def rejected_files(headers: DataFrame) -> DataFrame:
    """CSVs that the gate rejects and archives that cannot be read, with the reason spelled out."""
    reason = F.when(F.col("damage").isNotNull(), F.col("damage")).otherwise(F.concat_ws(
        "; ",
        F.when(F.col("missing") != "", F.concat(F.lit("missing: "), F.col("missing"))),
        F.when(F.col("extra") != "", F.concat(F.lit("extra: "), F.col("extra"))),
        F.when((F.col("missing") == "") & (F.col("extra") == ""), F.lit("repeated columns")),
    ))
    return headers.where(~F.col("accepted")).select("path", "member", "header", reason.alias("reason"))


def typed_trip_rows(lines: DataFrame, *others: str) -> DataFrame:
    """Trip fields given as text, cast once.  Empty text and unparseable numbers become NULL; ``others`` are kept as they are."""
    def raw(name: str):
        value = F.col(name)
        return F.when(value != "", value)

    return lines.select(
        "path", "member", "line_no", source_month(file_name("member")).alias("source_month"),
        parse_whole_number(raw("tripduration"), "bigint").alias("duration_s"),
        parse_trip_time(raw("starttime")).alias("started_at"),
        parse_trip_time(raw("stoptime")).alias("ended_at"),
        clean_station_id(raw("startstationid")).alias("start_station_id"),
        parse_double(raw("startstationlatitude")).alias("start_lat"),
        parse_double(raw("startstationlongitude")).alias("start_lon"),
        clean_station_id(raw("endstationid")).alias("end_station_id"),
        parse_double(raw("endstationlatitude")).alias("end_lat"),
        parse_double(raw("endstationlongitude")).alias("end_lon"),
        parse_whole_number(raw("bikeid"), "bigint").alias("bike_id"),
        raw("usertype").alias("user_type"),
        parse_whole_number(raw("birthyear"), "int").alias("birth_year"),
        parse_whole_number(raw("gender"), "int").alias("gender_code"), *others,
    )


def typed_every_trip_rows(lines: DataFrame) -> DataFrame:
    """The same for lines of either header layout.

    The newer layout has no duration, which is then the time between start and end, and its own words for the rider types.
    """
    trips = typed_trip_rows(lines, "newer", "ride_id", "rideable_type")
    seconds = F.floor((F.col("ended_at") - F.col("started_at")).cast("interval second").cast("decimal(18,6)")).cast("long")
    word = F.lower(F.trim("user_type"))
    rider = F.when(word == "member", "Subscriber").when(word == "casual", "Customer")
    return trips.withColumns({
        "duration_s": F.when(F.col("newer"), seconds).otherwise(F.col("duration_s")),
        "user_type": F.when(F.col("newer"), rider).otherwise(F.col("user_type")),
        **{name: F.when(F.col(name) != "", F.col(name)) for name in ("ride_id", "rideable_type")},
    }).select(*EVERY_TRIP_ROW_SCHEMA.fieldNames())


def zip_member_listing(members: DataFrame) -> DataFrame:
    """Every archive member (any name) and every plain CSV, with size and data lines."""
    return members.where(F.col("in_zip") | F.col("is_csv")).select(
        "path", "member", "bytes", "data_lines")


def header_census(headers: DataFrame) -> DataFrame:
    """Distinct normalised header layouts, how many CSVs carry each, and the verdict."""
    return headers.groupBy("header").agg(
        F.count(F.lit(1)).alias("csv_files"), F.first("accepted").alias("accepted"))


def schema_gate_report(headers: DataFrame) -> DataFrame:
    """For every CSV: lenient and strict verdicts and the missing and extra column names."""
    return headers.select("path", "member", "accepted", "strict_accepted", "missing", "extra")
