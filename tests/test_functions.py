"""Scalar expressions on hand-written edge cases, with ANSI mode on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclewise import functions as cf


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ansi_is_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_gender_label(spark):
    assert _one(spark, cf.gender_label, [0, 1, 2, 9, None], "v bigint") == ["unknown", "male", "female", None, None]


def test_duration_minutes(spark):
    assert _one(spark, cf.duration_minutes, [90], "v bigint") == [1.5]


def test_parse_trip_time(spark):
    got = _one(spark, cf.parse_trip_time, [
        "2018-05-01 05:06:16.5840", "2018/05/01 05:06:16", "9/1/2014 00:00:25", "1/1/2015 0:01", "junk",
        "3/10/2019 2:30", "0000-00-00 00:00:00", "#VALUE!", "NULL", "", "2/30/2015 1:00",
        "2016-10-01 00:00:06.8939"])
    assert got == [
        dt.datetime(2018, 5, 1, 5, 6, 16, 584000), None, dt.datetime(2014, 9, 1, 0, 0, 25),
        dt.datetime(2015, 1, 1, 0, 1), None, dt.datetime(2019, 3, 10, 2, 30), None, None, None, None, None,
        dt.datetime(2016, 10, 1, 0, 0, 6, 893000)]


def test_time_format(spark):
    got = _one(spark, cf.time_format, ["2013-07-01 00:00:00", "9/1/2014 00:00:25", "1/1/2015 0:01",
                                       "0000-00-00 00:00:00", "2/30/2015 1:00", "junk"])
    assert got == ["iso", "us_seconds", "us_minutes", "none", "none", "none"]


def test_station_ids(spark):
    assert _one(spark, cf.clean_station_id, ["72", "72.0", "5329.10", " 72.00 ", "", None]) == [
        "72", "72", "5329.10", "72", None, None]


def test_rider_age(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1), 1985)], "t timestamp_ntz, b int")
    assert df.select(cf.rider_age("t", "b")).first()[0] == 33


@pytest.mark.parametrize("a,b,legacy,correct", [
    ((40.7, -74.0), (40.8, -74.0), 0.0, 6.909759),
    ((40.7, -74.0), (40.7, -73.9), 5.238525, 5.238525),
    ((40.7, -74.0), (40.8, -73.9), 5.234587, 8.668661),
    ((0.0, 0.0), (0.0, 180.0), None, 12437.565316),
])
def test_distances(spark, a, b, legacy, correct):
    df = spark.createDataFrame([(*a, *b)], "la1 double, lo1 double, la2 double, lo2 double")
    row = df.select(cf.haversine_miles("la1", "lo1", "la2", "lo2").alias("h"),
                    cf.haversine_miles("la2", "lo2", "la1", "lo1").alias("back"),
                    cf.legacy_distance_miles("la1", "lo1", "la2", "lo2").alias("l")).first()
    assert row["h"] == pytest.approx(correct, abs=1e-6)
    assert row["back"] == pytest.approx(row["h"], abs=1e-9)
    if legacy is not None:
        assert row["l"] == pytest.approx(legacy, abs=1e-6)


def test_distance_missing_coordinates(spark):
    df = spark.createDataFrame([(40.7, None), (40.7, float("nan")), (40.7, -74.0)], "la double, lo double")
    got = [r[0] for r in df.select(cf.haversine_miles("la", "lo", "la", "lo")).collect()]
    assert got == [None, None, 0.0]


def test_birth_year(spark):
    assert _one(spark, lambda c: cf.parse_whole_number(c, "int"), ["1980", "1980.0", "\\N", "", "1980.5", None]) \
        == [1980, 1980, None, None, None, None]
    assert _one(spark, cf.birth_year_kind, ["1985", "1985.0", "\\N", " ", None, "19x5"]) == [
        "numeric", "numeric", "missing", "missing", "missing", "malformed"]


def test_duration_text_matches_python_timedelta(spark):
    values = [61, 86399, 90061, 172800, -1, 0, -86401, 3 * 86400 + 5]
    got = _one(spark, cf.duration_text, values, "v bigint")
    assert got == [str(dt.timedelta(seconds=v)) for v in values]


def test_weekdays(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    row = df.select(cf.weekday_monday0("d"), cf.weekday_sunday1("d"), cf.weekday_name("d"),
                    cf.weekday_name_of_number(F.lit(1))).first()
    assert tuple(row) == (6, 1, "Sunday", "Sunday")


def test_file_names(spark):
    assert _one(spark, cf.source_month, ["201805-tripdata.csv", "2013-07-tripdata.csv", "index.html"]) == [
        "201805", "201307", None]
    assert _one(spark, cf.file_stem, ["a.b.csv", ".DS_Store", "README", "x."]) == ["a.b", ".DS_Store", "README", "x"]


@pytest.mark.parametrize("age,band", [(-1, "young"), (32, "young"), (33, "mid"), (54, "mid"), (55, "senior"),
                                      (99, "senior"), (100, None), (None, None)])
def test_age_band(spark, age, band):
    assert _one(spark, cf.age_band, [age], "v int") == [band]


def test_rush_hour(spark):
    rows = [(dt.datetime(2024, 1, 8, 7, 0),), (dt.datetime(2024, 1, 8, 9, 59, 59),), (dt.datetime(2024, 1, 8, 10, 0),),
            (dt.datetime(2024, 1, 8, 18, 30),), (dt.datetime(2024, 1, 7, 8, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(cf.rush_hour("t")).collect()] == [True, True, False, True, False, None]
