"""Header recognition: known layouts, made-up new ones, and names that stay in doubt."""

from __future__ import annotations

import pytest

from cyclewise.plans import landing
from cyclewise.sources.landing import LANDING_SCHEMA, REQUIRED_COLUMNS
from cyclewise.sources.recognise import missing_columns, recognise_header

ROW = {
    "tripduration": "634", "starttime": "2013-07-01 00:00:00", "stoptime": "7/1/2013 0:10", "startstationid": "164", "startstationlatitude": "40.75",
    "startstationlongitude": "-73.97", "endstationid": "504.10", "endstationlatitude": "40.73", "endstationlongitude": "-73.98",
    "bikeid": "16950", "usertype": "Customer", "birthyear": "\\N", "gender": "0",
}


def _found(**columns: str) -> dict[str, str | None]:
    """``columns`` maps each header name to the trip column whose value stands below it (or to a value itself)."""
    first, second = ([ROW.get(v, v) for v in columns.values()] for _ in range(2))
    second = ["1985.0" if v == "\\N" else v for v in second]
    names = [name.replace("__", " ") for name in columns]
    return dict(zip(columns, recognise_header(names, iter([",".join(first), "", ",".join(second)])), strict=True))


@pytest.mark.parametrize("renamed", [
    {"Trip__Duration__Seconds": "tripduration", "Start_Date": "starttime", "End_Date": "stoptime", "from_station_id": "startstationid", "to_station_id": "endstationid",
     "From__Latitude": "startstationlatitude", "to_longitude": "endstationlongitude", "Bike__Number": "bikeid", "Rider__Type": "usertype", "year_of_birth": "birthyear", "Sex": "gender"},
    {"gendr": "gender", "bike__idd": "bikeid", "birth__yr": "birthyear", "STOP-TIMES": "stoptime"},
])
def test_new_names_are_mapped_in_any_order(renamed):
    assert _found(**renamed) == _found(**dict(reversed(renamed.items()))) == renamed


def test_doubtful_columns_stay_open():
    """Values of another kind, no values at all, a name without a side, two claims to one column, a column already taken."""
    assert set(_found(start_date="hello", end_date="", latitude="40.7", station="12", id="5", value="x", time="starttime").values()) == {None}
    assert _found(bike_number="16950", bicycle_number="16951") == {"bike_number": None, "bicycle_number": None}
    assert _found(start_date="starttime", starttime="starttime", started_at="starttime") == {"start_date": None, "starttime": "starttime", "started_at": None}


def test_landing_headers(spark, sf001):
    found = landing.recognise_header_columns(spark, sf001)
    assert found.dtypes == [("path", "string"), ("member", "string"), ("position", "int"), ("header_name", "string"), ("trip_column", "string")]
    files = {}
    for r in found.collect():
        files.setdefault((r.path, r.member), {})[r.position] = r
    verdicts = {(r.path, r.member): r.accepted for r in landing.schema_gate_report(spark, sf001).collect()}
    assert files.keys() == verdicts.keys()
    for place, accepted in verdicts.items():
        columns = [r.trip_column for r in files[place].values() if r.trip_column]
        assert len(columns) == len(set(columns)) and sorted(files[place]) == list(range(1, len(files[place]) + 1))
        assert (set(columns) == set(REQUIRED_COLUMNS)) == accepted
    lacking = {(r.path, r.member): set(r.missing) for r in missing_columns(found).collect()}
    assert lacking.keys() == {place for place, accepted in verdicts.items() if not accepted}
    assert all(missing == {"tripduration", "bikeid", "birthyear", "gender"} for missing in lacking.values())


def test_empty_and_blank_headers(spark, scratch):
    files = spark.createDataFrame([("a/1.csv", None, 0, b""), ("a/2.csv", None, 0, b'"",Unnamed: 0,start lat\n'), ("a/3.txt", None, 0, b"gender\n1\n")], LANDING_SCHEMA)
    files.write.parquet(f"{scratch}/landing_files.parquet")
    found = landing.recognise_header_columns(spark, scratch).orderBy("position").collect()
    assert [(r.member, r.header_name, r.trip_column) for r in found] == [("2.csv", "", None), ("2.csv", "Unnamed: 0", None), ("2.csv", "start lat", "startstationlatitude")]
