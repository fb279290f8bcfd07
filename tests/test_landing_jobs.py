"""Landing-file jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from cyclewise.operators.ingest import TRIP_ROW_COLUMNS
from cyclewise.plans import landing
from cyclewise.sources.landing import LANDING_SCHEMA, file_manifest, header_verdicts, list_headers, list_members
from frames import assert_same_rows
from landing_plain import expected_listing, expected_trip_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_conversion_matches_plain_python(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    want = pd.DataFrame(expected_trip_rows(f"{d}/landing_files.parquet"), columns=TRIP_ROW_COLUMNS)
    got = landing.landing_csv_to_parquet(spark, d)
    assert_same_rows(got, want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_member_listing_matches_plain_python(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    want = pd.DataFrame(expected_listing(f"{d}/landing_files.parquet"),
                        columns=["path", "member", "bytes", "data_lines"])
    assert_same_rows(landing.zip_member_listing(spark, d), want)


def test_gate_and_census_agree(spark, data_root):
    d = f"{data_root}/sf0.01"
    gate = landing.schema_gate_report(spark, d).toPandas()
    census = landing.header_census(spark, d).toPandas()
    assert census["csv_files"].sum() == len(gate)
    assert gate["accepted"].sum() == census.loc[census["accepted"], "csv_files"].sum()
    assert not (gate["strict_accepted"] & ~gate["accepted"]).any()


def test_manifest_kinds(spark, data_root):
    m = landing.file_manifest(spark, f"{data_root}/sf0.01").toPandas().set_index("path")
    for path, row in m.iterrows():
        if row["kind"] == "zip":
            assert path.endswith(".zip")
        assert row["file_name"] == path.rsplit("/", 1)[-1]


def test_incremental_ingest_survives_stops(spark, data_root, scratch):
    from cyclewise.plans import incremental
    from cyclewise.sources.landing import read_landing

    d = f"{data_root}/sf0.01"
    want = pd.DataFrame(expected_trip_rows(f"{d}/landing_files.parquet"), columns=TRIP_ROW_COLUMNS)
    landing_df = read_landing(spark, f"{d}/landing_files.parquet")
    store = f"{scratch}/store"
    size = landing_df.agg({"length": "sum"}).first()[0] // 4
    # A batch whose rows were written but whose completion record never was stays invisible.
    from cyclewise.plans.landing import convert_landing
    convert_landing(spark, landing_df.limit(2), f"{store}/data/batch=crashed", f"{store}/rejects/batch=crashed")
    assert incremental.read_ingested(spark, store).count() == 0
    assert incremental.ingest_pending(spark, landing_df, store, size, stop_after_batches=1) == 1
    while incremental.ingest_pending(spark, landing_df, store, size, stop_after_batches=1):
        pass
    assert incremental.ingest_pending(spark, landing_df, store, size) == 0
    assert_same_rows(incremental.read_ingested(spark, store), want)
    assert_same_rows(incremental.incremental_ingest_restart(spark, d), want)


NAMES = ["Trip Duration", "Start Time", "Stop Time", "Start Station ID", "Start Station Latitude", "Start Station Longitude",
         "End Station ID", "End Station Latitude", "End Station Longitude", "Bike ID", "User Type", "Birth Year", "Gender"]
# A made-up trip for the test.
TRIP = ["600", "2018-05-02 08:00:00", "2018-05-02 08:10:00", "72", "40.7", "-74.0", "79", "40.71", "-74.01", "14001", "Customer", "1985", "1"]


def _landing(spark, files: dict[str, bytes]):
    at = dt.datetime(2018, 6, 1)
    return spark.createDataFrame([(f"landing/{name}", at, len(content), bytearray(content)) for name, content in files.items()], LANDING_SCHEMA)


def _zip(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


@pytest.fixture()
def odd_landing(spark):
    """Made-up deliveries: blank columns in front, odd line ends, damage, a folder entry, a wrong header."""
    good = ",".join(NAMES) + "\n" + ",".join(TRIP) + "\n"
    wide = "," * 27 + ",".join(NAMES) + "\r\n" + "," * 27 + ",".join(TRIP) + "\r\n"
    lines = ",".join(["start station name", *NAMES]) + "\n" + ",".join(["a\rb", *TRIP]) + "\n   \n\n" + ",".join(["c", *TRIP])
    archive = _zip({"sub/": "", "201806-bikeshare-tripdata.csv": good})
    broken = archive.replace(b"PK\x01\x02", b"PK\x09\x09")
    return _landing(spark, {"201805-wide.csv": wide.encode(), "201805-lines.csv": lines.encode(), "201806.zip": archive,
                            "broken.zip": broken, "other.csv": b"ride_id,started_at\n1,2\n"})


def test_odd_deliveries_convert(spark, odd_landing, scratch):
    rejects = landing.convert_landing(spark, odd_landing, f"{scratch}/trips", f"{scratch}/rejects").toPandas().set_index("path")
    rows = landing.read_trip_rows(spark, f"{scratch}/trips").toPandas().sort_values(["path", "line_no"])
    assert list(zip(rows["path"], rows["line_no"])) == [
        ("landing/201805-lines.csv", 1), ("landing/201805-lines.csv", 2), ("landing/201805-lines.csv", 3), ("landing/201805-wide.csv", 1), ("landing/201806.zip", 1)]
    full = rows[rows["duration_s"].notna()]
    assert len(full) == 4 and (full["bike_id"] == 14001).all() and (full["user_type"] == "Customer").all() and (full["gender_code"] == 1).all()
    assert rejects["reason"]["landing/broken.zip"] == "unreadable: damaged archive"
    assert rejects["reason"]["landing/other.csv"].startswith("missing: bikeid, birthyear".replace(", ", ",")) and len(rejects) == 2


def test_odd_deliveries_are_listed(spark, odd_landing):
    members = {(r["path"], r["member"]): r["data_lines"] for r in list_members(odd_landing).collect()}
    assert members[("landing/201806.zip", "sub/")] == 0 and members[("landing/201805-lines.csv", "201805-lines.csv")] == 3
    headers = {r["path"]: r for r in header_verdicts(list_headers(odd_landing).where("damage IS NULL")).collect()}
    assert headers["landing/other.csv"]["header"] == "ride_id,started_at" and headers["landing/other.csv"]["extra"] == "ride_id,started_at"
    assert headers["landing/201806.zip"]["accepted"] and headers["landing/201806.zip"]["missing"] == ""
    listed = {r["file_name"]: (r["stem"], r["source_month"], r["kind"], r["modified_at"]) for r in file_manifest(odd_landing).collect()}
    assert listed["201806.zip"] == ("201806", "201806", "zip", dt.datetime(2018, 6, 1))
    assert listed["broken.zip"][2] == "other" and listed["201805-wide.csv"][1:3] == ("201805", "csv")
