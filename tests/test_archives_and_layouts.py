"""Trip archives read by one task per member, and CSVs of both header layouts against a plain-Python reading."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cyclewise.operators.ingest import EVERY_TRIP_ROW_SCHEMA, TRIP_ROW_COLUMNS
from cyclewise.plans import landing
from cyclewise.sources.archives import read_trip_archives
from cyclewise.sources.landing import LANDING_SCHEMA
from frames import assert_same_rows
from landing_plain import _csvs, _double, _station, _text_lines, _time, expected_trip_rows

NEWER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,"
         "start_lat,start_lng,end_lat,end_lng,member_casual").split(",")


def _write_folder(landing_path: str, folder: str) -> None:
    """Each landing file as a file of its own, in the folders that its path names."""
    for r in pq.read_table(landing_path).to_pylist():
        os.makedirs(os.path.dirname(f"{folder}/{r['path']}"), exist_ok=True)
        with open(f"{folder}/{r['path']}", "wb") as f:
            f.write(r["content"])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_archive_folder_equals_landing_table(spark, data_root, dataset, scratch):
    _write_folder(f"{data_root}/{dataset}/landing_files.parquet", f"{scratch}/in")
    got = landing.convert_archive_folder(spark, f"{scratch}/in", f"{scratch}/trips")
    want = pd.DataFrame(expected_trip_rows(f"{data_root}/{dataset}/landing_files.parquet"), columns=TRIP_ROW_COLUMNS)
    assert_same_rows(got.withColumn("path", F.regexp_replace("path", "^.*/in/", "")), want)


def test_members_of_one_archive_are_read_by_different_tasks(spark, scratch):
    """Two good members, one damaged in the middle, and an archive whose name says nothing."""
    header = "tripduration,starttime,stoptime,start station id,start station latitude,start station longitude,end station id,end station latitude,end station longitude,bikeid,usertype,birth year,gender\n"
    with zipfile.ZipFile(f"{scratch}/month.bin", "w", zipfile.ZIP_DEFLATED) as archive:
        for name in ("a.csv", "b.CSV", "notes.txt", "bad.csv"):
            archive.writestr(name, header + f"{name},,,,,,,,,,,,\n" * 50)
    content = bytearray(open(f"{scratch}/month.bin", "rb").read())
    at = content.index(b"bad.csv") + len("bad.csv") + 20
    content[at:at + 8] = b"\xff" * 8
    open(f"{scratch}/month.bin", "wb").write(content)
    rows = read_trip_archives(spark, scratch).withColumn("task", F.spark_partition_id())
    tasks = {(r.member, r.task, r.n) for r in rows.groupBy("member", "task").agg(F.count("*").alias("n")).collect()}
    assert {(m, n) for m, _, n in tasks} == {("a.csv", 50), ("b.CSV", 50)} and len({t for _, t, _ in tasks}) == 2


def _newer_rows(landing_path: str):
    for r in pq.read_table(landing_path).to_pylist():
        for member, _, data in _csvs(r["path"], r["content"]):
            lines = _text_lines(data)
            names = next(csv.reader([lines[0]])) if lines and member.endswith(".csv") else []
            if sorted(names) != sorted(NEWER):
                continue
            for n, line in enumerate(filter(None, lines[1:]), 1):
                v = {name: value or None for name, value in zip(names, next(csv.reader([line])), strict=False)}
                v = {name: v.get(name) for name in NEWER}
                start, end = _time(v["started_at"]), _time(v["ended_at"])
                rider = {"member": "Subscriber", "casual": "Customer"}.get((v["member_casual"] or "").strip().lower())
                yield (r["path"], member, n, member.rsplit("/", 1)[-1].replace("-", "")[:6], v["ride_id"], v["rideable_type"],
                       (end - start).total_seconds() // 1 if start and end else None, start, end,
                       _station(v["start_station_id"]), _double(v["start_lat"]), _double(v["start_lng"]),
                       _station(v["end_station_id"]), _double(v["end_lat"]), _double(v["end_lng"]), None, rider, None, None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_both_layouts_are_converted(spark, data_root, dataset):
    path = f"{data_root}/{dataset}/landing_files.parquet"
    newer = list(_newer_rows(path))
    older = [(*r[:4], None, None, *r[4:]) for r in expected_trip_rows(path)]
    want = pd.DataFrame(older + newer, columns=EVERY_TRIP_ROW_SCHEMA.fieldNames())
    got = landing.convert_every_layout(spark, f"{data_root}/{dataset}")
    assert newer and older and got.schema == EVERY_TRIP_ROW_SCHEMA
    assert_same_rows(got, want)


def test_newer_layout_in_any_order_with_odd_values(spark, scratch):
    """Shuffled and blank columns, rider types in other spellings, an end before its start, and short lines."""
    names = ["", *reversed(NEWER)]
    rows = [dict(ride_id="r1", started_at="2021-03-01 10:00:00.5", ended_at="2021-03-01 10:00:02", member_casual=" Member "),
            dict(ride_id="", started_at="2021-03-01 10:00:00.5", ended_at="2021-03-01 09:59:59", member_casual="CASUAL"),
            dict(ride_id="r3", started_at="bad", member_casual="other", start_lng="-74.5")]
    text = io.StringIO()
    writer = csv.DictWriter(text, names)
    writer.writeheader()
    writer.writerows(rows)
    files = spark.createDataFrame([("landing/202103-x.csv", None, 1, (text.getvalue() + "cut,short\n").encode()),
                                   ("landing/202103-y.csv", None, 1, b"ride_id,started_at\n1,2\n")], LANDING_SCHEMA)
    files.write.parquet(f"{scratch}/landing_files.parquet")
    got = landing.convert_every_layout(spark, scratch).orderBy("line_no").collect()
    assert [(r.ride_id, r.duration_s, r.user_type, r.start_lon) for r in got] == [
        ("r1", 1, "Subscriber", None), (None, -2, "Customer", None), ("r3", None, None, -74.5), (None, None, None, None)]
