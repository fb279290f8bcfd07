"""Batch unions, folder listing and CSV folder scans, and monthly location loads."""

from __future__ import annotations

import io
import os
import re
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cyclewise.operators.batches import append_by_name, union_batches
from cyclewise.sources.files import csv_layouts, list_folder, read_trip_csv_folder
from cyclewise.sources.rides import RIDES_SCHEMA
from frames import assert_same_rows
from landing_plain import expected_trip_rows


def test_union_batches_by_position(spark):
    empty = union_batches(spark, [], RIDES_SCHEMA)
    assert empty.count() == 0 and empty.schema == RIDES_SCHEMA
    a = spark.createDataFrame([("x", 1)], "p string, q int")
    schema = spark.createDataFrame([], "name string, n bigint").schema
    twice = union_batches(spark, [a, a], schema)
    assert twice.columns == ["name", "n"] and twice.count() == 2
    with pytest.raises(ValueError):
        union_batches(spark, [a.select("p")], schema)


def test_append_by_name_fills_and_sorts(spark):
    a = spark.createDataFrame([(1, "a")], "z int, b string")
    b = spark.createDataFrame([("c", 2.0)], "b string, y double")
    out = append_by_name([a, b])
    assert out.columns == ["b", "y", "z"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", None, 1), ("c", 2.0, None)], key=str)


def _unpack_landing(landing_path: str, folder: str) -> None:
    """Write each plain CSV and each archive member as its own file, plus the other files as they are."""
    os.makedirs(folder)
    for i, r in enumerate(pq.read_table(landing_path).to_pylist()):
        name = r["path"].rsplit("/", 1)[-1]
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["content"]))
        except zipfile.BadZipFile:
            zf = None
        if zf is None:
            with open(f"{folder}/{i}-{name}", "wb") as f:
                f.write(r["content"])
            continue
        for j, info in enumerate(zf.infolist()):
            with open(f"{folder}/{i}-{j}-{info.filename.rsplit('/', 1)[-1]}", "wb") as f:
                f.write(zf.read(info))


def test_csv_folder_scan_matches_plain_python(spark, sf001, scratch):
    folder = f"{scratch}/landing"
    _unpack_landing(f"{sf001}/landing_files.parquet", folder)
    listing = list_folder(spark, folder)
    assert listing.count() == len(os.listdir(folder))
    assert csv_layouts(listing.where("path LIKE '%.csv'")).count() >= 2
    got = read_trip_csv_folder(spark, folder).drop("source_month")
    want = pd.DataFrame(expected_trip_rows(f"{sf001}/landing_files.parquet"),
                        columns=["path", "member", "line_no", "source_month", *got.columns])
    assert_same_rows(got, want[got.columns])


def test_csv_typing_is_compiled_and_reads_empty_text_as_null(spark, tmp_path, capsys):
    """HotSpot never compiles a method of over 8,000 bytes, so rows would be typed by its interpreter."""
    names = ["tripduration", "starttime", "stoptime", "start station id", "start station latitude", "start station longitude", "end station id",
             "end station latitude", "end station longitude", "bikeid", "usertype", "birth year", "gender"]
    (tmp_path / "202001-data.csv").write_text("\n".join([",".join(names), ",".join(['""'] * 13), ",".join([""] * 12 + ["1"]), ",".join(['" "'] * 13)]) + "\n")
    trips = read_trip_csv_folder(spark, str(tmp_path), line_breaks=True)
    assert sorted(tuple(r)[1:] for r in trips.fillna("-", ["user_type"]).fillna(0, ["gender_code"]).collect()) == [
        (*[None] * 10, " ", None, 0), (*[None] * 10, "-", None, 0), (*[None] * 10, "-", None, 1)]
    capsys.readouterr()
    trips.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
