"""Raw files in the landing folder: ZIP archives and CSV text as binary rows.

Opening archives and picking the trip fields of each line by header name
runs in Python, in ``mapInPandas`` on the executors, one file at a time
and yielding rows in bounded batches.  Typing and the reports on headers
run in the JVM.

Each landing row is one file: ``path``, ``modified_at``, ``length`` and
its bytes in ``content``, as a binary-file listing gives them.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclewise.functions import file_name, file_stem, source_month

LANDING_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# One CSV found in the landing folder (a plain file or an archive member).
MEMBER_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("member", StringType()),
    StructField("in_zip", BooleanType()),
    StructField("is_csv", BooleanType()),
    StructField("bytes", LongType()),
    StructField("data_lines", LongType()),
])

# The header of each CSV, and each archive that cannot be read, with what is wrong with it.
HEADER_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("member", StringType()),
    StructField("header_fields", ArrayType(StringType())),
    StructField("damage", StringType()),
])

# The thirteen trip columns a CSV header must hold once normalised, in the legacy order.
REQUIRED_COLUMNS = [
    "tripduration", "starttime", "stoptime", "startstationid", "startstationlatitude",
    "startstationlongitude", "endstationid", "endstationlatitude", "endstationlongitude",
    "bikeid", "usertype", "birthyear", "gender",
]
# The same columns as the strict gate wants them: lower-cased, spaces kept, in this order.
STRICT_COLUMNS = [
    "tripduration", "starttime", "stoptime", "start station id", "start station latitude",
    "start station longitude", "end station id", "end station latitude", "end station longitude",
    "bikeid", "usertype", "birth year", "gender",
]
# Columns dropped before the gate: station names and a blank (exported index) column.
DROPPED_COLUMNS = ["startstationname", "endstationname", ""]
STRICT_DROPPED = ["start station name", "end station name", ""]

# One data line of an accepted CSV: where it stands and the text of its trip fields.
TRIP_TEXT_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    *(StructField(name, StringType()) for name in REQUIRED_COLUMNS),
])

# The newer layout of trip CSVs: its columns, and the trip column that each fills, if any.
NEWER_COLUMNS = {
    "ride_id": None, "rideable_type": None, "started_at": "starttime", "ended_at": "stoptime",
    "start_station_name": None, "start_station_id": "startstationid", "end_station_name": None, "end_station_id": "endstationid",
    "start_lat": "startstationlatitude", "start_lng": "startstationlongitude",
    "end_lat": "endstationlatitude", "end_lng": "endstationlongitude", "member_casual": "usertype",
}

# A data line of either layout: ``newer`` tells which, and only newer ones have the two ride columns.
EVERY_TRIP_TEXT_SCHEMA = StructType([
    *TRIP_TEXT_SCHEMA.fields, StructField("newer", BooleanType()), StructField("ride_id", StringType()), StructField("rideable_type", StringType())])

LINES_PER_BATCH = 20_000

# The executor-side functions below use only the standard library and pandas; ship them
# by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder listing with file contents."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def _archive(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None


def _csv_sources(path: str, content: bytes | None):
    """(member, in_zip, is_csv, size, binary stream opener) for each archive member or plain CSV of a file."""
    name = path.rsplit("/", 1)[-1]
    archive = _archive(content)
    if archive is not None:
        for info in archive.infolist():
            yield (info.filename, True, info.filename.lower().endswith(".csv"), info.file_size,
                   lambda info=info: archive.open(info))
    elif name.lower().endswith(".csv") and content is not None:
        yield name, False, True, len(content), lambda: io.BytesIO(content)


def damage(opener) -> str | None:
    """Why a member cannot be read to its end, if so."""
    try:
        with opener() as raw:
            while raw.read(1 << 20):
                pass
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
        return f"unreadable: {error}"
    return None


def text_lines(opener) -> Iterator[str]:
    """Text lines ended by LF or CRLF; a byte-order mark is dropped and a lone CR is text."""
    with opener() as raw:
        for line in io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n"):
            yield line.removesuffix("\n").removesuffix("\r")


def split_fields(line: str) -> list[str]:
    if '"' not in line:
        return line.split(",")
    try:
        return next(csv.reader([line]), [])
    except csv.Error:  # a lone CR outside quotes
        return next(csv.reader([line.replace("\r", " ")]), [])


def normalized(header: list[str]) -> list[str]:
    """Header names in lower case without white space."""
    return [re.sub(r"(?a)\s", "", name.lower()) for name in header]


def trip_positions(header: list[str]) -> list[int] | None:
    """Where each of the thirteen trip columns stands, or None if the header does not hold exactly these."""
    names = normalized(header)
    if sorted(n for n in names if n not in DROPPED_COLUMNS) != sorted(REQUIRED_COLUMNS):
        return None
    return [names.index(c) for c in REQUIRED_COLUMNS]


def newer_positions(header: list[str]) -> list[int | None] | None:
    """Where the newer layout has the thirteen trip columns (None: nowhere) and the two ride columns, or None for another layout."""
    names = normalized(header)
    if sorted(filter(None, names)) != sorted(NEWER_COLUMNS):
        return None
    filled = {trip: names.index(name) for name, trip in NEWER_COLUMNS.items() if trip}
    return [*map(filled.get, REQUIRED_COLUMNS), names.index("ride_id"), names.index("rideable_type")]


def readable_csvs(path: str, content: bytes | None):
    """(member, lines) of each CSV of a file that can be read to its end."""
    for member, in_zip, is_csv, _, opener in _csv_sources(path, content):
        if is_csv and not (in_zip and damage(opener)):
            yield member, text_lines(opener)


def trip_fields(lines: Iterator[str], newer_too: bool = False) -> Iterator[tuple]:
    """(line number, texts of the trip columns) for each non-empty data line of an accepted CSV; none for others.

    With ``newer_too`` the newer layout is accepted as well, and each line also tells its layout and ride columns.
    """
    header = split_fields(next(lines, ""))
    places, ending = trip_positions(header), (False, None, None) if newer_too else ()
    if places is None and newer_too and (found := newer_positions(header)):
        places, ending = found, ()
    if places is None:
        return
    newer = newer_too and not ending
    for number, line in enumerate(filter(None, lines), 1):
        fields = split_fields(line)
        texts = [fields[i] if i is not None and i < len(fields) else None for i in places]
        if newer:
            texts.insert(len(REQUIRED_COLUMNS), True)
        yield (number, *texts, *ending)


def _extracting(schema: StructType):
    """Lists the data lines of landing files with the columns of ``schema``, in bounded batches."""
    names = schema.fieldNames()
    newer_too = "newer" in names

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        rows: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for member, lines in readable_csvs(path, content):
                    for fields in trip_fields(lines, newer_too):
                        rows.append((path, member, *fields))
                        if len(rows) >= LINES_PER_BATCH:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return extract


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per archive member and per plain CSV, with size and data lines (none if it cannot be read)."""
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for member, in_zip, is_csv, size, opener in _csv_sources(path, content):
                lines = None if in_zip and damage(opener) else sum(1 for i, line in enumerate(text_lines(opener)) if i and line)
                rows.append((path, member, in_zip, is_csv, size, lines))
        yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames()).astype({"data_lines": "Int64"})


def _list_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first line of each CSV; the rest is read only where an archive has to be checked for damage."""
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"], strict=True):
            if content is not None and _archive(content) is None and zipfile.is_zipfile(io.BytesIO(content)):
                rows.append((path, None, None, "unreadable: damaged archive"))
            for member, in_zip, is_csv, _, opener in _csv_sources(path, content):
                if is_csv:
                    fault = damage(opener) if in_zip else None
                    rows.append((path, member, None if fault else split_fields(next(text_lines(opener), "")), fault))
        yield pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames())


def _zip_flags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="content").assign(is_zip=[_archive(c) is not None for c in batch["content"]])


def extract_trips(landing: DataFrame) -> DataFrame:
    """The trip fields, as text, of every data line in the accepted CSVs of the landing files."""
    return landing.select("path", "content").mapInPandas(_extracting(TRIP_TEXT_SCHEMA), TRIP_TEXT_SCHEMA)


def extract_every_trip(landing: DataFrame) -> DataFrame:
    """The same for CSVs of the older and the newer layout."""
    return landing.select("path", "content").mapInPandas(_extracting(EVERY_TRIP_TEXT_SCHEMA), EVERY_TRIP_TEXT_SCHEMA)


def list_members(landing: DataFrame) -> DataFrame:
    """Every archive member and plain CSV with its size and data-line count."""
    return landing.select("path", "content").mapInPandas(_list_members, MEMBER_SCHEMA)


def list_headers(landing: DataFrame) -> DataFrame:
    """The header fields of every CSV, and what is unreadable."""
    return landing.select("path", "content").mapInPandas(_list_headers, HEADER_SCHEMA)


def file_manifest(landing: DataFrame) -> DataFrame:
    """Each landing file with its name, stem, month and kind (zip, csv or other)."""
    files = landing.select("path", "length", "modified_at", "content").mapInPandas(
        _zip_flags, "path string, length long, modified_at timestamp_ntz, is_zip boolean")
    kind = F.when(F.col("is_zip"), "zip").when(F.lower("file_name").endswith(".csv"), "csv").otherwise("other")
    return files.withColumn("file_name", file_name("path")).select(
        "path", "file_name", file_stem("file_name").alias("stem"), source_month("file_name").alias("source_month"),
        kind.alias("kind"), "length", "modified_at")


def normalized_names(fields: Column | str) -> Column:
    """Header fields lower-cased with all spaces removed."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.transform(f, lambda x: F.regexp_replace(F.lower(x), r"\s", ""))


def header_verdicts(headers: DataFrame) -> DataFrame:
    """Gate results for CSV headers given as ``header_fields`` arrays.

    Adds ``names`` (normalised), ``header`` (their comma-joined text),
    ``accepted`` (lenient: the thirteen names in any order once station
    names and blank columns are dropped), ``strict_accepted`` (lower-cased
    names in the legacy order), and the sorted ``missing`` and ``extra``
    name lists as text.
    """
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    strict = F.array(*[F.lit(c) for c in STRICT_COLUMNS])
    dropped = F.array(*[F.lit(c) for c in DROPPED_COLUMNS])
    strict_dropped = F.array(*[F.lit(c) for c in STRICT_DROPPED])
    names = normalized_names(F.coalesce("header_fields", F.array().cast("array<string>")))
    kept = F.filter(names, lambda x: ~F.array_contains(dropped, x))
    lowered = F.transform(F.coalesce("header_fields", F.array().cast("array<string>")), lambda x: F.lower(x))
    strict_kept = F.filter(lowered, lambda x: ~F.array_contains(strict_dropped, x))
    return headers.select(
        "*",
        names.alias("names"),
        F.array_join(names, ",").alias("header"),
        (F.array_sort(kept) == F.array_sort(req)).alias("accepted"),
        (strict_kept == strict).alias("strict_accepted"),
        F.array_join(F.array_sort(F.array_except(req, kept)), ",").alias("missing"),
        F.array_join(F.array_sort(F.array_except(kept, req)), ",").alias("extra"),
    )


def is_newer_layout(names: Column | str) -> Column:
    """Whether normalised header names are those of the newer layout, in any order."""
    kept = F.filter(names, lambda name: name != "")
    return F.array_sort(kept) == F.array_sort(F.array(*map(F.lit, NEWER_COLUMNS)))
