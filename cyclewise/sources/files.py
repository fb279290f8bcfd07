"""Trip files in a storage folder: listing, and CSV scans per header layout.

``list_folder`` uses the ``binaryFile`` source, so a folder on any Hadoop
file system becomes the same (path, modified_at, length, content) rows the
landing jobs take.  ``read_trip_csv_folder`` reads plain CSV files with Spark's CSV
scanner, one scan per header layout; only the first line of each file is read beforehand.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cyclewise.functions import (
    clean_station_id,
    parse_double,
    parse_trip_time,
    parse_whole_number,
    source_month_of_file,
)
from cyclewise.operators.batches import union_batches
from cyclewise.operators.ingest import TRIP_ROW_SCHEMA
from cyclewise.sources.landing import HEADER_SCHEMA, header_verdicts, normalized, split_fields, text_lines

# Typed trip rows without the place of each line.
CSV_TRIP_SCHEMA = StructType([*(f for f in TRIP_ROW_SCHEMA.fields if f.name not in ("path", "member", "line_no", "gender_code")), StructField("gender_code", LongType())])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_folder(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Files of a folder as (path, modified_at, length, content); content is read only if used."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                     "length", "content")


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The header fields of each file; the rest of the file stays unread."""
    for batch in batches:
        rows = []
        for path in batch["path"]:
            local = re.fullmatch(r"file:/*(/.*)|(/.*)", path, re.S)
            store, name = (fs.LocalFileSystem(), local[1] or local[2]) if local else fs.FileSystem.from_uri(path)
            rows.append((path, path.rsplit("/", 1)[-1], split_fields(next(text_lines(lambda store=store, name=name: store.open_input_file(name)), "")), None))
        yield pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames())


def csv_layouts(files: DataFrame) -> DataFrame:
    """CSV files (path) grouped by header layout, with the gate verdict.

    One row per distinct header: its original field names, normalised
    names, whether the gate accepts it, and the paths carrying it.  Paths may have any scheme that Arrow opens (file, hdfs, s3, gs, abfs).
    """
    verdicts = header_verdicts(files.select("path").mapInPandas(_first_lines, HEADER_SCHEMA))
    return verdicts.groupBy("header_fields").agg(
        F.first("names").alias("names"), F.first("accepted").alias("accepted"),
        F.sort_array(F.collect_list("path")).alias("paths"))


def read_trip_csv(spark: SparkSession, paths: Sequence[str], header_fields: Sequence[str], line_breaks: bool = False) -> DataFrame:
    """Typed trip rows from CSV files sharing one header layout.

    Every field is read as text under its normalised name, then cast once;
    empty text and unparseable numbers become NULL.  With ``line_breaks`` quoted
    values may hold some; each file is then read by one task instead of several.
    """
    names = normalized(list(header_fields))
    unique = [f"{n}__{i}" if names.count(n) > 1 or n == "" else n for i, n in enumerate(names)]
    schema = StructType([StructField(n, StringType()) for n in unique])
    raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
           .option("multiLine", line_breaks).option("mode", "PERMISSIVE").csv(list(paths)))

    return raw.select(
        source_month_of_file("_metadata.file_name").alias("source_month"),
        parse_whole_number("tripduration", "bigint").alias("duration_s"),
        parse_trip_time("starttime").alias("started_at"),
        parse_trip_time("stoptime").alias("ended_at"),
        clean_station_id("startstationid").alias("start_station_id"),
        parse_double("startstationlatitude").alias("start_lat"),
        parse_double("startstationlongitude").alias("start_lon"),
        clean_station_id("endstationid").alias("end_station_id"),
        parse_double("endstationlatitude").alias("end_lat"),
        parse_double("endstationlongitude").alias("end_lon"),
        parse_whole_number("bikeid", "bigint").alias("bike_id"),
        F.when(F.col("usertype") != "", F.col("usertype")).alias("user_type"),
        parse_whole_number("birthyear", "int").alias("birth_year"),
        parse_whole_number("gender", "bigint").alias("gender_code"),
    )


def read_trip_csv_folder(spark: SparkSession, folder: str, glob: str = "*.csv", line_breaks: bool = False) -> DataFrame:
    """All accepted CSV files of a folder whose name fits ``glob``, as typed trip rows; without such files an empty table.

    Only the layout table (one row per distinct header, with its paths)
    reaches the driver, to plan one scan per layout.
    """
    layouts = csv_layouts(list_folder(spark, folder, glob)).where(F.col("accepted")).collect()
    return union_batches(spark, [read_trip_csv(spark, r["paths"], r["header_fields"], line_breaks) for r in layouts], CSV_TRIP_SCHEMA)
