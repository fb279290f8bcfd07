"""Jobs over the raw landing folder: listing, gating and converting CSV and ZIP files.

The conversion reads each file once, straight into typed rows.  The report
on rejected files looks at headers only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import ingest, reports
from cyclewise.operators.tables import (
    locations_from_facts,
    riders_from_facts,
    typed_trip_facts,
    wide_from_facts,
)
from cyclewise.plans import common as c
from cyclewise.plans.storage import register_table, write_and_register, write_table
from cyclewise.sources import landing as src
from cyclewise.sources import recognise
from cyclewise.sources.archives import read_trip_archives
from cyclewise.sources.files import CSV_TRIP_SCHEMA, read_trip_csv_folder


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_landing(spark, c.landing_files_path(data_dir))


def read_trip_rows(spark: SparkSession, path: str) -> DataFrame:
    """Converted trip rows read back with their explicit schema (months stay text)."""
    return spark.read.schema(ingest.TRIP_ROW_SCHEMA).parquet(path).select(*ingest.TRIP_ROW_COLUMNS)


def convert_landing(spark: SparkSession, landing: DataFrame, trips_path: str, rejects_path: str,
                    mode: str = "overwrite", partition_by=("source_month",)) -> DataFrame:
    """Convert landing files to typed trip Parquet partitioned by month; report rejects.

    Returns the rejects report, read back.
    """
    write_table(ingest.typed_trip_rows(src.extract_trips(landing)), trips_path, partition_by=partition_by, mode=mode)
    rejects = ingest.rejected_files(src.header_verdicts(src.list_headers(landing)))
    rejects.write.mode(mode).parquet(rejects_path)
    return spark.read.schema(rejects.schema).parquet(rejects_path)


def landing_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every landing CSV and ZIP into monthly trip Parquet and read it back."""
    base = c.table_path(spark, f"landing_trips-{uuid.uuid4().hex[:8]}")
    convert_landing(spark, _landing(spark, data_dir), f"{base}/trips", f"{base}/rejects")
    return read_trip_rows(spark, f"{base}/trips")


def convert_every_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landing CSVs of the older and the newer header layout into one monthly trip table and read it back.

    CSVs of any other layout are listed with a reason beside it.
    """
    base = c.table_path(spark, f"every_landing_trip-{uuid.uuid4().hex[:8]}")
    files = _landing(spark, data_dir)
    write_table(ingest.typed_every_trip_rows(src.extract_every_trip(files)), f"{base}/trips")
    headers = src.header_verdicts(src.list_headers(files))
    ingest.rejected_files(headers.where(~src.is_newer_layout("names"))).write.mode("overwrite").parquet(f"{base}/rejects")
    schema = ingest.EVERY_TRIP_ROW_SCHEMA
    return spark.read.schema(schema).parquet(f"{base}/trips").select(*schema.fieldNames())


def convert_archive_folder(spark: SparkSession, folder: str, trips_path: str) -> DataFrame:
    """Convert a folder of trip archives and CSVs into monthly trip Parquet, each CSV in a task of its own, and read it back."""
    write_table(ingest.typed_trip_rows(read_trip_archives(spark, folder)), trips_path)
    return read_trip_rows(spark, trips_path)


def compile_csv_folder(spark: SparkSession, folder: str, trips_path: str, glob: str = "*data.csv") -> DataFrame:
    """Compile the monthly CSV files of a folder into one trip table, replacing an earlier one, and read it back.

    Files are chosen by name and their columns matched by header name.  Without a file the table is empty.
    """
    read_trip_csv_folder(spark, folder, glob, line_breaks=True).write.mode("overwrite").parquet(trips_path)
    return spark.read.schema(CSV_TRIP_SCHEMA).parquet(trips_path)


def recognise_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trip column each column of each landing CSV holds; CSVs that lack one are listed beside it."""
    base = c.table_path(spark, f"recognised_headers-{uuid.uuid4().hex[:8]}")
    found = recognise.recognise_columns(_landing(spark, data_dir))
    found.write.parquet(f"{base}/columns")
    found = spark.read.schema(found.schema).parquet(f"{base}/columns")
    recognise.missing_columns(found).write.parquet(f"{base}/missing")
    return found


def zip_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.zip_member_listing(src.list_members(_landing(spark, data_dir)))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.file_manifest(_landing(spark, data_dir))


def _csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.header_verdicts(src.list_headers(_landing(spark, data_dir)).where("damage IS NULL"))


def header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.header_census(_csv_headers(spark, data_dir))


def schema_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.schema_gate_report(_csv_headers(spark, data_dir))


def landing_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run: landing files to trip Parquet, rider, location, station and wide tables,
    then the dashboard's rider-type share over all converted trips."""
    base = c.table_path(spark, f"landing_run-{uuid.uuid4().hex[:8]}")
    convert_landing(spark, _landing(spark, data_dir), f"{base}/trips", f"{base}/rejects")
    trips = read_trip_rows(spark, f"{base}/trips")
    register_table(spark, "landed_trips", f"{base}/trips", trips.schema)
    facts = typed_trip_facts(trips)
    write_and_register(spark, riders_from_facts(facts), "landed_riders", f"{base}/riders")
    write_and_register(spark, locations_from_facts(facts), "landed_locations", f"{base}/locations")
    snap = c.stations(spark, data_dir)
    write_table(snap, f"{base}/stations", partition_by=())
    register_table(spark, "landed_stations", f"{base}/stations", snap.schema, partition_by=())
    wide = write_and_register(spark, wide_from_facts(facts), "landed_wide_trips", f"{base}/wide")
    return reports.user_type_share(wide)
