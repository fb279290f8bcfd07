"""A Spark data source for folders of trip archives, with one partition for each CSV in them.

Only the tables of contents are read to plan a scan.  Every archive member is then read by a task of its own, as a stream, so
neither the size of an archive nor the number of its members matters::

    spark.dataSource.register(TripArchives)
    spark.read.format("trip_archives").load("hdfs://cluster/landing")

Folders can be on any store that Arrow opens by URI: local paths, file, hdfs, s3, gs and abfs.
"""

from __future__ import annotations

import csv
import sys
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cyclewise.sources import landing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXTS = pa.schema([("path", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), *((name, pa.string()) for name in landing.REQUIRED_COLUMNS)])


@dataclass
class CsvPartition(InputPartition):
    """One CSV: a plain file, or a member of an archive."""

    path: str
    member: str | None


def _open_archive(stream) -> zipfile.ZipFile | None:
    """The archive in a file, judged by content, not by name."""
    try:
        return zipfile.ZipFile(stream)
    except zipfile.BadZipFile:
        return None


class TripArchiveReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[CsvPartition]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = []
        for file in sorted(store.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda info: info.path):
            if not file.is_file:
                continue
            with store.open_input_file(file.path) as stream:
                archive = _open_archive(stream)
                if archive is not None:
                    found += [CsvPartition(file.path, name) for name in archive.namelist() if name.lower().endswith(".csv")]
                elif file.path.lower().endswith(".csv"):
                    found.append(CsvPartition(file.path, None))
        return found

    def read(self, partition: CsvPartition) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(partition.path) as stream:
            archive = _open_archive(stream) if partition.member else None

            def opener():
                return archive.open(partition.member) if archive else store.open_input_file(partition.path)

            if archive and landing.damage(opener):
                return
            name = partition.member or partition.path.rsplit("/", 1)[-1]
            rows = landing.trip_fields(landing.text_lines(opener))
            while some := list(islice(rows, landing.LINES_PER_BATCH)):
                numbers, *texts = zip(*some, strict=True)
                yield pa.record_batch([pa.array([partition.path] * len(some)), pa.array([name] * len(some)), pa.array(numbers, pa.int64()),
                                       *(pa.array(column, pa.string()) for column in texts)], schema=_TEXTS)


class TripArchives(DataSource):
    """The trip fields, as text, of every data line in the accepted CSVs below a folder, packed or plain."""

    @classmethod
    def name(cls) -> str:
        return "trip_archives"

    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in landing.TRIP_TEXT_SCHEMA.fields)

    def reader(self, schema) -> TripArchiveReader:
        return TripArchiveReader(self.options["path"])


def read_trip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fields of all accepted CSVs below ``folder``, each CSV read by a task of its own."""
    spark.dataSource.register(TripArchives)
    return spark.read.format(TripArchives.name()).load(folder)
