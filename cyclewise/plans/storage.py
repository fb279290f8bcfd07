"""Writing, replacing and registering stored tables.

Tables are Parquet folders partitioned by month.  A full build writes a
new folder and repoints the catalog; a monthly load replaces only the months it carries (dynamic
partition overwrite).  Registration happens after the write completes,
so a reader never sees a catalog entry pointing at a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cyclewise.session import DEFAULT_DATABASE, ensure_database

# Upper bound of rows per output file, so one hot month never makes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000

# Folders written by this run for each registered table, oldest first.
_VERSIONS: dict[tuple[str, str], list[str]] = {}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("source_month",),
                mode: str = "overwrite", replace_partitions_only: bool = False,
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, partitioned by ``partition_by``.

    No shuffle is added before the write: trip rows arrive clustered by
    their monthly file, so each task writes few partitions.
    ``replace_partitions_only`` overwrites just the partitions present in
    ``df`` and leaves the others untouched.
    """
    w = df.write.format(fmt).mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if replace_partitions_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    else:
        w = w.option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


def register_table(spark: SparkSession, name: str, path: str, df_schema,
                   partition_by: Sequence[str] = ("source_month",), fmt: str = "parquet",
                   database: str = DEFAULT_DATABASE) -> str:
    """Point a catalog table at a written folder, replacing an earlier entry.

    The columns are declared explicitly (partition values such as ``072``
    stay text) and the partitions are then discovered from the folder.
    """
    ensure_database(spark, database)
    full = qualified(name, database)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    part = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({cols}) USING {fmt}{part} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return full


def _drop_older(spark: SparkSession, name: str, path: str) -> None:
    """Remove the versions of a table that this run wrote before the last two."""
    versions = _VERSIONS.setdefault((spark.sparkContext.applicationId, name), [])
    versions.append(path)
    while len(versions) > 2:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(versions.pop(0))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def write_and_register(spark: SparkSession, df: DataFrame, name: str, path: str,
                       partition_by: Sequence[str] = ("source_month",),
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write a table into a new folder under ``path``, point the catalog to it and return it read back.

    A failed write leaves the registered table as it was, and results read
    from the version before stay readable.
    """
    version = f"{path}/{uuid.uuid4().hex}"
    write_table(df, version, partition_by)
    register_table(spark, name, version, df.schema, partition_by, database=database)
    _drop_older(spark, qualified(name, database), version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def write_bucketed(spark: SparkSession, df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int | None = None,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Write a table into buckets by ``keys``, sorted within them, register it and return it.

    Tables with the same keys and number of buckets (by default the session's number of shuffle partitions) are
    joined and grouped by these keys without a shuffle.  The rows are dealt out once, so a bucket is one file.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_database(spark, database)
    full, version = qualified(name, database), uuid.uuid4().hex
    written = qualified(f"{name}_{version}", database)
    (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", f"{path}/{version}").saveAsTable(written))
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {full}")
    _drop_older(spark, full, f"{path}/{version}")
    return spark.table(full)
