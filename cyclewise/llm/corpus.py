"""Helpers that the corpus operators share: reading tables, plain text, cutting lineage, bit votes."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BITS = 64
_HALF = BITS // 2
_LANES = (1 << _HALF) | 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text; a missing one counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, UPPER, LOWER)


def schema_with(df: DataFrame, drop: list[str], add: str) -> T.StructType:
    """The schema of ``df`` without the columns ``drop`` and with the columns declared by ``add``."""
    return T.StructType([f for f in df.schema.fields if f.name not in drop] + T.StructType.fromDDL(add).fields)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder of this run under the cluster's shared folder, removed when the program ends."""
    path = f"{shared_dir(spark)}/cyclewise/{name}-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    return path


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A scratch path at which an empty folder stands, for files that tasks write themselves."""
    path = scratch_path(spark, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:
        return
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the shared folder, and a frame that reads it.

    Later steps read the files, so a lost executor costs no recomputation
    and long plans are cut.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bit_votes(hashed: Column, weight: Column | None = None) -> list[Column]:
    """Sums that count, for each of the 64 bits, the (weighted) terms whose hash sets it.

    Two counters share one 64-bit sum, 32 bits apart.  A text holds fewer
    than 2^31 bytes, so terms weighted by their length at most cannot
    overflow a counter.
    """
    sums = []
    for i in range(_HALF):
        lanes = F.shiftrightunsigned(hashed, i).bitwiseAND(F.lit(_LANES))
        sums.append(F.sum(lanes if weight is None else lanes * weight).alias(f"votes_{i}"))
    return sums


def majority_bits(total: Column) -> Column:
    """The 64-bit value whose bits are those set in over half of ``total`` votes."""
    low = high = None
    for i in range(_HALF):
        votes = F.col(f"votes_{i}")
        first = F.when(votes.bitwiseAND(F.lit((1 << _HALF) - 1)) * 2 > total, F.lit(1 << i)).otherwise(F.lit(0))
        second = F.when(F.shiftrightunsigned(votes, _HALF) * 2 > total, F.lit(1 << i)).otherwise(F.lit(0))
        low = first if low is None else low.bitwiseOR(first)
        high = second if high is None else high.bitwiseOR(second)
    return F.coalesce(F.shiftleft(high, _HALF).bitwiseOR(low), F.lit(0).cast("long"))


def hex16(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
