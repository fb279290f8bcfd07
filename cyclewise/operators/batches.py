"""Combining monthly batches: union by position onto a typed schema, or append by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_batches(spark: SparkSession, batches: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """UNION ALL of batches by column position, each cast to ``schema``; duplicates kept.

    With no batches the result is an empty table of that schema.  Casts use
    ``try_cast``, so a value that does not fit becomes NULL rather than
    failing the job.
    """
    out = spark.createDataFrame([], schema)
    for b in batches:
        if len(b.columns) != len(schema.fields):
            raise ValueError(f"batch has {len(b.columns)} columns, the schema {len(schema.fields)}")
        out = out.union(b.select(*[F.col(f"`{c}`").try_cast(f.dataType).alias(f.name)
                                   for c, f in zip(b.columns, schema.fields)]))
    return out


def append_by_name(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name, missing columns filled with NULL, columns in name order."""
    if not batches:
        raise ValueError("nothing to append")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out.select(*sorted(out.columns))
