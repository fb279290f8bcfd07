"""Each trip job against its DuckDB statement, at the sf0.01 data set and on the odd tables."""

from __future__ import annotations

import pytest

from cyclewise.plans import trips
from cyclewise.plans import trips_sql as sql
from frames import assert_same_rows, duck


def test_stored_join_moves_no_rows(spark, sf0001):
    """Both tables are read bucket by bucket: the plan has no exchange, and rows without full keys are spread over the buckets."""
    joined = trips.stored_trip_join(spark, sf0001)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    stored = spark.table("cyclewise.locations_by_trip").where("start_station_id IS NULL OR started_at IS NULL OR end_station_id IS NULL")
    assert len({path.rsplit("_", 1)[-1] for path in stored.inputFiles()}) == 8
    assert stored.selectExpr("_metadata.file_name").distinct().count() > 1
