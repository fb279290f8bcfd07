"""Steps that hold all rows of a task get more partitions, not larger ones, as their input grows."""

from __future__ import annotations

import pytest

from cyclewise import session
from cyclewise.plans import common as c
from cyclewise.plans import trips
from cyclewise.plans import trips_sql as sql
from frames import assert_same_rows, duck


@pytest.mark.parametrize("job, expected, copies", [
    (trips.repeated_rows_report, sql.REPEATED_ROWS_REPORT, 1),
    (trips.station_rebalancing_need, sql.STATION_REBALANCING_NEED, 2),
])
def test_partitions_follow_rows(spark, sf0001, monkeypatch, job, expected, copies):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = (c.rides if copies == 1 else c.current)(spark, sf0001).count()
    result = job(spark, sf0001)
    assert f", {-(-rows * copies // 100)}), REPARTITION_BY_NUM" in result._jdf.queryExecution().toString()
    assert_same_rows(result, duck(sf0001, expected))
