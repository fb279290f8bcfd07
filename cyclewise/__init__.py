"""Bike-share trip analytics on Spark.

The package turns landed monthly trip files into cleaned rider, location,
wide and station tables, and reports on rider mix, usage cycles, station
activity and long-term trends.  Everything is expressed as DataFrame
operations so that Catalyst can prune, push down and plan the work.

Layout:

* ``functions``  -- Column to Column expressions: parsing and features.
* ``sources``    -- readers for landed trips, stations and raw landing files.
* ``operators``  -- DataFrame to DataFrame transforms and reports.
* ``plans``      -- jobs that read, build, write and register tables.
* ``streaming``  -- Structured Streaming ingest and counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
