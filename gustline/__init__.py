"""gustline: wind-farm and hydrogen-storage analytics as Spark DataFrame jobs.

The package turns raw feeds (reanalysis wind, exported market prices, grid
redispatch logs, farm metadata, turbine curves, hydrogen scenarios and operator
orders) into power, revenue, dispatch, storage, investment, trend and
classifier results for a whole fleet of farms and a grid of scenarios in one
Spark job.

Layout:
    sources    declared schemas, readers, file sinks and cleaning of raw feeds
    functions  column expressions (physics, calendar, time parsing, money)
    operators  DataFrame -> DataFrame building blocks keyed by site/scenario
    plans      whole jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming  Structured Streaming versions of the wind ingest and power jobs
"""

__version__ = "0.1.0"
