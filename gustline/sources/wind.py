"""Cleaning of the raw wind feed.

The feed delivers u/v components per farm, hour and grid cell.  Rows can be
delivered twice, revised later, or carry null/NaN components.  The clean table
holds one row per (site_id, valid_time, latitude, longitude): the usable row
with the latest ``received_at``, ties to the larger u100, then the larger v100.

The de-duplication is a ``row_number() == 1`` window on the cell key.  Spark
plans it with a partial top-1 per map partition before the exchange, so even a
key delivered millions of times (a hot group of copies) reaches the shuffle as
one row per map partition and never loads a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.physics import usable_components, wind_speed
from gustline.operators.dims import checked_broadcast
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet

CELL_KEY = ["site_id", "valid_time", "latitude", "longitude"]
WIND_COLUMNS = ["site_id", "valid_time", "latitude", "longitude", "u100", "v100", "received_at"]


def usable_wind(wind: DataFrame) -> DataFrame:
    """Rows whose u100 and v100 are both present and not NaN."""
    return wind.filter(usable_components())


def quarantined_wind(wind: DataFrame) -> DataFrame:
    """Rows that cannot be used (a null or NaN component), with their columns."""
    return wind.filter(~F.coalesce(usable_components(), F.lit(False)))


def delivery_order() -> list:
    """Order of preference among deliveries of the same key (best first)."""
    return [F.col("received_at").desc(), F.col("u100").desc(), F.col("v100").desc()]


def latest_deliveries(usable: DataFrame) -> DataFrame:
    """One row per cell key: the preferred usable delivery, plus its speed."""
    w = Window.partitionBy(*CELL_KEY).orderBy(*delivery_order())
    return (usable.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .select(*WIND_COLUMNS, wind_speed().alias("wind_speed_ms")))


def first_cells(usable: DataFrame) -> DataFrame:
    """Each site's first grid cell: greatest latitude, then least longitude.

    Two hash aggregates (per site and latitude, then per site) keep this a
    cheap pass over the feed: only the distinct latitudes of a site travel.
    """
    per_lat = usable.groupBy("site_id", "latitude").agg(F.min("longitude").alias("longitude"))
    return per_lat.groupBy("site_id").agg(
        F.max("latitude").alias("latitude"),
        F.max_by("longitude", "latitude").alias("longitude"))


def first_cell_speed(wind: DataFrame) -> DataFrame:
    """Hourly speed per site at its first cell: ``site_id, ts, wind_speed_ms``.

    The cells, one row per site, are written first and then broadcast (up to a
    checked size), so the feed is filtered where it is read and only
    first-cell rows are shuffled for the de-duplication.
    """
    spark, usable = wind.sparkSession, usable_wind(wind)
    cells = spark.read.parquet(write_parquet(first_cells(usable), new_run_dir(spark, "first_cells")))
    at_cell = usable.join(checked_broadcast(cells), ["site_id", "latitude", "longitude"], "left_semi")
    return latest_deliveries(at_cell).select(
        "site_id", F.col("valid_time").alias("ts"), "wind_speed_ms")


def spatial_mean_speed(wind: DataFrame) -> DataFrame:
    """Hourly speed per site as the mean of its cells' speeds.

    Magnitude first, mean second.  Returns ``site_id, ts, wind_speed_ms, n_cells``.
    The mean is a hash aggregate with a map-side partial step, so an hour with
    very many cells is combined before it is shuffled.
    """
    latest = latest_deliveries(usable_wind(wind))
    return (latest.groupBy("site_id", F.col("valid_time").alias("ts"))
            .agg(F.avg("wind_speed_ms").alias("wind_speed_ms"),
                 F.count(F.lit(1)).alias("n_cells")))
