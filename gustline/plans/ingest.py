"""Ingest jobs: raw feeds to clean keyed tables, with rejected rows quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.calendar import local_wall_time
from gustline.plans.common import CLEAN_WIND_SQL, PRICES_SQL
from gustline.session import new_run_dir
from gustline.sources import prices as P
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table
from gustline.sources.wind import WIND_COLUMNS, latest_deliveries, quarantined_wind, usable_wind


def ingest_wind(wind: DataFrame, target: str) -> str:
    """Write the clean wind table to ``target`` (a new folder) and its quarantine beside it.

    The clean table is partitioned by UTC date of ``valid_time``.  Output is a
    pure function of the input, so a rerun, or a restart of a stopped run into
    a new folder, gives the same table.
    """
    write_parquet(quarantined_wind(wind), f"{target}/quarantine")
    clean = latest_deliveries(usable_wind(wind)).withColumn("valid_date", F.to_date("valid_time"))
    return write_parquet(clean, f"{target}/wind", partition_by=["valid_date"])


def ingest_wind_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keyed wind table (latest usable delivery per farm, hour and cell)."""
    target = new_run_dir(spark, "ingest_wind_obs", data_dir)
    path = ingest_wind(read_table(spark, data_dir, "wind_obs"), target)
    return spark.read.parquet(path).select(*WIND_COLUMNS, "wind_speed_ms")


def ingest_price_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day-ahead price per zone and UTC hour; rejected rows written with a reason."""
    ticks = read_table(spark, data_dir, "price_ticks")
    run = new_run_dir(spark, "ingest_price_exports", data_dir)
    write_parquet(P.price_rejects(ticks), f"{run}/rejects")
    write_parquet(P.hourly_prices(ticks), f"{run}/prices")
    return spark.read.parquet(f"{run}/prices")


def price_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected price rows per zone, source file and reason."""
    return P.reject_counts(read_table(spark, data_dir, "price_ticks"))


def local_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct farm hour of the raw feed with its Berlin wall time and UTC offset."""
    hours = read_table(spark, data_dir, "wind_obs").select("site_id", "valid_time").distinct()
    local = local_wall_time("valid_time")
    offset = ((F.unix_micros(local.cast("timestamp")) - F.unix_micros("valid_time"))
              / F.lit(3_600_000_000)).cast("int")
    return hours.select("site_id", "valid_time", local.alias("local_time"), offset.alias("utc_offset_h"))


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----

INGEST_WIND_OBS_SQL = f"WITH {CLEAN_WIND_SQL} SELECT * FROM clean_wind"

INGEST_PRICE_EXPORTS_SQL = f"WITH {PRICES_SQL} SELECT * FROM prices"

PRICE_EXPORT_REJECTS_SQL = f"""WITH {PRICES_SQL}
SELECT zone_id, source_file, reason, count(*) AS n_rows FROM price_parsed
WHERE reason IS NOT NULL GROUP BY ALL"""

LOCAL_TIME_VIEW_SQL = """
SELECT site_id, valid_time, timezone('Europe/Berlin', valid_time) AS local_time,
       CAST(date_diff('hour', timezone('UTC', valid_time), timezone('Europe/Berlin', valid_time)) AS INTEGER)
         AS utc_offset_h
FROM (SELECT DISTINCT site_id, valid_time FROM wind_obs)"""
