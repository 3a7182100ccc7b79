"""Inputs shared by several jobs, built from the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.generation import with_curve_power, with_ramp_power
from gustline.operators.market import hourly_table
from gustline.sources.prices import hourly_prices
from gustline.sources.tables import read_table
from gustline.sources.wind import first_cell_speed, spatial_mean_speed


def first_cell_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_cell_speed(read_table(spark, data_dir, "wind_obs"))


def mean_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_mean_speed(read_table(spark, data_dir, "wind_obs"))


def zone_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_prices(read_table(spark, data_dir, "price_ticks"))


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact table: first-cell speed, ramp power and zone price."""
    return hourly_table(first_cell_speeds(spark, data_dir),
                        read_table(spark, data_dir, "farm_sites"),
                        zone_prices(spark, data_dir))


def ramp_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-cell speed and ramp power per site and hour (no price needed)."""
    return with_ramp_power(first_cell_speeds(spark, data_dir),
                           read_table(spark, data_dir, "farm_sites"))


def curve_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-over-cells speed and curve power per site and hour."""
    return with_curve_power(mean_speeds(spark, data_dir),
                            read_table(spark, data_dir, "farm_sites"),
                            read_table(spark, data_dir, "power_curves"))


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "h2_scenarios")


# ---- SQL of the shared inputs (DuckDB dialect), used to check the jobs ----------
# Views over the raw tables are registered under the table names.  NaN is
# detected through its text form: DuckDB's isnan() misses NaN values read from
# these Parquet files.

CLEAN_WIND_SQL = r"""
usable_wind AS (
  SELECT * FROM wind_obs
  WHERE u100 IS NOT NULL AND v100 IS NOT NULL
    AND lower(CAST(u100 AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(v100 AS VARCHAR)) NOT LIKE '%nan%'
),
clean_wind AS (
  SELECT site_id, valid_time, latitude, longitude, u100, v100, received_at,
         sqrt(u100 * u100 + v100 * v100) AS wind_speed_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id, valid_time, latitude, longitude
                                     ORDER BY received_at DESC, u100 DESC, v100 DESC) AS rn
        FROM usable_wind) WHERE rn = 1
),
first_cell AS (
  SELECT site_id, latitude, longitude FROM (
    SELECT site_id, latitude, longitude,
           row_number() OVER (PARTITION BY site_id ORDER BY latitude DESC, longitude ASC) AS rn
    FROM (SELECT DISTINCT site_id, latitude, longitude FROM usable_wind)) WHERE rn = 1
),
first_speed AS (
  SELECT w.site_id, w.valid_time AS ts, w.wind_speed_ms
  FROM clean_wind w JOIN first_cell c USING (site_id, latitude, longitude)
),
mean_speed AS (
  SELECT site_id, valid_time AS ts, avg(wind_speed_ms) AS wind_speed_ms, count(*) AS n_cells
  FROM clean_wind GROUP BY site_id, valid_time
)"""

PRICES_SQL = r"""
price_parsed AS (
  SELECT zone_id, source_file, date_text, day_ahead_eur_mwh, ts,
         CASE WHEN date_text IS NULL OR trim(date_text) = '' THEN 'units'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN day_ahead_eur_mwh IS NULL THEN 'no_price' END AS reason
  FROM (SELECT *, CASE
          WHEN regexp_full_match(trim(date_text), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}[+-]\d{2}:\d{2}')
            THEN try_strptime(trim(date_text), '%Y-%m-%dT%H:%M%z')
          WHEN regexp_full_match(trim(date_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
            THEN try_strptime(trim(date_text), '%Y-%m-%d %H:%M:%S%z')
          WHEN regexp_full_match(trim(date_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(trim(date_text) || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS ts
        FROM price_ticks)
),
prices AS (
  SELECT zone_id, ts, avg(day_ahead_eur_mwh) AS price_eur_mwh, count(*) AS n_rows
  FROM price_parsed WHERE reason IS NULL GROUP BY zone_id, ts
)"""


def ramp_sql(speed: str, capacity: str) -> str:
    """The linear ramp as a SQL expression."""
    return (f"CASE WHEN {speed} < 3 THEN 0.0 WHEN {speed} < 13 THEN ({speed} - 3.0) / 10.0 * {capacity} "
            f"WHEN {speed} < 25 THEN {capacity} ELSE 0.0 END")


HOURLY_SQL = CLEAN_WIND_SQL + "," + PRICES_SQL + f""",
hourly AS (
  SELECT s.site_id, s.ts, f.zone_id, s.wind_speed_ms, p.price_eur_mwh,
         {ramp_sql('s.wind_speed_ms', 'f.capacity_mw')} AS power_mw
  FROM first_speed s JOIN farm_sites f USING (site_id)
  JOIN prices p ON p.zone_id = f.zone_id AND p.ts = s.ts
)"""

CURVE_SQL = CLEAN_WIND_SQL + r""",
knots AS (SELECT DISTINCT curve_id, wind_speed_ms, power_kw FROM power_curves),
segments AS (
  SELECT curve_id, wind_speed_ms AS x0,
         coalesce(lead(wind_speed_ms) OVER w, wind_speed_ms) AS x1,
         power_kw AS y0, coalesce(lead(power_kw) OVER w, power_kw) AS y1,
         lead(wind_speed_ms) OVER w IS NULL AS is_last
  FROM knots WINDOW w AS (PARTITION BY curve_id ORDER BY wind_speed_ms)
),
curve_hourly AS (
  SELECT m.site_id, m.ts, m.wind_speed_ms,
         coalesce(g.y0 + CASE WHEN g.x1 > g.x0 THEN (g.y1 - g.y0) / (g.x1 - g.x0) ELSE 0.0 END
                  * (m.wind_speed_ms - g.x0), 0.0) AS turbine_kw,
         f.n_turbines
  FROM mean_speed m JOIN farm_sites f USING (site_id)
  LEFT JOIN segments g ON g.curve_id = f.curve_id AND m.wind_speed_ms >= g.x0
       AND (m.wind_speed_ms < g.x1 OR (g.is_last AND m.wind_speed_ms = g.x0))
  WHERE f.curve_id IS NOT NULL
)"""
