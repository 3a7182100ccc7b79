"""Congestion job: redispatch files to hourly stress per region, applied to farm power."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import congestion as C
from gustline.operators import dispatch as D
from gustline.plans.common import (CLEAN_WIND_SQL, PRICES_SQL, ramp_hours, ramp_sql, scenarios,
                                   zone_prices)
from gustline.session import new_run_dir
from gustline.sources.redispatch import parse_redispatch, redispatch_rows
from gustline.sources.schemas import REDISPATCH_LOG
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table, table_path


def redispatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The redispatch log with only those declared columns that its files hold, so a missing one is noticed.

    Without a log, or with an empty folder, there are no rows: nothing was curtailed.
    """
    try:
        found = spark.read.parquet(table_path(data_dir, "redispatch_log")).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], REDISPATCH_LOG)
    log = read_table(spark, data_dir, "redispatch_log")
    return log.select([c for c in log.columns if c in found])


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return redispatch_rows(redispatch_log(spark, data_dir))


def ingest_redispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed curtailment rows per region and quarter hour, written and read back."""
    rows = _rows(spark, data_dir)
    path = write_parquet(rows, new_run_dir(spark, "ingest_redispatch", data_dir) + "/redispatch")
    return spark.read.parquet(path)


def redispatch_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean curtailment per region, empty hours 0."""
    return C.redispatch_hourly(_rows(spark, data_dir))


def grid_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grid stress per region."""
    return C.grid_stress(C.redispatch_hourly(_rows(spark, data_dir)))


def curtailed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm hours with ramp power, region stress, output after curtailment and loss."""
    sites = read_table(spark, data_dir, "farm_sites")
    return C.curtailed_power(ramp_hours(spark, data_dir), sites, grid_stress(spark, data_dir))


def curtailed_power_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly farm output after curtailment, with the energy lost."""
    return curtailed_rows(spark, data_dir).select(
        "site_id", "ts", "power_mw", "grid_stress", "actual_mw", "lost_mw")


def monthly_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost energy and curtailment rate per farm and UTC month."""
    x = curtailed_rows(spark, data_dir).withColumn("month", F.month("ts"))
    return C.curtailment_totals(x, ["site_id", "month"])


def priced_curtailed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed farm hours with the day-ahead price of the farm's zone."""
    sites = read_table(spark, data_dir, "farm_sites").select("site_id", "zone_id")
    prices = zone_prices(spark, data_dir).select("zone_id", "ts", "price_eur_mwh")
    return curtailed_rows(spark, data_dir).drop("zone_id").join(sites, "site_id") \
        .join(prices, ["zone_id", "ts"])


def congestion_first_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed power to the electrolyzer first, price arbitrage second, per scenario."""
    rows = priced_curtailed_rows(spark, data_dir)
    return D.congestion_first_dispatch(rows, scenarios(spark, data_dir)).select(
        "site_id", "ts", "scenario_id", "recovered_mw", "electrolyzer_mw", "h2_kg",
        "grid_revenue_eur", "baseline_eur", "uplift_eur")


def curtailment_recovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curtailed energy recovered per farm, scenario and UTC month.

    Answers how much of the grid-ordered curtailment an electrolyzer turns
    into hydrogen when it takes curtailed power first, and what that is worth
    against price-only dispatch of the deliverable output (which never sees
    curtailed power).  ``month`` is the first day of the UTC month, so the
    same month of different years stays apart.
    """
    rows = priced_curtailed_rows(spark, data_dir).withColumn("month", F.trunc("ts", "month"))
    out = D.curtailment_recovery(rows, scenarios(spark, data_dir), ["site_id", "month"])
    return out.select("site_id", "scenario_id", "month",
                      *[c for c in out.columns if c not in ("site_id", "scenario_id", "month")])


def congestion_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole congestion job.

    Writes the dropped redispatch rows with their reason, the counts of dropped
    rows and the hourly stress per region; returns potential and lost energy
    and the curtailment rate per farm.
    """
    run = new_run_dir(spark, "congestion_study", data_dir)
    parsed = parse_redispatch(redispatch_log(spark, data_dir))
    write_parquet(parsed.filter(F.col("reason").isNotNull()).drop("ts", "curtailment_mw"),
                  f"{run}/dropped_rows")
    write_parquet(parsed.filter(F.col("reason").isNotNull()).groupBy("region_id", "reason")
                  .agg(F.count(F.lit(1)).alias("n_rows")), f"{run}/dropped_counts")
    rows = parsed.filter(F.col("reason").isNull()).select("region_id", "ts", "curtailment_mw")
    write_parquet(C.grid_stress(C.redispatch_hourly(rows)), f"{run}/grid_stress")
    stress = spark.read.parquet(f"{run}/grid_stress")
    sites = read_table(spark, data_dir, "farm_sites")
    curtailed = C.curtailed_power(ramp_hours(spark, data_dir), sites, stress)
    return C.curtailment_totals(curtailed, ["site_id"]).select(
        "site_id", "potential_mwh", "lost_mwh", F.col("rate_pct").alias("curtailment_rate_pct"))


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----

REDISPATCH_SQL = r"""
redispatch_rows AS (
  SELECT region_id, ts, coalesce(load_decrease, load_decrease_mw) AS curtailment_mw, source_file
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(date_text),
                         '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?[+-]\d{2}:\d{2}')
          THEN coalesce(try_strptime(replace(trim(date_text), ' ', 'T'), '%Y-%m-%dT%H:%M%z'),
                        try_strptime(replace(trim(date_text), ' ', 'T'), '%Y-%m-%dT%H:%M:%S%z')) END AS ts
        FROM redispatch_log)
  WHERE ts IS NOT NULL AND coalesce(load_decrease, load_decrease_mw) IS NOT NULL
),
rd_hour AS (
  SELECT region_id, date_trunc('hour', ts) AS ts, avg(curtailment_mw) AS m, count(*) AS n
  FROM redispatch_rows GROUP BY ALL
),
rd_spine AS (
  SELECT region_id, unnest(range(min(ts), max(ts) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts
  FROM rd_hour GROUP BY region_id
),
rd_hourly AS (
  SELECT s.region_id, s.ts, coalesce(h.m, 0.0) AS curtailment_mw, coalesce(h.n, 0) AS n_rows
  FROM rd_spine s LEFT JOIN rd_hour h USING (region_id, ts)
),
stress AS (
  SELECT region_id, ts, curtailment_mw,
         curtailment_mw / (CASE WHEN min(curtailment_mw) OVER (PARTITION BY region_id) = 0 THEN -1.0
                                ELSE min(curtailment_mw) OVER (PARTITION BY region_id) END) AS grid_stress
  FROM rd_hourly
)"""

CURTAILED_SQL = CLEAN_WIND_SQL + "," + REDISPATCH_SQL + f""",
curtailed AS (
  SELECT site_id, ts, power_mw, grid_stress,
         CASE WHEN grid_stress > 0 THEN least(power_mw, capacity_mw * (1.0 - grid_stress))
              ELSE power_mw END AS actual_mw, zone_id
  FROM (SELECT s.site_id, s.ts, f.capacity_mw, f.zone_id, coalesce(g.grid_stress, 0.0) AS grid_stress,
               {ramp_sql('s.wind_speed_ms', 'f.capacity_mw')} AS power_mw
        FROM first_speed s JOIN farm_sites f USING (site_id)
        LEFT JOIN stress g ON g.region_id = f.region_id AND g.ts = s.ts)
)"""

INGEST_REDISPATCH_SQL = f"WITH {REDISPATCH_SQL} SELECT * FROM redispatch_rows"
REDISPATCH_HOURLY_SQL = f"WITH {REDISPATCH_SQL} SELECT * FROM rd_hourly"
GRID_STRESS_SQL = f"WITH {REDISPATCH_SQL} SELECT * FROM stress"
CURTAILED_POWER_HOURLY_SQL = f"""WITH {CURTAILED_SQL}
SELECT site_id, ts, power_mw, grid_stress, actual_mw, power_mw - actual_mw AS lost_mw FROM curtailed"""
MONTHLY_CURTAILMENT_SQL = f"""WITH {CURTAILED_SQL}
SELECT site_id, month(ts) AS month, sum(power_mw) AS potential_mwh, sum(power_mw - actual_mw) AS lost_mwh,
       CASE WHEN sum(power_mw) <> 0 THEN 100.0 * sum(power_mw - actual_mw) / sum(power_mw) END AS rate_pct
FROM curtailed GROUP BY ALL"""
CONGESTION_STUDY_SQL = f"""WITH {CURTAILED_SQL}
SELECT site_id, sum(power_mw) AS potential_mwh, sum(power_mw - actual_mw) AS lost_mwh,
       CASE WHEN sum(power_mw) <> 0 THEN 100.0 * sum(power_mw - actual_mw) / sum(power_mw) END
         AS curtailment_rate_pct
FROM curtailed GROUP BY ALL"""
CONGESTION_FIRST_DISPATCH_SQL = f"""WITH {CURTAILED_SQL}, {PRICES_SQL},
c AS (
  SELECT k.site_id, k.ts, s.scenario_id, k.actual_mw, p.price_eur_mwh, s.h2_price_eur_kg, s.kwh_per_kg,
         least(k.power_mw - k.actual_mw, s.electrolyzer_mw) AS rec,
         CASE WHEN p.price_eur_mwh < (1000.0 / s.kwh_per_kg) * s.h2_price_eur_kg
              THEN least(greatest(k.actual_mw, 0.0),
                         s.electrolyzer_mw - least(k.power_mw - k.actual_mw, s.electrolyzer_mw))
              ELSE 0.0 END AS fg,
         s.electrolyzer_mw * s.min_load_frac AS min_load
  FROM curtailed k JOIN prices p ON p.zone_id = k.zone_id AND p.ts = k.ts CROSS JOIN h2_scenarios s
),
d AS (
  SELECT *, rec + fg >= min_load AS run FROM c
)
SELECT site_id, ts, scenario_id,
       CASE WHEN run THEN rec ELSE 0.0 END AS recovered_mw,
       CASE WHEN run THEN rec + fg ELSE 0.0 END AS electrolyzer_mw,
       CASE WHEN run THEN rec + fg ELSE 0.0 END * 1000.0 / kwh_per_kg AS h2_kg,
       CASE WHEN run THEN actual_mw - fg ELSE actual_mw END * price_eur_mwh AS grid_revenue_eur,
       actual_mw * price_eur_mwh AS baseline_eur,
       CASE WHEN run THEN actual_mw - fg ELSE actual_mw END * price_eur_mwh
         + CASE WHEN run THEN rec + fg ELSE 0.0 END * 1000.0 / kwh_per_kg * h2_price_eur_kg
         - actual_mw * price_eur_mwh AS uplift_eur
FROM d"""

CURTAILMENT_RECOVERY_MONTHLY_SQL = f"""WITH {CURTAILED_SQL}, {PRICES_SQL},
c AS (
  SELECT k.site_id, s.scenario_id, CAST(date_trunc('month', k.ts) AS DATE) AS month,
         k.power_mw, k.actual_mw, k.power_mw - k.actual_mw AS lost, p.price_eur_mwh AS pr,
         s.kwh_per_kg, s.h2_price_eur_kg, s.electrolyzer_mw AS size,
         s.electrolyzer_mw * s.min_load_frac AS min_load,
         (1000.0 / s.kwh_per_kg) * s.h2_price_eur_kg AS gross_be
  FROM curtailed k JOIN prices p ON p.zone_id = k.zone_id AND p.ts = k.ts CROSS JOIN h2_scenarios s
),
d AS (
  SELECT *, least(lost, size) AS rec0,
         CASE WHEN pr < gross_be THEN least(greatest(actual_mw, 0.0), size - least(lost, size))
              ELSE 0.0 END AS fg,
         CASE WHEN pr >= gross_be OR actual_mw < min_load THEN 0.0
              ELSE least(actual_mw, size) END AS el_price_only
  FROM c
),
e AS (
  SELECT *, rec0 + fg >= min_load AS run,
         CASE WHEN rec0 + fg >= min_load THEN rec0 ELSE 0.0 END AS rec,
         CASE WHEN rec0 + fg >= min_load
              THEN (actual_mw - fg) * pr + (rec0 + fg) * 1000.0 / kwh_per_kg * h2_price_eur_kg - actual_mw * pr
              ELSE 0.0 END AS up_cf,
         (actual_mw - el_price_only) * pr + el_price_only * 1000.0 / kwh_per_kg * h2_price_eur_kg
           - actual_mw * pr AS up_po
  FROM d
)
SELECT site_id, scenario_id, month, count(*) AS hours, sum(power_mw) AS potential_mwh,
       sum(lost) AS lost_mwh, sum(rec) AS recovered_mwh,
       CASE WHEN sum(lost) <> 0 THEN 100.0 * sum(rec) / sum(lost) END AS recovered_pct,
       sum(rec * 1000.0 / kwh_per_kg) AS recovered_h2_kg,
       sum(up_cf) AS congestion_first_uplift_eur, sum(up_po) AS price_only_uplift_eur,
       sum(up_cf) - sum(up_po) AS recovery_gain_eur
FROM e GROUP BY site_id, scenario_id, month"""
