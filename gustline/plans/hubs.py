"""Whether the farms of a price zone gain by sharing one electrolyzer instead of each having its own.

The zone's summed power is steadier than that of one farm, so a shared electrolyzer runs at part load less often.
Hours are written once; what is sized afterwards is one row per zone or farm, dispatch rule and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast
from gustline.plans.common import HOURLY_SQL, hourly_facts, scenarios
from gustline.plans.economics import KEYS
from gustline.plans.investment import HOURS_PER_YEAR, PRESENT_VALUE_SQL, size_totals, size_values
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table


def best_sizes(totals: DataFrame, scen: DataFrame) -> DataFrame:
    """Size and NPV of the best electrolyzer per key of ``size_totals``; ties go to the smallest size."""
    best = F.max(F.struct("npv_eur", (-F.col("size_pct")).alias("_small"), "size_mw")).alias("_best")
    return size_values(totals, scen).groupBy(*KEYS).agg(best).select(*KEYS, "_best.size_mw", "_best.npv_eur")


def hub_gains(hourly: DataFrame, sites: DataFrame, scen: DataFrame, folder: str) -> DataFrame:
    """Best shared and best separate electrolyzers per zone and scenario, from hourly power and price of the farms.

    A zone's years are counted from its distinct hours, for each of its farms too, so that both ways of building are
    paid over the same time.
    """
    spark = hourly.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, f"{folder}/{name}"))

    farms = kept(hourly.select("site_id", "zone_id").distinct().join(sites.select("site_id", "capacity_mw"), "site_id"), "farms")
    supply = kept(hourly.groupBy(F.col("zone_id").alias("site_id"), "ts").agg(
        F.sum("power_mw").alias("power_mw"), F.first("price_eur_mwh").alias("price_eur_mwh")), "supply")
    hubs = farms.groupBy(F.col("zone_id").alias("site_id")).agg(F.sum("capacity_mw").alias("capacity_mw"))
    shared = best_sizes(size_totals(supply, hubs, scen), scen).select(
        F.col("site_id").alias("zone_id"), "scenario_id", F.col("size_mw").alias("shared_size_mw"), F.col("npv_eur").alias("shared_npv_eur"))

    hours = supply.groupBy(F.col("site_id").alias("zone_id")).agg(F.count(F.lit(1)).alias("hours"))
    zones = checked_broadcast(farms.join(hours, "zone_id").select("site_id", "zone_id", "hours"))
    own = size_totals(hourly, farms, scen).drop("hours").join(zones.drop("zone_id"), "site_id")
    separate = best_sizes(own, scen).join(zones, "site_id").groupBy("zone_id", "scenario_id").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("size_mw").alias("separate_size_mw"), F.sum("npv_eur").alias("separate_npv_eur"))
    return separate.join(shared, ["zone_id", "scenario_id"]).select(
        "zone_id", "scenario_id", "n_sites", "shared_size_mw", "shared_npv_eur", "separate_size_mw", "separate_npv_eur",
        (F.col("shared_npv_eur") - F.col("separate_npv_eur")).alias("gain_eur"))


def shared_electrolyzer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one electrolyzer for all farms of a price zone is worth, against one at each farm, per scenario."""
    run = new_run_dir(spark, "shared_electrolyzer_study", data_dir)
    hourly = hourly_facts(spark, data_dir).select("zone_id", "site_id", "ts", "power_mw", "price_eur_mwh")
    hourly = spark.read.parquet(write_parquet(hourly, f"{run}/hourly"))
    return hub_gains(hourly, read_table(spark, data_dir, "farm_sites"), scenarios(spark, data_dir), run)


# The same result as a DuckDB statement; plant -1 is the shared one.
SHARED_ELECTROLYZER_SQL = f"""WITH {HOURLY_SQL},
farms AS (SELECT DISTINCT h.zone_id, h.site_id, f.capacity_mw FROM hourly h JOIN farm_sites f ON f.site_id = h.site_id),
supply AS (
  SELECT zone_id, site_id AS plant, ts, power_mw, price_eur_mwh FROM hourly
  UNION ALL SELECT zone_id, -1, ts, sum(power_mw), any_value(price_eur_mwh) FROM hourly GROUP BY zone_id, ts),
plants AS (
  SELECT zone_id, site_id AS plant, capacity_mw FROM farms
  UNION ALL SELECT zone_id, -1, sum(capacity_mw) FROM farms GROUP BY zone_id),
years AS (SELECT zone_id, count(DISTINCT ts) / {HOURS_PER_YEAR}.0 AS years FROM hourly GROUP BY zone_id),
x AS (
  SELECT u.zone_id, u.plant, s.scenario_id, s.kwh_per_kg, s.h2_price_eur_kg, z.pct, p.capacity_mw * z.pct / 100.0 AS size_mw,
         u.price_eur_mwh,
         CASE WHEN u.price_eur_mwh >= (1000.0 / s.kwh_per_kg) * s.h2_price_eur_kg
                OR u.power_mw < p.capacity_mw * z.pct / 100.0 * s.min_load_frac THEN 0.0
              ELSE least(u.power_mw, p.capacity_mw * z.pct / 100.0) END AS el
  FROM supply u JOIN plants p USING (zone_id, plant) CROSS JOIN h2_scenarios s
  CROSS JOIN (SELECT unnest(range(0, 101, 5)) AS pct) z),
t AS (
  SELECT zone_id, plant, scenario_id, pct, any_value(size_mw) AS size_mw,
         sum(el * 1000.0 / kwh_per_kg * h2_price_eur_kg - el * price_eur_mwh) AS uplift_eur
  FROM x GROUP BY zone_id, plant, scenario_id, pct),
costs AS (
  SELECT t.*, t.uplift_eur / y.years AS yearly_eur, s.wacc, s.lifetime_years, size_mw * 1000.0 * s.capex_eur_kw AS capex_eur,
         s.opex_frac * size_mw * 1000.0 * s.capex_eur_kw AS opex_eur
  FROM t JOIN years y USING (zone_id) JOIN h2_scenarios s USING (scenario_id)),
n AS (SELECT c.*, {PRESENT_VALUE_SQL.format(yearly='c.yearly_eur')} AS npv_eur FROM costs c),
best AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY zone_id, plant, scenario_id ORDER BY npv_eur DESC, pct) = 1)
SELECT zone_id, scenario_id, count(*) - 1 AS n_sites,
       sum(size_mw) FILTER (WHERE plant = -1) AS shared_size_mw, sum(npv_eur) FILTER (WHERE plant = -1) AS shared_npv_eur,
       sum(size_mw) FILTER (WHERE plant <> -1) AS separate_size_mw, sum(npv_eur) FILTER (WHERE plant <> -1) AS separate_npv_eur,
       sum(CASE WHEN plant = -1 THEN npv_eur ELSE -npv_eur END) AS gain_eur
FROM best GROUP BY zone_id, scenario_id"""
