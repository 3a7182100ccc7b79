"""Availability job: what turbine standstills cost each farm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast
from gustline.operators.outages import standstills, with_turbines_down
from gustline.plans.common import CURVE_SQL, PRICES_SQL, curve_hours, zone_prices
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table


def outage_loss_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and revenue lost to standstills, and time availability, per farm and UTC month.

    Writes the farms' hourly power net of standstills, and the summary.  An hour without a price loses energy but no
    revenue.
    """
    run, sites = new_run_dir(spark, "outage_loss_study", data_dir), read_table(spark, data_dir, "farm_sites")
    spans = standstills(read_table(spark, data_dir, "turbine_outages"), sites)
    hourly = with_turbines_down(curve_hours(spark, data_dir).select("site_id", "ts", "n_turbines", "turbine_kw", "farm_mw"), spans)
    lost = F.col("turbine_kw") / 1000.0 * F.col("turbines_down")
    hourly = hourly.select("site_id", "ts", "n_turbines", "turbines_down", F.col("farm_mw").alias("potential_mw"),
                           lost.alias("lost_mw"), (F.col("farm_mw") - lost).alias("net_mw"))
    hourly = spark.read.parquet(write_parquet(hourly, f"{run}/hourly_power"))
    priced = (hourly.join(checked_broadcast(sites.select("site_id", "zone_id")), "site_id")
              .join(zone_prices(spark, data_dir).select("zone_id", "ts", "price_eur_mwh"), ["zone_id", "ts"], "left"))
    months = priced.groupBy("site_id", F.trunc("ts", "month").alias("month")).agg(
        F.sum("potential_mw").alias("potential_mwh"), F.sum("lost_mw").alias("lost_mwh"),
        F.sum(F.col("lost_mw") * F.coalesce("price_eur_mwh", F.lit(0.0))).alias("lost_eur"),
        (100.0 * (1 - F.try_divide(F.sum("turbines_down"), F.sum("n_turbines")))).alias("availability_pct"))
    return spark.read.parquet(write_parquet(months, f"{run}/summary"))


# ---- SQL statement of the same result (DuckDB dialect), used to check the job ----

OUTAGE_LOSS_SQL = f"""WITH {CURVE_SQL}, {PRICES_SQL},
logged AS (
  SELECT o.site_id, o.turbine_no, o.start_at, coalesce(o.end_at, TIMESTAMPTZ '2100-01-01 00:00:00+00') AS end_at, o.outage_id
  FROM turbine_outages o JOIN farm_sites f USING (site_id)
  WHERE o.turbine_no BETWEEN 1 AND f.n_turbines AND (o.end_at IS NULL OR o.end_at > o.start_at)),
spans AS (
  SELECT site_id, greatest(start_at, coalesce(max(end_at) OVER (
           PARTITION BY site_id, turbine_no ORDER BY start_at, outage_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_at)) AS s, end_at AS e
  FROM logged),
down AS (
  SELECT h.site_id, h.ts, sum(epoch(least(e, h.ts + INTERVAL 1 HOUR)) - epoch(greatest(s, h.ts))) / 3600.0 AS down
  FROM curve_hourly h JOIN spans x ON x.site_id = h.site_id AND s < e AND s < h.ts + INTERVAL 1 HOUR AND e > h.ts
  GROUP BY h.site_id, h.ts)
SELECT h.site_id, CAST(date_trunc('month', h.ts) AS DATE) AS month,
       sum(h.turbine_kw / 1000.0 * h.n_turbines) AS potential_mwh,
       sum(h.turbine_kw / 1000.0 * coalesce(d.down, 0)) AS lost_mwh,
       sum(h.turbine_kw / 1000.0 * coalesce(d.down, 0) * coalesce(p.price_eur_mwh, 0)) AS lost_eur,
       CASE WHEN sum(h.n_turbines) > 0 THEN 100.0 * (1 - sum(coalesce(d.down, 0)) / sum(h.n_turbines)) END AS availability_pct
FROM curve_hourly h JOIN farm_sites f USING (site_id) LEFT JOIN down d ON d.site_id = h.site_id AND d.ts = h.ts
LEFT JOIN prices p ON p.zone_id = f.zone_id AND p.ts = h.ts
GROUP BY ALL"""
