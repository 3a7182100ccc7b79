"""The hourly fact table and sell-only market KPIs per farm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.physics import ramp_power

HOURLY_COLUMNS = ["site_id", "ts", "zone_id", "wind_speed_ms", "price_eur_mwh", "power_mw"]


def hourly_table(speeds: DataFrame, sites: DataFrame, prices: DataFrame) -> DataFrame:
    """Join farm speed, ramp power and zone price per site and UTC hour.

    Inner joins: sites without a farm record and hours without a price drop.
    """
    s = (speeds.join(sites.select("site_id", "zone_id", "capacity_mw"), "site_id")
         .withColumn("power_mw", ramp_power("wind_speed_ms", "capacity_mw")))
    p = prices.select("zone_id", "ts", "price_eur_mwh")
    return s.join(p, ["zone_id", "ts"]).select(*HOURLY_COLUMNS)


def baseline_revenue(hourly: DataFrame) -> DataFrame:
    """Sell-only totals per site: ``hours, energy_mwh, revenue_eur``."""
    return hourly.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("power_mw").alias("energy_mwh"),
        F.sum(F.col("power_mw") * F.col("price_eur_mwh")).alias("revenue_eur"))


def capture_price(hourly: DataFrame) -> DataFrame:
    """Revenue-weighted price received versus the plain mean price per site."""
    agg = hourly.groupBy("site_id").agg(
        F.sum(F.col("power_mw") * F.col("price_eur_mwh")).alias("_rev"),
        F.sum("power_mw").alias("_energy"),
        F.avg("price_eur_mwh").alias("mean_price_eur_mwh"))
    capture = F.when(F.col("_energy") != 0, F.col("_rev") / F.col("_energy"))
    return agg.select(
        "site_id",
        capture.alias("capture_price_eur_mwh"),
        "mean_price_eur_mwh",
        (F.col("mean_price_eur_mwh") - capture).alias("cannibalization_eur_mwh"))


def negative_revenue_hours(hourly: DataFrame) -> DataFrame:
    """Hours with revenue below zero per site and their signed sum."""
    rev = F.col("power_mw") * F.col("price_eur_mwh")
    return hourly.groupBy("site_id").agg(
        F.count_if(rev < 0).alias("n_hours"),
        F.coalesce(F.sum(F.when(rev < 0, rev)), F.lit(0.0)).alias("revenue_eur"))


def zone_hourly_supply(hourly: DataFrame) -> DataFrame:
    """Fleet supply per price zone and hour, with the zone price and market value."""
    return (hourly.groupBy("zone_id", "ts")
            .agg(F.count(F.lit(1)).alias("n_sites"),
                 F.sum("power_mw").alias("power_mw"),
                 F.max("price_eur_mwh").alias("price_eur_mwh"))
            .withColumn("value_eur", F.col("power_mw") * F.col("price_eur_mwh")))
